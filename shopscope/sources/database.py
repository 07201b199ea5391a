"""Typed tables in the session catalog or in a database reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType | str, location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table with the declared column types
    (a struct type, or column definitions as text).

    ``varchar(n)`` columns keep their length limit, which Spark enforces on insert.
    """
    cols = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{where}")


def table_replace(df: DataFrame, table: str, url: str | None = None, properties: dict | None = None) -> None:
    """Replace a table's rows with ``df``.

    Without ``url`` the table is a catalog table and is overwritten in place
    (its declared types stay). With a JDBC ``url`` the database table is
    truncated and refilled, so its declared column types survive too; rows are
    written by all tasks in parallel.
    """
    if url is None:
        df.write.insertInto(table, overwrite=True)
        return
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def table_count(spark: SparkSession, table: str, url: str | None = None, properties: dict | None = None) -> int:
    """Row count of a table; for JDBC the count runs inside the database."""
    if url is None:
        return spark.table(table).count()
    counted = (spark.read.format("jdbc").option("url", url)
               .option("query", f"SELECT COUNT(*) AS n FROM {table}")
               .options(**(properties or {})).load())
    return int(counted.first()[0])
