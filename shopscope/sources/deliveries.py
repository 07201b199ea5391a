"""Tables of daily purchase files where a re-delivered file replaces its lines.

Rows are stored partitioned by ``file_name`` and tagged with the delivery
(a content fingerprint of the file) that wrote them; a small log records which
delivery of each file is current. Writing a delivery replaces its file's
partition (dynamic partition overwrite), and readers keep only rows of current
deliveries, so a file whose new delivery has no rows for a table (every line
rejected, or none rejected) still hides its earlier rows there. Nothing is ever
deleted, and applying the same delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import path_exists


def semi_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``cols`` occur in ``right``; NULL equals NULL."""
    keys = right.select([F.col(c).alias(f"_r_{c}") for c in cols])
    return left.join(keys, [left[c].eqNullSafe(keys[f"_r_{c}"]) for c in cols], "left_semi")


def file_fingerprints(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``file_name, lines, fingerprint``: an order-independent content hash per file."""
    return raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string").alias("fingerprint"),
    )


def current_deliveries(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The latest applied delivery of every file, or None before the first run."""
    if not path_exists(spark, log_path):
        return None
    log = spark.read.parquet(log_path)
    return log.groupBy("file_name").agg(F.max_by("fingerprint", "applied_at").alias("fingerprint"))


def pending_deliveries(spark: SparkSession, prints: DataFrame, log_path: str) -> DataFrame:
    """Files whose fingerprint differs from their current delivery (or that are new)."""
    current = current_deliveries(spark, log_path)
    return prints if current is None else prints.join(current, ["file_name", "fingerprint"], "left_anti")


def write_delivery(rows: DataFrame, path: str) -> None:
    """Replace the partitions of the files in ``rows`` (which carry ``delivery``).

    Rows are gathered by file, and a large file is split over several tasks.
    """
    (rows.hint("rebalance", F.col("file_name")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(path))


def record_deliveries(pending: DataFrame, log_path: str) -> None:
    pending.withColumn("applied_at", F.current_timestamp()).write.mode("append").parquet(log_path)


def read_current(spark: SparkSession, path: str, log_path: str, schema=None) -> DataFrame:
    """Rows of ``path`` that belong to the current delivery of their file."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(path)
    current = current_deliveries(spark, log_path)
    if current is None:
        return rows.drop("delivery")
    keep = current.select("file_name", F.col("fingerprint").alias("delivery"))
    return semi_join(rows, keep, ["file_name", "delivery"]).drop("delivery")
