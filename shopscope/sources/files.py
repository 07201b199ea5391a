"""CSV and Parquet sources and sinks.

CSV deliveries quote fields that hold commas, doubled quotes or line breaks and
may keep outer spaces; the read and write options below keep all of that
intact. ``multiLine`` makes a single file unsplittable, so large deliveries
should arrive as many files (Spark then reads them in parallel), and callers
with one-line records can turn it off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str | list[str], sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; every column is text."""
    opts = {**CSV_READ_OPTIONS, "sep": sep, "multiLine": str(multi_line).lower()}
    return spark.read.options(**opts).csv(path)


def csv_infer_scan(spark: SparkSession, path: str | list[str], null_value: str = "") -> DataFrame:
    """Read CSV with a header, inferring int, bigint and double columns; dates stay text."""
    opts = {**CSV_READ_OPTIONS, "inferSchema": "true", "nullValue": null_value,
            "preferDate": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return spark.read.options(**opts).csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV files that have a header and keep outer spaces."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def jsonl_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with JSON lines; NULL fields are written, not dropped."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def text_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with one text line per row of the single string column."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def zip_csv_scan(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """Records of the single CSV inside each zip archive under ``paths``, as text.

    Archives are listed with Spark's ``binaryFile`` source and unpacked on the
    executors, one archive per task at a time; fields are named by each
    member's header, missing names and empty fields are NULL. Archives with no
    member, several members or unreadable content give no rows.
    """
    from shopscope.operators.archives import records_as_columns, unpack_archives

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths)
    return records_as_columns(unpack_archives(archives), columns).select("path", "line", *columns)
