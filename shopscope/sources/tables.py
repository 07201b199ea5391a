"""Reading the raw tables of a dataset folder.

A dataset folder holds one Parquet dataset per raw source (``<name>.parquet``):
``user_purchase``, ``movie_review``, ``log_reviews``, ``api_pages`` and
``archives``. Values arrive as the CSV reader gave them, so text stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Expected columns of each raw source, as delivered.
SOURCE_COLUMNS = {
    "user_purchase": ["invoice_number", "stock_code", "detail", "quantity", "invoice_date",
                      "unit_price", "customer_id", "country", "file_name"],
    "movie_review": ["cid", "id_review", "review_str"],
    "log_reviews": ["id_review", "log", "received_at"],
    "api_pages": ["kind", "org", "repo", "page", "per_page", "fetched_at", "status", "body"],
    "archives": ["path", "modification_time", "length", "content"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan.

    With ``spread``, an input that arrives as fewer splits than the cluster has
    cores is dealt round-robin over all cores (see ``spread_rows``).
    """
    df = spark.read.parquet(table_path(root, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Deal rows of a coarsely split input over at least ``min_partitions`` tasks.

    A Parquet file with one row group is read by one task however many cores
    there are, and the typing, parsing and partial aggregation after the scan
    would then run on a single core. Large inputs already arrive as many splits
    and are returned unchanged, so no shuffle is added where the scan is
    already parallel. Rows are dealt by a hash of their position in the scan,
    which is the same on every retry of a task (unlike an unsorted round
    robin) and needs no sort; column pruning still reaches the scan.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def tables_tag(spark: SparkSession, root: str, *names: str) -> str:
    """State tag for jobs reading ``names`` from ``root``: changes when those files change."""
    from shopscope.session import source_tag

    return source_tag(*[table_path(root, n) for n in names], spark=spark)
