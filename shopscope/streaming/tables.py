"""Parquet tables that streaming micro-batches write and readers sum up.

A micro-batch may be replayed after a failure, and a replay holds the same rows
under the same batch id. Every batch therefore owns one folder, ``batch=<id>``,
and writing it again replaces just that folder. No batch reads what earlier
batches wrote, so a batch costs the same however long the history is; readers
combine the batches (sum partial counts, keep the first row of a key, leave out
superseded deliveries) with ordinary aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch, replacing those of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all micro-batches."""
    return spark.read.parquet(path).drop("batch")


def first_by_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key the row that is smallest in ``order``, ties by the remaining columns."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = rows.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_b"))
    return best.select([F.col(c) if c in keys else F.col(f"_b.{c}").alias(c) for c in rows.columns])
