"""Small general operators used by the jobs and available to callers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.operators.ranking import rank_within_groups


def union_sources(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def surrogate_key(df: DataFrame, attr: str, key: str, unknown: str | None = None) -> DataFrame:
    """Number the distinct values of ``attr`` 1, 2, ... in ascending order.

    With ``unknown``, NULL values become that member and the member is always
    present. Keys come from a distributed rank, so the distinct set is never
    gathered into one task when it is large.
    """
    values = df.select(F.col(attr))
    if unknown is not None:
        values = values.select(F.coalesce(F.col(attr), F.lit(unknown)).alias(attr)).unionByName(
            df.sparkSession.createDataFrame([(unknown,)], T.StructType([T.StructField(attr, T.StringType())]))
        )
    distinct = values.distinct().withColumn("_g", F.lit(0))
    ranked = rank_within_groups(distinct, ["_g"], [F.col(attr).asc_nulls_first()], rank_col=key)
    return ranked.select(F.col(key).cast("int"), attr)
