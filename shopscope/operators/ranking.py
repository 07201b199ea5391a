"""Ranking operators that never put a whole group into one task.

``top_k_per_group`` keeps the k best rows per group in two rounds: first within
``(group, salt)`` sub-groups, where the salt spreads a hot group over many tasks,
then within the group over at most ``k * salts`` survivors. The result is exact,
because the k best of a group are among the k best of its sub-groups.

``rank_within_groups`` numbers *every* row of its group and keeps a running
total, as a window over the whole group would, but in ranges: Spark's range
partitioner cuts the data on the full sort key, so a hot group spans many ranges,
a window numbers the rows of each group within one range, and what earlier ranges
hold of the same group is added. Only the first group of a range can have begun
before it, so there are at most as many such offsets as ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.session import checkpointed

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_by: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must break all ties).

    ``salt_by`` names columns whose hash spreads a group's rows over ``salts``
    sub-groups in the first round; by default every non-group column.
    """
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in group_cols]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .filter(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final))
        .filter(F.col(rank_col) <= k)
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_col: str | None = None,
    rank_col: str = "rank",
    running_col: str = "running_sum",
    partitions: int | None = None,
    fill_col: str | None = None,
    filled_col: str = "filled",
) -> DataFrame:
    """Gap-free rank 1, 2, ... within each group in ``order`` (which must break all
    ties), plus the running total of ``value_col`` (NULL counts as 0, decimals stay
    exact) up to each row, and with ``fill_col`` the last non-NULL value of that
    column up to each row. ``partitions`` is the number of ranges.
    """
    group_cols = list(group_cols)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
    # ranges are read twice below; a reliable checkpoint keeps both reads identical
    ranged = checkpointed(ranged.withColumn("_range", F.spark_partition_id()))

    within = Window.partitionBy("_range", *group_cols).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = {"_rank": F.row_number().over(within).cast("bigint")}
    if value_col:
        parts["_sum"] = F.sum(F.coalesce(F.col(value_col), F.lit(0))).over(upto)
    if fill_col:
        parts["_fill"] = F.last(fill_col, ignorenulls=True).over(upto)
    local = ranged.withColumns(parts)

    ends = local.groupBy("_range", *group_cols).agg(F.max_by(F.struct(*parts), "_rank").alias("_end"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(
        F.col("_range").alias("_in"), *[F.col(c).alias(f"_in_{c}") for c in group_cols],
        F.sum("_end._rank").over(earlier).alias("_rank_before"),
        *([F.sum("_end._sum").over(earlier).alias("_sum_before")] if value_col else []),
        *([F.last("_end._fill", ignorenulls=True).over(earlier).alias("_fill_before")] if fill_col else []),
    ).filter(F.col("_rank_before").isNotNull())
    same = [local["_range"] == before["_in"]] + [local[c].eqNullSafe(before[f"_in_{c}"]) for c in group_cols]
    out = local.join(F.broadcast(before), same, "left")  # at most one row per range

    results = {rank_col: (F.col("_rank") + F.coalesce("_rank_before", F.lit(0))).cast("int")}
    if value_col:
        results[running_col] = F.col("_sum") + F.coalesce("_sum_before", F.lit(0))
    if fill_col:
        results[filled_col] = F.coalesce("_fill", "_fill_before")
    return out.select(*df.columns, *[value.alias(name) for name, value in results.items()])


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index", start: int = 1,
                 **kwargs) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order`` (which must break all ties),
    without moving all rows into one partition."""
    ranked = rank_within_groups(df.withColumn("_all", F.lit(0)), ["_all"], order, rank_col=index_col, **kwargs)
    return ranked.withColumn(index_col, (F.col(index_col) + (start - 1)).cast("int")).drop("_all")
