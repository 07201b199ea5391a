"""What the text columns of raw sources hold: gaps, lengths, and their most frequent values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(source: str, df: DataFrame) -> DataFrame:
    """One row for each text column of ``df``, over all rows, values taken exactly as they are.

    Equal values are counted first, within each task and then together, so a value that
    fills most rows costs one row for each task; the figures then come from the counts.
    """
    names = [name for name, kind in df.dtypes if kind == "string"]
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("value")) for name in names])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    known, length = F.col("value").isNotNull(), F.length("value")
    figures = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), total(~known).alias("nulls"), total(F.col("value").rlike(r"^[ \t\n\r]*\z")).alias("blanks"),
        F.count("value").alias("distinct_values"), F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"))
    every = df.sparkSession.createDataFrame([(source, name) for name in names], "source string, column_name string")
    return every.join(figures, "column_name", "left").select(  # an empty table still has its columns
        "source", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "nulls", "blanks", "distinct_values")],
        "min_length", "max_length", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def profile_sources(sources: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_columns(name, df) for name, df in sources.items()])
