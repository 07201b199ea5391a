"""Stored dimensions whose keys never change.

The registry holds every value of the device, location and OS dimensions with its
key. A run reads new logs, leaves out values that the registry has, and numbers the
others from the next free key on. Each run adds one folder, which counts once it is
complete; a run that broke off is written anew by the next one. Facts keyed with an
earlier state of the registry therefore stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators.logs import parsed_logs
from shopscope.operators.ranking import rank_within_groups
from shopscope.operators.star import UNKNOWN
from shopscope.session import checkpointed, work_path
from shopscope.sources.tables import read_table, tables_tag
from shopscope.sources.versions import complete_version, new_version, versions

ATTRIBUTES = ("device", "location", "os")


def _add(spark: SparkSession, rows: DataFrame, path: str) -> None:
    version = new_version(spark, path)
    rows.write.mode("overwrite").parquet(f"{version}/values")
    complete_version(spark, version)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(*[f"{version}/values" for version in versions(spark, path)])


def first_months(parsed: DataFrame) -> DataFrame:
    """``dimension, value, first_month``: the month in which each value was first received."""
    month = F.trunc(F.to_date("received_at"), "month")
    values = F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("value")) for a in ATTRIBUTES])
    seen = parsed.filter("well_formed AND received_at IS NOT NULL").select(month.alias("month"), F.inline(values))
    return seen.filter("value IS NOT NULL").groupBy("dimension", "value").agg(F.min("month").alias("first_month"))


def extend_dimensions(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Add the values of ``parsed`` logs that the registry at ``path`` lacks; return the whole registry.

    New values are numbered by the month of their first log, then by code points: logs
    of several months give the same keys at once as month by month. Logs that were
    applied before add nothing. NULL values belong to ``unknown``, which has key 1.
    """
    if not versions(spark, path):
        names = spark.range(1).select(F.explode(F.array(*[F.lit(a) for a in ATTRIBUTES])).alias("dimension"))
        _add(spark, names.select("dimension", F.lit(UNKNOWN).alias("value"), F.lit(1).alias("key"), F.lit(None).cast("date").alias("first_month")), path)
    stored = _stored(spark, path)
    new = checkpointed(first_months(parsed).join(stored, ["dimension", "value"], "left_anti"))
    if new.isEmpty():
        return stored
    last = stored.groupBy("dimension").agg(F.max("key").alias("last"))
    ranked = rank_within_groups(new, ["dimension"], [F.col("first_month").asc(), F.col("value").asc()])
    keyed = ranked.join(last, "dimension").select("dimension", "value", (F.col("last") + F.col("rank")).alias("key"), "first_month")
    _add(spark, keyed, path)
    return _stored(spark, path)


def extend_dimensions_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The registry after all logs of a dataset folder."""
    path = work_path(spark, "dimension_registry", tables_tag(spark, root, "log_reviews"))
    return extend_dimensions(spark, parsed_logs(read_table(spark, root, "log_reviews")), path)
