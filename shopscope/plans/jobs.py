"""Jobs that read raw sources, transform them and replace their output datasets.

Each job takes its inputs as DataFrames or paths and its outputs as paths, so
the same code runs on a laptop folder or a cluster's shared storage. Every
write replaces the earlier version of that output; rerunning a job gives the
same result as running it once.

The ``*_dataset`` functions at the bottom run a job over a dataset folder with
outputs placed below the session's shared folder (``spark.checkpoint.dir``), and
return the written result read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.conform import ACTIVITY_LOGS, PURCHASES, REVIEWS, Field, conform, typed_columns
from shopscope.functions.xml import LOG_FIELDS
from shopscope.operators import logs as log_ops
from shopscope.operators import purchases as purchase_ops
from shopscope.operators import reviews as review_ops
from shopscope.operators import star
from shopscope.session import checkpointed, work_path
from shopscope.sources.database import create_table, table_replace
from shopscope.sources.files import csv_scan, parquet_sink
from shopscope.sources.tables import SOURCE_COLUMNS, read_table, table_path, tables_tag
from shopscope.sources.versions import complete_version, new_version, versions


class SourceCheckError(RuntimeError):
    """A raw source failed its pre-load check; nothing was written."""


# review classification

def classify_reviews_job(spark: SparkSession, reviews: DataFrame | str, out_path: str) -> DataFrame:
    """Flag every review row positive when it holds the word 'good'; replace ``out_path``.

    ``reviews`` is a DataFrame or the path of the review CSV (read with its
    header, every column as text).
    """
    src = csv_scan(spark, reviews) if isinstance(reviews, str) else reviews
    parquet_sink(review_ops.classify_reviews(src), out_path)
    return spark.read.parquet(out_path)


# log parsing

def parse_logs_job(spark: SparkSession, logs: DataFrame | str, out_path: str, quarantine_path: str) -> DataFrame:
    """Parse each XML log into six text columns; set aside bad documents.

    The parse runs once: all rows are parsed into a checkpoint, then the
    well-formed rows replace ``out_path`` and the others (with ``id_review``)
    replace ``quarantine_path``.
    """
    src = csv_scan(spark, logs) if isinstance(logs, str) else logs
    if "received_at" not in src.columns:
        src = src.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    parsed = checkpointed(log_ops.parsed_logs(src))
    parquet_sink(parsed.filter("well_formed").select("id_review", *LOG_FIELDS), out_path)
    parquet_sink(parsed.filter(~F.col("well_formed")).select("id_review", "log", "received_at"), quarantine_path)
    return spark.read.parquet(out_path)


# the star schema

STAR_TABLES = ("fact_movie_analytics", "dim_date", "dim_devices", "dim_location", "dim_os", "dim_browser")


def build_star_schema(
    spark: SparkSession,
    reviews: DataFrame,
    logs: DataFrame,
    purchases_raw: DataFrame,
    out_root: str,
    insert_date: date | str,
) -> dict[str, DataFrame]:
    """Write the fact and all five dimensions as a new version below ``out_root``; return its tables.

    Keys are positions in sorted value order, so they shift when new values
    appear; the fact is therefore always rebuilt with its dimensions. One join pass
    then checks that every fact key resolves in its dimension, and the job fails if
    one does not. Only after that the version is marked as complete, so readers of
    ``current_star_schema`` never see facts and dimensions of different runs.
    """
    version = new_version(spark, out_root)
    parsed = checkpointed(log_ops.parsed_logs(logs))
    dims = checkpointed(star.all_dimensions(parsed))
    spend = purchase_ops.customer_spend(purchase_ops.accepted_purchases(purchases_raw))
    tables = {name: star.dimension(dims, name) for name in star.DIMENSIONS}
    tables["dim_date"] = star.dim_date(parsed)
    tables["fact_movie_analytics"] = star.fact_movie_analytics(reviews, parsed, spend, dims, insert_date)
    for name in STAR_TABLES:
        parquet_sink(tables[name], f"{version}/{name}")
    written = {name: spark.read.parquet(f"{version}/{name}") for name in STAR_TABLES}
    check = written["fact_movie_analytics"]
    for name, (key, _) in star.DIMENSIONS.items():
        check = check.join(written[name].select(key, F.lit(True).alias(f"_in_{name}")), key, "left")
    unresolved = check.filter(
        " OR ".join(f"_in_{name} IS NULL" for name in star.DIMENSIONS)
    ).limit(1).count()
    if unresolved:
        raise RuntimeError("a fact key does not resolve in its dimension")
    complete_version(spark, version)
    return written


def current_star_schema(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The tables of the latest complete version."""
    version = versions(spark, out_root)[-1]
    return {name: spark.read.parquet(f"{version}/{name}") for name in STAR_TABLES}


# typed loads

def validate_source(df: DataFrame, name: str, columns: list[str] | None = None) -> None:
    """Raise before any write when a source is empty or lacks expected columns."""
    expected = columns or SOURCE_COLUMNS[name]
    missing = sorted(set(expected) - set(df.columns))
    if missing:
        raise SourceCheckError(f"{name} lacks columns {missing}")
    if df.isEmpty():
        raise SourceCheckError(f"{name} is empty")


def load_table(
    spark: SparkSession, raw: DataFrame, fields: Sequence[Field], table: str, table_location: str, quarantine_path: str
) -> DataFrame:
    """Type the rows of any source by its declaration and load them into ``table``; quarantine the rest.

    Steps: check the source (not empty, all declared columns); create the table if
    absent; replace its contents with the accepted rows; replace the quarantine with
    the rejected rows, unchanged, and their first failing column; verify that loaded
    plus rejected equals the source count. The source is typed once, into a
    checkpoint that holds accepted rows typed and only rejected ones as they came.
    """
    validate_source(raw, table, [f.raw for f in fields])
    create_table(spark, table, ", ".join(f"`{f.name}` {f.type}" for f in fields), table_location)
    accepted = F.col("reason").isNull()
    rows = checkpointed(conform(raw, fields).select(
        F.when(accepted, F.struct(*typed_columns(fields))).alias("loaded"),
        F.when(~accepted, F.struct(*raw.columns, "reason")).alias("rejected")))
    table_replace(rows.filter("loaded IS NOT NULL").select("loaded.*"), table)
    parquet_sink(rows.filter("rejected IS NOT NULL").select("rejected.*"), quarantine_path)
    source, loaded, rejected = rows.count(), spark.table(table).count(), spark.read.parquet(quarantine_path).count()
    if loaded + rejected != source:
        raise RuntimeError(f"load check failed: source {source}, loaded {loaded}, rejected {rejected}")
    return spark.table(table)


# Dataset-folder entry points

def classify_reviews_dataset(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "classified_reviews", tables_tag(spark, root, "movie_review"))
    return classify_reviews_job(spark, read_table(spark, root, "movie_review"), out)


def parse_review_logs_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "parsed_logs", tables_tag(spark, root, "log_reviews"))
    return parse_logs_job(spark, read_table(spark, root, "log_reviews"), base + "/parsed", base + "/quarantine")


def star_schema_dataset(spark: SparkSession, root: str, insert_date: str = "2024-01-01") -> dict[str, DataFrame]:
    out = work_path(spark, "star", tables_tag(spark, root, "movie_review", "log_reviews", "user_purchase"))
    return build_star_schema(
        spark,
        read_table(spark, root, "movie_review"),
        read_table(spark, root, "log_reviews"),
        read_table(spark, root, "user_purchase"),
        out,
        insert_date,
    )


def fact_movie_analytics_dataset(spark: SparkSession, root: str) -> DataFrame:
    return star_schema_dataset(spark, root)["fact_movie_analytics"]


def _load_dataset(spark: SparkSession, root: str, source: str, name: str, fields: Sequence[Field], read) -> DataFrame:
    from shopscope.plans.files import require_sources, validate_sources

    # no load starts unless the source is present, filled and complete
    require_sources(validate_sources(spark, {source: table_path(root, source)}))
    tag = tables_tag(spark, root, source)
    base = work_path(spark, name, tag)
    return load_table(spark, read(read_table(spark, root, source)), fields, f"{name}_{tag}", base + "/table", base + "/quarantine")


def ingest_purchases_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase lines, in a table of their own."""
    return _load_dataset(spark, root, "user_purchase", "purchases", PURCHASES, lambda raw: raw)


def ingest_reviews_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Typed reviews, in a table of their own."""
    return _load_dataset(spark, root, "movie_review", "reviews", REVIEWS, lambda raw: raw)


def ingest_activity_logs_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Typed activity logs, in a table of their own; logs that cannot be parsed are set aside by the parse job."""
    return _load_dataset(spark, root, "log_reviews", "activity_logs", ACTIVITY_LOGS, log_ops.parse_review_logs)
