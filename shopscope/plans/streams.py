"""Streaming jobs run over a dataset folder until all present input is processed.

Each job reads one raw table as a file stream, keeps its checkpoint and output
below the session's shared folder, and returns the output table as it stands
after the run. Running a job again resumes from its checkpoint: input already
processed is not read again, so the output does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.conform import PURCHASE_COLUMNS
from shopscope.functions.xml import LOG_FIELDS
from shopscope.session import work_path
from shopscope.sources.tables import read_table, table_path, tables_tag
from shopscope.streaming import jobs


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return jobs.read_stream(spark, table_path(root, name), read_table(spark, root, name))


def stream_classify_reviews_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream_classified", tables_tag(spark, root, "movie_review"))
    jobs.run_available(jobs.classify_reviews_stream(_stream(spark, root, "movie_review"), base + "/out", base + "/cp"))
    return spark.read.parquet(base + "/out")


def stream_parse_logs_dedup_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream_first_logs", tables_tag(spark, root, "log_reviews"))
    jobs.run_available(jobs.parse_logs_dedup_stream(
        _stream(spark, root, "log_reviews"), base + "/table", base + "/quarantine", base + "/cp"
    ))
    return jobs.first_logs(spark, base + "/table").select("id_review", *LOG_FIELDS, "received_at")


def stream_daily_device_activity_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream_device_days", tables_tag(spark, root, "log_reviews"))
    jobs.run_available(jobs.daily_device_activity_stream(_stream(spark, root, "log_reviews"), base + "/table", base + "/cp"))
    return jobs.device_activity(spark, base + "/table").filter(~F.col("late")).select("log_date", "device", "logs")


def stream_late_device_logs_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Logs dropped as late by the daily device counts, per log date.

    Runs (or resumes) the streaming device job, which counts late rows apart,
    and totals the late rows of each log date.
    """
    base = work_path(spark, "stream_device_days", tables_tag(spark, root, "log_reviews"))
    jobs.run_available(jobs.daily_device_activity_stream(_stream(spark, root, "log_reviews"), base + "/table", base + "/cp"))
    late = jobs.device_activity(spark, base + "/table").filter("late")
    return late.groupBy("log_date").agg(F.sum("logs").cast("bigint").alias("late_logs"))


def _ingest(spark: SparkSession, root: str) -> str:
    base = work_path(spark, "stream_purchases", tables_tag(spark, root, "user_purchase"))
    jobs.run_available(jobs.ingest_purchase_files_stream(
        _stream(spark, root, "user_purchase"), base + "/table", base + "/quarantine", base + "/cp",
        revenue_path=base + "/daily_revenue",
    ))
    return base


def stream_ingest_purchase_files_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = _ingest(spark, root)
    return jobs.current_lines(spark, base + "/table", base + "/table").select("file_name", *PURCHASE_COLUMNS)


def stream_daily_revenue_dataset(spark: SparkSession, root: str) -> DataFrame:
    base = _ingest(spark, root)
    return jobs.daily_revenue(spark, base + "/daily_revenue", base + "/table")
