"""Activity-log operators: parsing, quarantine, the log chosen per review, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import strict_iso_date
from shopscope.functions.xml import LOG_FIELDS, log_fields, xml_first_text


def parsed_logs(logs: DataFrame) -> DataFrame:
    """All log rows with ``well_formed`` and the six fields (namespaced roots match nothing)."""
    return logs.select("id_review", "log", "received_at", log_fields("log").alias("p")).select(
        "id_review", "log", "received_at", "p.well_formed", *[f"p.{f}" for f in LOG_FIELDS]
    )


def parse_review_logs(logs: DataFrame) -> DataFrame:
    """``id_review`` and the six text fields of every well-formed log, repeats kept."""
    return parsed_logs(logs).filter("well_formed").select("id_review", *LOG_FIELDS)


def log_quarantine(logs: DataFrame) -> DataFrame:
    """Log rows set aside because the document is NULL or not well-formed."""
    return parsed_logs(logs).filter(~F.col("well_formed")).select("id_review", "log", "received_at")


def extract_log_os(logs: DataFrame) -> DataFrame:
    """The ``os`` field of every log row; NULL for bad documents, namespaces ignored."""
    return logs.select("id_review", xml_first_text("log", "os").alias("os"))


def chosen_logs(parsed: DataFrame) -> DataFrame:
    """Per review id, the well-formed log received first (ties by smallest log text).

    A min over a struct ordered by (received_at, log) is a plain aggregate, so it
    combines map-side; no window has to hold all logs of an id.
    """
    best = (
        parsed.filter("well_formed")
        .groupBy("id_review")
        .agg(F.min(F.struct("received_at", "log", *LOG_FIELDS)).alias("b"))
    )
    return best.select("id_review", "b.received_at", *[f"b.{f}" for f in LOG_FIELDS])


def late_log_arrivals(parsed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per log date: logs, logs landing more than ``late_after_days`` days late, worst lag."""
    rows = parsed.filter("well_formed").select(
        strict_iso_date("logDate").alias("log_date"), "received_at"
    ).filter(F.col("log_date").isNotNull())
    lag = F.datediff(F.to_date("received_at"), F.col("log_date"))
    return rows.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count(F.when(lag > late_after_days, 1)).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
