"""Short bursts of reviews by several customers from one phone number or address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.ids import review_customer_id
from shopscope.functions.xml import log_fields
from shopscope.operators.ranking import rank_within_groups

CONTACTS = ("ipAddress", "phoneNumber")


def review_bursts(logs: DataFrame, gap_minutes: int = 30, k: int = 3) -> DataFrame:
    """Runs of reviews from one contact, each at most ``gap_minutes`` after the one before, by at least ``k`` customers.

    ``logs`` has ``id_review, cid, log, received_at``. A public network may be the contact
    of a large share of all reviews, so its reviews are numbered in ranges, and each one
    looks up its forerunner by number: no task needs a whole contact.
    """
    parsed = logs.select("id_review", "received_at", review_customer_id("cid").alias("customer"), log_fields("log").alias("p"))
    outer = r"^[ \t\r\n]+|[ \t\r\n]+\z"
    contacts = F.array(*[F.struct(F.lit(c).alias("contact_type"), F.regexp_replace(f"p.{c}", outer, "").alias("contact")) for c in CONTACTS])
    known = parsed.filter("p.well_formed AND customer IS NOT NULL AND received_at IS NOT NULL")
    rows = known.select("id_review", "received_at", "customer", F.inline(contacts)).filter("contact <> ''").distinct()

    of_contact = ["contact_type", "contact"]
    order = [F.col(c).asc() for c in ("received_at", "customer", "id_review")]
    numbered = rank_within_groups(rows, of_contact, order, rank_col="place")
    before = numbered.select(*of_contact, (F.col("place") + 1).alias("place"), F.col("received_at").alias("previous"))
    within = F.col("received_at") <= F.col("previous") + F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = numbered.join(before, [*of_contact, "place"], "left").withColumn("begins", F.when(within, 0).otherwise(1))
    bursts = rank_within_groups(begins, of_contact, [F.col("place").asc()], value_col="begins", running_col="burst")
    return bursts.groupBy(*of_contact, "burst").agg(
        F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"),
        F.count_distinct("customer").alias("customers"), F.count_distinct("id_review").alias("reviews"),
    ).filter(F.col("customers") >= k).drop("burst")
