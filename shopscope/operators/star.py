"""The review-and-spend star schema and the analyses built on its parts.

Dimensions hold every attribute value seen in the parsed logs plus the member
``unknown``, keyed 1, 2, ... in ascending code-point order of the value. The
fact has one row per customer and attribute-key combination that has reviews:
review counts, positive counts and the customer's net spend (which repeats on
each of the customer's rows, so it must be taken once per customer before any
sum).

Reviews are first reduced to one row per (review id, customer) and logs to one
chosen log per review id; both are aggregates keyed on ``id_review``, so the
join between them needs no further shuffle. Facts are counted on attribute
*values* and only then mapped to keys, so the dimension lookups touch the
small aggregated frame, not the reviews.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import date_parts, season, strict_iso_date
from shopscope.operators.logs import chosen_logs
from shopscope.operators.ranking import rank_within_groups
from shopscope.operators.reviews import review_entities
from shopscope.session import checkpointed

UNKNOWN = "unknown"

# dimension name -> (key column, attribute column)
DIMENSIONS = {
    "dim_devices": ("id_dim_devices", "device"),
    "dim_location": ("id_dim_location", "location"),
    "dim_os": ("id_dim_os", "os"),
    "dim_browser": ("id_dim_browser", "browser"),
}


def _attribute_values(parsed: DataFrame, browser: Column | None, attrs: list[str]) -> DataFrame:
    ok = parsed.filter("well_formed")
    b = browser if browser is not None else F.lit(None).cast("string")
    values = ok.select(
        F.coalesce(F.col("device"), F.lit(UNKNOWN)).alias("device"),
        F.coalesce(F.col("location"), F.lit(UNKNOWN)).alias("location"),
        F.coalesce(F.col("os"), F.lit(UNKNOWN)).alias("os"),
        F.coalesce(b, F.lit(UNKNOWN)).alias("browser"),
    )
    stacked = values.select(
        F.explode(F.array(*[
            F.struct(F.lit(attr).alias("attr"), F.col(attr).alias("value"))
            for attr in attrs
        ])).alias("kv")
    ).select("kv.attr", "kv.value")
    # every dimension always holds 'unknown', even when every value is known
    unknowns = parsed.sparkSession.createDataFrame(
        [(attr, UNKNOWN) for attr in attrs], "attr string, value string"
    )
    return stacked.unionByName(unknowns).distinct()


def all_dimensions(parsed: DataFrame, browser: Column | None = None, names: Iterable[str] = DIMENSIONS) -> DataFrame:
    """``attr, value, key`` for the device, location, OS and browser dimensions at once, or some of them.

    One distinct pass over the parsed logs, then keys by a distributed rank per
    attribute; no dimension is ever gathered into a single task.
    """
    values = _attribute_values(parsed, browser, [DIMENSIONS[name][1] for name in names])
    return rank_within_groups(values, ["attr"], [F.col("value").asc()], rank_col="key")


def dimension(dims: DataFrame, name: str) -> DataFrame:
    key, attr = DIMENSIONS[name]
    return dims.filter(F.col("attr") == attr).select(F.col("key").cast("int").alias(key), F.col("value").alias(attr))


def dim_date(parsed: DataFrame) -> DataFrame:
    """One row per valid ``yyyy-MM-dd`` log date, keyed by yyyymmdd."""
    dates = (
        parsed.filter("well_formed")
        .select(strict_iso_date("logDate").alias("d"))
        .filter(F.col("d").isNotNull())
        .distinct()
    )
    return dates.select(*date_parts(F.col("d")))


def review_logs(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per distinct review id: device, location and os of its chosen log (or 'unknown')."""
    ids = reviews.select("id_review").distinct()
    logs = chosen_logs(parsed)
    joined = ids.join(logs, "id_review", "left")
    return joined.select(
        "id_review",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("device", "location", "os")],
        F.col("received_at").isNotNull().alias("has_log"),
        "logDate", "ipAddress", "phoneNumber",
    )


def join_review_logs(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    return review_logs(reviews, parsed).select("id_review", "device", "location", "os", "has_log")


def review_totals(reviews: DataFrame) -> DataFrame:
    """Reviews and positive reviews per reviewing customer (NULL is its own group)."""
    return review_entities(reviews).groupBy("customerid").agg(
        F.count(F.lit(1)).cast("int").alias("review_count"),
        F.sum("positive").cast("int").alias("review_score"),
    )


def fact_movie_analytics(
    reviews: DataFrame,
    parsed: DataFrame,
    spend: DataFrame,
    dims: DataFrame,
    insert_date: date | str,
) -> DataFrame:
    """The fact table: one row per customer and device/location/os/browser key."""
    entity = review_entities(reviews)
    # every review id is in the entities, so the chosen logs join them directly
    logs = chosen_logs(parsed).select("id_review", "device", "location", "os")
    attrs = entity.join(logs, "id_review", "left").select(
        "customerid", "positive",
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("device", "location", "os")],
    )
    per_values = (
        attrs.groupBy("customerid", "device", "location", "os")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("positive").alias("review_score"))
        .withColumn("browser", F.lit(UNKNOWN))
    )
    keyed = per_values
    for name, (key, attr) in DIMENSIONS.items():
        keyed = keyed.join(dimension(dims, name), attr, "left")
    amounts = spend.select(F.col("customer_id").alias("customerid"), "amount_spent")
    with_spend = keyed.join(amounts, "customerid", "left")
    return with_spend.select(
        F.col("customerid").cast("int"),
        *[F.col(key).cast("int") for key, _ in DIMENSIONS.values()],
        F.coalesce(F.col("amount_spent"), F.lit(0)).cast("decimal(18,5)").alias("amount_spent"),
        F.col("review_score").cast("int"),
        F.col("review_count").cast("int"),
        F.to_date(F.lit(str(insert_date))).alias("insert_date"),
    )


def customer_behaviour_profile(reviews: DataFrame, parsed: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per reviewing or buying customer: reviews, positivity, main device, spend.

    Purchases are aggregated once per customer (net spend and distinct
    non-cancelled invoices together); reviews are reduced per (review,
    customer) before the device counts.
    """
    totals = review_totals(reviews).filter(F.col("customerid").isNotNull()).withColumnRenamed(
        "customerid", "customer_id"
    )
    kept = ~F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))
    buying = (
        purchases.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(18,5)").alias("amount_spent"),
            F.count_distinct(F.when(kept, F.col("invoice_number"))).alias("invoices"),
        )
    )
    devices = (
        review_entities(reviews).filter(F.col("customerid").isNotNull())
        .join(review_logs(reviews, parsed).select("id_review", "device"), "id_review", "left")
        .groupBy("customerid", "device").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("customerid").agg(F.min(F.struct((-F.col("n")).alias("neg"), "device")).alias("b"))
        .select(F.col("customerid").alias("customer_id"), F.col("b.device").alias("main_device"))
    )
    out = totals.join(buying, "customer_id", "full").join(devices, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("review_count", F.lit(0)).cast("int").alias("review_count"),
        F.coalesce("review_score", F.lit(0)).cast("int").alias("review_score"),
        F.coalesce("amount_spent", F.lit(0)).cast("decimal(18,5)").alias("amount_spent"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        "main_device",
        (F.coalesce("review_count", F.lit(0)) > 0).alias("reviewer"),
        (F.coalesce("invoices", F.lit(0)) > 0).alias("buyer"),
    )


def _positivity_by_review(reviews: DataFrame) -> DataFrame:
    """One row per review id with its positive flag (any positive row)."""
    return review_entities(reviews).groupBy("id_review").agg(F.max("positive").alias("positive"))


def positive_share_by_device(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    per = _positivity_by_review(reviews).join(review_logs(reviews, parsed), "id_review")
    return per.groupBy("device", "os").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive").cast("bigint").alias("positive")
    ).withColumn("share", F.col("positive") / F.col("reviews"))


def _reviews_with_dates(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    logs = review_logs(reviews, parsed).withColumn("log_date", strict_iso_date("logDate"))
    return logs.filter(F.col("log_date").isNotNull())


def positive_share_by_season(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    per = _positivity_by_review(reviews).join(_reviews_with_dates(reviews, parsed), "id_review")
    return (
        per.select(
            F.date_format("log_date", "yyyy").alias("year"),
            season(F.col("log_date")).alias("season"),
            "positive",
        )
        .groupBy("year", "season")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("positive").cast("bigint").alias("positive"))
        .withColumn("share", F.col("positive") / F.col("reviews"))
    )


def reviews_by_location_month(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    dated = _reviews_with_dates(reviews, parsed)
    ent = review_entities(reviews).select("id_review", "customerid")
    rows = dated.select("id_review", "location", F.trunc("log_date", "month").alias("month")).join(
        ent, "id_review", "left"
    )
    return rows.groupBy("location", "month").agg(
        F.count_distinct("id_review").alias("reviews"),
        F.count_distinct("customerid").alias("reviewers"),
    )


def publish_review_statistics(reviews: DataFrame, parsed: DataFrame, k: int = 5) -> DataFrame:
    """Review counts by season and place in which no group has fewer than ``k`` customers.

    A group that is too small gives up its location first: it joins the location
    ``other`` of the same season, device and system. What is still too small then is
    left out.
    """
    groups = ["year", "season", "device", "os", "location"]
    plain = lambda c: F.lower(F.trim(c)).alias(c)
    rows = review_entities(reviews).filter(F.col("customerid").isNotNull()).join(_reviews_with_dates(reviews, parsed), "id_review").select(
        F.date_format("log_date", "yyyy").alias("year"), season(F.col("log_date")).alias("season"), plain("device"), plain("os"), plain("location"),
        "customerid", "id_review", "positive")
    rows = checkpointed(rows)
    customers = F.count_distinct("customerid").alias("customers")
    small = rows.groupBy(*groups).agg(customers).filter(F.col("customers") < k).select(*groups, F.lit("other").alias("instead"))
    merged = rows.join(small, groups, "left").withColumn("location", F.coalesce("instead", "location"))
    return merged.groupBy(*groups).agg(
        customers, F.count_distinct("id_review").alias("reviews"),
        F.count_distinct(F.when(F.col("positive") == 1, F.col("id_review"))).alias("positive"),
    ).filter(F.col("customers") >= k)


def device_switching_customers(reviews: DataFrame, parsed: DataFrame) -> DataFrame:
    """Customers whose reviews come from two or more devices (case and spaces folded)."""
    rows = (
        review_entities(reviews).filter(F.col("customerid").isNotNull())
        .join(review_logs(reviews, parsed).select("id_review", "device"), "id_review")
        .filter(F.col("device") != UNKNOWN)
        .select("customerid", F.lower(F.trim("device")).alias("device"))
    )
    agg = rows.groupBy("customerid").agg(
        F.array_sort(F.collect_set("device")).alias("devices"),
        F.count(F.lit(1)).alias("reviews"),
    )
    return agg.filter(F.size("devices") >= 2)
