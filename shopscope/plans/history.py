"""The fact table month by month: each load adds the rows whose figures changed.

A customer's reviews with one device, location and system have a row for every month in
which their number, their positive ones or the customer's spend came to differ. So the
latest row up to a date tells what was known then, and the latest of all is the current
state. Keys come from the dimension registry, in which they never change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.operators.logs import chosen_logs, parsed_logs
from shopscope.operators.purchases import accepted_purchases
from shopscope.operators.reviews import review_entities
from shopscope.operators.star import DIMENSIONS, UNKNOWN
from shopscope.plans.dimensions import ATTRIBUTES, extend_dimensions
from shopscope.session import checkpointed, work_path
from shopscope.sources.tables import read_table, tables_tag
from shopscope.sources.versions import complete_version, new_version, versions

KEYS = [key for key, _ in DIMENSIONS.values()]
GROUP = ["customerid", *KEYS]
FIGURES = {"amount_spent": "decimal(18,5)", "review_score": "int", "review_count": "int"}


def delivery_date(file_name: str) -> Column:
    """The date in the name of a daily purchase file; NULL for other names and unreal dates."""
    name = F.col(file_name)
    return F.when(name.rlike(r"^user_purchase_[0-9]{8}\.csv\z"), F.try_to_date(F.substring(name, 15, 8), "yyyyMMdd"))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    found = versions(spark, path)
    return spark.read.parquet(*[f"{version}/fact" for version in found]) if found else None


def monthly_reviews(reviews: DataFrame, parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Reviews and positive ones per customer, keys and month of the log, named by its last day."""
    logs = chosen_logs(parsed).select("id_review", F.last_day(F.to_date("received_at")).alias("month"),
                                      *[F.coalesce(a, F.lit(UNKNOWN)).alias(a) for a in ATTRIBUTES])
    counted = review_entities(reviews).join(logs, "id_review").groupBy("customerid", "month", *ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("positive").alias("review_score"))
    for key, attribute in DIMENSIONS.values():
        if attribute in ATTRIBUTES:
            members = registry.filter(F.col("dimension") == attribute).select(F.col("value").alias(attribute), F.col("key").cast("int").alias(key))
            missing = F.raise_error(F.concat(F.lit(f"no key for {attribute} "), attribute)).cast("int")
            counted = counted.join(members, attribute, "left").withColumn(key, F.coalesce(key, missing))
        else:
            counted = counted.withColumn(key, F.lit(1))  # the logs name no browser
    return counted.select(*GROUP, "month", "review_score", "review_count")


def monthly_spend(purchases: DataFrame) -> DataFrame:
    """Net spend per customer and month of delivery; ``purchases`` are accepted lines with their file names."""
    value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return purchases.select(F.col("customer_id").alias("customerid"), F.last_day(delivery_date("file_name")).alias("month"), value.alias("value")).filter(
        "customerid IS NOT NULL AND month IS NOT NULL").groupBy("customerid", "month").agg(F.sum("value").alias("amount_spent"))


def changed_rows(reviews: DataFrame, spend: DataFrame, stored: DataFrame | None, first: Column | None) -> DataFrame:
    """The rows that the months from ``first`` on add to the ``stored`` ones.

    Only months in which a review or a purchase arrived can change a figure, so a group has
    at most one row for each of them, however many reviews it has. What arrived late for a
    month that is loaded already counts from ``first`` on.
    """
    groups = reviews.select(*GROUP).distinct()
    events = reviews.unionByName(groups.join(spend, "customerid"), allowMissingColumns=True)
    month = F.greatest("month", first) if first is not None else F.col("month")
    so_far = Window.partitionBy(*GROUP).orderBy("insert_date")
    states = events.groupBy(*GROUP, month.alias("insert_date")).agg(*[F.sum(c).alias(c) for c in FIGURES]).select(
        *GROUP, "insert_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()]
    ).filter("review_count > 0").withColumn("new", F.lit(True))
    if stored is not None:
        states = states.unionByName(stored.withColumn("new", F.lit(False)))
    figures = F.struct(*FIGURES)
    before = F.lag(figures).over(so_far)
    return states.withColumn("changed", ~figures.eqNullSafe(before)).filter("new AND changed").select(*GROUP, *FIGURES, "insert_date")


def load_fact_history(spark: SparkSession, reviews: DataFrame, parsed: DataFrame, purchases: DataFrame, path: str,
                      until: date | str | None = None) -> DataFrame:
    """Load every month up to that of ``until`` that is not loaded yet; return the whole history.

    Without ``until`` all months are loaded. Several months at once give the same rows as
    one after the other. Rows are added in a folder of their own, which counts once it is
    complete; a repeated load adds none, and earlier rows stay as they are. A review counts
    from the month in which its log was received, a purchase from that of its delivery.
    """
    registry_path, fact_path = f"{path}/dimensions", f"{path}/facts"
    last = F.last_day(F.to_date(F.lit(str(until)))) if until is not None else F.to_date(F.lit("9999-12-31"))
    parsed = parsed.filter(F.to_date("received_at") <= last)
    registry = extend_dimensions(spark, parsed, registry_path)
    stored = _stored(spark, fact_path)
    loaded = stored.agg(F.max("insert_date").alias("last")).first().last if stored is not None else None
    first = F.last_day(F.date_add(F.lit(loaded), 1)) if loaded else None
    spend = monthly_spend(purchases).filter(F.col("month") <= last)
    rows = changed_rows(checkpointed(monthly_reviews(reviews, parsed, registry)), spend, stored, first).filter(F.col("insert_date") <= last)
    rows = checkpointed(rows)
    if stored is None or not rows.isEmpty():
        version = new_version(spark, fact_path)
        rows.write.mode("overwrite").parquet(f"{version}/fact")
        complete_version(spark, version)
    return _stored(spark, fact_path)


def load_fact_history_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The history after all months of a dataset folder."""
    path = work_path(spark, "fact_history", tables_tag(spark, root, "movie_review", "log_reviews", "user_purchase"))
    parsed = checkpointed(parsed_logs(read_table(spark, root, "log_reviews")))
    purchases = accepted_purchases(read_table(spark, root, "user_purchase"), with_file_name=True)
    return load_fact_history(spark, read_table(spark, root, "movie_review"), parsed, purchases, path)
