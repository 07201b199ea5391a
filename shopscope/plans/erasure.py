"""Erasing customers who ask for it.

A customer's reviews go, and so do the activity logs of these reviews. Purchase lines
stay, since sales figures must remain complete, but lose their customer number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.conform import PURCHASES, clean_text, parse
from shopscope.session import checkpointed
from shopscope.sources.files import parquet_sink
from shopscope.sources.tables import table_path

CUSTOMER_ID = next(f for f in PURCHASES if f.name == "customer_id")


def customer_number(text: Column | str) -> Column:
    """The customer that a raw number means: ``1000002``, `` 1000002 `` and ``1000002.0`` are one."""
    return parse(clean_text(text), CUSTOMER_ID)


def _check(name: str, before: int, deleted: int, after: int) -> None:
    if deleted + after != before:
        raise RuntimeError(f"{name}: {before} rows before, {deleted} deleted, {after} left")


def erase_customers(spark: SparkSession, requests: DataFrame, reviews: DataFrame, logs: DataFrame, purchases: DataFrame, out_root: str) -> DataFrame:
    """Write the three raw tables without the customers in ``requests`` (``customer_id``); return one row for each of them.

    ``out_root`` becomes a dataset folder like the one read, and must be another one; its
    earlier tables are replaced. The job fails if a table has not as many rows as it should.
    Another customer's review of the same id stays. The row of a customer counts the reviews
    and logs deleted and the purchase lines that lost their number; a log that belonged to
    several of them counts for each. Erasing the same customers from the result changes nothing.
    """
    asked = checkpointed(requests.select(F.col("customer_id").cast("int")).filter("customer_id IS NOT NULL").distinct())
    theirs = reviews.select("id_review", customer_number("cid").alias("customer_id")).join(asked, "customer_id")
    theirs = theirs.groupBy("customer_id", "id_review").agg(F.count(F.lit(1)).alias("reviews_deleted"))
    # logs of one id are counted before they meet the customers
    found = checkpointed(theirs.join(logs.groupBy("id_review").agg(F.count(F.lit(1)).alias("logs_deleted")), "id_review", "left"))
    lines = purchases.groupBy(customer_number("customer_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("lines_anonymised"))

    requested = asked.select(F.col("customer_id").alias("requested"))
    ids = found.select(F.col("id_review").alias("gone")).distinct()
    marked = purchases.join(requested, customer_number(purchases["customer_id"]) == requested["requested"], "left")
    number = F.when(requested["requested"].isNull(), purchases["customer_id"]).alias("customer_id")
    kept = {
        "movie_review": reviews.join(requested, customer_number(reviews["cid"]) == requested["requested"], "left_anti"),
        "log_reviews": logs.join(ids, logs["id_review"] == ids["gone"], "left_anti"),
        "user_purchase": marked.select(*[number if c == "customer_id" else purchases[c] for c in purchases.columns]),
    }
    gone = found.groupBy("id_review").agg(F.sum("reviews_deleted").alias("reviews"), F.max("logs_deleted").alias("logs")).agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("movie_review"), F.coalesce(F.sum("logs"), F.lit(0)).alias("log_reviews")).first().asDict()
    for name, source in (("movie_review", reviews), ("log_reviews", logs), ("user_purchase", purchases)):
        parquet_sink(kept[name], table_path(out_root, name))
        _check(name, source.count(), gone.get(name, 0), spark.read.parquet(table_path(out_root, name)).count())

    counts = found.drop("id_review").unionByName(lines.join(asked, "customer_id"), allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    columns = ("reviews_deleted", "logs_deleted", "lines_anonymised")
    return counts.groupBy("customer_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
