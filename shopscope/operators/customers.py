"""Customers over time: spend around reviews, churn, and the chance of another purchase.

Daily figures come first: a customer's lines of one date are one row from then on, so
however often somebody buys, later steps see at most one row for each calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.dates import strict_iso_date
from shopscope.operators.logs import chosen_logs
from shopscope.operators.ranking import rank_within_groups
from shopscope.operators.reviews import review_entities
from shopscope.session import checkpointed


def review_spend_windows(reviews: DataFrame, parsed: DataFrame, purchases: DataFrame, n: int = 30) -> DataFrame:
    """What each reviewer spent on the ``n`` dates before a review and on the ``n`` dates from it on.

    A window's sum is the difference of two running totals. Each review therefore asks
    for its customer's total at three dates, and the questions are sorted in among the
    days with purchases: no review is paired with the purchases of its windows. Reviews
    without a customer number or a real log date are left out.
    """
    dated = chosen_logs(parsed).select("id_review", strict_iso_date("logDate").alias("log_date")).filter("log_date IS NOT NULL")
    asked = review_entities(reviews).filter("customerid IS NOT NULL").join(dated, "id_review")
    value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    days = purchases.filter("customer_id IS NOT NULL AND invoice_date IS NOT NULL").groupBy(
        F.col("customer_id").alias("customerid"), F.to_date("invoice_date").alias("day")).agg(F.sum(value).alias("amount"))
    ends = F.array(*[F.struct(F.date_add("log_date", offset).alias("day"), F.lit(name).alias("until"))
                     for name, offset in (("start", -n - 1), ("review", -1), ("end", n - 1))])
    questions = asked.select("*", F.inline(ends))
    rows = days.join(asked.select("customerid").distinct(), "customerid", "left_semi").unionByName(questions, allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ("day", "until", "id_review")]  # a day's purchases come before its questions
    totals = rank_within_groups(rows, ["customerid"], order, value_col="amount", running_col="total").filter("until IS NOT NULL")
    at = lambda name: F.max(F.when(F.col("until") == name, F.col("total")))
    return totals.groupBy("id_review", "customerid").agg(
        F.max("log_date").alias("log_date"), F.max("positive").alias("positive_review"),
        (at("review") - at("start")).cast("decimal(29,3)").alias("spend_before"),
        (at("end") - at("review")).cast("decimal(29,3)").alias("spend_after"))


def purchase_days(purchases: DataFrame, before: Column) -> DataFrame:
    """``customer_id, day, invoices`` of each date with a purchase that was not cancelled."""
    lines = purchases.filter("customer_id IS NOT NULL AND NOT startswith(invoice_number, 'C')").withColumn("day", F.to_date("invoice_date"))
    return lines.filter(F.col("day") < before).groupBy("customer_id", "day").agg(F.count_distinct("invoice_number").alias("invoices"))


def customer_churn_flags(purchases: DataFrame, as_of: date | str = "2024-01-01", multiple: float = 3) -> DataFrame:
    """Whether a customer has stayed away for more than ``multiple`` times the usual gap between purchase days.

    The usual gap is the exact median; with one purchase day it is unknown, and so is the flag.
    """
    today = F.to_date(F.lit(str(as_of)))
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    days = purchase_days(purchases, today).withColumn("gap", gap)
    return days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("day").alias("last_purchase"), F.median("gap").alias("usual_gap_days"),
    ).withColumn("days_since", F.datediff(today, "last_purchase")).select(
        "customer_id", "purchase_days", "last_purchase", "days_since", "usual_gap_days",
        (F.col("days_since") > multiple * F.col("usual_gap_days")).alias("churned"))


def _habits(days: DataFrame, cut: Column, n: int) -> DataFrame:
    """What is known of each customer the day before ``cut``."""
    past = days.filter(F.col("day") < cut)
    recent = lambda span: F.log1p(F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(cut, span), F.col("invoices"))), F.lit(0)).cast("double"))
    known = past.groupBy("customer_id").agg(
        F.log1p(F.sum("invoices").cast("double")).alias("invoices"), recent(n).alias("recent"), recent(2 * n).alias("half_recent"),
        F.datediff(cut, F.max("day")).cast("double").alias("away"), F.datediff(cut, F.min("day")).cast("double").alias("known_for"))
    rate = F.expm1("invoices") / (F.col("known_for") + n)
    return known.withColumns({"rate": F.log1p(rate * n), "absence": F.log1p(F.col("away") * rate), "away": F.log1p("away"), "known_for": F.log1p("known_for")})


def purchase_propensity(purchases: DataFrame, as_of: date | str = "2023-07-01", n: int = 90, periods: int = 1) -> DataFrame:
    """``customer_id, score``: the chance that a customer buys on the ``n`` dates from ``as_of`` on.

    A logistic regression learns from earlier cuts, ``n`` days apart: each takes habits
    before the cut and whether the customer bought in the ``n`` days after it, all before
    ``as_of``. One cut follows the latest level of sales most closely; more ``periods``
    give more examples. Where the history is too short for one cut, every score is 0.5.
    """
    today = F.to_date(F.lit(str(as_of)))
    days = checkpointed(purchase_days(purchases, today))
    examples = None
    for period in range(1, periods + 1):
        cut = F.date_sub(today, n * period)
        bought = days.filter((F.col("day") >= cut) & (F.col("day") < F.date_add(cut, n))).select("customer_id", F.lit(1.0).alias("label")).distinct()
        part = _habits(days, cut, n).join(bought, "customer_id", "left").fillna({"label": 0.0})
        examples = part if examples is None else examples.unionByName(part)
    examples, wanted = checkpointed(examples), _habits(days, today, n)
    if examples.isEmpty():
        return wanted.select("customer_id", F.lit(0.5).alias("score"))
    habits = [c for c in wanted.columns if c != "customer_id"]
    model = Pipeline(stages=[VectorAssembler(inputCols=habits, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(regParam=0.001)]).fit(examples)
    return model.transform(wanted).select("customer_id", vector_to_array("probability")[1].alias("score"))
