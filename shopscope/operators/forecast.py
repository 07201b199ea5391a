"""How many units of each product will sell in the coming weeks.

A forecast is the product of three figures, all from the 365 days before:

* how often the product sold;
* the season: the share of all sales that fell on the same dates a year ago;
* the units of one of its sales. A few bulk orders make a product's own mean
  unreliable, so it is drawn towards the mean of all products, the more so the fewer
  its sales are and the less products differ from each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shopscope.session import checkpointed

YEAR = 365


def unit_variances(total: Row) -> tuple[float, float]:
    """Variance of units between products, and within one product, from sums over all sales."""
    if total.sales <= total.products:  # no product sold twice, so nothing tells the two apart
        return 0.0, 1.0
    within = max(total.squares - total.explained, 0.0) / (total.sales - total.products)
    spread = total.explained - total.units**2 / total.sales - (total.products - 1) * within
    size = total.sales - total.squared_sales / total.sales
    return (max(spread / size, 0.0) if size > 0 else 0.0), within


def forecast_product_sales(purchases: DataFrame, as_of: date | str = "2023-10-01", n: int = 56) -> DataFrame:
    """``stock_code, units``: expected units of each product on the ``n`` dates from ``as_of`` on, at most a year.

    Covers every product sold in the 365 days before ``as_of``; later lines count for
    nothing. If sales began less than a year before, no season is known, and each date is
    taken to sell alike.
    """
    if not 0 < n <= YEAR:
        raise ValueError(f"n must lie between 1 and {YEAR}, not {n}")
    today = F.to_date(F.lit(str(as_of)))
    start = F.date_sub(today, YEAR)
    sales = purchases.filter("quantity > 0 AND stock_code IS NOT NULL AND NOT startswith(invoice_number, 'C')").select(
        F.upper("stock_code").alias("stock_code"), F.col("quantity").cast("double").alias("units"), F.to_date("invoice_date").alias("day"))
    recent = F.col("day") >= start
    products = checkpointed(sales.filter(F.col("day") < today).groupBy("stock_code").agg(
        F.count_if(recent).alias("sales"),
        F.sum(F.when(recent, F.col("units"))).alias("units"),
        F.sum(F.when(recent, F.col("units") * F.col("units"))).alias("squares"),
        F.count_if(recent & (F.col("day") < F.date_add(start, n))).alias("in_season"),
        F.min("day").alias("first_day")))
    sold = products.filter("sales > 0")
    total = sold.agg(
        F.count(F.lit(1)).alias("products"), F.sum("sales").alias("sales"), F.sum("units").alias("units"),
        F.sum("squares").alias("squares"), F.sum("in_season").alias("in_season"),
        F.sum(F.col("sales").cast("double") * F.col("sales")).alias("squared_sales"),
        F.sum(F.col("units") * F.col("units") / F.col("sales")).alias("explained")).first()
    if not total.sales:
        return sold.select("stock_code", "units")
    whole_year = products.agg((F.min("first_day") <= start).alias("known")).first().known
    season = total.in_season / total.sales if whole_year else n / YEAR
    between, within = unit_variances(total)
    mean = total.units / total.sales
    # the share of the product's own mean in the units expected of one sale
    own = F.col("sales") * between / (F.col("sales") * between + within) if between else F.lit(0.0)
    return sold.select("stock_code", (F.col("sales") * season * (mean + own * (F.col("units") / F.col("sales") - mean))).alias("units"))
