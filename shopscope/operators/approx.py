"""Bounded-error summaries: distinct customers, invoice-value quantiles, heavy hitters.

All are single aggregation passes with fixed-size state per group (HyperLogLog++
registers, a Greenwald-Khanna quantile summary), merged map-side, so their
memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.purchases import invoice_totals

# Relative standard deviation of the HyperLogLog++ estimate; 1% keeps 95% of
# groups well inside a 5% error while using 16K registers per group.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per country and month."""
    valid = purchases.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    return valid.groupBy("country", F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def approx_invoice_value_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and 95th percentile of non-cancelled invoice totals per country."""
    totals = invoice_totals(purchases).filter(~F.col("cancelled") & F.col("total").isNotNull())
    q = F.percentile_approx(F.col("total").cast("double"), [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = totals.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return agg.select(
        "country", "invoices",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


def approx_top_products(raw: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` stock codes on most lines with a positive integer quantity.

    Counts are exact (a combining count per stock code is one pass plus a
    shuffle of partial counts, far below the error budget), and the top ``k``
    is taken by Spark's per-partition top-n and merge.
    """
    q = F.trim(F.col("quantity"))
    lines = raw.filter(q.rlike("^[+]?[0-9]+$") & (q.try_cast("decimal(38,0)") > 0))
    counts = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("stock_code").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("stock_code").asc())).cast("int").alias("rank"),
        "stock_code", "lines",
    )
