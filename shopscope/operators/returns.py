"""Returned units traced back to the sales they came from."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT = ["customer_id", "stock_code"]


def settle_returns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the returns of each customer and product with earlier sales.

    Rows come by customer and product, each product's in time order, sales before
    returns of the same time. So the sales that still have units form a stack: a
    return takes from the latest one first. Only the stack of one product is held, and
    it carries over from one batch to the next.
    """
    product, open_sales = None, []
    for batch in batches:
        found = []
        for customer, stock, invoice, returned, at, units in batch.itertuples(index=False):
            if product != (customer, stock):
                product, open_sales = (customer, stock), []
            if not returned:
                open_sales.append([invoice, at, units])
                continue
            while units and open_sales:
                sale = open_sales[-1]
                taken = min(units, sale[2])
                found.append((customer, stock, invoice, at, sale[0], sale[1], taken))
                units, sale[2] = units - taken, sale[2] - taken
                if not sale[2]:
                    open_sales.pop()
            if units:
                found.append((customer, stock, invoice, at, None, pd.NaT, units))
        yield pd.DataFrame(found, columns=[*PRODUCT, "return_invoice", "return_time", "sale_invoice", "sale_time", "units"])


def match_returns(purchases: DataFrame) -> DataFrame:
    """One row per return and sale that it takes units from; units without a sale have NULL there.

    A customer's units of a product on one invoice are one sale and, where quantities
    are negative, one return. Lines lacking any of these values are left out. Only
    products that a customer has returned are sorted, one row for each invoice.
    """
    needed = [*PRODUCT, "invoice_number", "invoice_date", "quantity"]
    lines = purchases.select(*needed).dropna().filter("quantity <> 0").withColumn("stock_code", F.upper("stock_code"))
    invoices = lines.groupBy(*PRODUCT, "invoice_number", (F.col("quantity") < 0).alias("returned")).agg(
        F.min("invoice_date").alias("at"), F.sum(F.abs(F.col("quantity").cast("bigint"))).alias("units"))
    concerned = invoices.join(invoices.filter("returned").select(*PRODUCT).distinct(), PRODUCT, "left_semi")
    in_order = concerned.repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "at", "returned", "invoice_number")
    return in_order.mapInPandas(settle_returns, "customer_id int, stock_code string, return_invoice string, return_time timestamp_ntz, "
                                                "sale_invoice string, sale_time timestamp_ntz, units bigint")
