"""Model-based and approximate queries: brute-force and bound checks."""

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shopscope.operators import approx
from shopscope.operators.purchases import accepted_purchases, invoice_totals
from shopscope.plans.files import validate_sources
from shopscope.sources.tables import SOURCE_COLUMNS, read_table, table_path

WS = re.compile(r"[ \t\n\x0b\f\r]")


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_approx_distinct_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    p = accepted_purchases(read_table(spark, root, "user_purchase"))
    est = approx.approx_distinct_customers(p)
    exact = (p.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy("country", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")))
    rows = est.join(exact, ["country", "month"]).collect()
    assert rows
    small = [r for r in rows if r.n < 50]
    assert all(abs(r.customers - r.n) <= 2 for r in small)
    big = [r for r in rows if r.n >= 50]
    assert sum(abs(r.customers - r.n) <= 0.05 * r.n for r in big) >= 0.95 * len(big)


def test_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    p = accepted_purchases(read_table(spark, root, "user_purchase"))
    totals = invoice_totals(p).filter(~F.col("cancelled") & F.col("total").isNotNull())
    per_country = {}
    for r in totals.select("country", F.col("total").cast("double").alias("t")).collect():
        per_country.setdefault(r.country, []).append(r.t)
    for r in approx.approx_invoice_value_quantiles(p).collect():
        values = sorted(per_country[r.country])
        n = len(values)
        assert r.invoices == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert any(abs(k - q * n) <= slack + 1 for k in ranks)


def test_validate_sources_reports_missing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    broken = os.path.join(scratch, "movie_review.parquet")
    spark.read.parquet(table_path(root, "movie_review")).drop("cid").write.parquet(broken)
    paths = {n: table_path(root, n) for n in SOURCE_COLUMNS}
    paths["movie_review"] = broken
    paths["archives"] = os.path.join(scratch, "absent.parquet")
    rows = {r.source: r for r in validate_sources(spark, paths).collect()}
    assert rows["user_purchase"].ok and rows["user_purchase"].rows > 0
    assert rows["movie_review"].missing_columns == ["cid"] and not rows["movie_review"].ok
    assert not rows["archives"].present and rows["archives"].rows is None and not rows["archives"].ok
