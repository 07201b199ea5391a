"""The star schema and review-log joins against a plain pandas computation."""

import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from shopscope.functions.xml import LOG_FIELDS, extract_fields
from shopscope.operators import logs as log_ops
from shopscope.operators import purchases as P
from shopscope.operators import star
from shopscope.plans import jobs
from shopscope.sources.files import parquet_sink
from shopscope.sources.tables import read_table

WS = re.compile(r"[ \t\n\x0b\f\r]")


def _positive(text):
    if text is None:
        return None
    return int("good" in WS.split(text.lower()))


def _customer(cid):
    if cid is None:
        return None
    t = cid.strip(" ")
    if re.fullmatch(r"[0-9]+", t) and int(t) <= 2**31 - 1:
        return int(t)
    return None


def _expected(root):
    reviews = pd.read_parquet(os.path.join(root, "movie_review.parquet"))
    logs = pd.read_parquet(os.path.join(root, "log_reviews.parquet"))
    parsed = [(r.id_review, r.received_at, r.log, *extract_fields(r.log, LOG_FIELDS, False))
              for r in logs.itertuples()]
    parsed = pd.DataFrame(parsed, columns=["id_review", "received_at", "log", "ok", *LOG_FIELDS])
    parsed = parsed[parsed.ok]
    chosen = (parsed.sort_values(["id_review", "received_at", "log"]).groupby("id_review").head(1)
              .set_index("id_review"))
    reviews = reviews.assign(flag=[_positive(t) or 0 for t in reviews.review_str],
                             customerid=[_customer(c) for c in reviews.cid])
    positive = reviews.groupby("id_review").flag.max()
    ent = reviews[["id_review", "customerid"]].drop_duplicates()
    ent = ent.assign(positive=ent.id_review.map(positive))
    dims = {}
    for attr in ("device", "location", "os"):
        values = sorted(set(parsed[attr].fillna("unknown")) | {"unknown"})
        dims[attr] = {v: i + 1 for i, v in enumerate(values)}
    rows = {}
    for e in ent.itertuples():
        log = chosen.loc[e.id_review] if e.id_review in chosen.index else None
        attrs = tuple((log[a] if log is not None and log[a] is not None else "unknown") for a in ("device", "location", "os"))
        key = (e.customerid if pd.notna(e.customerid) else None, *(dims[a][v] for a, v in zip(("device", "location", "os"), attrs)))
        cnt, score = rows.get(key, (0, 0))
        rows[key] = (cnt + 1, score + int(e.positive))
    return rows, dims


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_matches_pandas(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such folder")
    expected, dims = _expected(root)
    reviews = read_table(spark, root, "movie_review")
    parsed = log_ops.parsed_logs(read_table(spark, root, "log_reviews"))
    dim_frame = star.all_dimensions(parsed)
    spend = P.customer_spend(P.accepted_purchases(read_table(spark, root, "user_purchase")))
    fact = star.fact_movie_analytics(reviews, parsed, spend, dim_frame, "2024-01-01").collect()
    got = {(r.customerid, r.id_dim_devices, r.id_dim_location, r.id_dim_os): (r.review_count, r.review_score)
           for r in fact}
    assert got == expected
    assert all(r.id_dim_browser == 1 for r in fact)
    for name, (key, attr) in star.DIMENSIONS.items():
        d = {r[attr]: r[key] for r in star.dimension(dim_frame, name).collect()}
        if attr in dims:
            assert d == dims[attr]
        else:
            assert d == {"unknown": 1}
    spend_by_customer = {r.customer_id: r.amount_spent for r in spend.collect()}
    for r in fact:
        assert r.amount_spent == (spend_by_customer.get(r.customerid) or Decimal(0))


def test_a_broken_build_leaves_the_current_schema(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    reviews, logs, purchases = (read_table(spark, root, t) for t in ("movie_review", "log_reviews", "user_purchase"))
    jobs.build_star_schema(spark, reviews, logs, purchases, scratch, "2024-01-01")

    def fails(df, path, **_):
        if path.endswith("dim_os"):
            raise OSError("disk full")
        parquet_sink(df, path)

    monkeypatch.setattr(jobs, "parquet_sink", fails)
    with pytest.raises(OSError):
        jobs.build_star_schema(spark, reviews, logs.limit(5), purchases, scratch, "2024-02-01")
    current = jobs.current_star_schema(spark, scratch)
    assert {str(r.insert_date) for r in current["fact_movie_analytics"].collect()} == {"2024-01-01"}
    monkeypatch.undo()
    jobs.build_star_schema(spark, reviews, logs, purchases, scratch, "2024-03-01")
    assert {str(r.insert_date) for r in jobs.current_star_schema(spark, scratch)["fact_movie_analytics"].collect()} == {"2024-03-01"}
