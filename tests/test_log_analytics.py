"""Log-based analyses against plain pandas computations over the same tables."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from shopscope.functions.xml import LOG_FIELDS, extract_fields
from shopscope.operators.reviews import classify_reviews, sample_reviews_by_sentiment
from shopscope.plans import analytics as A
from shopscope.plans import streams as S

WS = re.compile(r"[ \t\n\x0b\f\r]")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _date(text):
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _season(d):
    return {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
            6: "summer", 7: "summer", 8: "summer"}.get(d.month, "autumn")


def _customer(cid):
    if cid is None:
        return None
    t = cid.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) <= 2**31 - 1 else None


@pytest.fixture(scope="module")
def frames(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    reviews = pd.read_parquet(os.path.join(root, "movie_review.parquet"))
    logs = pd.read_parquet(os.path.join(root, "log_reviews.parquet"))
    parsed = pd.DataFrame(
        [(r.id_review, r.received_at, r.log, *extract_fields(r.log, LOG_FIELDS, False)) for r in logs.itertuples()],
        columns=["id_review", "received_at", "log", "ok", *LOG_FIELDS],
    )
    good = parsed[parsed.ok].copy()
    chosen = good.sort_values(["id_review", "received_at", "log"]).groupby("id_review").head(1).set_index("id_review")
    reviews["flag"] = [0 if t is None else int("good" in WS.split(t.lower())) for t in reviews.review_str]
    reviews["customerid"] = [_customer(c) for c in reviews.cid]
    per_review = reviews.groupby("id_review").flag.max()
    return root, reviews, good, chosen, per_review


def _attr(chosen, rid, name):
    if rid in chosen.index and chosen.loc[rid][name] is not None:
        return chosen.loc[rid][name]
    return "unknown"


def test_positive_share_by_device(spark, frames):
    root, reviews, good, chosen, per_review = frames
    want = {}
    for rid, pos in per_review.items():
        k = (_attr(chosen, rid, "device"), _attr(chosen, rid, "os"))
        n, p = want.get(k, (0, 0))
        want[k] = (n + 1, p + pos)
    got = {(r.device, r.os): (r.reviews, r.positive) for r in A.positive_share_by_device(spark, root).collect()}
    assert got == want


def test_season_and_location_month(spark, frames):
    root, reviews, good, chosen, per_review = frames
    seasons, places = {}, {}
    reviewers = reviews.groupby("id_review").customerid.apply(lambda s: {c for c in s if pd.notna(c)})
    for rid, pos in per_review.items():
        d = _date(chosen.loc[rid]["logDate"]) if rid in chosen.index else None
        if d is None:
            continue
        k = (f"{d.year:04d}", _season(d))
        n, p = seasons.get(k, (0, 0))
        seasons[k] = (n + 1, p + pos)
        k2 = (_attr(chosen, rid, "location"), d.replace(day=1))
        ids, custs = places.get(k2, (set(), set()))
        places[k2] = (ids | {rid}, custs | reviewers[rid])
    got = {(r.year, r.season): (r.reviews, r.positive) for r in A.positive_share_by_season(spark, root).collect()}
    assert got == seasons
    got2 = {(r.location, r.month): (r.reviews, r.reviewers) for r in A.reviews_by_location_month(spark, root).collect()}
    assert got2 == {k: (len(a), len(b)) for k, (a, b) in places.items()}


def test_late_logs_and_dates(spark, frames):
    root, reviews, good, chosen, per_review = frames
    rows = [(d, (r.received_at.date() - d).days) for r in good.itertuples() if (d := _date(r.logDate)) is not None]
    want = {}
    for d, lag in rows:
        n, late, worst = want.get(d, (0, 0, None))
        want[d] = (n + 1, late + (lag > 2), lag if worst is None else max(worst, lag))
    got = {r.log_date: (r.logs, r.late, r.max_lag_days) for r in A.late_log_arrivals(spark, root).collect()}
    assert got == want
    dates = {r.log_date: (r.id_dim_date, r.day, r.month, r.year, r.season) for r in A.date_dimension(spark, root).collect()}
    assert dates == {d: (int(d.strftime("%Y%m%d")), f"{d.day:02d}", f"{d.month:02d}", f"{d.year:04d}", _season(d))
                     for d in {d for d, _ in rows}}


def test_device_switching(spark, frames):
    root, reviews, good, chosen, per_review = frames
    pairs = reviews[reviews.customerid.notna()][["id_review", "customerid"]].drop_duplicates()
    want = {}
    for r in pairs.itertuples():
        dev = _attr(chosen, r.id_review, "device")
        if dev == "unknown":
            continue
        devs, n = want.get(int(r.customerid), (set(), 0))
        want[int(r.customerid)] = (devs | {dev.strip(" ").lower()}, n + 1)
    want = {c: (sorted(d), n) for c, (d, n) in want.items() if len(d) >= 2}
    got = {r.customerid: (r.devices, r.reviews) for r in A.device_switching_customers(spark, root).collect()}
    assert got == want


def test_stream_first_logs_and_device_days(spark, frames):
    root, reviews, good, chosen, per_review = frames
    got = {r.id_review: (r.received_at, r.device) for r in S.stream_parse_logs_dedup_dataset(spark, root).collect()}
    assert got == {rid: (row.received_at.to_pydatetime(), row.device) for rid, row in chosen.iterrows()}
    want = {}
    for r in good.itertuples():
        d = _date(r.logDate)
        if d is None or r.received_at >= pd.Timestamp(d) + pd.Timedelta(days=3):
            continue
        k = (d, r.device if r.device is not None else "unknown")
        want[k] = want.get(k, 0) + 1
    got2 = {(r.log_date, r.device): r.logs for r in S.stream_daily_device_activity_dataset(spark, root).collect()}
    assert got2 == want


def test_profile_agrees_with_spend_and_totals(spark, frames):
    root = frames[0]
    prof = A.customer_behaviour_profile(spark, root).collect()
    spend = {r.customer_id: r.amount_spent for r in A.customer_spend(spark, root).collect()}
    totals = {r.customerid: r for r in A.review_totals(spark, root).collect() if r.customerid is not None}
    assert len(prof) == len({r.customer_id for r in prof})
    assert {r.customer_id for r in prof} == set(spend) | set(totals)
    for r in prof:
        assert r.amount_spent == (spend.get(r.customer_id) or 0)
        t = totals.get(r.customer_id)
        assert r.review_count == (t.review_count if t else 0)
        assert r.reviewer == (r.review_count > 0) and r.buyer == (r.invoices > 0)
        assert (r.main_device is None) == (t is None)


def test_sample_is_repeatable_and_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    a = A.sampled_reviews(spark, root, fraction=0.05, seed=7)
    b = A.sampled_reviews(spark, root, fraction=0.05, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    classified = classify_reviews(spark.read.parquet(os.path.join(root, "movie_review.parquet")))
    totals = {r.positive_review: r["count"] for r in
              classified.filter("positive_review IS NOT NULL").groupBy("positive_review").count().collect()}
    kept = {}
    for r in rows_a:
        kept[r[2]] = kept.get(r[2], 0) + 1
    for flag, n in totals.items():
        assert abs(kept.get(flag, 0) - n * 0.05) <= 4 * (n * 0.05) ** 0.5


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([("1", "a", "good" if i % 3 else "bad", i) for i in range(3000)],
                                 "cid string, id_review string, review_str string, row_index int")
    kept = [sorted(map(tuple, sample_reviews_by_sentiment(rows.repartition(n), ["row_index"], 0.1).collect()))
            for n in (2, 4)]
    assert kept[0] == kept[1] and 200 < len(kept[0]) < 400


def test_stream_late_device_logs(spark, frames):
    root, reviews, good, chosen, per_review = frames
    want = {}
    for r in good.itertuples():
        d = _date(r.logDate)
        if d is not None and r.received_at >= pd.Timestamp(d) + pd.Timedelta(days=3):
            want[d] = want.get(d, 0) + 1
    got = {r.log_date: r.late_logs for r in S.stream_late_device_logs_dataset(spark, root).collect()}
    assert got == want
