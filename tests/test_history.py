"""The fact history month by month, against a plain computation on made-up rows."""

import calendar
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.plans.history import delivery_date, load_fact_history

LOG = "id_review string, log string, received_at timestamp_ntz, well_formed boolean, logDate string, device string, location string, os string, ipAddress string, phoneNumber string"
LINES = "customer_id int, quantity int, unit_price decimal(8,3), file_name string"
MONTHS = [dt.date(2023, m, calendar.monthrange(2023, m)[1]) for m in range(1, 8)]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    reviews = [(rnd.choice(["1", "2", " 3", "x", None]), str(i % 40), rnd.choice(["good", "bad", "not good", None])) for i in range(60)]
    moment = lambda: dt.datetime(2023, rnd.randint(1, 7), rnd.randint(1, 28))
    logs = [(str(rnd.randint(0, 45)), str(i), moment(), rnd.random() < 0.9, None, rnd.choice(["a", "b", None]), rnd.choice(["x", "unknown"]), "o", None, None)
            for i in range(60)]
    names = [f"user_purchase_2023{m:02}{d:02}.csv" for m in (1, 3, 4, 7) for d in (1, 28)] + ["user_purchase_20230230.csv", "other_20230101.csv"]
    lines = [(rnd.choice([1, 2, 3, 4, None]), rnd.choice([-2, 1, 2, None]), Decimal(rnd.randint(0, 3)), rnd.choice(names)) for _ in range(60)]
    # bought and given back within one month: no figure changes
    lines += [(1, q, Decimal(5), "user_purchase_20230601.csv") for q in (1, -1)]
    return reviews, logs, lines


def _place(row):
    return str(row[:5])


def _history(reviews, logs, lines):
    chosen, entities, current, out = {}, {}, {}, []
    for log in logs:
        if log[3]:
            chosen[log[0]] = min(chosen.get(log[0], log), log, key=lambda r: (r[2], r[1]))
    for cid, rid, text in reviews:
        customers, positive = entities.get(rid, (set(), 0))
        number = int(cid) if cid and cid.strip().isdigit() else None
        entities[rid] = (customers | {number}, max(positive, int("good" in (text or "").split())))
    for end in MONTHS:
        state = {}
        for rid, (customers, positive) in entities.items():
            if rid in chosen and chosen[rid][2].date() <= end:
                for customer in customers:
                    group = (customer, *[v or "unknown" for v in chosen[rid][5:8]])
                    score, count = state.get(group, (0, 0))
                    state[group] = (score + positive, count + 1)
        for group, (score, count) in state.items():
            spent = sum(q * p for c, q, p, name in lines if c == group[0] and c is not None and q is not None
                        and name.startswith("user_purchase_") and "0230." not in name and int(name[18:20]) <= end.month)
            if current.get(group) != (spent, score, count):
                current[group] = (spent, score, count)
                out.append((*group, end, spent, score, count))
    return sorted(out, key=_place)


def _named(spark, history, path):
    registry = spark.read.parquet(f"{path}/dimensions/version=*/values")
    for key, name in (("id_dim_devices", "device"), ("id_dim_location", "location"), ("id_dim_os", "os")):
        history = history.join(registry.filter(F.col("dimension") == name).select(F.col("key").alias(key), F.col("value").alias(name)), key)
    found = history.select("customerid", "device", "location", "os", "insert_date", "amount_spent", "review_score", "review_count").collect()
    return sorted(map(tuple, found), key=_place)


def test_history_month_by_month(spark, scratch, rows):
    reviews = spark.createDataFrame(rows[0], "cid string, id_review string, review_str string")
    logs, lines = spark.createDataFrame(rows[1], LOG), spark.createDataFrame(rows[2], LINES)
    want = _history(*rows)
    assert any(len({r[4] for r in want if r[:4] == w[:4]}) > 2 for w in want)
    at_once = load_fact_history(spark, reviews, logs, lines, scratch + "/at_once")
    assert _named(spark, at_once, scratch + "/at_once") == want
    for until in ("2023-02-10", "2023-04-30", "2023-04-01", "2023-07-31"):  # several months, a repeated one, the rest
        history = load_fact_history(spark, reviews, logs, lines, scratch + "/steps", until)
        end = max(m for m in MONTHS if m <= dt.date.fromisoformat(until).replace(day=28) + dt.timedelta(days=3)) if until != "2023-04-01" else MONTHS[3]
        assert _named(spark, history, scratch + "/steps") == [r for r in want if r[4] <= end]


def test_delivery_dates(spark):
    names = ["user_purchase_20240229.csv", "user_purchase_20230229.csv", "user_purchase_20240229.csv.gz", "2024-02-29", "x", None]
    found = spark.createDataFrame([(n,) for n in names], "n string").select(delivery_date("n")).collect()
    assert [r[0] for r in found] == [dt.date(2024, 2, 29), None, None, None, None, None]
