"""Customer figures over time against plain computations on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from shopscope.operators.customers import customer_churn_flags, purchase_propensity, review_spend_windows
from shopscope.operators.star import publish_review_statistics

PURCHASES = "customer_id int, invoice_number string, invoice_date timestamp_ntz, quantity int, unit_price decimal(8,3)"
REVIEWS = "cid string, id_review string, review_str string"
LOGS = ("id_review string, log string, received_at timestamp_ntz, well_formed boolean, logDate string, device string, location string, "
        "os string, ipAddress string, phoneNumber string")
START = dt.datetime(2023, 1, 1)


def _purchases(rnd, count, customers):
    return [(rnd.choice(customers), rnd.choice(["C1", "1", "2", "3", None]), None if rnd.random() < 0.05 else START + dt.timedelta(hours=rnd.randint(0, 3000)),
             rnd.choice([1, 2, -1, None]), rnd.choice([None, Decimal("1.255"), Decimal("10")])) for _ in range(count)]


def _reviews(rnd, count, customers):
    places = [("pc ", "Rome", None), ("PC", "rome", None), ("pc", "Oslo", None), (None, " ", "x")]
    reviews = [(rnd.choice(customers), f"r{i % (count - 5)}", rnd.choice(["good", "bad", None])) for i in range(count)]
    logs = [(f"r{i}", "l", START, rnd.random() < 0.95, rnd.choice(["N/A", *(f"2023-0{m}-{d}" for m in (2, 3) for d in range(10, 29))]),
             *rnd.choice(places), None, None) for i in range(count)]
    return reviews, logs


def _entities(reviews, logs):
    """(review, customer) -> (log row, positive)."""
    positive, of = defaultdict(int), {r[0]: r for r in logs if r[3] and r[4] != "N/A"}
    for _, review, text in reviews:
        positive[review] |= text == "good"
    return {(review, int(cid)): (of[review], positive[review]) for cid, review, _ in reviews if cid and cid.isdigit() and review in of}


def test_spend_around_reviews(spark):
    rnd = random.Random(4)
    purchases = _purchases(rnd, 1500, [1, 2, 3, 3, 3, 8, None])
    reviews, logs = _reviews(rnd, 80, ["1", " 2", "3", "9", "guest", None])
    for n in (1, 30):
        want = []
        for (review, customer), (log, positive) in _entities([(c and c.strip(), *r) for c, *r in reviews], logs).items():
            day = dt.date.fromisoformat(log[4])
            spend = [Decimal(0), Decimal(0)]
            for c, _, at, quantity, price in purchases:
                offset = (at.date() - day).days if at else n
                if c == customer and -n <= offset < n and None not in (quantity, price):
                    spend[offset >= 0] += quantity * price
            want.append((review, customer, day, positive, *spend))
        got = review_spend_windows(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(logs, LOGS), spark.createDataFrame(purchases, PURCHASES), n)
        assert len(want) > 40 and sorted(map(tuple, got.collect())) == sorted(want)


def test_no_published_group_is_small(spark):
    rnd = random.Random(5)
    reviews, logs = _reviews(rnd, 300, [str(i) for i in range(25)] + [None])
    entities = [(("2023", {2: "winter", 3: "spring"}[int(log[4][6])], *((v or "unknown").strip(" ").lower() for v in (log[5], log[7], log[6]))), c, r, p)
                for (r, c), (log, p) in _entities(reviews, logs).items()]

    def grouped(rows):
        groups = defaultdict(list)
        for group, *row in rows:
            groups[group].append(row)
        return groups

    for k in (3, 12, 17):
        small = {g for g, rows in grouped(entities).items() if len({c for c, *_ in rows}) < k}
        again = grouped(((*g[:4], "other") if g in small else g, *row) for g, *row in entities)
        want = {(*g, len({c for c, *_ in rows}), len({r for _, r, _ in rows}), len({r for _, r, p in rows if p})) for g, rows in again.items()}
        got = publish_review_statistics(spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(logs, LOGS), k).collect()
        assert got and set(map(tuple, got)) == {w for w in want if w[5] >= k}


def test_churn_flags(spark):
    rnd = random.Random(6)
    purchases = _purchases(rnd, 150, list(range(30)) + [None]) + [(99, "1", START, 1, None), (98, "C1", START, 1, None), (97, "1", dt.datetime(2023, 4, 1), 1, None)]
    want = set()
    for customer in {p[0] for p in purchases} - {None}:
        days = sorted({at.date() for c, invoice, at, *_ in purchases if c == customer and invoice and invoice[0] != "C" and at and at < dt.datetime(2023, 4, 1)})
        if days:
            gap = median((b - a).days for a, b in zip(days, days[1:])) if len(days) > 1 else None
            since = (dt.date(2023, 4, 1) - days[-1]).days
            want.add((customer, len(days), days[-1], since, gap, None if gap is None else since > 2 * gap))
    got = customer_churn_flags(spark.createDataFrame(purchases, PURCHASES), "2023-04-01", 2).collect()
    assert {w[5] for w in want} == {True, False, None} and len(got) == len(want) and set(map(tuple, got)) == want


def test_propensity_learns_from_the_past_only(spark):
    rnd = random.Random(7)
    rows = []
    for customer in range(300):  # a third buys every ten days, a third has stopped, a third buys seldom
        last, step = [(400, 10), (200, 10), (400, 150)][customer % 3]
        day = rnd.randint(0, step)
        while day < last:
            rows.append((customer, str(day), START + dt.timedelta(days=day), 1, None))
            day += rnd.randint(1, 2 * step)
    table = spark.createDataFrame(rows, PURCHASES)
    score = lambda t, as_of: {r.customer_id: r.score for r in purchase_propensity(t, as_of, 30).collect()}
    as_of = START + dt.timedelta(days=360)
    scores = score(table, as_of.date())
    assert scores == score(table.filter(table.invoice_date < as_of), as_of.date())
    assert set(scores) == {c for c, _, at, *_ in rows if at < as_of}
    bought = {c for c, _, at, *_ in rows if as_of <= at < as_of + dt.timedelta(days=30)}
    assert abs(sum(scores.values()) - len(bought & scores.keys())) < 30
    mean = lambda ids: sum(scores[i] for i in ids) / len(ids)
    assert mean(bought & scores.keys()) > 0.6 > 0.25 > mean(scores.keys() - bought)
    assert set(score(table, "2023-01-20").values()) == {0.5} and score(table, "2022-01-01") == {}
