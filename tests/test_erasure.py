"""Erased customers, on made-up reviews, logs and purchases."""

from shopscope.plans.erasure import erase_customers
from shopscope.sources.tables import read_table

REVIEWS = [("1", "a", "x"), (" 1.0", "a", "x"), ("2", "a", "y"), ("3", "b", None), ("1", "c", "z"), (None, "d", "q"), ("1x", "e", ""), ("6", "c", "w")]
LOGS = [("a", "log"), ("a", "log"), ("b", None), ("c", "<"), ("d", ""), ("f", "x")]
LINES = [("1", "10", "bad date"), ("1.0", "10", ""), ("2", "11", None), (None, "12", "x"), ("01", "13", "x"), ("9", "14", "x")]


def _tables(spark):
    return (spark.createDataFrame(REVIEWS, "cid string, id_review string, review_str string"),
            spark.createDataFrame(LOGS, "id_review string, log string"),
            spark.createDataFrame(LINES, "customer_id string, invoice_number string, requested string"))


def _rows(spark, root):
    return [sorted(map(tuple, read_table(spark, root, name).collect()), key=str) for name in ("movie_review", "log_reviews", "user_purchase")]


def test_requested_customers_go(spark, scratch):
    requests = spark.createDataFrame([(1,), (6,), (1,), (9,), (77,), (None,)], "customer_id int")
    report = erase_customers(spark, requests, *_tables(spark), scratch + "/first")
    assert sorted(map(tuple, report.collect())) == [(1, 3, 3, 3), (6, 1, 1, 0), (9, 0, 0, 1), (77, 0, 0, 0)]
    left = _rows(spark, scratch + "/first")
    assert left[0] == sorted([r for r in REVIEWS if r[0] in ("2", "3", None, "1x")], key=str)
    assert left[1] == sorted([r for r in LOGS if r[0] in "bdf"], key=str)
    assert left[2] == sorted([(None if r[0] in ("1", "1.0", "01", "9") else r[0], *r[1:]) for r in LINES], key=str)
    again = [read_table(spark, scratch + "/first", name) for name in ("movie_review", "log_reviews", "user_purchase")]
    report = erase_customers(spark, requests, *again, scratch + "/second")
    assert {tuple(r)[1:] for r in report.collect()} == {(0, 0, 0)} and _rows(spark, scratch + "/second") == left


def test_no_requests_and_empty_tables(spark, scratch):
    tables = _tables(spark)
    assert erase_customers(spark, spark.createDataFrame([], "customer_id int"), *tables, scratch + "/all").count() == 0
    assert _rows(spark, scratch + "/all") == [sorted(rows, key=str) for rows in (REVIEWS, LOGS, LINES)]
    report = erase_customers(spark, spark.createDataFrame([(1,)], "customer_id int"), *[t.limit(0) for t in tables], scratch + "/none")
    assert [tuple(r) for r in report.collect()] == [(1, 0, 0, 0)]
