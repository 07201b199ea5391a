"""Loads typed by a declaration, against a plain reading of the same made-up rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from shopscope.functions.conform import ACTIVITY_LOGS, REVIEWS, Field, conform, format_pattern
from shopscope.plans.jobs import SourceCheckError, load_table


def _typed(spark, field, texts):
    rows = conform(spark.createDataFrame([(t,) for t in texts], f"{field.raw} string"), [field]).collect()
    return {r[0]: r.reason or r[1] for r in rows}


def test_a_price_is_rounded_once(spark):
    texts = ["0.00049999999999999999999999", "0.0005", "-0.0005", "1.23449999", "99999.9994", "99999.9995", "000000000000000000001.5",
             ".", "1e3", "5.", ".5", "7" * 50]
    assert _typed(spark, Field("p", "decimal(8,3)"), texts) == {
        "0.00049999999999999999999999": Decimal("0.000"), "0.0005": Decimal("0.001"), "-0.0005": Decimal("-0.001"),
        "1.23449999": Decimal("1.234"), "99999.9994": Decimal("99999.999"), "99999.9995": "p", "000000000000000000001.5": Decimal("1.500"),
        ".": "p", "1e3": "p", "5.": Decimal("5.000"), ".5": Decimal("0.500"), "7" * 50: "p"}


def test_formats_ask_for_exact_digits():
    assert format_pattern("M/d/yyyy H:mm") == r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
    assert format_pattern("yyyy-MM-dd'T'HH") == r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\z"


def _log_date(text):
    for form, layout in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d{4}/\d\d/\d\d", "%Y/%m/%d"), (r"\d\d-\d\d-\d{4}", "%m-%d-%Y"),
                         (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S")):
        if re.fullmatch(form, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, layout).date()
            except ValueError:
                return "logDate"
    return "logDate"


def test_log_dates_in_every_format(spark):
    texts = ["2023-02-28", "2023-02-29", "2024/02/29", "12-31-2023", "31-12-2023", "2023-03-26T02:30:00", "2023-03-26T24:00:00",
             "2023-03-26T02:30", "N/A", "0000-00-00", "2023-1-01", "2023-01-01 ", "x2023-01-01", "2023-01-01\n", "２023-01-01"]
    want = {t: _log_date(t.strip(" ")) for t in texts}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert _typed(spark, ACTIVITY_LOGS[1], texts) == want
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reviews_load_twice_as_once(spark, scratch):
    good = [("1000019.0", "7", " Two\nlines "), (" 12 ", "007", ""), (None, None, None), ("", " ", "a"), ("-.0", "9", "b"), ("-.0", "9", "b")]
    bad = [("1.5", "x", "c", "cid"), ("guest", "1", None, "cid"), ("1", "+7", "d", "id_review"), ("99999999999", "1", "e", "cid"),
           ("1", "99999999999999999999", "f", "id_review"), ("1", "7\n", "g", "id_review")]
    raw = spark.createDataFrame(good + [b[:3] for b in bad], "cid string, id_review string, review_str string")
    for _ in range(2):
        table = load_table(spark, raw, REVIEWS, "reviews_test", scratch + "/table", scratch + "/quarantine")
    assert table.dtypes == [("customer_id", "int"), ("id_review", "bigint"), ("review_str", "string")]
    want = [(1000019, 7, " Two\nlines "), (12, 7, ""), (None, None, None), (None, None, "a"), (0, 9, "b"), (0, 9, "b")]
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, spark.read.parquet(scratch + "/quarantine").collect()), key=repr) == sorted(bad, key=repr)
    with pytest.raises(SourceCheckError):
        load_table(spark, raw.limit(0), REVIEWS, "reviews_test", scratch + "/table", scratch + "/quarantine")
    with pytest.raises(SourceCheckError):
        load_table(spark, raw.drop("cid"), REVIEWS, "reviews_test", scratch + "/table", scratch + "/quarantine")
    assert spark.table("reviews_test").count() == 6
