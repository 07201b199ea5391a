"""Sales forecasts, on made-up sales."""

import datetime as dt
import random

import pytest

from shopscope.operators.forecast import forecast_product_sales

SCHEMA = "stock_code string, invoice_number string, invoice_date timestamp_ntz, quantity int"


def _sales(seed, start, days, rates, peak=(11, 12)):
    """Sales at a product's daily rate, three times as many in the peak months; every tenth is a bulk order."""
    rnd = random.Random(seed)
    rows = []
    for offset in range(days):
        day = dt.datetime.combine(start + dt.timedelta(days=offset), dt.time(12))
        for code, rate in rates.items():
            for _ in range(9):
                if rnd.random() < rate * (3 if day.month in peak else 1) / 9:
                    rows.append((code, "1", day, 500 if rnd.random() < 0.1 else rnd.randint(1, 9)))
    return rows


def test_forecast_follows_the_season(spark):
    rates = {f"p{i}": 0.05 + 0.04 * i for i in range(30)}
    rows = _sales(1, dt.date(2022, 1, 1), 730, rates)
    cut = dt.datetime(2023, 11, 1)
    past, coming = [r for r in rows if r[2] < cut], [r for r in rows if cut <= r[2] < cut + dt.timedelta(days=56)]
    found = dict(forecast_product_sales(spark.createDataFrame(past, SCHEMA), "2023-11-01").collect())
    sold = {code.upper(): sum(r[3] for r in coming if r[0] == code) for code in rates}
    plain = {code.upper(): 56 / 365 * sum(r[3] for r in past if r[0] == code and r[2] >= cut - dt.timedelta(days=365)) for code in rates}
    error = lambda forecast: sum((forecast[c] - sold[c]) ** 2 for c in sold)
    assert found.keys() == sold.keys() and error(found) < 0.5 * error(plain)
    assert abs(sum(found.values()) / sum(sold.values()) - 1) < 0.15


def test_only_sales_before_the_date_count(spark):
    day = lambda *d: dt.datetime(*d, 12)
    past = [("a", "1", day(2023, 9, 30), 4), ("A", "2", day(2023, 9, 1), 4), ("b", "3", day(2022, 10, 1), 4), ("old", "4", day(2022, 9, 30), 9)]
    other = [("a", "5", day(2023, 10, 1), 999), ("c", "6", day(2023, 11, 1), 5), ("a", "C7", day(2023, 9, 1), 99), ("a", None, day(2023, 9, 1), 99),
             (None, "8", day(2023, 9, 1), 99), ("a", "9", None, 99), ("a", "9", day(2023, 9, 1), -3), ("a", "9", day(2023, 9, 1), None)]
    found = dict(forecast_product_sales(spark.createDataFrame(past + other, SCHEMA), "2023-10-01", 56).collect())
    # one of the three sales of the year fell into these weeks a year ago, all of 4 units
    assert found == {"A": pytest.approx(2 * 4 / 3), "B": pytest.approx(4 / 3)}
    young = dict(forecast_product_sales(spark.createDataFrame(past[:2], SCHEMA), "2023-10-01", 73).collect())
    assert young == {"A": pytest.approx(8 / 5)}


def test_no_sales(spark):
    assert forecast_product_sales(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        forecast_product_sales(spark.createDataFrame([], SCHEMA), n=366)
