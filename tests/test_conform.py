import datetime as dt
from decimal import Decimal

from shopscope.operators.purchases import accepted_purchases, purchase_load_counts, purchase_rejects

GOOD = ["536365", "85123A", "WHITE HANGING HEART", "6", "12/1/2010 8:26", "2.55", "17850.0", "United Kingdom", "f1.csv"]


def _line(**changes):
    cols = ["invoice_number", "stock_code", "detail", "quantity", "invoice_date", "unit_price", "customer_id",
            "country", "file_name"]
    row = dict(zip(cols, GOOD))
    row.update(changes)
    return tuple(row[c] for c in cols)


SCHEMA = ("invoice_number string, stock_code string, detail string, quantity string, invoice_date string, "
          "unit_price string, customer_id string, country string, file_name string")


def _run(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return accepted_purchases(df).collect(), purchase_rejects(df).collect()


def test_customer_id_forms(spark):
    ok, bad = _run(spark, [_line(customer_id="17850.0"), _line(customer_id="17850.5"), _line(customer_id=""),
                           _line(customer_id=" 17850 "), _line(customer_id="99999999999.0")])
    assert sorted((r.customer_id for r in ok), key=lambda x: (x is None, x)) == [17850, 17850, None]
    assert [r.reason for r in bad] == ["customer_id", "customer_id"]


def test_unit_price_rounding_and_limits(spark):
    ok, bad = _run(spark, [_line(unit_price="1.2345"), _line(unit_price="100000"), _line(unit_price="1,50"),
                           _line(unit_price="-0.0005"), _line(unit_price="99999.9994"), _line(unit_price="99999.9995")])
    assert sorted(r.unit_price for r in ok) == [Decimal("-0.001"), Decimal("1.235"), Decimal("99999.999")]
    assert sorted(r.reason for r in bad) == ["unit_price"] * 3


def test_quantity_dates_and_lengths(spark):
    rows = [
        _line(quantity="1O"), _line(quantity=" -3 "), _line(quantity="2.5"), _line(quantity="+4"),
        _line(invoice_date="2023-10-28 17:30:00"), _line(invoice_date="2/30/2023 9:05"),
        _line(invoice_date="03/04/2023 19:07"), _line(country="C" * 21), _line(country="C" * 20),
        _line(invoice_number="INV-1215467"), _line(stock_code="x" * 21), _line(detail="d" * 1001),
        _line(invoice_number="C1", quantity="NaN", country="Z" * 30),
    ]
    ok, bad = _run(spark, rows)
    assert sorted(r.reason for r in bad) == sorted(
        ["quantity", "quantity", "invoice_date", "invoice_date", "country", "invoice_number", "stock_code",
         "detail", "quantity"]
    )
    quantities = sorted(r.quantity for r in ok)
    assert -3 in quantities and 4 in quantities
    assert dt.datetime(2023, 3, 4, 19, 7) in {r.invoice_date for r in ok}


def test_counts_add_up(spark):
    df = spark.createDataFrame([_line(), _line(), _line(quantity="x")], SCHEMA)
    r = purchase_load_counts(df).first()
    assert (r.source_rows, r.loaded_rows, r.rejected_rows) == (3, 2, 1)
