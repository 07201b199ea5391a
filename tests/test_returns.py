"""Returns against sales, unit by unit, on made-up purchase lines."""

import datetime as dt
import random
from collections import Counter

import pytest

from shopscope.operators.returns import match_returns

SCHEMA = "customer_id int, stock_code string, invoice_number string, invoice_date timestamp_ntz, quantity int, country string"


def _unit_by_unit(lines):
    """Every sold unit is an entry of its own; a returned unit takes the latest entry left."""
    moves = {}
    for customer, stock, invoice, at, quantity, _ in lines:
        if None not in (customer, stock, invoice, at, quantity) and quantity:
            key = (customer, stock.upper(), invoice, quantity < 0)
            time, units = moves.get(key, (at, 0))
            moves[key] = (min(at, time), units + abs(quantity))
    sold = {}
    for (customer, stock, invoice, returned), (at, units) in moves.items():
        if not returned:
            sold.setdefault((customer, stock), []).extend([(at, invoice)] * units)
    taken = Counter()
    for (customer, stock, invoice, returned), (at, units) in sorted(moves.items(), key=lambda m: (m[1][0], m[0][2])):
        for _ in range(units if returned else 0):
            left = sold.get((customer, stock), [])
            sale = max((s for s in left if s[0] <= at), default=None)
            if sale:
                left.remove(sale)
            taken[customer, stock, invoice, at, *(reversed(sale) if sale else (None, None))] += 1
    return {(*key, units) for key, units in taken.items()}


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_returns_take_the_latest_sales(spark, batch_rows):
    rnd = random.Random(2)
    start = dt.datetime(2023, 1, 1)
    lines = []
    for i in range(900):
        quantity = rnd.choice([1, 2, 3, 9, 0, None, -1, -2, -4])
        lines.append((rnd.choice([1, 1, 1, 2, None]), rnd.choice(["a1", "A1", "b", None]), f"{rnd.choice(['C', ''])}{i // 3 % 200}",
                      start + dt.timedelta(hours=rnd.randint(0, 60)), quantity, "x"))
    lines += lines[:20]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    got = match_returns(spark.createDataFrame(lines, SCHEMA)).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    want = _unit_by_unit(lines)
    assert len(want) > 150 and any(w[4] is None for w in want)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_nothing_to_return(spark):
    assert match_returns(spark.createDataFrame([], SCHEMA)).count() == 0
    assert match_returns(spark.createDataFrame([(1, "a", "1", dt.datetime(2023, 1, 1), 5, "x")], SCHEMA)).count() == 0
