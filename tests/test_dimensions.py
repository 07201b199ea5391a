"""Keys of stored dimensions over monthly runs, on made-up logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shopscope.plans.dimensions import ATTRIBUTES, extend_dimensions

SCHEMA = "well_formed boolean, device string, location string, os string, received_at timestamp_ntz"


def _keys(rows):
    out = {(a, "unknown"): (1, None) for a in ATTRIBUTES}
    for month in sorted({r[4].date().replace(day=1) for r in rows}):
        for place, a in enumerate(ATTRIBUTES, 1):
            new = {r[place] for r in rows if r[0] and r[place] is not None and r[4].date().replace(day=1) == month} - {v for d, v in out if d == a}
            taken = sum(d == a for d, _ in out)
            out |= {(a, v): (taken + i, month) for i, v in enumerate(sorted(new), 1)}
    return out


def _read(registry):
    return {(r.dimension, r.value): (r.key, r.first_month) for r in registry.collect()}


def test_keys_stay_over_monthly_runs(spark, scratch):
    rnd = random.Random(6)
    values = ["iOS", "ios", " iOS", "Ünix", "unix", "unknown", "", "é", "z", "日本", "𝒳", "￮", None]
    rows = [(rnd.random() < 0.9, *rnd.choices(values[: 4 + m], k=3), dt.datetime(2023, m, 1) + dt.timedelta(days=rnd.randint(0, 27)))
            for m in range(1, 10) for _ in range(6)]
    logs = spark.createDataFrame(rows, SCHEMA)
    want = _keys(rows)
    earlier = {}
    for month in (2, 4, 4, 9):  # runs of one or several months, one of them repeated
        state = extend_dimensions(spark, logs.filter(F.month("received_at") <= month), scratch + "/monthly")
        assert state.count() == len(_read(state)) and earlier.items() <= _read(state).items()
        earlier = _read(state)
    assert earlier == want == _read(extend_dimensions(spark, logs, scratch + "/at_once"))


def test_a_broken_run_is_written_anew(spark, scratch):
    logs = spark.createDataFrame([(True, "a", None, "b", dt.datetime(2023, 1, 1))], SCHEMA)
    extend_dimensions(spark, logs.limit(0), scratch)
    # what a run leaves that broke off before it was complete
    spark.createDataFrame([("os", "lost", 2, None)], "dimension string, value string, key int, first_month date").write.parquet(
        scratch + "/version=1/values")
    assert _read(extend_dimensions(spark, logs, scratch)) == _keys([("x", "a", None, "b", dt.datetime(2023, 1, 1))])
