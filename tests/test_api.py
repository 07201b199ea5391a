import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from shopscope.functions.json_records import KeyCollision, flatten_record, prune_record
from shopscope.operators import api

SCHEMA = "kind string, org string, repo string, page int, per_page int, fetched_at timestamp_ntz, status int, body string"


def _page(kind, repo, page, n, when, status=200, per_page=100, start=0):
    body = json.dumps([{"id": start + i, "number": start + i, "state": "open",
                        "updated_at": f"2023-01-0{1 + (when.day % 8)}T00:00:00Z"} for i in range(n)])
    return (kind, "org", repo, page, per_page, when, status, body if status == 200 else "<html>502</html>")


def _pages(spark):
    t0 = dt.datetime(2023, 1, 1, 0, 0)
    later = dt.datetime(2023, 1, 5, 0, 0)
    rows = [
        # complete fetch: 100, 100, 7
        _page("issues", "r1", 1, 100, t0), _page("issues", "r1", 2, 100, t0 + dt.timedelta(seconds=1), start=100),
        _page("issues", "r1", 3, 7, t0 + dt.timedelta(seconds=2), start=200),
        # complete fetch: 100, then an empty page
        _page("issues", "r2", 1, 100, t0), _page("issues", "r2", 2, 0, t0 + dt.timedelta(seconds=1)),
        # failing on page 2
        _page("issues", "r3", 1, 100, t0), _page("issues", "r3", 2, 0, t0 + dt.timedelta(seconds=1), status=502),
        # a later refetch of r1 with 3 records
        _page("issues", "r1", 1, 3, later),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_fetches_and_scan(spark):
    pages = _pages(spark)
    scanned = api.scan_api_pages(pages)
    counts = {(r.repo, r.fetch_time): r.n for r in scanned.groupBy("repo", "fetch_time").count()
              .withColumnRenamed("count", "n").collect()}
    assert counts == {("r1", dt.datetime(2023, 1, 1)): 207, ("r2", dt.datetime(2023, 1, 1)): 100,
                      ("r1", dt.datetime(2023, 1, 5)): 3}
    positions = sorted(r.position for r in scanned.filter("repo = 'r1' AND fetch_time = '2023-01-01'").collect())
    assert positions == list(range(207))
    failures = api.api_fetch_failures(pages).collect()
    assert [(r.repo, r.failed_page, r.status, r.pages) for r in failures] == [("r3", 2, 502, 2)]


def test_export_uses_latest_fetch_only(spark):
    out = api.export_api_records(_pages(spark))
    per_repo = {r.repo: r["count"] for r in out.groupBy("repo").count().collect()}
    assert per_repo == {"r1": 3, "r2": 100}


def test_prune_rules():
    # records shaped like the API's, made up for the test
    assert prune_record({"sha": "a", "author": {"id": 1, "login": "x"}}, "commits") == {"sha": "a", "author_id": 1}
    assert prune_record({"sha": "b", "author": None}, "commits") == {"sha": "b", "author": None}
    assert prune_record({"sha": "c", "author": {"login": "x"}}, "commits") == {"sha": "c"}
    assert prune_record({"id": 1, "labels": [{"name": "bug"}]}, "issues") == {"id": 1}
    assert prune_record({"id": 2, "head": {"label": "h"}, "base": {"label": "b"}, "milestone": None},
                        "pull_requests") == {"id": 2, "head_label": "h", "base_label": "b", "milestone": None}
    assert prune_record({"login": "m", "extra": {"a": 1}}, "members") == {"login": "m", "extra": {"a": 1}}


def test_flatten_rules():
    assert flatten_record({"a": {"b": 1, "c": [{"n": "x"}, 2]}}) == {"a_b": 1, "a_c_0_n": "x", "a_c_1": 2}
    assert flatten_record({"e": {}, "f": [], "g": None}) == {"e": {}, "f": [], "g": None}
    try:
        flatten_record({"a": {"b": 1}, "a_b": 2})
        raise AssertionError("collision not detected")
    except KeyCollision:
        pass


def test_latest_versions(spark):
    rows = _pages(spark)
    latest = api.latest_api_records(rows)
    assert latest.filter("id < 3").count() == 3
    assert latest.agg({"versions": "max"}).first()[0] >= 1


def test_odd_records_cost_no_page(spark):
    big = "1" * 45
    body = '[{"id":1,"id":2},{"id":3,"n":' + big + '},{"id":4}]'
    pages = spark.createDataFrame([("issues", "org", "r", 1, 100, dt.datetime(2023, 1, 1), 200, body)], SCHEMA)
    records = [json.loads(r.record) for r in api.scan_api_pages(pages).orderBy("position").collect()]
    assert records == [{"id": 2}, {"id": 3, "n": int(big)}, {"id": 4}]
    assert api.flatten_api_records(pages).count() == 3


def test_a_worker_takes_few_large_pages_at_once(spark):
    @F.pandas_udf("int")
    def taken(bodies: pd.Series) -> pd.Series:
        return pd.Series([len(bodies)] * len(bodies))

    pages = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("body"))
    assert pages.select(taken("body").alias("n")).agg(F.max("n")).first()[0] <= 8


def test_export_reshapes_each_record_once(spark, capsys):
    api.export_api_records(_pages(spark)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [reshape") == 1


def test_flattening_reads_each_record_once(spark, capsys):
    api.flatten_api_records(_pages(spark)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [reshape") == 1
