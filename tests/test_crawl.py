"""Crawls, failed requests and odd records. All API responses are made up."""

import datetime as dt
import io
import json
import random
from http.client import IncompleteRead

from shopscope.functions.json_records import json_parts, transform_record
from shopscope.operators import api
from shopscope.operators.crawl import REPOSITORY_KINDS, crawl_repositories
from shopscope.sources import paged_api

SCHEMA = "kind string, org string, repo string, page int, per_page int, fetched_at timestamp_ntz, status int, body string"
DEEP = "[" * 1200 + "]" * 1200
LONG = "7" * 5000


def _walk(stored):
    """Ask page by page, as a crawler would; ``stored`` has the latest fetch of each resource."""
    def read(kind, org, repo):
        records, page = [], 1
        while True:
            status, per_page, body = stored.get((kind, org, repo), {}).get(page, (502, 0, None))
            if status != 200:
                return "broken" if status == 502 else "error", page, []
            found = json.loads(body)
            records += found
            if len(found) < per_page:
                return "complete", page, records
            page += 1

    report = set()
    for org in {o for _, o, _ in stored if o is not None}:
        outcome, pages, records = read("repositories", org, None)
        report.add(("repositories", org, None, outcome, pages, len(records)))
        for repo in {r["name"] for r in records if r.get("name")}:
            for kind in REPOSITORY_KINDS:
                outcome, pages, found = read(kind, org, repo)
                report.add((kind, org, repo, outcome, pages, len(found)))
    return report


def test_crawl_matches_a_page_by_page_walk(spark):
    rnd = random.Random(3)
    rows, stored = [], {}
    start = dt.datetime(2023, 1, 1)
    for o in range(6):
        org = f"org{o}" if o else None
        repos = [f"r{i}" for i in range(5)]
        listed = [{"name": r, "owner": {"id": 1, "login": "x"}} for r in repos] + [{"name": None}, {"id": 3}, {"name": "r1"}, {"name": "never-fetched"}]
        resources = [("repositories", None, listed)] + [(k, r, [{"id": i} for i in range(rnd.choice([0, 2, 3, 4, 6, 7]))])
                                                        for r in repos for k in REPOSITORY_KINDS]
        for kind, repo, records in resources:
            for fetch in range(rnd.choice([1, 1, 2])):  # the later fetch counts
                time, pages = start + dt.timedelta(days=fetch), {}
                for page in range(1, len(records) // 3 + 2):
                    body = json.dumps(records[3 * page - 3: 3 * page])
                    status = rnd.choice([200] * 12 + [502, 404, 500]) if kind != "repositories" or o > 3 else 200
                    pages[page] = (status, 3, body if status == 200 else "<html>")
                    rows.append((kind, org, repo, page, 3, time + dt.timedelta(seconds=page), *pages[page][::2]))
                    if status != 200:
                        break
                    if page > 1 and rnd.random() < 0.05:  # this page was never stored
                        rows.pop()
                        del pages[page]
                        break
                stored[kind, org, repo] = pages
    report, records = crawl_repositories(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got, want = set(map(tuple, report.collect())), _walk(stored)
    assert got == want and {r[3] for r in want} == {"complete", "error", "broken"}
    per_resource = {(r.kind, r.org, r.repo): r["count"] for r in records.groupBy("kind", "org", "repo").count().collect()}
    assert per_resource == {r[:3]: r[5] for r in want if r[5]}
    assert "owner_id" in records.filter("kind = 'repositories'").first().record


def test_odd_records_pass_unchanged(spark):
    odd = ['{"a":"\\ud83d"}', '{"n":' + LONG + "}", '{"d":' + DEEP + "}", '{"x":1e999,"y":0.12345678901234567890123,"z":-0}', '"text"', "null", "[1, 2]",
           '{ "s" : [ {"t": "日本\\n"} , {} ] }']
    rows = [("issues", "o", "r", 1, 100, dt.datetime(2023, 1, 1), 200, " [" + " , ".join(odd) + "]\n"),
            ("issues", "o", "cut", 1, 100, dt.datetime(2023, 1, 1), 200, '[{"a":1},'), ("issues", "o", "nan", 1, 100, dt.datetime(2023, 1, 1), 200, "[NaN]")]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert [r.record for r in api.scan_api_pages(pages).orderBy("position").collect()] == odd
    assert {r.repo for r in api.api_fetch_failures(pages).collect()} == {"cut", "nan"}
    flat = [r.record for r in api.flatten_api_records(pages).collect()]
    assert flat == ['{"a":"\\ud83d"}', '{"n":' + LONG + "}", '{"d' + "_0" * 1199 + '":[]}', odd[3], '{"s_0_t":"\\u65e5\\u672c\\n","s_1":{}}']
    assert [r.record for r in api.prune_api_records(pages).collect() if r.record] == [
        odd[0], odd[1], odd[2], odd[3], '{"s":[ {"t": "日本\\n"} , {} ]}']


def test_parts_of_arrays_and_objects():
    assert json_parts("[]") == [] == json_parts(" { } ")
    assert json_parts('{"a":[1,{"b":2}],"a":"]"}') == [("a", '[1,{"b":2}]'), ("a", '"]"')]
    for text in ("", "1", "[1,]", "[1] 2", "[1", '{"a"}', '{1:2}', "{a:1}", "[,1]", "null", "[1}"):
        assert json_parts(text) is None
    pruned = transform_record('{"user": {"id": 1.50, "login": {"id": 2}}, "assignee": {"id": {}}, "head": 5}', "pull_requests", True, False)
    assert pruned == '{"assignee_id":{},"user_id":1.50}'


class _Cut(io.BytesIO):
    status = 200

    def read(self, *_):
        raise IncompleteRead(b"[")


class _Answer(io.BytesIO):
    status = 200


def test_a_failed_request_ends_only_its_resource(monkeypatch):
    answers = {}

    def answer(request, timeout):
        found = answers[request.full_url.split("/", 3)[3].replace("per_page=2&", "")]
        if isinstance(found, Exception):
            raise found
        return found if isinstance(found, io.BytesIO) else _Answer(found)

    monkeypatch.setattr("urllib.request.urlopen", answer)
    options = {"kind": "issues", "org": "o", "repos": "all", "base_url": "http://api.invalid", "per_page": "2"}
    names = b'[{"name":"a"},{"name":"b"}]'
    read = lambda: [row for p in paged_api.PagedApiReader(options).partitions() for row in paged_api.PagedApiReader(options).read(p)]
    answers |= {"orgs/o/repos?page=1": names, "orgs/o/repos?page=2": b'[{"name":"c"}]', "repos/o/a/issues?page=1": _Cut(),
                "repos/o/b/issues?page=1": b"\xff\xfe", "repos/o/c/issues?page=1": b"null"}
    assert [(r[2], r[3], r[6]) for r in read()] == [("a", 1, 0), ("b", 1, 0), ("c", 1, 200)]
    for broken in (_Cut(), ConnectionResetError("reset"), b"null", b"\xff"):
        answers["orgs/o/repos?page=2"] = broken  # half a list is not taken for the whole
        assert [(r[0], r[2], r[3]) for r in read()] == [("repositories", None, 1), ("repositories", None, 2)]
