"""Repository analyses against plain computations on made-up API records."""

import datetime as dt
import json
import random
from collections import defaultdict

from shopscope.operators import api, repositories

SCHEMA = "kind string, org string, repo string, page int, per_page int, fetched_at timestamp_ntz, status int, body string"
START = dt.datetime(2023, 5, 3, 10)
KINDS = ("commits", "issues", "issue_comments", "commit_comments", "pull_requests")


def _time(rnd):
    return rnd.choice([None, "soon"]) if rnd.random() < 0.05 else (START + dt.timedelta(hours=rnd.randint(0, 4000))).strftime("%Y-%m-%dT%H:%M:%SZ")


def _person(rnd, org):
    return rnd.choice([None, {"login": "x"}, *({"id": i, "login": rnd.choice("abc") + str(i)} for i in range(5))])


def _fetches():
    """Two fetches of each resource, with some records changed in the second."""
    rnd, out = random.Random(9), []
    for org in ("o1", "o2"):
        for r, repo in enumerate(("r1", "r2")):
            for k, kind in enumerate(KINDS):
                for fetch in range(2):
                    records = []
                    for i in range(40):
                        number = 1000 * k * (kind != "issue_comments") + i
                        record = {"id": 10_000 * (len(org + repo) + 10 * int(org[1]) + r) + 1000 * k + i, "number": number, "state": rnd.choice(["open", "closed"]),
                                  "created_at": _time(rnd), "closed_at": _time(rnd), "updated_at": f"2024-01-0{1 + fetch}T00:00:00Z",
                                  "labels": rnd.choice([None, [], [{"id": rnd.randint(1, 3), "name": rnd.choice(["é", "bug ", None])} for _ in range(3)] + [{"name": "no id"}]]),
                                  "issue_url": f"https://api.invalid/{repo}/issues/{1000 + rnd.randint(0, 45)}"}
                        if kind == "commits":
                            record = {"sha": f"s{rnd.randint(0, 30)}", "author": _person(rnd, org)}
                        else:
                            record["user"] = _person(rnd, org)
                        records.append(record)
                    out.append((kind, org, repo, START + dt.timedelta(days=fetch), records))
        for fetch in range(2):
            out.append(("members", org, None, START + dt.timedelta(days=fetch), [{"id": i, "login": f"m{i}"} for i in range(3 + fetch, 8)]))
    return out


FETCHES = _fetches()
# by issue id, the version of the later fetch
ISSUES = {r["id"]: (org, repo, r) for kind, org, repo, _, records in FETCHES if kind == "issues" for r in records}


def _pages(spark):
    return spark.createDataFrame([(kind, org, repo, 1, 100, at, 200, json.dumps(records)) for kind, org, repo, at, records in FETCHES], SCHEMA).repartition(3)


def _real(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") if text and text != "soon" else None


def test_issue_labels(spark):
    want = {}
    for i, (org, repo, issue) in ISSUES.items():
        for label in issue["labels"] or []:
            if "id" in label:
                want.setdefault((i, label["id"]), (org, repo, issue["number"], label["name"]))
    got = repositories.issue_labels(api.latest_versions(api.record_versions(_pages(spark)))).collect()
    assert want and len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_contributions_of_members_and_others(spark):
    logins, items = defaultdict(set), defaultdict(set)
    for kind, org, repo, at, records in FETCHES:
        for r in records:
            person = r if kind == "members" else r["author" if kind == "commits" else "user"]
            if person and "id" in person and (kind != "members" or at > START):
                logins[org, person["id"]].add(person["login"])
                items[org, person["id"], kind].add((repo, r["sha"]) if kind == "commits" else r["id"])
    want = {(*key, min(names), (*key, "members") in items, *(len(items[(*key, kind)]) for kind in KINDS)) for key, names in logins.items()}
    got = repositories.member_contributions(_pages(spark)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_backlog_by_week(spark):
    as_of = dt.datetime(2023, 9, 4)  # a Monday
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    opened, closed = defaultdict(list), defaultdict(list)
    for org, repo, issue in ISSUES.values():
        created, end = _real(issue["created_at"]), _real(issue["closed_at"])
        if created and created < as_of:
            opened[org, repo].append(monday(created))
            if issue["state"] == "closed" and end and max(created, end) < as_of:
                closed[org, repo].append(monday(max(created, end)))
    want = set()
    for key, weeks in opened.items():
        week, left = min(weeks), 0
        while week < as_of.date():
            new, done = weeks.count(week), closed[key].count(week)
            left += new - done
            want.add((*key, week, new, done, left))
            week += dt.timedelta(days=7)
    got = repositories.open_issue_backlog(_pages(spark), as_of.date()).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_first_answers(spark):
    comments = [(org, repo, c) for kind, org, repo, _, records in FETCHES if kind == "issue_comments" for c in records]
    want = set()
    for i, (org, repo, issue) in ISSUES.items():
        created, asker = _real(issue["created_at"]), (issue["user"] or {}).get("id")
        answers = [(_real(c["created_at"]), c["id"], c["user"]["id"]) for o, r, c in comments
                   if (o, r) == (org, repo) and c["issue_url"].endswith(f"/{issue['number']}") and c["user"] and c["user"].get("id") not in (None, asker)
                   and created and _real(c["created_at"]) and _real(c["created_at"]) >= created]
        first = min(answers, default=None)
        want.add((i, org, repo, issue["number"], len({a[1] for a in answers}), first and first[0], first and first[2],
                  first and (first[0] - created).total_seconds() / 3600))
    got = repositories.issue_response_times(_pages(spark)).collect()
    assert sum(w[4] > 0 for w in want) > 20 and len(got) == len(want) and set(map(tuple, got)) == want
