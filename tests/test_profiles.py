"""Column profiles and review bursts against plain computations on made-up rows."""

import datetime as dt
import random
from collections import Counter

from shopscope.operators.bursts import review_bursts
from shopscope.operators.profile import profile_columns

START = dt.datetime(2023, 1, 1)


def test_profiles_of_text_columns(spark):
    rnd = random.Random(1)
    values = ["a", "A", " a", "é", "é", "", " \t\r\n", " ", "𝒳𝒳", None, "z" * 3000]
    rows = [(rnd.choice(values), rnd.choice(values[:2]), i, None) for i in range(300)]
    schema = "`a.b` string, c string, n int, none string"
    want = set()
    for place, name in ((0, "a.b"), (1, "c"), (3, "none")):
        column = [r[place] for r in rows]
        known = Counter(v for v in column if v is not None)
        top = min(known.items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
        lengths = sorted(map(len, known)) or [None]
        want.add(("s", name, 300, column.count(None), sum(n for v, n in known.items() if not v.strip(" \t\r\n")), len(known), lengths[0], lengths[-1], *top))
    assert set(map(tuple, profile_columns("s", spark.createDataFrame(rows, schema)).collect())) == want
    assert set(map(tuple, profile_columns("s", spark.createDataFrame([], schema)).collect())) == {
        ("s", name, 0, 0, 0, 0, None, None, None, 0) for name in ("a.b", "c", "none")}


def test_bursts_from_one_contact(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(500):
        ip, phone = rnd.choice(["10.0.0.1", " 10.0.0.1\n", "10.0.0.2", ""]), rnd.choice(["555-1", "555-2", "555-3", None])
        log = f"<r><log><ipAddress>{ip}</ipAddress>{'' if phone is None else f'<phoneNumber>{phone}</phoneNumber>'}</log></r>"
        rows.append((f"r{i % 480}", rnd.choice(["1", " 2 ", "3", "4", "guest", None]), rnd.choice([log] * 9 + ["<r><log>", None]),
                     START + dt.timedelta(minutes=10 * rnd.randint(0, 400)), ip.strip(), phone))
    rows += rows[:30]
    for gap, k in ((30, 3), (10, 2)):
        want = set()
        for kind, place in (("ipAddress", 4), ("phoneNumber", 5)):
            for contact in {r[place] for r in rows} - {None, ""}:
                seen = sorted((r[3], int(r[1]), r[0]) for r in rows if r[place] == contact and r[1] and r[1].strip().isdigit() and r[2] and r[2].endswith("</r>"))
                runs = []
                for row in seen:
                    if runs and row[0] - runs[-1][-1][0] <= dt.timedelta(minutes=gap):
                        runs[-1].append(row)
                    else:
                        runs.append([row])
                want |= {(kind, contact, r[0][0], r[-1][0], len({c for _, c, _ in r}), len({i for *_, i in r})) for r in runs if len({c for _, c, _ in r}) >= k}
        got = review_bursts(spark.createDataFrame([r[:4] for r in rows], "id_review string, cid string, log string, received_at timestamp_ntz"), gap, k).collect()
        assert len(want) > 10 and len(got) == len(want) and set(map(tuple, got)) == want
