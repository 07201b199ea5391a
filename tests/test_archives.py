import csv
import datetime as dt
import glob
import io
import os
import zipfile

from shopscope.plans.files import land_manifest, land_raw_files, scan_zip_purchases

HEADER = ["invoice_number", "stock_code", "detail", "quantity", "invoice_date", "unit_price", "customer_id", "country"]
# made-up purchase lines with quoting hazards: embedded commas, doubled quotes,
# line breaks, outer spaces and an empty field
LINES = [
    ["1", "A1", 'x "y", z', "2", "1/2/2023 9:05", "1.50", "17850.0", "UK"],
    ["2", "B2", "two\nlines", "1", "1/2/2023 9:06", "0.50", "", " Spain "],
    ["3", "C3", "  padded  ", "-1", "1/3/2023 10:00", "2", "17851.0", "France"],
]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


def _csv(rows):
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    w.writerow(HEADER)
    w.writerows(rows)
    return out.getvalue()


def _archives(spark):
    good = _zip([("user_purchase.csv", _csv(LINES))])
    rows = [
        ("file:/land/user_purchase/b1_user_purchase_20230102.zip", good),
        ("file:/land/user_purchase/b2_user_purchase_20230103.zip", _zip([])),
        ("file:/land/user_purchase/b3_user_purchase_20230104.zip", _zip([("a.csv", "x\n1\n"), ("b.csv", "x\n2\n")])),
        ("file:/land/user_purchase/b4_user_purchase_20230105.zip", good[: len(good) // 2]),
    ]
    t = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in rows],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_land_report_and_round_trip(spark, scratch):
    report = {r.path.split("/")[-1]: (r.dataset, r.status, r.records)
              for r in land_raw_files(spark, _archives(spark), scratch).collect()}
    assert report == {
        "b1_user_purchase_20230102.zip": ("user_purchase", "landed", 3),
        "b2_user_purchase_20230103.zip": (None, "no_member", None),
        "b3_user_purchase_20230104.zip": (None, "several_members", None),
        "b4_user_purchase_20230105.zip": (None, "unreadable", None),
    }
    back = (spark.read.options(header="true", multiLine="true", escape='"', ignoreLeadingWhiteSpace="false",
                               ignoreTrailingWhiteSpace="false")
            .csv(os.path.join(scratch, "dataset=user_purchase")))
    got = sorted(tuple("" if r[c] is None else r[c] for c in HEADER) for r in back.collect())
    assert got == sorted(tuple(x) for x in LINES)
    # landing again replaces, not duplicates
    land_raw_files(spark, _archives(spark), scratch)
    assert spark.read.options(header="true", multiLine="true", escape='"').csv(
        os.path.join(scratch, "dataset=user_purchase")).count() == 3


def test_odd_members_land_unchanged(spark, scratch):
    # made-up members: one very long field, Latin-1 text, a header only, more fields than the header names
    members = {"long": ("a,b\n" + "x" * 200_000 + ",1\n").encode(), "latin": "a,b\ncaf\u00e9,2\n".encode("latin-1"),
               "empty": b"a,b\n", "wide": b"a,b\n1,2,3\n"}
    rows = [(f"file:/land/x/{n}.zip", bytearray(_zip([("x.csv", text)]))) for n, text in members.items()]
    report = land_raw_files(spark, spark.createDataFrame(rows, "path string, content binary"), scratch)
    assert {(r.path.split("/")[-1], r.status, r.records) for r in report.collect()} == {
        ("long.zip", "landed", 1), ("latin.zip", "landed", 1), ("empty.zip", "landed", 0), ("wide.zip", "landed", 1)}
    csv.field_size_limit(2**62)
    landed = {}
    for name in members:
        [folder] = glob.glob(os.path.join(scratch, "dataset=x", f"batch={name}-*"))
        [part] = [f for f in os.listdir(folder) if f.startswith("part-")]
        with open(os.path.join(folder, part), encoding="utf-8", newline="") as f:
            landed[name] = list(csv.reader(f))
    assert landed == {"long": [["a", "b"], ["x" * 200_000, "1"]], "latin": [["a", "b"], ["caf\u00e9", "2"]],
                      "empty": [["a", "b"]], "wide": [["a", "b"], ["1", "2", "3"]]}


def test_archives_of_the_same_name_both_stay(spark, scratch):
    rows = [(f"file:/land/{year}/jan.zip", bytearray(_zip([("x.csv", f"a\n{year}\n")]))) for year in (2022, 2023)]
    archives = spark.createDataFrame(rows, "path string, content binary")
    land_raw_files(spark, archives, scratch)
    land_raw_files(spark, archives.filter("path LIKE '%2023%'"), scratch)
    landed = spark.read.option("header", True).csv(os.path.join(scratch, "dataset=x"))
    assert sorted(r.a for r in landed.select(landed.a.cast("int").alias("a")).collect()) == [2022, 2023]


def test_the_last_entry_of_a_manifest_stays(spark, scratch):
    good = {f"{i}.zip": _zip([("x.csv", f'a,b\n" {i} ","x\n""y"""\n')]) for i in range(4)}
    bad = {"cut.zip": good["0.zip"][:40], "none.zip": _zip([]), "two.zip": _zip([("a", "1"), ("b", "2")])}
    archives = spark.createDataFrame([(u, bytearray(c)) for u, c in {**good, **bad}.items()], "path string, content binary")

    def land(*entries):
        manifest = spark.createDataFrame([(u, n, i) for i, (u, n) in enumerate(entries)], "url string, name string, position int")
        report = {(r.url, r.name): (r.status, r.records, r.current) for r in land_manifest(spark, manifest, archives, scratch).collect()}
        return [report[e] for e in entries]

    def content(name):
        [part] = glob.glob(os.path.join(scratch, "data", name, "part-*"))
        with open(part, newline="") as f:
            return list(csv.reader(f))

    assert land(("0.zip", "a.csv"), ("2.zip", "a.csv"), ("cut.zip", "a.csv"), ("1.zip", "b.csv"), ("gone.zip", "b.csv")) == [
        ("landed", 1, False), ("landed", 1, True), ("unreadable", None, False), ("landed", 1, True), ("not_found", None, False)]
    assert content("a.csv") == [["a", "b"], [" 2 ", 'x\n"y"']] and content("b.csv")[1][0] == " 1 "
    # a later manifest replaces only what it lands
    assert land(("3.zip", "b.csv"), ("none.zip", "a.csv"), ("two.zip", "a.csv"), ("3.zip", "c.csv")) == [
        ("landed", 1, True), ("no_member", None, False), ("several_members", None, False), ("landed", 1, True)]
    assert [content(n)[1][0] for n in ("a.csv", "b.csv", "c.csv")] == [" 2 ", " 3 ", " 3 "]


def test_scan_zip_purchases(spark):
    rows = sorted(scan_zip_purchases(_archives(spark)).collect(), key=lambda r: r.line)
    assert [r.line for r in rows] == [1, 2, 3]
    assert rows[0].detail == 'x "y", z'
    assert rows[1].detail == "two\nlines" and rows[1].customer_id is None and rows[1].country == " Spain "
    assert rows[2].detail == "  padded  "


def test_zip_csv_scan_from_files(spark, scratch):
    from shopscope.sources.files import zip_csv_scan

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "b1_user_purchase_20230102.zip"), "wb") as f:
        f.write(_zip([("user_purchase.csv", _csv(LINES))]))
    with open(os.path.join(folder, "b2_user_purchase_20230103.zip"), "wb") as f:
        f.write(_zip([]))
    rows = sorted(zip_csv_scan(spark, folder, HEADER).collect(), key=lambda r: r.line)
    assert [r.invoice_number for r in rows] == ["1", "2", "3"]
    assert rows[0].detail == 'x "y", z'


def test_classify_and_parse_jobs_read_csv(spark, scratch):
    from shopscope.plans.jobs import classify_reviews_job, parse_logs_job

    reviews = os.path.join(scratch, "movie_review.csv")
    with open(reviews, "w", newline="") as f:
        w = csv.writer(f)
        # made-up reviews, one with a quoted line break and comma
        w.writerows([["cid", "id_review", "review_str"], ["1", "a", "good, really\nGOOD"], ["2", "b", "not bad"]])
    out = classify_reviews_job(spark, reviews, os.path.join(scratch, "classified"))
    assert sorted((r.id_review, r.positive_review) for r in out.collect()) == [("a", 1), ("b", 0)]
    logs = os.path.join(scratch, "log_reviews.csv")
    with open(logs, "w", newline="") as f:
        w = csv.writer(f)
        w.writerows([["id_review", "log"], ["a", "<r><log><os>Linux</os><device>PC</device></log></r>"],
                     ["b", "<r><log><os>cut"]])
    parsed = parse_logs_job(spark, logs, os.path.join(scratch, "parsed"), os.path.join(scratch, "quarantine"))
    assert [(r.id_review, r.os, r.device) for r in parsed.collect()] == [("a", "Linux", "PC")]
    assert [r.id_review for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()] == ["b"]
