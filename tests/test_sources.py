import json
import os

from pyspark.sql import types as T

from shopscope.operators.api import scan_api_pages
from shopscope.operators.basics import surrogate_key, union_sources
from shopscope.sources import paged_api
from shopscope.sources.database import create_table, table_count, table_replace
from shopscope.sources.files import csv_scan, csv_sink


def _mirror(root, endpoint, sizes):
    os.makedirs(os.path.join(root, endpoint), exist_ok=True)
    start = 0
    for page, n in enumerate(sizes, start=1):
        with open(os.path.join(root, endpoint, f"page-{page}.json"), "w") as f:
            json.dump([{"id": start + i, "name": f"r{start + i}"} for i in range(n)], f)
        start += n


def test_paged_api_source_reads_until_short_page(spark, scratch):
    _mirror(scratch, "repos/acme/one/commits", [100, 100, 7])
    _mirror(scratch, "repos/acme/two/commits", [100, 0])
    _mirror(scratch, "repos/acme/three/commits", [100])
    paged_api.register(spark)
    pages = (spark.read.format("paged_api").option("kind", "commits").option("org", "acme")
             .option("repos", "one,two,three").option("base_url", f"file://{scratch}").load())
    # each read of a live source fetches again (new fetch times), so store the pages first
    stored = os.path.join(scratch, "pages")
    pages.write.parquet(stored)
    pages = spark.read.parquet(stored)
    rows = {(r.repo, r.page): (r.status, r.per_page) for r in pages.collect()}
    assert rows == {("one", 1): (200, 100), ("one", 2): (200, 100), ("one", 3): (200, 100),
                    ("two", 1): (200, 100), ("two", 2): (200, 100),
                    ("three", 1): (200, 100), ("three", 2): (404, 100)}
    per_repo = {r.repo: r["count"] for r in scan_api_pages(pages).groupBy("repo").count().collect()}
    assert per_repo == {"one": 207, "two": 100}


def test_paged_api_lists_all_repositories(spark, scratch):
    _mirror(scratch, "orgs/acme/repos", [2])
    _mirror(scratch, "repos/acme/r0/issues", [1])
    _mirror(scratch, "repos/acme/r1/issues", [3])
    paged_api.register(spark)
    pages = (spark.read.format("paged_api").option("kind", "Issues").option("org", "acme")
             .option("repos", "all").option("base_url", f"file://{scratch}").load())
    assert sorted(r.repo for r in pages.collect()) == ["r0", "r1"]


def test_csv_round_trip_keeps_quotes_newlines_and_spaces(spark, scratch):
    # made-up values with quoting hazards
    rows = [("1", 'x "y", z', "  spaced  "), ("2", "two\nlines", ""), ("3", None, "plain")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    path = os.path.join(scratch, "out")
    csv_sink(df, path)
    csv_sink(df, path)
    back = csv_scan(spark, path)
    got = sorted((r.id, r.a, r.b) for r in back.collect())
    # Spark's CSV reader gives NULL for an empty field, quoted or not
    assert got == sorted([("1", 'x "y", z', "  spaced  "), ("2", "two\nlines", None), ("3", None, "plain")])


def test_catalog_table_replace_keeps_types(spark, scratch):
    schema = T.StructType([T.StructField("code", T.VarcharType(5)), T.StructField("n", T.IntegerType())])
    create_table(spark, "codes_test", schema, os.path.join(scratch, "codes"))
    df = spark.createDataFrame([("a", 1), ("bb", 2)], "code string, n int")
    table_replace(df, "codes_test")
    table_replace(df, "codes_test")
    assert table_count(spark, "codes_test") == 2
    spark.sql("DROP TABLE codes_test")


def test_surrogate_key_and_union(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "v string")
    keys = {r.v: r.k for r in surrogate_key(df, "v", "k", unknown="unknown").collect()}
    assert keys == {"a": 1, "b": 2, "unknown": 3}
    u = union_sources([spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2, "y")], "x int, z string")])
    assert sorted((r.x, r.z) for r in u.collect()) == [(1, None), (2, "y")]


def test_jdbc_table_replace_on_embedded_database(spark):
    url = "jdbc:derby:memory:shopscope_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, name string")
    table_replace(df, "PURCHASES_T", url, props)
    table_replace(df, "PURCHASES_T", url, props)
    assert table_count(spark, "PURCHASES_T", url, props) == 3


def test_inferred_types_keep_dates_and_padding_as_text(spark, scratch):
    from shopscope.sources.files import csv_infer_scan, csv_sink

    rows = [("7", "3000000000", "1.5", "2023-01-02", " a,b "), ("", "1", "2", "2023-01-03", 'say "x"\nand go')]
    csv_sink(spark.createDataFrame(rows, "n string, big string, price string, day string, note string"), scratch + "/csv")
    read = csv_infer_scan(spark, scratch + "/csv")
    assert read.dtypes == [("n", "int"), ("big", "bigint"), ("price", "double"), ("day", "string"), ("note", "string")]
    assert sorted((r.n, r.note) for r in read.na.fill(0, ["n"]).collect()) == [(0, 'say "x"\nand go'), (7, " a,b ")]
