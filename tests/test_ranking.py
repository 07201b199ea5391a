import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopscope.operators.ranking import global_index, rank_within_groups, top_k_per_group


def _skewed(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one group holds about a third of the rows; values repeat to create ties
        g = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        rows.append((g, i, rnd.randint(0, 50) * 1.5))
    return spark.createDataFrame(rows, "g string, id int, v double")


def test_rank_within_groups_matches_window(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = rank_within_groups(df, ["g"], order, value_col="v", rank_col="r", running_col="run")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "id", F.row_number().over(w).alias("r"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = {(r.g, r.id): (r.r, round(r.run, 6)) for r in got.collect()}
    b = {(r.g, r.id): (r.r, round(r.run, 6)) for r in want.collect()}
    assert a == b


def test_global_index_is_dense(spark):
    df = spark.range(0, 777).select((F.col("id") * 7 % 1000).alias("x"))
    got = sorted((r["index"], r.x) for r in global_index(df, [F.col("x").asc()]).collect())
    assert [i for i, _ in got] == list(range(1, 778))
    assert [x for _, x in got] == sorted(x for _, x in got)


def test_top_k_matches_full_ranking(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5, rank_col="r", salt_by=["id"], salts=7)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).filter("r <= 5")
    assert sorted(map(tuple, got.select("g", "id", "r").collect()), key=str) == sorted(
        map(tuple, want.select("g", "id", "r").collect()), key=str)


def test_forward_fill_matches_window(spark):
    import random
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.4 else rnd.choice(["x", "y"]), i,
             (i if rnd.random() < 0.05 else None)) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id int, v long")
    got = rank_within_groups(df, ["g"], [F.col("id").asc()], fill_col="v", filled_col="f", partitions=13)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "id", F.last("v", ignorenulls=True).over(w).alias("f"))
    assert {(r.g, r.id): r.f for r in got.collect()} == {(r.g, r.id): r.f for r in want.collect()}


def test_running_decimals_stay_exact(spark):
    df = spark.range(1, 2001).select((F.col("id") % 2).alias("g"), "id", F.lit("0.1").cast("decimal(18,5)").alias("v"))
    got = rank_within_groups(df, ["g"], [F.col("id").asc()], value_col="v", running_col="run", partitions=7)
    assert all(r.run * 10 == r["rank"] for r in got.collect())


def test_no_rows(spark):
    df = spark.createDataFrame([], "g string, v int")
    assert rank_within_groups(df, ["g"], [F.col("v").asc()], value_col="v").count() == 0
