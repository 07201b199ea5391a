"""Plan shape: pruning reaches the scan, the review classifier adds no exchange or Python."""

import os

from shopscope.operators import purchases, reviews
from shopscope.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_classify_is_one_projection(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(reviews.classify_reviews(read_table(spark, root, "movie_review", spread=False)))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_spend_reads_only_purchase_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = purchases.customer_spend(purchases.accepted_purchases(read_table(spark, root, "user_purchase")))
    plan = _plan(df)
    assert "file_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_word_counts_use_hash_set_for_stop_words(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = reviews.review_word_counts(read_table(spark, root, "movie_review"))
    assert "INSET" in df._jdf.queryExecution().optimizedPlan().toString().upper()


def test_spread_only_coarse_inputs(spark, scratch):
    from shopscope.sources.tables import spread_rows

    fine = spark.range(0, 1000, numPartitions=16)
    assert spread_rows(fine, min_partitions=8) is fine
    coarse = spark.range(0, 1000, numPartitions=1)
    spread = spread_rows(coarse, min_partitions=8)
    assert spread.rdd.getNumPartitions() == 8
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
