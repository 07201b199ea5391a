import os

from pyspark.sql import functions as F

from shopscope.operators.reviews import classify_reviews
from shopscope.streaming import jobs

SCHEMA = "cid string, id_review string, review_str string"


def test_classify_stream_resumes_without_loss_or_repeat(spark, scratch):
    src = os.path.join(scratch, "in")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    first = spark.createDataFrame([("1", "a", "good one"), ("2", "b", "bad")], SCHEMA)
    first.coalesce(1).write.parquet(os.path.join(src, "f1"))
    like = first
    jobs.run_available(jobs.classify_reviews_stream(jobs.read_stream(spark, src + "/*", like), out, cp))
    assert spark.read.parquet(out).count() == 2
    # restart with nothing new: nothing added
    jobs.run_available(jobs.classify_reviews_stream(jobs.read_stream(spark, src + "/*", like), out, cp))
    assert spark.read.parquet(out).count() == 2
    second = spark.createDataFrame([("3", "c", "GOOD"), ("3", "c", "GOOD"), ("4", "d", None)], SCHEMA)
    second.coalesce(1).write.parquet(os.path.join(src, "f2"))
    jobs.run_available(jobs.classify_reviews_stream(jobs.read_stream(spark, src + "/*", like), out, cp))
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    want = sorted(map(tuple, classify_reviews(first.unionByName(second)).collect()), key=str)
    assert got == want


def test_ingest_stream_keeps_one_copy_of_redelivered_file(spark, scratch):
    cols = ("invoice_number string, stock_code string, detail string, quantity string, invoice_date string, "
            "unit_price string, customer_id string, country string, file_name string")
    line = ("1", "A", "d", "2", "1/2/2023 9:05", "1.5", "7.0", "UK", "f_20230102.csv")
    src = os.path.join(scratch, "in")
    df = spark.createDataFrame([line, line], cols)
    df.coalesce(1).write.parquet(os.path.join(src, "d1"))
    table, quarantine, cp = (os.path.join(scratch, x) for x in ("t", "q", "cp"))
    revenue = os.path.join(scratch, "rev")
    def run():
        jobs.run_available(jobs.ingest_purchase_files_stream(
            jobs.read_stream(spark, src + "/*", df), table, quarantine, cp, revenue))

    def lines():
        return jobs.current_lines(spark, table, table)

    run()
    # the same file delivered again in another folder
    df.coalesce(1).write.parquet(os.path.join(src, "d2"))
    run()
    assert lines().count() == 2
    rev = jobs.daily_revenue(spark, revenue, table).collect()
    assert len(rev) == 1 and rev[0].lines == 2 and float(rev[0].revenue) == 6.0
    # a further part of that delivery adds to it, also after a restart
    df.limit(1).coalesce(1).write.mode("append").parquet(os.path.join(src, "d2"))
    run()
    assert lines().count() == 3
    # a part delivered again into the same folder changes nothing
    df.coalesce(1).write.mode("append").parquet(os.path.join(src, "d2"))
    run()
    assert lines().count() == 3 and jobs.daily_revenue(spark, revenue, table).collect()[0].lines == 3
    # a delivery whose only line is rejected leaves none
    bad = df.limit(1).withColumn("quantity", F.lit("two"))
    bad.coalesce(1).write.parquet(os.path.join(src, "d3"))
    run()
    assert lines().count() == 0 and jobs.daily_revenue(spark, revenue, table).count() == 0
    assert jobs.current_lines(spark, quarantine, table).count() == 1


PURCHASES = ("invoice_number string, stock_code string, detail string, quantity string, invoice_date string, "
             "unit_price string, customer_id string, country string, file_name string")


def test_lines_of_one_file_are_not_gathered_in_one_task(spark, scratch, capsys):
    table = os.path.join(scratch, "t")
    spark.createDataFrame([("f.csv", "d/", "d/a", 1)], "file_name string, delivery string, part string, n int").write.parquet(
        f"{table}/batch=0")
    spark.createDataFrame([("f.csv", "d/", "d/a", 1, 1, 1)], "file_name string, delivery string, part string, "
                          "written_at int, lines long, hashes long").write.parquet(f"{table}_deliveries/batch=0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as for a long list of deliveries
    try:
        lines = jobs.current_lines(spark, table, table)
        lines.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert [tuple(r) for r in lines.collect()] == [("f.csv", 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_purchase_stream_reads_its_files_once(spark, scratch):
    line = ("1", "A", "d", "2", "1/2/2023 9:05", "1.5", "7.0", "UK", "f_20230102.csv")
    src = os.path.join(scratch, "in")
    df = spark.createDataFrame([line, line, (*line[:3], "two", *line[4:])], PURCHASES)
    df.coalesce(1).write.parquet(os.path.join(src, "d1"))
    table, quarantine, cp, revenue = (os.path.join(scratch, x) for x in ("t", "q", "cp", "rev"))
    query = jobs.ingest_purchase_files_stream(
        jobs.read_stream(spark, src + "/*", df), table, quarantine, cp, revenue).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3
    assert [r.quantity for r in jobs.current_lines(spark, quarantine, table).collect()] == ["two"]
    assert jobs.current_lines(spark, table, table).count() == 2


def test_device_counts_do_not_depend_on_order_or_future_dates(spark, scratch):
    def log(day):  # a made-up log
        return f"<r><log><logDate>{day}</logDate><device>PC</device></log></r>"

    src, table, cp = (os.path.join(scratch, x) for x in ("in", "t", "cp"))
    days = [("2999-01-01", "2023-01-01 00:00:00"), ("2023-01-05", "2023-01-05 10:00:00"),
            ("2021-03-01", "2021-03-03 23:59:59"), ("2021-03-01", "2021-03-04 00:00:00")]
    for i, (day, received) in enumerate(days):
        df = spark.createDataFrame([("a", log(day), received)], "id_review string, log string, received_at string")
        df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        df.coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    jobs.run_available(jobs.daily_device_activity_stream(
        jobs.read_stream(spark, src + "/*", df, files_per_trigger=1), table, cp))
    got = {(str(r.log_date), r.late): r.logs for r in jobs.device_activity(spark, table).collect()}
    assert got == {("2999-01-01", False): 1, ("2023-01-05", False): 1, ("2021-03-01", False): 1, ("2021-03-01", True): 1}
