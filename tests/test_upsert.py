import os

from shopscope.operators.purchases import accepted_purchases
from shopscope.plans.files import upsert_purchase_files

SCHEMA = ("invoice_number string, stock_code string, detail string, quantity string, invoice_date string, "
          "unit_price string, customer_id string, country string, file_name string")


def _line(inv, qty, file_name):
    return (inv, "A1", "thing", qty, "1/2/2023 9:05", "1.50", "7.0", "UK", file_name)


def test_runs_in_any_split_and_redelivery_replace(spark, scratch):
    f1 = [_line("1", "2", "f_20230101.csv"), _line("1", "2", "f_20230101.csv"), _line("2", "x", "f_20230101.csv")]
    f2 = [_line("3", "5", "f_20230102.csv")]
    f1_again = [_line("9", "1", "f_20230101.csv")]
    root = os.path.join(scratch, "table")
    upsert_purchase_files(spark, spark.createDataFrame(f1, SCHEMA), root)
    upsert_purchase_files(spark, spark.createDataFrame(f2, SCHEMA), root)
    upsert_purchase_files(spark, spark.createDataFrame(f2, SCHEMA), root)
    got = upsert_purchase_files(spark, spark.createDataFrame(f1_again, SCHEMA), root)
    want = accepted_purchases(spark.createDataFrame(f1_again + f2, SCHEMA), with_file_name=True)
    def rows(df):
        return sorted(map(tuple, df.select(*want.columns).collect()), key=str)

    assert rows(got) == rows(want)
    from shopscope.plans.files import upsert_quarantine

    # the re-delivered file has no rejected line, so its earlier reject is superseded
    assert upsert_quarantine(spark, root).count() == 0
    # a delivery whose every line is rejected hides the file's accepted lines
    got = upsert_purchase_files(spark, spark.createDataFrame([_line("9", "bad", "f_20230101.csv")], SCHEMA), root)
    assert sorted(r.file_name for r in got.collect()) == ["f_20230102.csv"]
    assert [r.reason for r in upsert_quarantine(spark, root).collect()] == ["quantity"]
    # back to an earlier content: applied again, not skipped
    got = upsert_purchase_files(spark, spark.createDataFrame(f1_again, SCHEMA), root)
    assert rows(got) == rows(want)
