"""Tables that arrive in several part files give the same results as single files."""

import os

import oracle
import pytest

from shopscope.operators import purchases as P
from shopscope.plans import analytics as A
from shopscope.plans import api as API
from shopscope.plans import files as FILES
from shopscope.plans import jobs as J
from shopscope.plans import streams as S

JOBS = [
    S.stream_classify_reviews_dataset, S.stream_parse_logs_dedup_dataset, S.stream_daily_device_activity_dataset,
    S.stream_late_device_logs_dataset, S.stream_ingest_purchase_files_dataset, S.stream_daily_revenue_dataset,
    FILES.upsert_purchase_files_dataset, FILES.land_raw_files_dataset, FILES.scan_zip_purchases_dataset,
    J.ingest_purchases_dataset, J.parse_review_logs_dataset, A.customer_spend_rank,
    API.scan_api_pages_dataset, API.export_api_records_dataset, API.latest_api_records_dataset,
]


@pytest.fixture(scope="module")
def layouts(spark, data_dir, tmp_path_factory):
    """The same tables as one file each, and in three part files each."""
    whole = os.path.join(data_dir, "sf0.001")
    parts = str(tmp_path_factory.mktemp("parts"))
    for table in oracle.TABLES:
        spark.read.parquet(f"{whole}/{table}.parquet").repartition(3).write.parquet(f"{parts}/{table}.parquet")
    return whole, parts


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_part_files_change_nothing(spark, layouts, job):
    whole, parts = (job(spark, root) for root in layouts)
    assert whole.columns == parts.columns
    rows = oracle.normalise(whole.collect())
    assert rows and rows == oracle.normalise(parts.collect())


def test_purchase_stream_over_parts_matches_reference(spark, layouts):
    whole, parts = layouts
    assert oracle.diff(S.stream_ingest_purchase_files_dataset(spark, parts), whole, P.UPSERTED_PURCHASES_SQL) is None
    assert oracle.diff(S.stream_daily_revenue_dataset(spark, parts), whole, P.DAILY_REVENUE_SQL) is None
