"""Queries compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

import oracle
from shopscope.operators import api as API
from shopscope.operators import purchases as P
from shopscope.operators import reviews as R
from shopscope.plans import analytics as A
from shopscope.plans import api as PLAN_API
from shopscope.plans import files as FILES
from shopscope.plans import jobs as J
from shopscope.plans import streams as S

CASES = {
    "classify_reviews": (J.classify_reviews_dataset, R.CLASSIFY_REVIEWS_SQL),
    "tokenize_reviews": (A.tokenized_reviews, R.TOKENIZE_REVIEWS_SQL),
    "lexicon_flag_reviews": (A.lexicon_flagged_reviews, R.LEXICON_FLAG_REVIEWS_SQL),
    "limit_reviews": (A.first_reviews, R.LIMIT_REVIEWS_SQL),
    "review_id_conflicts": (A.review_id_conflicts, R.REVIEW_ID_CONFLICTS_SQL),
    "review_word_counts": (A.review_word_counts, R.REVIEW_WORD_COUNTS_SQL),
    "review_totals": (A.review_totals, R.REVIEW_TOTALS_SQL),
    "ingest_purchases": (J.ingest_purchases_dataset, P.INGESTED_PURCHASES_SQL),
    "purchase_rejects": (A.purchase_rejects, P.PURCHASE_REJECTS_SQL),
    "purchase_load_counts": (A.purchase_load_counts, P.PURCHASE_LOAD_COUNTS_SQL),
    "purchase_file_report": (A.purchase_file_report, P.PURCHASE_FILE_REPORT_SQL),
    "infer_purchase_types": (A.inferred_purchase_types, P.INFER_PURCHASE_TYPES_SQL),
    "customer_spend": (A.customer_spend, P.CUSTOMER_SPEND_SQL),
    "invoice_totals": (A.invoice_totals, P.INVOICE_TOTALS_SQL),
    "spend_by_country_month": (A.spend_by_country_month, P.SPEND_BY_COUNTRY_MONTH_SQL),
    "top_products_by_country": (A.top_products_by_country, P.TOP_PRODUCTS_BY_COUNTRY_SQL),
    "product_return_rates": (A.product_return_rates, P.PRODUCT_RETURN_RATES_SQL),
    "hourly_sales_profile": (A.hourly_sales_profile, P.HOURLY_SALES_PROFILE_SQL),
    "price_variation_products": (A.price_variation_products, P.PRICE_VARIATION_PRODUCTS_SQL),
    "customer_rfm": (A.customer_rfm, P.CUSTOMER_RFM_SQL),
    "cohort_retention": (A.cohort_retention, P.COHORT_RETENTION_SQL),
    "basket_pair_counts": (A.basket_pair_counts, P.BASKET_PAIR_COUNTS_SQL),
    "basket_rules": (A.basket_rules, P.BASKET_RULES_SQL),
    "customer_spend_rank": (A.customer_spend_rank, P.CUSTOMER_SPEND_RANK_SQL),
    "upsert_purchase_files": (FILES.upsert_purchase_files_dataset, P.UPSERTED_PURCHASES_SQL),
    "stream_ingest_purchase_files": (S.stream_ingest_purchase_files_dataset, P.UPSERTED_PURCHASES_SQL),
    "stream_daily_revenue": (S.stream_daily_revenue_dataset, P.DAILY_REVENUE_SQL),
    "stream_classify_reviews": (S.stream_classify_reviews_dataset, R.CLASSIFY_REVIEWS_SQL),
    "approx_top_products": (A.approx_top_products, P.TOP_PRODUCT_LINES_SQL),
    "validate_sources": (FILES.validate_sources_dataset, FILES.VALIDATE_SOURCES_SQL),
    "api_fetch_failures": (PLAN_API.api_fetch_failures_dataset, API.API_FETCH_FAILURES_SQL),
    "commits_per_author_month": (PLAN_API.commits_per_author_month_dataset, API.COMMITS_PER_AUTHOR_MONTH_SQL),
    "latest_api_records": (PLAN_API.latest_api_records_dataset, API.LATEST_API_RECORDS_SQL),
    "pull_request_merge_stats": (PLAN_API.pull_request_merge_stats_dataset, API.PULL_REQUEST_MERGE_STATS_SQL),
    "issue_resolution_times": (PLAN_API.issue_resolution_times_dataset, API.ISSUE_RESOLUTION_TIMES_SQL),
}


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    fn, sql = CASES[name]
    for root in _folders(data_dir):
        report = oracle.diff(fn(spark, root), root, sql)
        assert report is None, f"{name} on {root}: {report}"
