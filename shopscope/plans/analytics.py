"""Read-only analyses over a dataset folder.

Each function takes a session and the folder holding the raw tables and
returns the result DataFrame; nothing is written except lineage checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import approx, bursts, customers, forecast, logs, profile, purchases, returns, reviews, star
from shopscope.session import checkpointed
from shopscope.sources.tables import read_table, spread_rows


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_review")


def _raw_purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_purchase")


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return purchases.accepted_purchases(_raw_purchases(spark, root))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    """Parsed logs, materialised once so several consumers share one parse."""
    return checkpointed(logs.parsed_logs(read_table(spark, root, "log_reviews")))


# reviews

def tokenized_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.tokenize_reviews(_reviews(spark, root))


def lexicon_flagged_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.lexicon_flag_reviews(_reviews(spark, root))


def first_reviews(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    return reviews.limit_reviews(_reviews(spark, root), n)


def review_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_id_conflicts(_reviews(spark, root))


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_word_counts(_reviews(spark, root))


def sampled_reviews(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    rows = read_table(spark, root, "movie_review", spread=False).select(
        "*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index")
    )
    return reviews.sample_reviews_by_sentiment(spread_rows(rows), ["file_name", "row_index"], fraction, seed)


def review_totals(spark: SparkSession, root: str) -> DataFrame:
    return star.review_totals(_reviews(spark, root))


# logs

def log_os(spark: SparkSession, root: str) -> DataFrame:
    return logs.extract_log_os(read_table(spark, root, "log_reviews"))


def late_log_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return logs.late_log_arrivals(logs.parsed_logs(read_table(spark, root, "log_reviews")))


def reviews_with_logs(spark: SparkSession, root: str) -> DataFrame:
    return star.join_review_logs(_reviews(spark, root), logs.parsed_logs(read_table(spark, root, "log_reviews")))


def review_bursts(spark: SparkSession, root: str, gap_minutes: int = 30, k: int = 3) -> DataFrame:
    return bursts.review_bursts(read_table(spark, root, "partner_logs"), gap_minutes, k)


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """The text columns of the purchases, reviews and activity logs as delivered."""
    return profile.profile_sources({t: read_table(spark, root, t) for t in ("user_purchase", "movie_review", "log_reviews")})


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(logs.parsed_logs(read_table(spark, root, "log_reviews")))


def _dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    parsed = logs.parsed_logs(read_table(spark, root, "log_reviews"))
    return star.dimension(star.all_dimensions(parsed, names=[name]), name)


def device_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_devices")


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_location")


def os_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_os")


def browser_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _dimension(spark, root, "dim_browser")


def positive_share_by_device(spark: SparkSession, root: str) -> DataFrame:
    return star.positive_share_by_device(_reviews(spark, root), _parsed(spark, root))


def positive_share_by_season(spark: SparkSession, root: str) -> DataFrame:
    return star.positive_share_by_season(_reviews(spark, root), _parsed(spark, root))


def reviews_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    return star.reviews_by_location_month(_reviews(spark, root), _parsed(spark, root))


def publish_review_statistics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return star.publish_review_statistics(_reviews(spark, root), _parsed(spark, root), k)


def device_switching_customers(spark: SparkSession, root: str) -> DataFrame:
    return star.device_switching_customers(_reviews(spark, root), _parsed(spark, root))


def customer_behaviour_profile(spark: SparkSession, root: str) -> DataFrame:
    return star.customer_behaviour_profile(_reviews(spark, root), _parsed(spark, root), _purchases(spark, root))


# purchases

def purchase_rejects(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_rejects(_raw_purchases(spark, root))


def purchase_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_load_counts(_raw_purchases(spark, root))


def purchase_file_report(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_file_report(_raw_purchases(spark, root))


def inferred_purchase_types(spark: SparkSession, root: str) -> DataFrame:
    return purchases.infer_purchase_types(_raw_purchases(spark, root))


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchases.customer_spend(_purchases(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return purchases.invoice_totals(_purchases(spark, root))


def spend_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return purchases.spend_by_country_month(_purchases(spark, root))


def top_products_by_country(spark: SparkSession, root: str) -> DataFrame:
    return purchases.top_products_by_country(_purchases(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return purchases.product_return_rates(_purchases(spark, root))


def matched_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.match_returns(_purchases(spark, root))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return purchases.hourly_sales_profile(_purchases(spark, root))


def price_variation_products(spark: SparkSession, root: str) -> DataFrame:
    return purchases.price_variation_products(_purchases(spark, root))


def customer_rfm(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    return purchases.customer_rfm(_purchases(spark, root), as_of)


def review_spend_windows(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    return customers.review_spend_windows(_reviews(spark, root), _parsed(spark, root), _purchases(spark, root), n)


def customer_churn_flags(spark: SparkSession, root: str, as_of: str = "2024-01-01", multiple: float = 3) -> DataFrame:
    return customers.customer_churn_flags(_purchases(spark, root), as_of, multiple)


def purchase_propensity(spark: SparkSession, root: str, as_of: str = "2023-07-01", n: int = 90) -> DataFrame:
    return customers.purchase_propensity(_purchases(spark, root), as_of, n)


def forecast_product_sales(spark: SparkSession, root: str, as_of: str = "2023-10-01", n: int = 56) -> DataFrame:
    return forecast.forecast_product_sales(_purchases(spark, root), as_of, n)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return purchases.cohort_retention(_purchases(spark, root))


def basket_pair_counts(spark: SparkSession, root: str, min_support: int = 20) -> DataFrame:
    return purchases.basket_pair_counts(_purchases(spark, root), min_support)


def basket_rules(spark: SparkSession, root: str, min_support: int = 20) -> DataFrame:
    return purchases.basket_rules(_purchases(spark, root), min_support)


def customer_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    return purchases.customer_spend_rank(_purchases(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers(_purchases(spark, root))


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_invoice_value_quantiles(_purchases(spark, root))


def approx_top_products(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return approx.approx_top_products(_raw_purchases(spark, root), k)
