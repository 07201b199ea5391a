"""Jobs over paged API responses: scans, exports and the merged latest-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import api, crawl, repositories
from shopscope.session import checkpointed, path_exists, work_path
from shopscope.sources import paged_api
from shopscope.sources.files import jsonl_sink, parquet_sink, text_sink
from shopscope.sources.tables import read_table, tables_tag

# DuckDB SQL for the API queries whose result it can state as text; the others
# return JSON texts whose spelling differs between engines and are checked
# against hand-built pages in the tests.
API_QUERIES_SQL: dict[str, str] = {
    "api_fetch_failures": api.API_FETCH_FAILURES_SQL,
    "commits_per_author_month": api.COMMITS_PER_AUTHOR_MONTH_SQL,
    "latest_api_records": api.LATEST_API_RECORDS_SQL,
    "pull_request_merge_stats": api.PULL_REQUEST_MERGE_STATS_SQL,
    "issue_resolution_times": api.ISSUE_RESOLUTION_TIMES_SQL,
}


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def fetch_api_pages(spark: SparkSession, kind: str, org: str, repos: str, base_url: str, out_path: str,
                    per_page: int = 100, params: str = "", token: str | None = None) -> DataFrame:
    """Fetch a resource kind for some or ``all`` repositories and append the pages to ``out_path``.

    Every read of the live source requests the pages again, so the pages are
    stored once and all later scans read the stored copy.
    """
    paged_api.register(spark)
    reader = (spark.read.format("paged_api").option("kind", kind).option("org", org)
              .option("repos", repos).option("base_url", base_url)
              .option("per_page", str(per_page)).option("params", params))
    if token:
        reader = reader.option("token", token)
    reader.load().write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)


def export_api_records_job(spark: SparkSession, pages: DataFrame, out_root: str) -> DataFrame:
    """Write one flat JSON object per line per kind; report failed resources.

    Records of each resource's latest fetch are pruned, flattened and written
    as text partitioned by kind (replacing the earlier export); resources whose
    latest fetch has a failing page are written to ``<out_root>/failed``.
    """
    records = checkpointed(api.export_api_records(pages))
    text_sink(records.select("kind", F.col("record").alias("value")), f"{out_root}/records", ["kind"])
    failed = api.fetch_summary(api.page_fetches(pages)).filter(F.col("latest") & ~F.col("all_ok"))
    failed.select(*api.RESOURCE, "fetch_time", "failed_page", "failed_status").write.mode("overwrite").parquet(
        f"{out_root}/failed"
    )
    return records


def crawl_repositories_job(spark: SparkSession, pages: DataFrame, out_root: str) -> DataFrame:
    """Write the records of all completely read resources and a report on every resource; return the report.

    Records lie in ``<out_root>/records`` as one flat JSON object per line, by kind;
    the report in ``<out_root>/resources``, also JSON lines, names the cause for each one dropped.
    """
    report, records = crawl.crawl_repositories(pages)
    text_sink(records.select("kind", F.col("record").alias("value")), f"{out_root}/records", ["kind"])
    jsonl_sink(report, f"{out_root}/resources")
    return spark.read.schema(report.schema).json(f"{out_root}/resources")


def merge_latest_records(spark: SparkSession, pages: DataFrame, table_root: str) -> DataFrame:
    """Add the pages' issue and pull-request versions to a stored table; return the newest of each.

    Only versions not stored before are appended, so running again with the same
    pages changes nothing, and a version stored twice after a failed run is
    counted once.
    """
    path = f"{table_root}/versions"
    versions = api.record_versions(pages).select("kind", "id", "org", "repo", "fetch_time", "record", "changed_at")
    text = F.to_json(F.struct(*versions.columns), {"ignoreNullFields": "false"})
    versions = versions.withColumn("digest", F.sha2(text, 256)).dropDuplicates(["digest"])
    if path_exists(spark, path):
        versions = versions.join(spark.read.parquet(path).select("digest"), "digest", "left_anti")
    versions.write.mode("append").parquet(path)
    return api.latest_versions(spark.read.parquet(path).drop("digest"))


def scan_api_pages_dataset(spark: SparkSession, root: str) -> DataFrame:
    return api.scan_api_pages(_pages(spark, root))


def api_fetch_failures_dataset(spark: SparkSession, root: str) -> DataFrame:
    return api.api_fetch_failures(_pages(spark, root))


def prune_api_records_dataset(spark: SparkSession, root: str) -> DataFrame:
    return api.prune_api_records(_pages(spark, root))


def flatten_api_records_dataset(spark: SparkSession, root: str) -> DataFrame:
    return api.flatten_api_records(_pages(spark, root))


def export_api_records_dataset(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "api_export", tables_tag(spark, root, "api_pages"))
    return export_api_records_job(spark, _pages(spark, root), out)


def crawl_repositories_dataset(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "repository_crawl", tables_tag(spark, root, "api_pages"))
    return crawl_repositories_job(spark, _pages(spark, root), out)


def issue_labels_job(spark: SparkSession, pages: DataFrame, out_path: str) -> DataFrame:
    """Replace the table that links issues to their labels; it joins to exported issues by issue id."""
    parquet_sink(repositories.issue_labels(api.latest_versions(api.record_versions(pages))), out_path)
    return spark.read.parquet(out_path)


def issue_labels_dataset(spark: SparkSession, root: str) -> DataFrame:
    return issue_labels_job(spark, _pages(spark, root), work_path(spark, "issue_labels", tables_tag(spark, root, "api_pages")))


def member_contributions_dataset(spark: SparkSession, root: str) -> DataFrame:
    return repositories.member_contributions(_pages(spark, root))


def open_issue_backlog_dataset(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    return repositories.open_issue_backlog(read_table(spark, root, "org_pages"), as_of)


def issue_response_times_dataset(spark: SparkSession, root: str) -> DataFrame:
    return repositories.issue_response_times(read_table(spark, root, "org_pages"))


def latest_api_records_dataset(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "api_latest", tables_tag(spark, root, "api_pages"))
    return merge_latest_records(spark, _pages(spark, root), out).drop("record")


def commits_per_author_month_dataset(spark: SparkSession, root: str) -> DataFrame:
    return api.commits_per_author_month(_pages(spark, root))


def issue_resolution_times_dataset(spark: SparkSession, root: str) -> DataFrame:
    latest = api.latest_versions(api.record_versions(_pages(spark, root)))
    # counts and medians read the issues several times
    return api.issue_resolution_times(checkpointed(latest.filter("kind = 'issues'")))


def pull_request_merge_stats_dataset(spark: SparkSession, root: str) -> DataFrame:
    latest = api.latest_versions(api.record_versions(_pages(spark, root)))
    return api.pull_request_merge_stats(latest)
