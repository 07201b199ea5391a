"""Paged API responses: fetches, records, pruning, flattening and repository statistics.

One row of ``api_pages`` is one page request of a resource (kind, org, repo).
A *fetch* is a page-1 request plus the following pages of the same resource in
``fetched_at`` order, up to the next page 1. A fetch is complete when every page
has status 200 and the last page holds fewer records than were asked for.

Fetch boundaries are found on a light projection of the pages (no bodies), so
the window that walks a resource's requests in time order carries a few
columns per page; bodies are joined back only for the pages that are kept and
cut into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.json_records import array_elements, reshape_records
from shopscope.operators.ranking import rank_within_groups

RESOURCE = ["kind", "org", "repo"]


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns where NULL equals NULL (org and repo are NULL for org-level kinds)."""
    r = right.select([F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = _and([left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def page_fetches(pages: DataFrame) -> DataFrame:
    """Pages (without bodies) with ``fetch_time`` (the page-1 time of their fetch), record counts and
    ``before``: the records of the resource on all pages requested earlier.

    The page-1 time is carried forward over each resource's requests in time
    order by a distributed forward fill, so a resource with a very long request
    history is still spread over many tasks.
    """
    meta = pages.select(
        *RESOURCE, "page", "per_page", "fetched_at", "status",
        F.when(F.col("status") == 200, F.size(array_elements("body"))).alias("n_records"),
        F.when(F.col("page") == 1, F.col("fetched_at")).alias("_start"),
    )
    filled = rank_within_groups(
        meta, RESOURCE, [F.col("fetched_at").asc(), F.col("page").asc()],
        value_col="n_records", rank_col="_seq", running_col="_through", fill_col="_start", filled_col="fetch_time",
    )
    before = (F.col("_through") - F.coalesce("n_records", F.lit(0))).cast("bigint")
    return filled.withColumn("before", before).drop("_seq", "_start", "_through").filter(F.col("fetch_time").isNotNull())


def fetch_summary(fetch_pages: DataFrame) -> DataFrame:
    """One row per fetch: pages, first failing page and its status, completeness, latest flag."""
    summary = fetch_pages.groupBy(*RESOURCE, "fetch_time").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min(F.when(F.col("status") != 200, F.struct("page", "status"))).alias("failed"),
        F.max(F.struct("fetched_at", "page", "n_records", "per_page")).alias("last"),
        F.min((F.col("status") == 200) & F.col("n_records").isNotNull()).alias("all_ok"),
    )
    complete = F.col("all_ok") & (F.col("last.n_records") < F.col("last.per_page"))
    latest = F.max("fetch_time").over(Window.partitionBy(*RESOURCE))
    return summary.select(
        *RESOURCE, "fetch_time", "pages",
        F.col("failed.page").alias("failed_page"), F.col("failed.status").alias("failed_status"),
        F.col("all_ok"), complete.alias("complete"), (F.col("fetch_time") == latest).alias("latest"),
    )


def api_fetch_failures(pages: DataFrame) -> DataFrame:
    """Every fetch that is not complete, with its first failing page and status."""
    s = fetch_summary(page_fetches(pages))
    return s.filter(~F.col("complete")).select(
        *RESOURCE, "fetch_time", F.col("failed_page").cast("int"), F.col("failed_status").cast("int").alias("status"),
        "pages",
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per array element of every status-200 page: resource, page, fetched_at,
    index in page and the element (an object, in this API) as JSON text.

    Elements are cut out of the page as they are written, so a record with a repeated
    key, a very long number or deep nesting passes unchanged and costs no other one.
    """
    ok = pages.filter(F.col("status") == 200)
    return ok.select(*RESOURCE, "page", "fetched_at", F.posexplode(array_elements("body")).alias("index", "record"))


def _records_of(pages: DataFrame, fetch_pages: DataFrame, chosen_fetches: DataFrame) -> DataFrame:
    kept = join_on(fetch_pages, chosen_fetches.select(*RESOURCE, "fetch_time"), RESOURCE + ["fetch_time"], "left_semi")
    starts = kept.groupBy(*RESOURCE, "fetch_time").agg(F.min("before").alias("start"))
    kept = join_on(kept, starts, RESOURCE + ["fetch_time"]).withColumn("offset", F.col("before") - F.col("start"))
    recs = page_records(pages)
    joined = join_on(recs, kept.select(*RESOURCE, "page", "fetched_at", "fetch_time", "offset"),
                     RESOURCE + ["page", "fetched_at"])
    return joined.withColumn("position", (F.col("offset") + F.col("index")).cast("bigint"))


def scan_api_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every complete fetch, with its fetch time and position."""
    fp = page_fetches(pages)
    fetches = fetch_summary(fp).filter("complete")
    recs = _records_of(pages, fp, fetches)
    return recs.select(*RESOURCE, "fetch_time", "position", "record")


def exported_records(pages: DataFrame) -> DataFrame:
    """Records of each resource's latest fetch when all its pages have status 200."""
    fp = page_fetches(pages)
    fetches = fetch_summary(fp).filter(F.col("latest") & F.col("all_ok"))
    return _records_of(pages, fp, fetches)


def present(value: Column) -> Column:
    """A generator column that gives the value, and no row where it is NULL.

    A filter would move below the column and compute it a second time, in further Python workers.
    """
    return F.explode(F.array_compact(F.array(value)))


def prune_api_records(pages: DataFrame) -> DataFrame:
    recs = page_records(pages)
    return recs.select(*RESOURCE, "page", reshape_records("record", "kind", prune=True, flatten=False).alias("record"))


def flatten_api_records(pages: DataFrame) -> DataFrame:
    recs = page_records(pages)
    return recs.select(*RESOURCE, "page", present(reshape_records("record", "kind", prune=False, flatten=True)).alias("record"))


def export_api_records(pages: DataFrame) -> DataFrame:
    recs = exported_records(pages)
    return recs.select(*RESOURCE, present(reshape_records("record", "kind", prune=True, flatten=True)).alias("record"))


def record_time(path: str) -> Column:
    """The time at ``path`` of the record, NULL if it is no real time."""
    return F.try_to_timestamp(F.get_json_object("record", path))


def record_versions(pages: DataFrame) -> DataFrame:
    """Issue and pull-request records of complete fetches with their ordering fields."""
    recs = scan_api_pages(pages).filter(F.col("kind").isin("issues", "pull_requests"))
    return recs.select(
        "kind", "org", "repo", "fetch_time", "record",
        F.get_json_object("record", "$.id").try_cast("bigint").alias("id"),
        F.coalesce(record_time("$.updated_at"), record_time("$.created_at")).alias("changed_at"),
    ).filter(F.col("id").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per kind and id, the newest version (ties by latest fetch) and the count of distinct texts."""
    best = versions.groupBy("kind", "id").agg(
        F.max(F.struct("changed_at", "fetch_time", "org", "repo", "record")).alias("b"),
        F.count_distinct("record").alias("versions"),
    )
    return best.select(
        "kind", "id", F.col("b.org").alias("org"), F.col("b.repo").alias("repo"),
        F.get_json_object("b.record", "$.number").try_cast("bigint").alias("number"),
        F.get_json_object("b.record", "$.state").alias("state"),
        F.get_json_object("b.record", "$.updated_at").alias("updated_at"),
        "versions", F.col("b.record").alias("record"),
    )


def latest_api_records(pages: DataFrame) -> DataFrame:
    return latest_versions(record_versions(pages)).drop("record")


def commits_per_author_month(pages: DataFrame) -> DataFrame:
    """Distinct commits per repository, author id and month of the author date."""
    recs = exported_records(pages).filter(F.col("kind") == "commits")
    rows = recs.select(
        "org", "repo",
        F.get_json_object("record", "$.sha").alias("sha"),
        F.get_json_object("record", "$.author.id").try_cast("bigint").alias("author_id"),
        F.trunc(F.to_date(record_time("$.commit.author.date")), "month").alias("month"),
    )
    return rows.groupBy("org", "repo", "author_id", "month").agg(F.count_distinct("sha").alias("commits"))


def _hours(later: str, earlier: str) -> Column:
    return (F.unix_micros(record_time(later)) - F.unix_micros(record_time(earlier))) / F.lit(3_600_000_000.0)


def exact_median(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count),
    from distributed ranks, so no group's values are gathered in one task."""
    vals = df.filter(F.col(value).isNotNull()).select(*group_cols, value)
    ranked = rank_within_groups(vals, group_cols, [F.col(value).asc()], rank_col="_r")
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    joined = join_on(ranked, counts, group_cols)
    middle = joined.filter(
        (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.ceil((F.col("_n") + 1) / 2))
    )
    return middle.groupBy(*group_cols).agg(F.avg(value).alias("median"))


def issue_resolution_times(latest: DataFrame) -> DataFrame:
    issues = latest.filter(F.col("kind") == "issues").select(
        "org", "repo", "state",
        F.when((F.col("state") == "closed") & record_time("$.closed_at").isNotNull(),
               _hours("$.closed_at", "$.created_at")).alias("hours"),
        F.col("record"),
    )
    counts = issues.groupBy("org", "repo").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count(F.when((F.col("state") == "closed") & record_time("$.closed_at").isNotNull(), 1)).alias("closed"),
    )
    med = exact_median(issues, ["org", "repo"], "hours")
    return join_on(counts, med, ["org", "repo"], "left").select(
        "org", "repo", "issues", "closed", F.col("median").alias("median_hours")
    )


def pull_request_merge_stats(latest: DataFrame) -> DataFrame:
    prs = latest.filter(F.col("kind") == "pull_requests").select(
        "org", "repo", F.get_json_object("record", "$.merged_at").alias("merged_at"),
        F.when(record_time("$.merged_at").isNotNull(), _hours("$.merged_at", "$.created_at")).alias("hours"),
    )
    agg = prs.groupBy("org", "repo").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count("merged_at").alias("merged"),
        F.avg("hours").alias("mean_hours_to_merge"),
    )
    return agg.select("org", "repo", "opened", "merged",
                      (F.col("merged") / F.col("opened")).alias("merge_share"), "mean_hours_to_merge")


# Reference SQL (DuckDB dialect, over a view ``api_pages``) stating what
# ``api_fetch_failures`` returns; tests compare the operator with it.

API_FETCH_FAILURES_SQL = """
WITH p AS (
  SELECT kind, org, repo, page, per_page, fetched_at, status,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_array_length(body) END AS n
  FROM api_pages
), f AS (
  SELECT *, max(CASE WHEN page = 1 THEN fetched_at END) OVER (
           PARTITION BY kind, org, repo ORDER BY fetched_at, page
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fetch_time
  FROM p
), s AS (
  SELECT kind, org, repo, fetch_time, count(*) AS pages,
         min(page) FILTER (WHERE status <> 200) AS failed_page,
         arg_min(status, page) FILTER (WHERE status <> 200) AS failed_status,
         bool_and(status = 200 AND n IS NOT NULL) AS all_ok,
         arg_max(n, {'t': fetched_at, 'p': page}) AS last_n,
         arg_max(per_page, {'t': fetched_at, 'p': page}) AS last_per_page
  FROM f WHERE fetch_time IS NOT NULL GROUP BY kind, org, repo, fetch_time
)
SELECT kind, org, repo, fetch_time, CAST(failed_page AS INTEGER) AS failed_page,
       CAST(failed_status AS INTEGER) AS status, pages
FROM s WHERE NOT (all_ok AND last_n < last_per_page)
"""

_EXPORTED_RECORDS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_array_length(body) END AS n
  FROM api_pages
), f AS (
  SELECT *, max(CASE WHEN page = 1 THEN fetched_at END) OVER (
           PARTITION BY kind, org, repo ORDER BY fetched_at, page
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fetch_time
  FROM p
), s AS (
  SELECT kind, org, repo, fetch_time, bool_and(status = 200 AND n IS NOT NULL) AS all_ok,
         fetch_time = max(fetch_time) OVER (PARTITION BY kind, org, repo) AS latest
  FROM f WHERE fetch_time IS NOT NULL GROUP BY kind, org, repo, fetch_time
), chosen AS (
  SELECT f.* FROM f JOIN s ON f.kind = s.kind AND f.org IS NOT DISTINCT FROM s.org
     AND f.repo IS NOT DISTINCT FROM s.repo AND f.fetch_time = s.fetch_time
  WHERE s.latest AND s.all_ok
), records AS (
  SELECT kind, org, repo, unnest(from_json(body, '["json"]')) AS rec FROM chosen
)
"""

COMMITS_PER_AUTHOR_MONTH_SQL = _EXPORTED_RECORDS_SQL + """
SELECT org, repo, TRY_CAST(json_extract(rec, '$.author.id') AS BIGINT) AS author_id,
       CAST(date_trunc('month', TRY_CAST(json_extract_string(rec, '$.commit.author.date') AS TIMESTAMPTZ)) AS DATE) AS month,
       count(DISTINCT json_extract_string(rec, '$.sha')) AS commits
FROM records WHERE kind = 'commits' GROUP BY 1, 2, 3, 4
"""

_COMPLETE_RECORDS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_array_length(body) END AS n
  FROM api_pages
), f AS (
  SELECT *, max(CASE WHEN page = 1 THEN fetched_at END) OVER (
           PARTITION BY kind, org, repo ORDER BY fetched_at, page
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fetch_time
  FROM p
), s AS (
  SELECT kind, org, repo, fetch_time
  FROM f WHERE fetch_time IS NOT NULL GROUP BY kind, org, repo, fetch_time
  HAVING bool_and(status = 200 AND n IS NOT NULL)
     AND arg_max(n, {'t': fetched_at, 'p': page}) < arg_max(per_page, {'t': fetched_at, 'p': page})
), records AS (
  SELECT f.kind, f.org, f.repo, f.fetch_time, unnest(from_json(f.body, '["json"]')) AS rec
  FROM f JOIN s ON f.kind = s.kind AND f.org IS NOT DISTINCT FROM s.org
     AND f.repo IS NOT DISTINCT FROM s.repo AND f.fetch_time = s.fetch_time
), versions AS (
  SELECT kind, org, repo, fetch_time, rec, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS id,
         coalesce(TRY_CAST(json_extract_string(rec, '$.updated_at') AS TIMESTAMPTZ),
                  TRY_CAST(json_extract_string(rec, '$.created_at') AS TIMESTAMPTZ)) AS changed_at
  FROM records WHERE kind IN ('issues', 'pull_requests')
), latest AS (
  SELECT kind, id, arg_max({'org': org, 'repo': repo, 'rec': rec}, {'c': changed_at, 'f': fetch_time}) AS b,
         count(DISTINCT CAST(rec AS VARCHAR)) AS versions
  FROM versions WHERE id IS NOT NULL GROUP BY kind, id
)
"""

LATEST_API_RECORDS_SQL = _COMPLETE_RECORDS_SQL + """
SELECT kind, id, b.org AS org, b.repo AS repo, TRY_CAST(json_extract(b.rec, '$.number') AS BIGINT) AS number,
       json_extract_string(b.rec, '$.state') AS state, json_extract_string(b.rec, '$.updated_at') AS updated_at,
       versions
FROM latest
"""

PULL_REQUEST_MERGE_STATS_SQL = _COMPLETE_RECORDS_SQL + """
, prs AS (
  SELECT b.org AS org, b.repo AS repo, json_extract_string(b.rec, '$.merged_at') AS merged_at,
         (epoch_us(TRY_CAST(json_extract_string(b.rec, '$.merged_at') AS TIMESTAMPTZ))
          - epoch_us(TRY_CAST(json_extract_string(b.rec, '$.created_at') AS TIMESTAMPTZ))) / 3600000000.0 AS hours
  FROM latest WHERE kind = 'pull_requests'
)
SELECT org, repo, count(*) AS opened, count(merged_at) AS merged, count(merged_at) / count(*) AS merge_share,
       avg(hours) FILTER (WHERE merged_at IS NOT NULL) AS mean_hours_to_merge
FROM prs GROUP BY org, repo
"""

ISSUE_RESOLUTION_TIMES_SQL = _COMPLETE_RECORDS_SQL + """
, issues AS (
  SELECT b.org AS org, b.repo AS repo, json_extract_string(b.rec, '$.state') AS state,
         TRY_CAST(json_extract_string(b.rec, '$.closed_at') AS TIMESTAMPTZ) AS closed_at,
         TRY_CAST(json_extract_string(b.rec, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM latest WHERE kind = 'issues'
)
SELECT org, repo, count(*) AS issues,
       count(*) FILTER (WHERE state = 'closed' AND closed_at IS NOT NULL) AS closed,
       median((epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0)
         FILTER (WHERE state = 'closed' AND closed_at IS NOT NULL) AS median_hours
FROM issues GROUP BY org, repo
"""
