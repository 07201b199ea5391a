"""Reading all repositories of all organizations, with one outcome for each resource.

The stored pages answer as the API did when each resource was last fetched. A
resource is read page by page. It is ``complete`` at the first page with fewer
records than asked for, ends in ``error`` at an answer that holds no records, and is
``broken`` where no answer came. A failed resource loses its own records and no
others; only the repositories of a complete list are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.json_records import reshape_records
from shopscope.operators.api import RESOURCE, join_on, page_fetches, page_records, present
from shopscope.session import checkpointed

REPOSITORY_KINDS = ("commits", "issues", "issue_comments", "commit_comments", "pull_requests")
BAD_GATEWAY = 502  # stored for a connection that broke before the API answered


def latest_answers(pages: DataFrame) -> DataFrame:
    """The pages (without bodies) of each resource's latest fetch, one row per page."""
    fetched = page_fetches(pages)
    latest = fetched.groupBy(*RESOURCE).agg(F.max("fetch_time").alias("fetch_time"))
    kept = join_on(fetched, latest, RESOURCE + ["fetch_time"], "left_semi")
    answer = F.max(F.struct("fetched_at", "status", "per_page", "n_records")).alias("answer")
    return kept.groupBy(*RESOURCE, "page").agg(answer).select(*RESOURCE, "page", "answer.*")


def read_resources(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """``kind, org, repo, outcome, pages`` for each requested resource; ``pages`` counts the failed request too."""
    next_page = answers.select(*RESOURCE, (F.col("page") - 1).alias("page"), F.lit(True).alias("continued"))
    outcome = F.when(F.col("status") == BAD_GATEWAY, "broken").when(
        (F.col("status") != 200) | F.col("n_records").isNull(), "error").when(F.col("n_records") < F.col("per_page"), "complete")
    end = F.when(outcome.isNotNull(), F.struct("page", outcome.alias("outcome"))).when(
        F.col("continued").isNull(), F.struct((F.col("page") + 1).alias("page"), F.lit("broken").alias("outcome")))
    ends = join_on(answers, next_page, RESOURCE + ["page"], "left").groupBy(*RESOURCE).agg(F.min(end).alias("end"))
    return join_on(requests, ends, RESOURCE, "left").select(
        *RESOURCE, F.coalesce("end.outcome", F.lit("broken")).alias("outcome"), F.coalesce("end.page", F.lit(1)).cast("bigint").alias("pages"))


def complete_pages(answers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The pages whose records are kept."""
    complete = outcomes.filter("outcome = 'complete'").select(*RESOURCE, "pages")
    return join_on(answers, complete, RESOURCE).filter("page <= pages").drop("pages")


def records_of(pages: DataFrame, kept: DataFrame) -> DataFrame:
    keys = [*RESOURCE, "page", "fetched_at"]
    return join_on(page_records(pages), kept.select(*keys), keys, "left_semi")


def crawl_repositories(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What became of each resource, and the flat records of the complete ones."""
    answers = checkpointed(latest_answers(pages))
    lists = pages.filter("org IS NOT NULL").select(F.lit("repositories").alias("kind"), "org", F.lit(None).cast("string").alias("repo")).distinct()
    listed = checkpointed(read_resources(answers, lists))
    name = F.get_json_object("record", "$.name")
    repositories = records_of(pages.filter("kind = 'repositories'"), complete_pages(answers, listed)).select("org", name.alias("repo"))
    wanted = repositories.filter("repo IS NOT NULL").distinct().select(
        F.explode(F.array(*map(F.lit, REPOSITORY_KINDS))).alias("kind"), "org", "repo")
    outcomes = checkpointed(listed.unionByName(read_resources(answers, wanted)))
    kept = complete_pages(answers, outcomes)
    counts = kept.groupBy(*RESOURCE).agg(F.sum("n_records").alias("records"))
    report = join_on(outcomes, counts, RESOURCE, "left").select(*RESOURCE, "outcome", "pages", F.coalesce("records", F.lit(0)).alias("records"))
    flat = reshape_records("record", "kind", prune=True, flatten=True)
    return report, records_of(pages, kept).select(*RESOURCE, present(flat).alias("record"))
