"""Work in repositories: labels, contributors, open issues and answers to them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.json_records import array_elements
from shopscope.operators.api import join_on, latest_versions, record_time, record_versions, scan_api_pages
from shopscope.session import checkpointed

# The object of a record that names who made it.
PERSON = {"commits": "author", "issues": "user", "issue_comments": "user", "commit_comments": "user", "pull_requests": "user"}


def _text(path: str, of: str = "record") -> Column:
    return F.get_json_object(of, path)


def _number(path: str, of: str = "record") -> Column:
    return _text(path, of).try_cast("bigint")


def issue_labels(latest: DataFrame) -> DataFrame:
    """One row per issue and label id; of labels with the same id the issue's first one counts."""
    issues = latest.filter("kind = 'issues'").select(F.col("id").alias("issue_id"), "org", "repo", "number", _text("$.labels").alias("labels"))
    each = issues.select("issue_id", "org", "repo", "number", F.posexplode(array_elements("labels")).alias("place", "label"))
    named = each.withColumn("label_id", _number("$.id", "label")).filter("label_id IS NOT NULL")
    first = named.groupBy("issue_id", "label_id", "org", "repo", "number").agg(F.min(F.struct("place", _text("$.name", "label").alias("name"))).alias("first"))
    return first.select("issue_id", "label_id", "org", "repo", "number", F.col("first.name").alias("label_name"))


def member_contributions(pages: DataFrame) -> DataFrame:
    """What each member and each outside contributor added to an organization's repositories.

    A record counts once however often it was fetched, a commit once per repository.
    Records that name nobody count for nobody. Members are those of the latest complete
    list; who has left still shows with their records.
    """
    records = checkpointed(scan_api_pages(pages).filter(F.col("org").isNotNull() & F.col("kind").isin("members", *PERSON)))
    lists = records.filter("kind = 'members'")
    latest = lists.groupBy("org").agg(F.max("fetch_time").alias("fetch_time"))
    members = lists.join(latest, ["org", "fetch_time"]).select("org", "kind", _number("$.id").alias("user_id"), _text("$.login").alias("login"))

    person = lambda field: F.coalesce(*[F.when(F.col("kind") == kind, _text(f"$.{name}.{field}")) for kind, name in PERSON.items()])
    item = F.when(F.col("kind") == "commits", F.struct("repo", _text("$.sha").alias("key"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("repo"), _text("$.id").alias("key")))
    made = records.filter("kind <> 'members'").select("org", "kind", person("id").try_cast("bigint").alias("user_id"), person("login").alias("login"), item.alias("item"))
    items = made.unionByName(members, allowMissingColumns=True).filter("user_id IS NOT NULL")
    once = items.groupBy("org", "user_id", "kind", "item").agg(F.min("login").alias("login"))
    count = lambda kind: F.count(F.when((F.col("kind") == kind) & F.col("item.key").isNotNull(), 1)).alias(kind)
    return once.groupBy("org", "user_id").agg(
        F.min("login").alias("login"), F.max(F.col("kind") == "members").alias("member"), *[count(kind) for kind in PERSON])


def _issues(pages: DataFrame) -> DataFrame:
    return latest_versions(record_versions(pages)).filter("kind = 'issues'").withColumn("created_at", record_time("$.created_at"))


def open_issue_backlog(pages: DataFrame, as_of: date | str = "2024-01-01") -> DataFrame:
    """Issues opened, closed and still open for each repository and week (by its Monday), quiet weeks included."""
    today = F.to_timestamp(F.lit(str(as_of)))
    week = lambda time: F.to_date(F.date_trunc("week", time))
    closed = F.when(
        (F.col("state") == "closed") & record_time("$.closed_at").isNotNull(), F.greatest("created_at", record_time("$.closed_at")))
    issues = _issues(pages).select("org", "repo", "created_at", closed.alias("closed_at")).filter(F.col("created_at") < today)
    events = issues.select("org", "repo", F.inline(F.array(
        F.struct(week(F.col("created_at")).alias("week"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(week(F.when(F.col("closed_at") < today, F.col("closed_at"))).alias("week"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).filter("week IS NOT NULL")
    counts = checkpointed(events.groupBy("org", "repo", "week").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    last = week(today - F.expr("INTERVAL 1 MICROSECOND"))
    weeks = counts.groupBy("org", "repo").agg(F.min("week").alias("first")).select(
        "org", "repo", F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    every = join_on(weeks, counts, ["org", "repo", "week"], "left").fillna(0, ["opened", "closed"])
    so_far = Window.partitionBy("org", "repo").orderBy("week")  # one row for each week of the calendar
    return every.select("org", "repo", "week", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_issues"))


def issue_response_times(pages: DataFrame) -> DataFrame:
    """How long each issue waited for the first comment by somebody else.

    Comments name their issue by the number at the end of its address. Comments without
    a known author answer nothing, nor do those from before the issue.
    """
    issues = checkpointed(_issues(pages).select(F.col("id").alias("issue_id"), "org", "repo", "number", "created_at", _number("$.user.id").alias("asked_by")))
    comments = scan_api_pages(pages).filter("kind = 'issue_comments'").select(
        "org", "repo", F.regexp_extract(_text("$.issue_url"), r"([^/]+)/*$", 1).try_cast("bigint").alias("number"),
        record_time("$.created_at").alias("answered_at"), _number("$.id").alias("comment_id"), _number("$.user.id").alias("answered_by"))
    by_others = F.col("answered_by").isNotNull() & ~F.col("answered_by").eqNullSafe(F.col("asked_by"))
    answers = join_on(comments, issues, ["org", "repo", "number"]).filter(by_others & (F.col("answered_at") >= F.col("created_at"))).groupBy("issue_id").agg(
        F.count_distinct("comment_id").alias("answers"), F.min(F.struct("answered_at", "comment_id", "answered_by")).alias("first"))
    wait = (F.unix_micros("first.answered_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return issues.join(answers, "issue_id", "left").select(
        "issue_id", "org", "repo", "number", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.col("first.answered_at").cast("timestamp_ntz").alias("first_answer"), F.col("first.answered_by").alias("answered_by"), wait.alias("wait_hours"))
