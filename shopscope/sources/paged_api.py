"""A Spark data source that reads a paged JSON API, one task per repository.

``spark.read.format("paged_api")`` returns rows shaped like the stored
``api_pages`` table (kind, org, repo, page, per_page, fetched_at, status, body):
each resource is read page by page until a page holds fewer records than were
asked for, or a request fails, which ends that resource. Repositories are
independent, so each becomes its own input partition and is fetched by its own
task; nothing passes through the driver except the list of repositories.

A list of repositories that breaks off is not taken for the whole: its pages are
returned, as kind ``repositories``, and none of its repositories is read.

Options: ``kind`` (one of ``ENDPOINTS``), ``org``, ``repos`` (comma-separated, or
``all`` to list the organization's repositories first), ``base_url``,
``per_page`` (default 100), ``params`` (extra query text) and ``token``. A
``base_url`` starting with ``file:`` reads a stored mirror of the API instead,
one file per page at ``<endpoint>/page-<n>.json``; a missing file is a 404.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from http.client import HTTPException

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from shopscope.functions.json_records import json_parts

# Resource kinds and their endpoints.
ENDPOINTS = {
    "commits": "repos/{org}/{repo}/commits",
    "issues": "repos/{org}/{repo}/issues",
    "issue_comments": "repos/{org}/{repo}/issues/comments",
    "commit_comments": "repos/{org}/{repo}/comments",
    "pull_requests": "repos/{org}/{repo}/pulls",
    "repositories": "orgs/{org}/repos",
    "members": "orgs/{org}/members",
    "organizations": "user/organizations",
}
ORG_LEVEL = {"repositories", "members", "organizations"}

SCHEMA = ("kind string, org string, repo string, page int, per_page int, "
          "fetched_at timestamp_ntz, status int, body string")


def fetch_page(base_url: str, endpoint: str, page: int, per_page: int, params: str = "",
               token: str | None = None) -> tuple[int, str]:
    """(status, body text) of one page request."""
    if base_url.startswith("file:"):
        root = urllib.parse.urlparse(base_url).path
        path = os.path.join(root, endpoint, f"page-{page}.json")
        if not os.path.exists(path):
            return 404, json.dumps({"message": "Not Found"})
        with open(path, encoding="utf-8") as f:
            return 200, f.read()
    query = f"per_page={per_page}&page={page}" + (f"&{params}" if params else "")
    req = urllib.request.Request(f"{base_url.rstrip('/')}/{endpoint}?{query}")
    req.add_header("Accept", "application/json")
    if token:
        req.add_header("Authorization", f"token {token}")
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (OSError, HTTPException, ValueError) as err:  # no connection, or a body that is cut or no text:
        return 0, str(err)  # this resource fails, not the job


def fetch_resource(kind, org, repo, base_url, per_page, params="", token=None):
    """All page rows of one resource, stopping at a short page or a failed request."""
    endpoint = ENDPOINTS[kind].format(org=org, repo=repo)
    page = 1
    while True:
        status, body = fetch_page(base_url, endpoint, page, per_page, params, token)
        yield (kind, org if kind != "organizations" else None, repo, page, per_page,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body)
        if status != 200:
            return
        records = json_parts(body)
        if records is None or len(records) < per_page:
            return
        page += 1


class ResourcePartition(InputPartition):
    """A repository to read, or the pages of a repository list that broke off."""

    def __init__(self, repo: str | None, failed_list: list[tuple] | None = None):
        super().__init__(repo)
        self.repo, self.failed_list = repo, failed_list


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.kind = options["kind"].strip().lower()
        if self.kind not in ENDPOINTS:
            raise ValueError(f"unknown kind {self.kind!r}; expected one of {sorted(ENDPOINTS)}")
        self.org = options.get("org")
        self.base_url = options["base_url"]
        self.per_page = int(options.get("per_page", 100))
        self.params = options.get("params", "")
        self.token = options.get("token")
        self.repos = options.get("repos", "")

    def partitions(self):
        if self.kind in ORG_LEVEL:
            return [ResourcePartition(None)]
        if self.repos.strip().lower() != "all":
            return [ResourcePartition(r.strip()) for r in self.repos.split(",") if r.strip()]
        pages = list(fetch_resource("repositories", self.org, None, self.base_url, self.per_page, "", self.token))
        lists = [json_parts(body) if status == 200 else None for *_, status, body in pages]
        if None in lists:
            return [ResourcePartition(None, pages)]
        records = [json.loads(record) for page in lists for _, record in page]
        return [ResourcePartition(r["name"]) for r in records if isinstance(r, dict) and r.get("name")]

    def read(self, partition: ResourcePartition):
        if partition.failed_list:
            yield from partition.failed_list
            return
        rows = list(fetch_resource(self.kind, self.org, partition.repo, self.base_url, self.per_page,
                                   self.params, self.token))
        yield from rows


class PagedApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("paged_api")`` available in this session."""
    spark.dataSource.register(PagedApiSource)
