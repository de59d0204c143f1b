"""A Spark data source for the code forge's REST API.

``spark.read.format("forge_api")`` fetches commits, issues or repository
metadata for a list of repositories.  Each repository is one input partition,
so repositories are fetched in parallel on executors and no document passes
through the Spark driver.  List endpoints are followed page by page through the
``Link: <...>; rel="next"`` header; query parameters go with the first request
only (the next links carry them).

Options:

- ``kind``: ``commits``, ``issues`` or ``repos``
- ``repos``: comma-separated ``owner/name`` keys
- ``since`` / ``until``: ISO-8601 bounds sent as query parameters (not for repos)
- ``base_url``: API root, default ``https://api.forge.example``
- ``per_page``: page size, default 100
- ``token_env``: environment variable holding a bearer token, default ``FORGE_TOKEN``
  (read on the executor, never passed as an option that could be logged)
- ``missing``: ``skip`` (default), ``report`` or ``fail`` for repositories that answer 404;
  ``report`` gives one row of kind ``missing`` without a document
- ``max_retries``: retries on rate limiting (429, or 403 with no remaining quota)
- ``transport``: ``module:callable`` taking the options and returning a function
  ``(url, params, headers) -> (status, headers, body)``; defaults to ``urllib``

Rows: ``repo string, kind string, doc string, fetched_at timestamp``.  For
commits and issues ``doc`` gets a ``repo`` key naming the repository.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import re
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "repo string, kind string, doc string, fetched_at timestamp"
ENDPOINTS = {"commits": "/repos/{repo}/commits", "issues": "/repos/{repo}/issues", "repos": "/repos/{repo}"}
_NEXT = re.compile(r'<([^>]+)>\s*;\s*rel="next"')


class ForgeApiError(RuntimeError):
    pass


def urllib_transport(options: dict | None = None):
    """The default transport: a plain HTTPS GET with ``urllib``."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def get(url, params, headers):
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        req = urllib.request.Request(full, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=60) as resp:
                return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers.items()), err.read().decode("utf-8", "replace")

    return get


def load_transport(spec: str | None, options: dict):
    """Build the transport named by ``module:callable`` (called with the reader options)."""
    if not spec:
        return urllib_transport(options)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)(options)


def next_link(headers: dict) -> str | None:
    link = next((v for k, v in headers.items() if k.lower() == "link"), None)
    m = _NEXT.search(link or "")
    return m.group(1) if m else None


def _rate_limited(status: int, headers: dict) -> bool:
    remaining = next((v for k, v in headers.items() if k.lower() == "x-ratelimit-remaining"), None)
    return status == 429 or (status == 403 and remaining == "0")


class RepoPartition(InputPartition):
    def __init__(self, repo: str):
        self.repo = repo


class ForgeApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.kind = options.get("kind", "commits")
        if self.kind not in ENDPOINTS:
            raise ForgeApiError(f"unknown kind {self.kind!r}")
        self.repos = [r.strip() for r in options.get("repos", "").split(",") if r.strip()]

    def partitions(self):
        return [RepoPartition(r) for r in self.repos]

    def _params(self) -> dict:
        if self.kind == "repos":
            return {}
        params = {"per_page": int(self.options.get("per_page", 100))}
        for key in ("since", "until"):
            if self.options.get(key):
                params[key] = self.options[key]
        if self.kind == "issues":
            params["state"] = "all"
        return params

    def read(self, partition: RepoPartition):
        get = load_transport(self.options.get("transport"), self.options)
        base = self.options.get("base_url", "https://api.forge.example").rstrip("/")
        headers = {"Accept": "application/json"}
        token = os.environ.get(self.options.get("token_env", "FORGE_TOKEN"))
        if token:
            headers["Authorization"] = f"Bearer {token}"
        retries = int(self.options.get("max_retries", 3))
        url = base + ENDPOINTS[self.kind].format(repo=partition.repo)
        params = self._params()
        while url:
            status, resp_headers, body = get(url, params, headers)
            attempt = 0
            while _rate_limited(status, resp_headers) and attempt < retries:
                attempt += 1
                time.sleep(min(2 ** attempt, 60))
                status, resp_headers, body = get(url, params, headers)
            if status == 404 and self.options.get("missing", "skip") != "fail":
                if self.options.get("missing") == "report":
                    yield (partition.repo, "missing", None, dt.datetime.now(dt.timezone.utc))
                return
            if status != 200:
                raise ForgeApiError(f"{partition.repo}: HTTP {status} for {url}")
            fetched = dt.datetime.now(dt.timezone.utc)
            data = json.loads(body)
            items = data if isinstance(data, list) else [data]
            for item in items:
                if self.kind != "repos" and isinstance(item, dict):
                    item["repo"] = partition.repo
                yield (partition.repo, self.kind, json.dumps(item, ensure_ascii=False), fetched)
            url, params = next_link(resp_headers), None


class ForgeApiDataSource(DataSource):
    @classmethod
    def name(cls):
        return "forge_api"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ForgeApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(ForgeApiDataSource)
