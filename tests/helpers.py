"""Small invented inputs for the semantic tests. All ids, names and URLs are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from eventmart.schemas import EVENTS
from eventmart.sources.warehouse import Warehouse


def event_line(eid, etype="PushEvent", actor=1, repo=10, created="2024-03-01T10:00:00Z",
               org="absent", login=None, repo_name=None, avatar="keep", extra=None) -> str:
    """One archive JSON line (invented)."""
    obj = {"id": str(eid), "type": etype}
    if actor is not None:
        a = {"id": actor, "login": login or f"user-{actor}", "display_login": login or f"user-{actor}",
             "gravatar_id": "", "url": f"https://example.test/u/{actor}",
             "avatar_url": f"https://example.test/a/{actor}"}
        if avatar is None:
            a["avatar_url"] = None
        obj["actor"] = a
    if repo is not None:
        obj["repo"] = {"id": repo, "name": repo_name or f"owner/repo-{repo}",
                       "url": f"https://example.test/r/{repo}"}
    obj["payload"] = {"size": 1}
    obj["public"] = True
    obj["created_at"] = created
    if org == "null":
        obj["org"] = None
    elif org == "empty":
        obj["org"] = {}
    elif isinstance(org, int):
        obj["org"] = {"id": org, "login": f"org-{org}", "gravatar_id": "",
                      "url": f"https://example.test/o/{org}", "avatar_url": None}
    if extra:
        obj.update(extra)
    return json.dumps(obj)


def write_archive(spark: SparkSession, path: str, rows: list[tuple[str, str]]) -> str:
    """Write `(archive_file, line)` rows as a Parquet archive table."""
    spark.createDataFrame(rows, "archive_file string, line string").coalesce(1) \
        .write.mode("overwrite").parquet(path)
    return path


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def facts_frame(spark: SparkSession, rows: list[tuple]):
    """Fact rows `(id, type, actor_id, repo_id, created_at text)`; public, no org."""
    data = [(i, t, a, r, True, ts(c), None) for i, t, a, r, c in rows]
    return spark.createDataFrame(data, EVENTS)


def warehouse_with(spark: SparkSession, root: str, facts, users=None, repos=None, orgs=None) -> Warehouse:
    from eventmart.sources.warehouse import TABLE_SCHEMAS
    wh = Warehouse(spark, root)
    wh.write_table("events", facts)
    for name, df in (("users", users), ("repos", repos), ("orgs", orgs)):
        wh.write_table(name, df if df is not None else spark.createDataFrame([], TABLE_SCHEMAS[name]))
    return wh
