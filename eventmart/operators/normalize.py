"""Flatten parsed archive events into the fact row and the three dimension rows.

All of it is projection: one pass over the parsed lines, no shuffle. Empty
text becomes NULL on the way, as the warehouse has always stored it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.objects import blank_to_null, object_fields, present

ENTITY_OBJECT = {"users": "actor", "repos": "repo", "orgs": "org"}


def event_id(column: str = "id"):
    """The event id text as a 64-bit integer; text that is not one gives NULL."""
    return blank_to_null(F.col(column)).try_cast("bigint")


def flatten_events(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One seven-column fact row per parsed line; the payload is already gone.

    `org_id` is NULL when the org is absent, null or `{}`. An event without
    actor or repo gets a NULL `actor_id` or `repo_id`, which the quality checks
    report. `carry` names extra columns to keep (such as `archive_hour`).
    """
    return parsed.select(
        event_id("id").alias("id"),
        blank_to_null(F.col("type")).alias("type"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("public"),
        F.col("created_at"),
        F.col("org.id").alias("org_id"),
        *carry,
    )


def extract_entity(parsed: DataFrame, entity: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One dimension row per line whose object is present, with its event's id and time.

    Repeated lines give repeated rows; `dedupe_dimension` keeps the latest.
    """
    name = ENTITY_OBJECT[entity]
    return (parsed.where(present(parsed, name))
            .select(*object_fields(parsed, name),
                    event_id("id").alias("event_id"), F.col("created_at"), *carry))


def extract_users(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return extract_entity(parsed, "users", carry)


def extract_repos(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return extract_entity(parsed, "repos", carry)


def extract_orgs(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return extract_entity(parsed, "orgs", carry)



def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of `schema`, converted from whatever `df` holds (often text).

    Empty text becomes NULL first; a value that does not convert becomes NULL
    rather than failing the job, so the quality checks can report it.
    """
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(df.schema[f.name].dataType, T.StringType):
            c = blank_to_null(c)
        out.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack batches that share column names, in any column order."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
