"""Declared schemas of every table the warehouse reads or writes.

Schemas are fixed: nothing is inferred from the data, so a changed archive
format shows up as NULLs that the quality checks report instead of as a
silently different table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Nested objects of one archived event. `payload` is left out of the read
# schema, so the parser never materialises it.
ACTOR = _struct(("id", _L), ("login", _S), ("display_login", _S), ("gravatar_id", _S),
                ("url", _S), ("avatar_url", _S))
REPO = _struct(("id", _L), ("name", _S), ("url", _S))
ORG = _struct(("id", _L), ("login", _S), ("gravatar_id", _S), ("url", _S), ("avatar_url", _S))

# One archived event as parsed from its JSON line. The event id is read as
# text because the archive quotes it; a bare number is kept as its digits.
RAW_EVENT = _struct(
    ("id", _S), ("type", _S), ("actor", ACTOR), ("repo", REPO), ("org", ORG),
    ("public", T.BooleanType()), ("created_at", T.TimestampType()),
)

# Flat warehouse tables, in their column order.
EVENTS = _struct(("id", _L), ("type", _S), ("actor_id", _L), ("repo_id", _L),
                 ("public", T.BooleanType()), ("created_at", T.TimestampType()), ("org_id", _L))
USERS = ACTOR
REPOS = REPO
ORGS = ORG

EVENT_COLUMNS = EVENTS.fieldNames()
USER_COLUMNS = USERS.fieldNames()
REPO_COLUMNS = REPOS.fieldNames()
ORG_COLUMNS = ORGS.fieldNames()

# Columns that must never be NULL, per table.
REQUIRED = {
    "events": ["id", "type", "actor_id", "repo_id", "public", "created_at"],
    "users": ["id", "login", "url"],
    "repos": ["id", "name", "url"],
    "orgs": ["id", "login", "url"],
}

DIMENSION_COLUMNS = {"users": USER_COLUMNS, "repos": REPO_COLUMNS, "orgs": ORG_COLUMNS}

# Daily event counts per type.
TYPE_LOG = T.StructType([T.StructField("type", _S), T.StructField("created_on", T.DateType()),
                         T.StructField("cnt_event_type", _L)])

# Landing CSVs carry the flat tables as text; `org_id` arrives as text and is
# converted on staging.
LANDED_EVENTS = _struct(("id", _L), ("type", _S), ("actor_id", _L), ("repo_id", _L),
                        ("public", T.BooleanType()), ("created_at", T.TimestampType()),
                        ("org_id", _S))
