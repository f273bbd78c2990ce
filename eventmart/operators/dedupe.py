"""One row per key: facts by event id, dimensions by their id with the latest version.

Both are plain aggregations, so Spark combines map-side before the shuffle:
a user who acts in a third of all events still sends one row per map task,
not a third of the day, to the reducer that owns its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_events(flat: DataFrame) -> DataFrame:
    """One fact per event id. Copies of an event agree, so any copy may survive."""
    return flat.dropDuplicates(["id"])


def dedupe_dimension(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per `id`, taken whole from the line of the latest event.

    "Latest" is the largest `(created_at, event_id)`. The winner's NULLs win
    too: no field is filled in from an older version.
    """
    fields = [c for c in columns if c != "id"]
    latest = F.max(F.struct(F.col("created_at"), F.col("event_id"),
                            *[F.col(c) for c in fields])).alias("_v")
    return rows.groupBy("id").agg(latest).select("id", *[F.col(f"_v.{c}").alias(c) for c in fields])
