"""The history of names, which the dimensions overwrite.

A name's time of validity is an unbroken run of sightings of it. A user who is
in a tenth of all events has far too many sightings to order in one task, so
each minute is ordered on its own first and keeps only the sightings at which
the name differs from the one before. What is left per id, at most a row per
minute and change, is then ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.objects import blank_to_null
from eventmart.operators.normalize import ENTITY_OBJECT, event_id

#: The column that names an entity, and what its rows are called in the history.
NAME_COLUMN = {"users": ("user", "login"), "repos": ("repo", "name"), "orgs": ("org", "login")}


def name_sightings(parsed: DataFrame) -> DataFrame:
    """`(entity, id, name, created_at, event_id)`: every named actor, repo and org of the readable lines."""
    seen = [F.struct(F.lit(label).alias("entity"), F.col(f"{ENTITY_OBJECT[e]}.id").alias("id"),
                     blank_to_null(F.col(f"{ENTITY_OBJECT[e]}.{column}")).alias("name"))
            for e, (label, column) in NAME_COLUMN.items()]
    rows = parsed.where(~F.col("bad_json")).select(F.inline(F.array(*seen)), "created_at", event_id("id").alias("event_id"))
    return rows.dropna()


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose name differs from that of the row before them within `keys`."""
    before = F.lag("name").over(Window.partitionBy(*keys).orderBy("created_at", "event_id", "name"))
    return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("name"))).drop("before")


def name_history(parsed: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """`(entity, id, version, name, valid_from, valid_to)`: one row per unbroken run of one name.

    Sightings are ordered by event time, then event id; the name in the `stored`
    dimension precedes them, with no time. Repeated lines change nothing, and a
    name taken up again is a new version. Names that share an event's time and
    id are taken in alphabetical order.
    """
    rows = name_sightings(parsed)
    for entity, (label, column) in NAME_COLUMN.items():
        known = stored[entity].select(F.lit(label).alias("entity"), "id", blank_to_null(F.col(column)).alias("name")).dropna()
        rows = rows.unionByName(known.distinct(), allowMissingColumns=True)
    runs = _changes(_changes(rows.withColumn("minute", F.date_trunc("minute", "created_at")), "entity", "id", "minute"), "entity", "id")
    order = Window.partitionBy("entity", "id").orderBy("created_at", "event_id", "name")
    return runs.select("entity", "id", F.row_number().over(order).alias("version"), "name", F.col("created_at").alias("valid_from"),
                       F.lead("created_at").over(order).alias("valid_to"))
