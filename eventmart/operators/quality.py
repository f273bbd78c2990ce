"""Data-quality checks. Parquet enforces no constraint, so each check is a query
that returns the violations; an empty result means the data passes.

Every check is one aggregation pass (partial aggregation first, so hot keys
collapse map-side) and returns a small result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.dates import as_date, event_date
from eventmart.functions.objects import object_fields, present
from eventmart.operators.normalize import ENTITY_OBJECT, event_id
from eventmart.sources.archive import require_valid_json
from eventmart.schemas import REQUIRED


def _count_if(cond):
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _unpivot(counts: DataFrame, labels: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one row of named counts into `(entity, column_name, violations)` rows."""
    rows = F.array(*[F.struct(F.lit(e).alias("entity"), F.lit(c).alias("column_name"),
                              F.col(alias).alias("violations")) for e, c, alias in labels])
    return counts.select(F.inline(rows))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """`(column_name, nulls)` for each listed column holding NULLs."""
    counts = df.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (_unpivot(counts, [("", c, c) for c in columns])
            .select("column_name", F.col("violations").alias("nulls"))
            .where(F.col("nulls") > 0))


def check_primary_key(df: DataFrame, key: str = "id") -> DataFrame:
    """`(key, count)` for each key value held by more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: list[str], measure: str = "n_rows") -> DataFrame:
    """`(columns..., n_rows)` for each combination held by more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(measure))
            .where(F.col(measure) > 1))


def type_log_duplicates(type_log: DataFrame) -> DataFrame:
    return check_unique_combination(type_log, ["type", "created_on"])


def _missing_text(c):
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def _faults(parsed: DataFrame) -> dict[tuple[str, str], Column]:
    """What makes a line break a load, by entity and column."""
    ok = ~F.col("bad_json")
    faults = {("line", "json"): F.col("bad_json")}
    event_missing = {
        "id": event_id("id").isNull(),
        "type": _missing_text("type"),
        "actor_id": F.col("actor.id").isNull(),
        "repo_id": F.col("repo.id").isNull(),
        "public": F.col("public").isNull(),
        "created_at": F.col("created_at").isNull(),
    }
    for c, miss in event_missing.items():
        faults["events", c] = ok & miss
    for entity, obj in ENTITY_OBJECT.items():
        is_present = ok & present(parsed, obj)
        for c in REQUIRED[entity]:
            field = f"{obj}.{c}"
            faults[entity, c] = is_present & (F.col(field).isNull() if c == "id" else _missing_text(field))
    return faults


def fault_names(parsed: DataFrame) -> Column:
    """Every reason for which `validate_archive_day` counts a line, as sorted `entity.column_name` texts."""
    return F.array_sort(F.array_compact(F.array(*[
        F.when(fault, F.lit(f"{entity}.{column}")) for (entity, column), fault in _faults(parsed).items()])))


def validate_archive_day(parsed: DataFrame) -> DataFrame:
    """`(entity, column_name, violations)` for what would break a load of the lines.

    `('line', 'json')` counts lines that are not valid JSON. Over the other
    lines, events count NULL, absent or empty required values (an id that is
    not a whole number counts too); users, repos and orgs count them per
    present object. Only non-zero counts are returned.
    """
    faults = _faults(parsed)
    counts = parsed.agg(*[_count_if(fault).alias(f"{e}__{c}") for (e, c), fault in faults.items()])
    return _unpivot(counts, [(e, c, f"{e}__{c}") for e, c in faults]).where(F.col("violations") > 0)


def daily_load_report(parsed: DataFrame) -> DataFrame:
    """One row per archive day: its missing hours, what a load of it stages, and why it is rejected.

    Each day is judged by its own files. A rejected day writes nothing, so its
    counts are 0 and it has no fact days. All days are read in one pass.
    """
    faults = _faults(parsed)
    staged = {"events": event_id("id")} | {
        entity: F.when(present(parsed, obj), F.col(f"{obj}.id")) for entity, obj in ENTITY_OBJECT.items()}
    days = parsed.where(F.col("archive_date").isNotNull()).groupBy("archive_date").agg(
        F.collect_set("archive_hour").alias("hours"),
        F.collect_set(event_date("created_at")).alias("dates"),
        *[F.count_distinct(key).alias(f"staged_{entity}") for entity, key in staged.items()],
        *[_count_if(fault).alias(f"{e}__{c}") for (e, c), fault in faults.items()])
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"{e}__{c}") > 0, F.concat(F.lit(f"{e}.{c}="), F.col(f"{e}__{c}").cast("string")))
        for e, c in faults]))
    days = days.withColumn("violations", F.array_sort(reasons)).withColumn("rejected", F.size("violations") > 0)
    fact_days = F.array_sort(F.array_union(F.array("archive_date"), "dates"))
    return days.select(
        "archive_date",
        F.array_except(F.sequence(F.lit(0), F.lit(23)), "hours").alias("missing_hours"),
        *[F.when(F.col("rejected"), F.lit(0)).otherwise(F.col(f"staged_{e}")).cast("bigint").alias(f"staged_{e}")
          for e in ("events", "users", "repos", "orgs")],
        F.when(F.col("rejected"), F.array().cast("array<date>")).otherwise(fact_days).alias("fact_days"),
        "rejected", "violations")


def batch_violations(batch: DataFrame, entity: str) -> DataFrame:
    """`(entity, column_name, violations)`: NULL required values in a deduplicated batch."""
    cols = REQUIRED[entity]
    counts = batch.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(counts, [(entity, c, c) for c in cols]).where(F.col("violations") > 0)


def duplicate_ids(parsed: DataFrame) -> DataFrame:
    """`(id, lines)`: event ids found on two or more lines of the archive given."""
    valid = require_valid_json(parsed)
    return (valid.select(event_id("id").alias("id")).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") > 1))


def off_day_archive_events(parsed: DataFrame, day: str | dt.date) -> DataFrame:
    """`(id, created_on, archive_hour)`: events of `day`'s files dated on another UTC day.

    `archive_hour` is the earliest hour file holding the event.
    """
    valid = require_valid_json(parsed)
    dated = valid.select(event_id("id").alias("id"), event_date("created_at").alias("created_on"),
                         "archive_hour")
    return (dated.where(F.col("created_on") != F.lit(as_date(day)))
            .groupBy("id").agg(F.min("created_on").alias("created_on"),
                               F.min("archive_hour").alias("archive_hour")))


def dimension_versions_in_day(parsed: DataFrame) -> DataFrame:
    """`(entity, id, versions)`: ids seen with two or more distinct field tuples.

    One pass: every present actor, repo and org object becomes an
    `(entity, id, version)` row, the version being its fields as JSON text
    (after empty text became NULL). Distinct versions are found by grouping,
    which Spark combines map-side, so a hot id never sends its raw rows to
    one task.
    """
    valid = require_valid_json(parsed)
    objects = []
    for entity, label in (("users", "user"), ("repos", "repo"), ("orgs", "org")):
        obj = ENTITY_OBJECT[entity]
        fields = object_fields(valid, obj)
        objects.append(F.when(present(valid, obj), F.struct(
            F.lit(label).alias("entity"), F.col(f"{obj}.id").alias("id"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("version"))))
    rows = valid.select(F.explode(F.array(*objects)).alias("o")).where(F.col("o").isNotNull())
    return (rows.select("o.*").distinct().groupBy("entity", "id")
            .agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1))


def dangling_references(facts: DataFrame, users: DataFrame, repos: DataFrame,
                        orgs: DataFrame) -> DataFrame:
    """`(ref_column, ref_id, events)`: fact references with no dimension row.

    One scan of the facts counts every reference (three grouping sets), so
    each anti-join sees one row per distinct id rather than one per event.
    """
    counts = (facts.groupingSets([["actor_id"], ["repo_id"], ["org_id"]], "actor_id", "repo_id", "org_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.when(F.grouping("actor_id") == 0, F.lit("actor_id"))
                   .when(F.grouping("repo_id") == 0, F.lit("repo_id"))
                   .otherwise(F.lit("org_id")).alias("ref_column")))
    refs = counts.select("ref_column", F.coalesce("actor_id", "repo_id", "org_id").alias("ref_id"),
                         "events").where(F.col("ref_id").isNotNull())
    known = None
    for column, dim in (("actor_id", users), ("repo_id", repos), ("org_id", orgs)):
        ids = dim.select(F.lit(column).alias("ref_column"), F.col("id").alias("ref_id"))
        known = ids if known is None else known.unionByName(ids)
    return refs.join(known, ["ref_column", "ref_id"], "left_anti").select("ref_column", "ref_id", "events")


def archive_file_stats(parsed: DataFrame) -> DataFrame:
    """Per archive file: lines, unreadable lines, distinct events, off-day events.

    One parse feeds two chained aggregations: per file and event id first
    (unreadable lines and lines without an id share a NULL id), then per file.
    """
    readable_id = F.when(~F.col("bad_json"), F.col("id"))
    off_day = (event_date("created_at") != F.col("archive_date")).cast("int")
    per_event = parsed.groupBy("archive_file", "archive_date", "archive_hour",
                               readable_id.alias("event")).agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("bad_json")).alias("bad"),
        F.max(off_day).alias("off_day"))
    return per_event.groupBy("archive_file", "archive_date", "archive_hour").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("bad").cast("bigint").alias("bad_lines"),
        F.count("event").cast("bigint").alias("distinct_events"),
        F.sum(F.when(F.col("event").isNotNull(), F.coalesce("off_day", F.lit(0))).otherwise(F.lit(0)))
        .cast("bigint").alias("off_day_events"))


def type_log_drift(facts: DataFrame, type_log: DataFrame) -> DataFrame:
    """`(type, created_on, log_count, fact_count)` where the log and a recount disagree.

    The range is the facts' first to last UTC day. The recount is per type
    and day, so it is small however large the facts are; only the two bounds
    are brought to the driver.
    """
    recount = (facts.groupBy("type", event_date("created_at").alias("created_on"))
               .agg(F.count(F.lit(1)).alias("fact_count")))
    bounds = facts.agg(event_date(F.min("created_at")).alias("lo"), event_date(F.max("created_at")).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return recount.select("type", "created_on", F.lit(0).cast("bigint").alias("log_count"),
                              "fact_count").limit(0)
    logged = (type_log.where(F.col("created_on").between(F.lit(bounds.lo), F.lit(bounds.hi)))
              .groupBy("type", "created_on")
              .agg(F.sum("cnt_event_type").cast("bigint").alias("log_count")))
    both = logged.join(recount, ["type", "created_on"], "full_outer")
    return (both.select("type", "created_on",
                        F.coalesce("log_count", F.lit(0)).cast("bigint").alias("log_count"),
                        F.coalesce("fact_count", F.lit(0)).cast("bigint").alias("fact_count"))
            .where(F.col("log_count") != F.col("fact_count")))

