"""End-to-end jobs: daily load and models, monthly close, staging, backfills.

Each job is a plain function over a `Warehouse` and a day; none schedules
or retries anything. Every step can be rerun: a day is replaced, never
appended, and logs merge by key.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import dates
from eventmart.functions.objects import present
from eventmart.operators import activity as A
from eventmart.operators import maintenance as W
from eventmart.operators import normalize as N
from eventmart.operators import quality as Q
from eventmart.operators.dedupe import dedupe_dimension, dedupe_events
from eventmart.plans import models as M
from eventmart.schemas import DIMENSION_COLUMNS, EVENT_COLUMNS, EVENTS
from eventmart.sources import landing
from eventmart.sources.archive import ArchiveSource, missing_hours, parse_lines
from eventmart.sources.warehouse import Warehouse

log = logging.getLogger("eventmart")

LOG_KEYS = {
    "type_log": ["type", "created_on"],
    "top_repos_daily_log": ["repo_id", "created_on"],
    "top_users_daily_log": ["actor_id", "created_on"],
    "top_repos_monthly_log": ["repo_id", "created_month"],
    "top_users_monthly_log": ["actor_id", "created_month"],
}


class LoadRejected(RuntimeError):
    """A day's input would break the warehouse; nothing was written."""

    def __init__(self, day, violations):
        self.day = day
        self.violations = violations
        super().__init__(f"archive day {day} rejected: {violations}")


@dataclass
class DayLoad:
    day: dt.date
    missing_hours: list[int]
    touched_days: list[dt.date] = field(default_factory=list)


# Batches of one archive day.
def day_batches(parsed: DataFrame) -> dict[str, DataFrame]:
    """Deduplicated events, users, repos and orgs of parsed archive lines."""
    out = {"events": dedupe_events(N.flatten_events(parsed))}
    for entity, columns in DIMENSION_COLUMNS.items():
        out[entity] = dedupe_dimension(N.extract_entity(parsed, entity), columns)
    return out


def check_day(parsed: DataFrame, batches: dict[str, DataFrame]) -> list[tuple]:
    """Everything that rejects a day: bad JSON, NULL required fact values, NULL
    required values in the dimension batches. Returns the violations found,
    computed in one job."""
    found = Q.validate_archive_day(parsed).where(F.col("entity").isin("line", "events"))
    for entity in DIMENSION_COLUMNS:
        found = found.unionByName(Q.batch_violations(batches[entity], entity))
    return [tuple(r) for r in found.collect()]


def stage_batches(warehouse: Warehouse, batches: dict[str, DataFrame], day) -> dict[str, DataFrame]:
    """Write the day's batches as staged Parquet and return them read back."""
    root = warehouse.path("staged")
    out = {}
    for entity, df in batches.items():
        landing.write_staged_day(df, root, entity, day)
        out[entity] = landing.read_staged_day(warehouse.spark, root, entity, day)
    return out


def apply_batches(warehouse: Warehouse, staged: dict[str, DataFrame], day) -> list[dt.date]:
    """Replace the fact day and upsert the three dimensions, as if days were loaded in their order."""
    day = dates.as_date(day)
    batches = in_date_order(warehouse, staged, day)
    touched = W.replace_event_day(warehouse, batches["events"].select(*EVENT_COLUMNS), day)
    dims = {entity: batches[entity].select(*columns) for entity, columns in DIMENSION_COLUMNS.items()}
    buckets = W.touched_buckets(warehouse, dims)
    for entity, batch in dims.items():
        W.upsert_dimension(warehouse, entity, batch, buckets[entity])
    supplied = A.with_event_date(staged["events"]).select("created_on").distinct().collect()
    warehouse.record_load(day, sorted({day, *(r.created_on for r in supplied)}))
    return touched


def in_date_order(warehouse: Warehouse, staged: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The batches of `day` as they take effect beside the days already loaded after it.

    A later day has the last word on the events and dimension rows that it
    holds, and on the facts dated on itself; its events dated `day` are kept.
    So a day that is loaded late changes nothing but what it supplies, and no
    other day is loaded again. Purged facts stay purged, and a day before the
    purge only adds dimension rows that are not there yet.
    """
    spark, root = warehouse.spark, warehouse.path("staged")
    out, cutoff = dict(staged), warehouse.purged_before()
    later = {d: days for d, days in warehouse.loads().items() if d > day}

    def staged_later(entity: str, days) -> DataFrame:
        return N.union_batches(*(landing.read_staged_day(spark, root, entity, d) for d in days))

    if later:
        events = A.with_event_date(staged["events"].select(*EVENT_COLUMNS))
        out["events"] = events.where(~F.col("created_on").isin(sorted(later))) \
            .join(staged_later("events", later).select("id"), "id", "left_anti").select(*EVENT_COLUMNS)
        suppliers = [d for d, days in later.items() if day in days]
        if suppliers:
            kept = A.with_event_date(staged_later("events", suppliers).select(*EVENT_COLUMNS)).where(F.col("created_on") == F.lit(day))
            out["events"] = out["events"].unionByName(dedupe_events(kept.select(*EVENT_COLUMNS)))
        for entity in DIMENSION_COLUMNS:
            out[entity] = staged[entity].join(staged_later(entity, later).select("id"), "id", "left_anti")
    if cutoff is not None:
        out["events"] = A.with_event_date(out["events"]).where(F.col("created_on") >= F.lit(cutoff)).select(*EVENT_COLUMNS)
        if day < cutoff:
            for entity in DIMENSION_COLUMNS:
                out[entity] = out[entity].join(warehouse.read(entity).select("id"), "id", "left_anti")
    return out


def load_day(source: ArchiveSource, warehouse: Warehouse, day) -> DayLoad:
    """Read day D's archive, validate it, stage it and apply it to the warehouse.

    The parsed day is persisted, so every step parses the JSON once. If any
    check fails, `LoadRejected` is raised before any table is written.
    """
    day = dates.as_date(day)
    with W.computed_once(parse_lines(source.lines(warehouse.spark, day))) as parsed:
        return _load(warehouse, parsed, source, day)


def _load(warehouse: Warehouse, parsed: DataFrame, source: ArchiveSource, day: dt.date) -> DayLoad:
    gaps = [r.archive_hour for r in missing_hours(source, warehouse.spark, day).collect()]
    if gaps:
        log.warning("archive day %s has no file for hours %s", day, gaps)
    batches: dict[str, DataFrame] = {}
    try:
        batches = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in day_batches(parsed).items()}
        violations = check_day(parsed, batches)
        if violations:
            raise LoadRejected(day, violations)
        warehouse.create_if_absent()
        staged = stage_batches(warehouse, batches, day)
        touched = apply_batches(warehouse, staged, day)
    finally:
        for v in batches.values():
            v.unpersist()
    return DayLoad(day, gaps, touched)


def salvage_day(source: ArchiveSource, warehouse: Warehouse, day) -> DataFrame:
    """Load the sound lines of a day that `load_day` rejects; return the others with their reasons.

    A faulty line is left out whole. The lines left out are kept in the
    quarantine of their day, `(archive_file, line, reasons)`, where a rerun
    replaces them. A day without faulty lines loads as usual. Lines are parsed
    and judged once, and kept for both: a filter on what is parsed from a line
    would parse it again for every value that it looks at.
    """
    day = dates.as_date(day)
    parsed = parse_lines(source.lines(warehouse.spark, day).withColumn("text", F.col("line")))
    # Only faulty lines are needed in full.
    judged = parsed.withColumn("reasons", Q.fault_names(parsed)) \
        .withColumn("text", F.when(F.size("reasons") > 0, F.col("text")))
    path = warehouse.path(f"quarantine/archive_date={day.isoformat()}")
    with W.computed_once(judged) as kept:
        faulty = kept.where(F.size("reasons") > 0).select("archive_file", F.col("text").alias("line"), "reasons")
        faulty.write.mode("overwrite").parquet(path)
        _load(warehouse, kept.where(F.size("reasons") == 0).drop("text", "reasons"), source, day)
    return warehouse.spark.read.schema(faulty.schema).parquet(path)


def load_late_files(source: ArchiveSource, warehouse: Warehouse, day) -> DataFrame:
    """Load a day again after files of it arrived late, and correct the type log.

    Returns `(type, created_on, cnt_before, cnt_after)` for every daily count
    that changed, 0 where there are no facts.
    """
    def counts(label: str) -> DataFrame:
        # Written, since the facts behind them are about to change.
        return warehouse.publish(f"late_{label}", A.count_by_day(warehouse.facts(), "type", f"cnt_{label}"))

    before = counts("before")
    load_day(source, warehouse, day)
    changed = before.join(counts("after"), ["type", "created_on"], "full") \
        .select("type", "created_on", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cnt_before", "cnt_after"))) \
        .where(F.col("cnt_before") != F.col("cnt_after"))
    corrected = warehouse.publish("late_corrections", changed)
    W.merge_log(warehouse, "type_log", corrected.select("type", "created_on", F.col("cnt_after").alias("cnt_event_type")),
                LOG_KEYS["type_log"])
    return corrected


# Daily models.
def build_daily_models(warehouse: Warehouse, day) -> dict[str, DataFrame]:
    """Rebuild the 25 daily models and merge the three daily logs for `day`.

    Counts, leaderboards and totals are published as tables that any later
    session can read; the models that only show a stored table are views of it.
    Counts are written once and read back by the models built on them. All
    results become valid together, or none if one of them fails.
    """
    with warehouse.release():
        return _daily_models(warehouse, dates.as_date(day))


def _daily_models(warehouse: Warehouse, day: dt.date) -> dict[str, DataFrame]:
    facts = warehouse.facts()
    users = warehouse.read("users")
    out: dict[str, DataFrame] = {}

    out["staged_events"] = warehouse.publish("staged_events", M.staged_events(facts), as_table=False)
    out["staged_users"] = warehouse.publish("staged_users", M.staged_users(users), as_table=False)
    out["staged_repos"] = warehouse.publish("staged_repos", M.staged_repos(warehouse.read("repos")),
                                            as_table=False)
    out["staged_orgs"] = warehouse.publish("staged_orgs", M.staged_orgs(warehouse.read("orgs")),
                                           as_table=False)

    # The six live counts and the day's type counts come from one scan of the
    # 30-day window, written once so that each reads the small rollup.
    rollup = warehouse.publish("activity_rollup", M.activity_rollup(facts, day, 30))
    for key, measure, prefix in (("repo_id", "cnt_event_repo", "repo"),
                                 ("actor_id", "cnt_event_user", "user")):
        out[f"{prefix}_activity_day"] = warehouse.publish(
            f"{prefix}_activity_day", M.activity_day_from_rollup(rollup, day, key, measure))
        for n in (7, 30):
            out[f"{prefix}_activity_{n}d"] = warehouse.publish(
                f"{prefix}_activity_{n}d", M.activity_since_from_rollup(rollup, day, n, key, measure))

    out["type_count_log"] = W.merge_log(warehouse, "type_log",
                                        M.type_count_batch_from_rollup(rollup, day),
                                        LOG_KEYS["type_log"])
    out["top_repos_daily_log"] = W.merge_log(
        warehouse, "top_repos_daily_log", M.top_repos_daily_batch(out["repo_activity_day"]),
        LOG_KEYS["top_repos_daily_log"])
    out["top_users_daily_log"] = W.merge_log(
        warehouse, "top_users_daily_log", M.top_users_daily_batch(out["user_activity_day"]),
        LOG_KEYS["top_users_daily_log"])

    for name, fn, src in (("top_repos_day", M.top_repos_day, "repo_activity_day"),
                          ("top_repos_7d", M.top_repos_7d, "repo_activity_7d"),
                          ("top_repos_30d", M.top_repos_30d, "repo_activity_30d")):
        out[name] = warehouse.publish(name, fn(out[src]))
    for name, fn, src in (("top_users_day", M.top_users_day, "user_activity_day"),
                          ("top_users_7d", M.top_users_7d, "user_activity_7d"),
                          ("top_users_30d", M.top_users_30d, "user_activity_30d")):
        out[name] = warehouse.publish(name, fn(out[src], users))

    log = out["type_count_log"]
    for name, fn in (("type_counts_day", M.type_counts_day), ("type_counts_7d", M.type_counts_7d),
                     ("type_counts_30d", M.type_counts_30d)):
        out[name] = warehouse.publish(name, fn(log, day))

    out["dim_users"] = warehouse.publish("dim_users", M.user_dimension(users), as_table=False)
    out["dim_repos"] = warehouse.publish("dim_repos", M.repo_dimension(warehouse.read("repos")),
                                         as_table=False)
    out["dim_orgs"] = warehouse.publish("dim_orgs", M.org_dimension(warehouse.read("orgs")),
                                        as_table=False)
    return out


def daily_refresh(source: ArchiveSource, warehouse: Warehouse, day) -> DayLoad:
    """The daily job: load day D's archive, then rebuild the daily models."""
    load = load_day(source, warehouse, day)
    build_daily_models(warehouse, day)
    return load


# Monthly close.
def build_monthly_models(warehouse: Warehouse, day) -> dict[str, DataFrame]:
    """Leaderboards and type totals of the month before `day`'s month, valid together like the daily ones."""
    with warehouse.release():
        return _monthly_models(warehouse, day)


def _monthly_models(warehouse: Warehouse, day) -> dict[str, DataFrame]:
    facts = warehouse.facts()
    out = {}
    # One scan of the month for both leaderboards; the rollup is written once.
    rollup = warehouse.publish("month_rollup", M.previous_month_rollup(facts, day))
    out["top_repos_monthly_log"] = W.merge_log(
        warehouse, "top_repos_monthly_log",
        M.monthly_batch_from_rollup(rollup, day, "repo_id", "cnt_event_repo"),
        LOG_KEYS["top_repos_monthly_log"])
    out["top_users_monthly_log"] = W.merge_log(
        warehouse, "top_users_monthly_log",
        M.monthly_batch_from_rollup(rollup, day, "actor_id", "cnt_event_actor"),
        LOG_KEYS["top_users_monthly_log"])
    out["top_repos_month"] = warehouse.publish(
        "top_repos_month", M.top_repos_month(out["top_repos_monthly_log"], day))
    out["top_users_month"] = warehouse.publish(
        "top_users_month", M.top_users_month(out["top_users_monthly_log"], day))
    out["type_counts_month"] = warehouse.publish(
        "type_counts_month", M.type_counts_month(warehouse.read("type_log"), day))
    return out


#: The leaderboards and type totals that dashboards read, with their item and count columns.
MARTS = {
    **{f"top_repos_{p}": ("repo_id", "cnt_event_repo") for p in ("day", "7d", "30d", "month")},
    **{f"top_users_{p}": ("actor_id", "cnt_event_user") for p in ("day", "7d", "30d")},
    "top_users_month": ("actor_id", "cnt_event_actor"),
    **{f"type_counts_{p}": ("type", "cnt_event_type") for p in ("day", "7d", "30d", "month")},
}


def publish_dashboard_marts(warehouse: Warehouse, day) -> DataFrame:
    """Publish all leaderboards and type totals for `day` at once; return them as readers see them.

    `(mart, item, events)`, one row per mart row. Dashboards never see the marts
    of two days mixed: all twelve change together. The dimensions beside them
    are read from the warehouse's own tables (`dim_users`, `dim_repos`, `dim_orgs`).
    """
    with warehouse.release():
        build_daily_models(warehouse, day)
        build_monthly_models(warehouse, day)
    return N.union_batches(*(
        warehouse.read_published(name).select(F.lit(name).alias("mart"), F.col(item).cast("string").alias("item"),
                                              F.col(count).alias("events"))
        for name, (item, count) in MARTS.items()))


def monthly_close(warehouse: Warehouse, run_date) -> list[dt.date]:
    """On run date L: build the monthly models for D = L - 1, then purge old facts.

    The purge runs after the models and never touches dimensions or logs.
    Returns the days purged.
    """
    day = dates.days_before(run_date, 1)
    build_monthly_models(warehouse, day)
    return W.apply_retention(warehouse, run_date)


# Landing and staging.
def land_day(source: ArchiveSource, landing_root: str, spark: SparkSession, day,
             files_per_hour: int = 1) -> DataFrame:
    """Write day D's archive as headed CSVs per entity and hour; return the rows
    landed per `(entity, archive_hour)`, 0 for an hour with a file but no rows.

    Invalid JSON fails the job before anything is written. The counts come
    from the same persisted parse the files were written from, in one
    aggregation, rather than from reading the landed day back.
    """
    day = dates.as_date(day)
    parsed = parse_lines(source.lines(spark, day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = parsed.where(F.col("bad_json")).limit(1).collect()
        if bad:
            raise LoadRejected(day, [("line", "json", "invalid JSON line")])
        flat = N.flatten_events(parsed, carry=("archive_hour",))
        landing.write_hourly_csv(flat.withColumn("org_id", F.col("org_id").cast("string")),
                                 landing_root, "events", day, files_per_hour, "id")
        for entity in DIMENSION_COLUMNS:
            landing.write_hourly_csv(N.extract_entity(parsed, entity, carry=("archive_hour",)),
                                     landing_root, entity, day, files_per_hour, "event_id")
        per_hour = parsed.groupBy("archive_hour").agg(
            F.count(F.lit(1)).alias("events"),
            *[F.count(F.when(present(parsed, obj), F.lit(1))).alias(entity)
              for entity, obj in N.ENTITY_OBJECT.items()])
        rows = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).cast("bigint").alias("rows"))
                         for e in landing.ENTITIES])
        counts = per_hour.select("archive_hour", F.inline(rows)).collect()
        for entity in landing.ENTITIES:
            landing.write_empty_hours(spark, landing_root, entity, day, landing.LANDED_SCHEMAS[entity].fieldNames(),
                                      [r.archive_hour for r in counts if r.entity == entity and not r.rows])
    finally:
        parsed.unpersist()
    return spark.createDataFrame([(r.entity, r.archive_hour, r.rows) for r in counts],
                                 "entity string, archive_hour int, rows bigint")


def stage_day(spark: SparkSession, landing_root: str, warehouse: Warehouse, day) -> dict[str, DataFrame]:
    """Read day D's landed CSVs with declared schemas, deduplicate each entity
    by id, and write the staged Parquet of D (other staged days untouched)."""
    day = dates.as_date(day)
    events = N.conform_types(landing.read_typed_csv(spark, landing_root, "events", day), EVENTS)
    batches = {"events": dedupe_events(events)}
    for entity, columns in DIMENSION_COLUMNS.items():
        batches[entity] = dedupe_dimension(landing.read_typed_csv(spark, landing_root, entity, day),
                                           columns)
    return stage_batches(warehouse, batches, day)


def reload_staged_day(warehouse: Warehouse, day) -> list[dt.date]:
    """The load-only job: move an already staged day into the warehouse.

    Tables are created if absent; required columns and unique ids of the
    staged batches are checked before anything is written.
    """
    spark = warehouse.spark
    day = dates.as_date(day)
    root = warehouse.path("staged")
    staged = {e: landing.read_staged_day(spark, root, e, day) for e in landing.ENTITIES}
    problems = []
    for entity in landing.ENTITIES:
        problems += [tuple(r) for r in Q.batch_violations(staged[entity], entity).collect()]
        problems += [(entity, "id", "repeated") for _ in Q.check_primary_key(staged[entity]).limit(1).collect()]
    if problems:
        raise LoadRejected(day, problems)
    warehouse.create_if_absent()
    return apply_batches(warehouse, staged, day)


# Backfills: the log rows a day-by-day replay would build, in one pass.
def backfill_top_daily(facts: DataFrame, first, last, key: str, measure: str) -> DataFrame:
    kept = dates.between_days(facts, first, last)
    return A.top_k_per(A.count_by_day(kept, key, measure), "created_on", measure, key) \
        .select(key, "created_on", measure)


def backfill_top_repos_daily(facts: DataFrame, first, last) -> DataFrame:
    return backfill_top_daily(facts, first, last, "repo_id", "cnt_event_repo")


def backfill_top_users_daily(facts: DataFrame, first, last) -> DataFrame:
    return backfill_top_daily(facts, first, last, "actor_id", "cnt_event_user")


def backfill_top_monthly(facts: DataFrame, first_month: str | None, last_month: str | None, key: str,
                         measure: str) -> DataFrame:
    first = dates.parse_month_label(first_month) if first_month else None
    last = dates.add_months(dates.parse_month_label(last_month), 1) - dt.timedelta(days=1) if last_month else None
    kept = dates.between_days(facts, first, last)
    return A.top_k_per(A.count_by_month(kept, key, measure), "created_month", measure, key) \
        .select(key, "created_month", measure)


def backfill_top_repos_monthly(facts: DataFrame, first_month: str | None, last_month: str | None) -> DataFrame:
    return backfill_top_monthly(facts, first_month, last_month, "repo_id", "cnt_event_repo")


def backfill_top_users_monthly(facts: DataFrame, first_month: str | None, last_month: str | None) -> DataFrame:
    return backfill_top_monthly(facts, first_month, last_month, "actor_id", "cnt_event_actor")


def backfill_type_log_rows(facts: DataFrame, type_log: DataFrame, first, last) -> DataFrame:
    """The type log after merging the counts of every day from `first` to `last`."""
    batch = A.count_by_day(dates.between_days(facts, first, last), "type", "cnt_event_type")
    return W.merge_log_rows(type_log, batch, LOG_KEYS["type_log"])


def backfill_logs(warehouse: Warehouse, first, last) -> dict[str, DataFrame]:
    """Repair the three daily logs for a range of days from one scan of the facts.

    The per-key daily counts of the range are written once (a grouping-sets
    rollup); the type log takes its type grain, and each leaderboard log the
    top 10 per day of its grain.
    """
    rollup = warehouse.publish("backfill_rollup",
                               M.key_day_rollup(dates.between_days(warehouse.facts(), first, last)))
    types = M.rollup_counts(rollup, "type", "cnt_event_type")
    repos = M.rollup_counts(rollup, "repo_id", "cnt_event_repo")
    users = M.rollup_counts(rollup, "actor_id", "cnt_event_user")
    return {
        "type_log": W.merge_log(warehouse, "type_log", types, LOG_KEYS["type_log"]),
        "top_repos_daily_log": W.merge_log(
            warehouse, "top_repos_daily_log",
            A.top_k_per(repos, "created_on", "cnt_event_repo", "repo_id"),
            LOG_KEYS["top_repos_daily_log"]),
        "top_users_daily_log": W.merge_log(
            warehouse, "top_users_daily_log",
            A.top_k_per(users, "created_on", "cnt_event_user", "actor_id"),
            LOG_KEYS["top_users_daily_log"]),
    }
