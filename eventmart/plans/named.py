"""Ready-to-run jobs and reports over a folder of exported tables.

Every function here takes `(spark, tables_dir)` plus keyword parameters with
defaults, reads the exported tables in `tables_dir`
(`archive_lines.parquet`, `stored_events.parquet`, `stored_users.parquet`,
`stored_repos.parquet`, `stored_orgs.parquet`, `type_count_log.parquet`) and
returns a DataFrame. Jobs that change tables work on a fresh warehouse in the
shared folder named by `spark.checkpoint.dir`, loaded from the export, so the
export itself is never modified.

Default days: `LOAD_DAY` is the first archive day after the stored facts,
the day a daily run would load next; `ARCHIVE_DAY` is an archive day with a
missing hour; `REPORT_DAY` lies inside the stored facts with later facts
after it; `TYPE_DAY` has stored type-log days inside its periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import dates
from eventmart.operators import activity as A
from eventmart.operators import maintenance as W
from eventmart.operators import normalize as N
from eventmart.operators import quality as Q
from eventmart.operators.dedupe import dedupe_dimension, dedupe_events
from eventmart.operators.history import NAME_COLUMN, name_history as history_of
from eventmart.plans import jobs as J
from eventmart.plans import models as M
from eventmart.schemas import DIMENSION_COLUMNS, EVENT_COLUMNS
from eventmart.session import configure, new_run_folder
from eventmart.sources.archive import ArchiveTable, missing_hours, parse_lines, require_valid_json
from eventmart.sources import archive as S
from eventmart.sources.warehouse import Warehouse, read_snapshot_table

LOAD_DAY = "2024-02-28"
ARCHIVE_DAY = "2024-03-01"
REJECTED_DAY = "2024-03-02"
REPORT_DAY = "2024-02-20"
TYPE_DAY = "2024-01-03"
RUN_DATE = "2024-03-02"


# Inputs.
def archive(tables_dir: str) -> ArchiveTable:
    return ArchiveTable(f"{tables_dir.rstrip('/')}/archive_lines.parquet")


def stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_snapshot_table(configure(spark), tables_dir, name)


def parsed_day(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return parse_lines(archive(tables_dir).lines(configure(spark), day))


def valid_day(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return require_valid_json(parsed_day(spark, tables_dir, day))


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a fresh folder of the shared root."""
    return Warehouse(configure(spark), new_run_folder(spark, label))


def loaded_warehouse(spark: SparkSession, tables_dir: str, label: str,
                     names: tuple[str, ...] | None = None) -> Warehouse:
    """A fresh warehouse holding the exported tables (or only `names`)."""
    return run_warehouse(spark, label).import_snapshot(tables_dir, names)


def _published(spark, label: str, df: DataFrame, as_table: bool = True) -> DataFrame:
    return run_warehouse(spark, label).publish(label, df, as_table=as_table)


# Live counts.
def repo_activity_day(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "repo_activity_day",
                      M.repo_activity_day(stored(spark, tables_dir, "events"), day))


def repo_activity_7d(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "repo_activity_7d",
                      M.repo_activity_7d(stored(spark, tables_dir, "events"), day))


def repo_activity_30d(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "repo_activity_30d",
                      M.repo_activity_30d(stored(spark, tables_dir, "events"), day))


def user_activity_day(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "user_activity_day",
                      M.user_activity_day(stored(spark, tables_dir, "events"), day))


def user_activity_7d(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "user_activity_7d",
                      M.user_activity_7d(stored(spark, tables_dir, "events"), day))


def user_activity_30d(spark, tables_dir, day=REPORT_DAY):
    return _published(spark, "user_activity_30d",
                      M.user_activity_30d(stored(spark, tables_dir, "events"), day))


# Leaderboards.
def top_repos_day(spark, tables_dir, day=REPORT_DAY):
    facts = stored(spark, tables_dir, "events")
    return _published(spark, "top_repos_day", M.top_repos_day(M.repo_activity_day(facts, day)),
                      as_table=False)


def top_repos_7d(spark, tables_dir, day=REPORT_DAY):
    facts = stored(spark, tables_dir, "events")
    return _published(spark, "top_repos_7d", M.top_repos_7d(M.repo_activity_7d(facts, day)),
                      as_table=False)


def top_repos_30d(spark, tables_dir, day=REPORT_DAY):
    facts = stored(spark, tables_dir, "events")
    return _published(spark, "top_repos_30d", M.top_repos_30d(M.repo_activity_30d(facts, day)),
                      as_table=False)


def top_users_day(spark, tables_dir, day=REPORT_DAY):
    facts, users = stored(spark, tables_dir, "events"), stored(spark, tables_dir, "users")
    return _published(spark, "top_users_day", M.top_users_day(M.user_activity_day(facts, day), users))


def top_users_7d(spark, tables_dir, day=REPORT_DAY):
    facts, users = stored(spark, tables_dir, "events"), stored(spark, tables_dir, "users")
    return _published(spark, "top_users_7d", M.top_users_7d(M.user_activity_7d(facts, day), users))


def top_users_30d(spark, tables_dir, day=REPORT_DAY):
    facts, users = stored(spark, tables_dir, "events"), stored(spark, tables_dir, "users")
    return _published(spark, "top_users_30d",
                      M.top_users_30d(M.user_activity_30d(facts, day), users))


def _fresh_log(spark, name: str, batch: DataFrame, label: str) -> DataFrame:
    return W.merge_log(run_warehouse(spark, label), name, batch, J.LOG_KEYS[name])


def top_repos_daily_log(spark, tables_dir, day=REPORT_DAY):
    facts = stored(spark, tables_dir, "events")
    return _fresh_log(spark, "top_repos_daily_log",
                      M.top_repos_daily_batch(M.repo_activity_day(facts, day)), "top_repos_daily_log")


def top_users_daily_log(spark, tables_dir, day=REPORT_DAY):
    facts = stored(spark, tables_dir, "events")
    return _fresh_log(spark, "top_users_daily_log",
                      M.top_users_daily_batch(M.user_activity_day(facts, day)), "top_users_daily_log")


def top_repos_monthly_log(spark, tables_dir, day=REPORT_DAY):
    return _fresh_log(spark, "top_repos_monthly_log",
                      M.top_repos_monthly_batch(stored(spark, tables_dir, "events"), day),
                      "top_repos_monthly_log")


def top_users_monthly_log(spark, tables_dir, day=REPORT_DAY):
    return _fresh_log(spark, "top_users_monthly_log",
                      M.top_users_monthly_batch(stored(spark, tables_dir, "events"), day),
                      "top_users_monthly_log")


def top_repos_month(spark, tables_dir, day=REPORT_DAY):
    log = top_repos_monthly_log(spark, tables_dir, day)
    return _published(spark, "top_repos_month", M.top_repos_month(log, day), as_table=False)


def top_users_month(spark, tables_dir, day=REPORT_DAY):
    log = top_users_monthly_log(spark, tables_dir, day)
    return _published(spark, "top_users_month", M.top_users_month(log, day))


# Type log and totals.
def _merged_type_log(spark, tables_dir, day) -> DataFrame:
    wh = run_warehouse(spark, "type_log")
    wh.write_table("type_log", stored(spark, tables_dir, "type_log"))
    batch = M.type_count_batch(stored(spark, tables_dir, "events"), day)
    return W.merge_log(wh, "type_log", batch, J.LOG_KEYS["type_log"])


def type_count_day_log(spark, tables_dir, day=TYPE_DAY):
    return _merged_type_log(spark, tables_dir, day)


def type_counts_day(spark, tables_dir, day=TYPE_DAY):
    return _published(spark, "type_counts_day",
                      M.type_counts_day(_merged_type_log(spark, tables_dir, day), day), as_table=False)


def type_counts_7d(spark, tables_dir, day=TYPE_DAY):
    return _published(spark, "type_counts_7d",
                      M.type_counts_7d(_merged_type_log(spark, tables_dir, day), day), as_table=False)


def type_counts_30d(spark, tables_dir, day=TYPE_DAY):
    return _published(spark, "type_counts_30d",
                      M.type_counts_30d(_merged_type_log(spark, tables_dir, day), day), as_table=False)


def type_counts_month(spark, tables_dir, day=TYPE_DAY):
    return _published(spark, "type_counts_month",
                      M.type_counts_month(_merged_type_log(spark, tables_dir, day), day),
                      as_table=False)


# Archive day: parsing, flattening, deduplication.
def read_archive_day(spark, tables_dir, day=ARCHIVE_DAY):
    return S.read_archive_day(archive(tables_dir), configure(spark), day)


def missing_archive_hours(spark, tables_dir, day=ARCHIVE_DAY):
    return missing_hours(archive(tables_dir), configure(spark), day)


def flatten_events(spark, tables_dir, day=ARCHIVE_DAY):
    return N.flatten_events(valid_day(spark, tables_dir, day))


def extract_users(spark, tables_dir, day=ARCHIVE_DAY):
    return N.extract_users(valid_day(spark, tables_dir, day))


def extract_repos(spark, tables_dir, day=ARCHIVE_DAY):
    return N.extract_repos(valid_day(spark, tables_dir, day))


def extract_orgs(spark, tables_dir, day=ARCHIVE_DAY):
    return N.extract_orgs(valid_day(spark, tables_dir, day))


def _no_null_ids(df: DataFrame, what: str) -> DataFrame:
    return df.where(F.when(F.col("id").isNull(), F.raise_error(F.lit(f"NULL {what} id")))
                    .otherwise(F.lit(True)))


def _staged(spark, entity: str, df: DataFrame, day) -> DataFrame:
    wh = run_warehouse(spark, f"dedupe_{entity}")
    return J.stage_batches(wh, {entity: df}, dates.as_date(day))[entity]


def dedupe_events_day(spark, tables_dir, day=ARCHIVE_DAY):
    batch = dedupe_events(_no_null_ids(N.flatten_events(valid_day(spark, tables_dir, day)), "event"))
    return _staged(spark, "events", batch, day)


def _dedupe_entity(spark, tables_dir, entity, day):
    rows = N.extract_entity(valid_day(spark, tables_dir, day), entity)
    return _staged(spark, entity, dedupe_dimension(rows, DIMENSION_COLUMNS[entity]), day)


def dedupe_users(spark, tables_dir, day=ARCHIVE_DAY):
    return _dedupe_entity(spark, tables_dir, "users", day)


def dedupe_repos(spark, tables_dir, day=ARCHIVE_DAY):
    return _dedupe_entity(spark, tables_dir, "repos", day)


def dedupe_orgs(spark, tables_dir, day=ARCHIVE_DAY):
    return _dedupe_entity(spark, tables_dir, "orgs", day)


# Archive checks.
def validate_archive_day(spark, tables_dir, day=REJECTED_DAY):
    return Q.validate_archive_day(parsed_day(spark, tables_dir, day))


def duplicate_ids(spark, tables_dir, day=ARCHIVE_DAY):
    return Q.duplicate_ids(parsed_day(spark, tables_dir, day))


def off_day_archive_events(spark, tables_dir, day=ARCHIVE_DAY):
    return Q.off_day_archive_events(parsed_day(spark, tables_dir, day), day)


def dimension_versions_in_day(spark, tables_dir, day=ARCHIVE_DAY):
    return Q.dimension_versions_in_day(parsed_day(spark, tables_dir, day))


def archive_file_stats(spark, tables_dir):
    return Q.archive_file_stats(parse_lines(archive(tables_dir).lines(configure(spark))))


# Warehouse checks.
def type_log_duplicates(spark, tables_dir):
    return Q.type_log_duplicates(stored(spark, tables_dir, "type_log"))


def type_log_drift(spark, tables_dir):
    return Q.type_log_drift(stored(spark, tables_dir, "events"), stored(spark, tables_dir, "type_log"))


def dangling_references(spark, tables_dir):
    return Q.dangling_references(*(stored(spark, tables_dir, n)
                                   for n in ("events", "users", "repos", "orgs")))


# Table maintenance.
def _require_valid(batch: DataFrame, entity: str, day) -> None:
    problems = Q.batch_violations(batch, entity).collect()
    if problems:
        raise J.LoadRejected(dates.as_date(day), [tuple(r) for r in problems])


def replace_event_day(spark, tables_dir, day=LOAD_DAY):
    """The fact table after replacing `day` with its deduplicated archive events."""
    wh = run_warehouse(spark, "replace_event_day")
    with W.computed_once(dedupe_events(N.flatten_events(valid_day(spark, tables_dir, day)))) as batch:
        _require_valid(batch, "events", day)
        wh.write_table("events", W.replace_event_day_rows(stored(spark, tables_dir, "events"), batch, day))
    return wh.facts().select(*EVENT_COLUMNS)


def _upsert(spark, tables_dir, entity, day):
    wh = run_warehouse(spark, f"upsert_{entity}")
    rows = N.extract_entity(valid_day(spark, tables_dir, day), entity)
    with W.computed_once(dedupe_dimension(rows, DIMENSION_COLUMNS[entity])) as batch:
        _require_valid(batch, entity, day)
        wh.write_table(entity, W.upsert_rows(stored(spark, tables_dir, entity), batch))
    return wh.read(entity)


def upsert_users(spark, tables_dir, day=LOAD_DAY):
    return _upsert(spark, tables_dir, "users", day)


def upsert_repos(spark, tables_dir, day=LOAD_DAY):
    return _upsert(spark, tables_dir, "repos", day)


def upsert_orgs(spark, tables_dir, day=LOAD_DAY):
    return _upsert(spark, tables_dir, "orgs", day)


def apply_retention(spark, tables_dir, run_date=RUN_DATE):
    """The facts that a purge on `run_date` leaves."""
    wh = run_warehouse(spark, "apply_retention")
    wh.write_table("events", W.apply_retention_rows(stored(spark, tables_dir, "events"), run_date))
    return wh.facts().select(*EVENT_COLUMNS)


# Jobs.
def daily_refresh(spark, tables_dir, day=LOAD_DAY):
    """The daily job on a fresh copy of the warehouse; returns the fact table."""
    wh = loaded_warehouse(spark, tables_dir, "daily_refresh")
    J.daily_refresh(archive(tables_dir), wh, day)
    return wh.facts().select(*EVENT_COLUMNS)


def build_daily_models(spark, tables_dir, day=REPORT_DAY):
    """The 25 daily models for `day` from the current tables; returns the
    published 7-day user leaderboard."""
    wh = loaded_warehouse(spark, tables_dir, "build_daily_models")
    return J.build_daily_models(wh, day)["top_users_7d"]


def monthly_close(spark, tables_dir, run_date=RUN_DATE):
    wh = loaded_warehouse(spark, tables_dir, "monthly_close", ("events", "type_log"))
    J.monthly_close(wh, run_date)
    return wh.facts().select(*EVENT_COLUMNS)


def relog_day_after_late_events(spark, tables_dir, day=LOAD_DAY):
    """The daily user leaderboard log of the day before `day`, built before and
    again after loading `day`'s archive, whose late events belong to it."""
    prev = dates.days_before(day, 1)
    wh = loaded_warehouse(spark, tables_dir, "relog_day_after_late_events", ("events",))
    name = "top_users_daily_log"
    W.merge_log(wh, name, M.top_users_daily_batch(M.user_activity_day(wh.facts(), prev)),
                J.LOG_KEYS[name])
    with W.computed_once(dedupe_events(N.flatten_events(valid_day(spark, tables_dir, day)))) as batch:
        _require_valid(batch, "events", day)
        W.replace_event_day(wh, batch, day)
    return W.merge_log(wh, name, M.top_users_daily_batch(M.user_activity_day(wh.facts(), prev)),
                       J.LOG_KEYS[name])


# Backfills over the whole span of the stored facts; either end of the range may be given.
def _backfilled(spark, name: str, rows: DataFrame) -> DataFrame:
    return W.merge_log(run_warehouse(spark, name), name, rows, J.LOG_KEYS[name])


def backfill_top_repos_daily(spark, tables_dir, first=None, last=None):
    facts = stored(spark, tables_dir, "events")
    return _backfilled(spark, "top_repos_daily_log", J.backfill_top_repos_daily(facts, first, last))


def backfill_top_users_daily(spark, tables_dir, first=None, last=None):
    facts = stored(spark, tables_dir, "events")
    return _backfilled(spark, "top_users_daily_log", J.backfill_top_users_daily(facts, first, last))


def backfill_top_repos_monthly(spark, tables_dir, first_month=None, last_month=None):
    facts = stored(spark, tables_dir, "events")
    return _backfilled(spark, "top_repos_monthly_log",
                       J.backfill_top_repos_monthly(facts, first_month, last_month))


def backfill_top_users_monthly(spark, tables_dir, first_month=None, last_month=None):
    facts = stored(spark, tables_dir, "events")
    return _backfilled(spark, "top_users_monthly_log",
                       J.backfill_top_users_monthly(facts, first_month, last_month))


def backfill_type_log(spark, tables_dir, first=None, last=None):
    facts = stored(spark, tables_dir, "events")
    wh = run_warehouse(spark, "backfill_type_log")
    wh.write_table("type_log", J.backfill_type_log_rows(facts, stored(spark, tables_dir, "type_log"),
                                                        first, last))
    return wh.read("type_log")


# Landing.
def land_hourly_csv(spark, tables_dir, day=ARCHIVE_DAY, landing_root=None):
    """Land `day`'s archive as headed CSVs per entity and hour, in `landing_root`
    (a fresh folder of the shared root by default); returns rows landed per
    entity and hour."""
    root = landing_root or new_run_folder(configure(spark), "landing")
    return J.land_day(archive(tables_dir), root, spark, day)


def daily_activity_rollup(spark, tables_dir, day=REPORT_DAY):
    """Per-actor, per-repo and per-type daily counts of the 30 days after
    `day - 30` (no upper bound): the one scan the daily models derive from."""
    facts = stored(spark, tables_dir, "events")
    return _published(spark, "activity_rollup", M.activity_rollup(facts, day, 30))


def active_counts_by_day(spark, tables_dir):
    """Different users and repositories active per day and in the 7 and 30 days ending on it."""
    return A.active_counts_by_day(stored(spark, tables_dir, "events"))


def wide_events(spark, tables_dir):
    """The facts with current user, repository and organization names, published as one table."""
    return _published(spark, "wide_events", A.wide_events(*(stored(spark, tables_dir, n)
                                                            for n in ("events", "users", "repos", "orgs"))))


def daily_load_report(spark, tables_dir):
    """Per archive day: missing hours, rows staged, fact days written, and why it is rejected if it is."""
    return Q.daily_load_report(parse_lines(archive(tables_dir).lines(configure(spark))))


def name_history(spark, tables_dir):
    """Every name of every user, repository and organization with the time it was valid, published as a table."""
    known = {entity: stored(spark, tables_dir, entity) for entity in NAME_COLUMN}
    return _published(spark, "name_history", history_of(parse_lines(archive(tables_dir).lines(configure(spark))), known))


def publish_dashboard_marts(spark, tables_dir, day=REPORT_DAY):
    """All leaderboards and type totals for `day`, published together and read back."""
    return J.publish_dashboard_marts(loaded_warehouse(spark, tables_dir, "publish_dashboard_marts"), day)


def salvage_rejected_day(spark, tables_dir, day=REJECTED_DAY):
    """The lines of `day` that cannot be loaded, with their reasons; the others are loaded."""
    return J.salvage_day(archive(tables_dir), loaded_warehouse(spark, tables_dir, "salvage_rejected_day"), day)
