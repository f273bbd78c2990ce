"""Table maintenance: replace a fact day, upsert dimensions, merge logs, purge old facts.

The functions named `*_rows` are pure: they return the new table as a
DataFrame. The others apply the change to a `Warehouse`.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.dates import as_date, previous_month_start
from eventmart.operators.activity import with_event_date
from eventmart.schemas import EVENT_COLUMNS
from eventmart.sources.landing import ENTITIES, read_staged_day, write_staged_day
from eventmart.sources.warehouse import FACTS, PARTITION_COLUMN, Warehouse


@contextmanager
def computed_once(df: DataFrame):
    """Keep `df` for the steps of one change (a list of keys to touch, then the
    write), so its lineage runs once; a lost block is recomputed."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


# Fact day replacement.
def replace_event_day_rows(facts: DataFrame, batch: DataFrame, day: str | dt.date) -> DataFrame:
    """Facts after replacing `day` with `batch`: stored rows dated other than
    `day` whose id is not in the batch, plus every batch row.

    Batch rows dated on another day keep their date and replace the stored
    row with the same id, so loading a day twice equals loading it once.
    """
    d = as_date(day)
    batch = with_event_date(batch).select(*EVENT_COLUMNS, "created_on")
    facts = with_event_date(facts).select(*EVENT_COLUMNS, "created_on")
    kept = facts.where(F.col("created_on") != F.lit(d)).join(batch.select("id"), "id", "left_anti")
    return kept.select(*EVENT_COLUMNS, "created_on").unionByName(batch)


def replace_event_day(warehouse: Warehouse, batch: DataFrame, day: str | dt.date) -> list[dt.date]:
    """Apply `replace_event_day_rows` to the warehouse, rewriting only the days it changes.

    The days touched are `day`, the days of the batch rows, and the days of
    stored rows whose id the batch replaces; that list is small (days, not
    rows) and is the only thing brought to the driver. `day` is emptied even
    when the batch has no row dated `day`.
    """
    with computed_once(with_event_date(batch).select(*EVENT_COLUMNS, "created_on")) as kept:
        return _replace_event_day(warehouse, kept, as_date(day))


def _replace_event_day(warehouse: Warehouse, batch: DataFrame, d: dt.date) -> list[dt.date]:
    facts = warehouse.facts()
    ids = batch.select("id")
    # One pass over the batch gives its id range and its days (a handful).
    stats = batch.agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                      F.collect_set("created_on").alias("days")).first()
    batch_days = set(stats.days or []) if stats is not None else set()
    replaced: set[dt.date] = set()
    if stats is not None and stats.lo is not None:
        # Exact: an id outside the batch's range cannot match. Where ids grow
        # with time (fact files are sorted by id within a day), the range lets
        # Parquet skip the row groups of older days before the semi-join.
        stale = (facts.where((F.col("created_on") != F.lit(d))
                             & F.col("id").between(F.lit(stats.lo), F.lit(stats.hi)))
                 .join(ids, "id", "left_semi").select("created_on").distinct().collect())
        replaced = {r.created_on for r in stale}
    touched = sorted(replaced | batch_days | {d})
    rewritten = (facts.where(F.col("created_on").isin(touched) & (F.col("created_on") != F.lit(d)))
                 .join(ids, "id", "left_anti")
                 .select(*EVENT_COLUMNS, "created_on")
                 .unionByName(batch))
    # An overwrite leaves a day alone that has no new rows, so days of which
    # every row moved elsewhere are emptied by name, after the rows are safe.
    filled = {r.created_on for r in rewritten.select("created_on").distinct().collect()}
    warehouse.overwrite_days(rewritten)
    for day in touched:
        if day not in filled:
            warehouse.clear_day(day)
    return touched


# Dimension upserts.
def upsert_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose id is not in the batch, plus every batch row.

    A known id takes all batch values, NULLs included; the last load wins.
    """
    return stored.join(batch.select("id"), "id", "left_anti").select(*stored.columns) \
        .unionByName(batch.select(*stored.columns))


def touched_buckets(warehouse: Warehouse, batches: dict[str, DataFrame]) -> dict[str, list[int]]:
    """The id buckets each dimension batch touches, for all batches in one job."""
    tagged = None
    for name, batch in batches.items():
        rows = warehouse.with_layout(name, batch).select(F.lit(name).alias("dimension"), "bucket")
        tagged = rows if tagged is None else tagged.unionByName(rows)
    out: dict[str, list[int]] = {name: [] for name in batches}
    for r in tagged.distinct().collect():
        out[r.dimension].append(r.bucket)
    return out


def upsert_dimension(warehouse: Warehouse, name: str, batch: DataFrame,
                     buckets: list[int] | None = None) -> None:
    """Apply `upsert_rows`, rewriting only the id buckets the batch touches
    (`buckets`, when the caller has already listed them)."""
    if buckets is None:
        with computed_once(batch) as kept:
            return upsert_dimension(warehouse, name, kept, touched_buckets(warehouse, {name: kept})[name])
    if not buckets:
        return
    stored = warehouse.read(name, with_layout=True).where(F.col("bucket").isin(buckets))
    warehouse.replace_partitions(name, upsert_rows(stored, warehouse.with_layout(name, batch)))


# Log merges.
def merge_log_rows(log: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Log rows whose key is not in the batch (duplicates kept), plus the batch.

    A stored row whose key matches a batch key is replaced however often it
    appears. An empty batch leaves the log unchanged.
    """
    return (log.join(batch.select(*keys).distinct(), keys, "left_anti").select(*log.columns)
            .unionByName(batch.select(*log.columns)))


def merge_log(warehouse: Warehouse, name: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge `batch` into log `name` (created empty on first use) and return the new log.

    Only the storage partitions (months or years) holding the batch's periods
    are rewritten; the list of those partitions is the only thing brought to
    the driver.
    """
    part = PARTITION_COLUMN[name]
    with computed_once(warehouse.with_layout(name, batch)) as kept:
        periods = [r[0] for r in kept.select(part).distinct().collect()]
        if periods:
            log = warehouse.read(name, with_layout=True).where(F.col(part).isin(periods))
            warehouse.replace_partitions(name, merge_log_rows(log, kept, keys))
        else:
            warehouse.create_if_absent(name)
    return warehouse.read(name)


# Retention.
def retention_cutoff(run_date: str | dt.date) -> dt.date:
    """First day of the month before the run date's month."""
    return previous_month_start(run_date)


def apply_retention_rows(facts: DataFrame, run_date: str | dt.date) -> DataFrame:
    return with_event_date(facts).where(F.col("created_on") >= F.lit(retention_cutoff(run_date)))


def apply_retention(warehouse: Warehouse, run_date: str | dt.date) -> list[dt.date]:
    """Empty every fact partition dated before the cutoff; return the days purged.

    Only partition values are listed; no fact row is read or rewritten.
    Dimensions and logs are never purged. The cutoff is recorded first, so no
    later load brings purged facts back, and the staged copies of archive days
    before it are emptied too.
    """
    cutoff = retention_cutoff(run_date)
    warehouse.set_purged_before(cutoff)
    old = (warehouse.read(FACTS).where(F.col("created_on") < F.lit(cutoff))
           .select("created_on").distinct().collect())
    days = sorted(r.created_on for r in old)
    for day in days:
        warehouse.clear_day(day)
    for day in warehouse.loads():
        if day < cutoff:
            for entity in ENTITIES:
                empty = read_staged_day(warehouse.spark, warehouse.path("staged"), entity, day).limit(0)
                write_staged_day(warehouse.spark.createDataFrame([], empty.schema), warehouse.path("staged"), entity, day)
            warehouse.record_load(day, [])
    return days
