"""The warehouse: typed Parquet tables under one root folder.

Layout under `root`:

* `events/created_on=YYYY-MM-DD/` - the fact table, one partition per UTC
  day, so day filters prune whole folders and a day is replaced by rewriting
  its folder alone;
* `users/`, `repos/`, `orgs/` - current dimension rows, one per id, under
  `bucket=N/` (a hash of the id);
* `type_log/` and the four leaderboard logs - history tables, under
  `created_on=` or `created_month=`;
* `published/<name>/a|b/` - models published as tables, and in
  `published_index/a|b/` which of the two versions readers take;
* `quarantine/archive_date=YYYY-MM-DD/` - lines that a salvaged day left out;
* `staged/<entity>/archive_date=YYYY-MM-DD/` - a day's deduplicated batch;
* `loads/archive_date=YYYY-MM-DD/` - the fact days that a loaded archive day
  supplied, and `retention/` - the days before which facts were purged.

Every table is partitioned: facts and daily logs by UTC day, monthly logs
by month, dimensions by a hash bucket of their id. Tables are rewritten,
never edited in place, and only the partitions a change touches are
rewritten, by dynamic partition overwrite: new files go to a staging folder
and are swapped in per partition when the job commits, so a failed job
leaves the table as it was, and a job may read the partitions it replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart import schemas
from eventmart.functions.dates import as_date, event_date
from eventmart.session import configure

FACTS = "events"
DAY = T.StructField("created_on", T.DateType())



def _log(key: str, period: str, period_type: T.DataType, measure: str) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType()), T.StructField(period, period_type),
                         T.StructField(measure, T.LongType())])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "events": T.StructType(schemas.EVENTS.fields + [DAY]),
    "users": schemas.USERS,
    "repos": schemas.REPOS,
    "orgs": schemas.ORGS,
    "type_log": schemas.TYPE_LOG,
    "top_repos_daily_log": _log("repo_id", "created_on", T.DateType(), "cnt_event_repo"),
    "top_users_daily_log": _log("actor_id", "created_on", T.DateType(), "cnt_event_user"),
    "top_repos_monthly_log": _log("repo_id", "created_month", T.StringType(), "cnt_event_repo"),
    "top_users_monthly_log": _log("actor_id", "created_month", T.StringType(), "cnt_event_actor"),
}

# Storage (partition) column of each table. Facts are stored by UTC day,
# dimensions by a hash bucket of their id, daily logs by month and monthly
# logs by year: a log gains only some ten rows per period, so finer
# partitions would be a crowd of tiny files.
PARTITION_COLUMN = {
    "events": "created_on",
    "users": "bucket",
    "repos": "bucket",
    "orgs": "bucket",
    "type_log": "log_month",
    "top_repos_daily_log": "log_month",
    "top_users_daily_log": "log_month",
    "top_repos_monthly_log": "log_year",
    "top_users_monthly_log": "log_year",
}
DIMENSION_BUCKETS = 16
_STORAGE_TYPES = {"bucket": T.IntegerType(), "log_month": T.StringType(), "log_year": T.StringType()}


def storage_value(column: str):
    """The expression that computes storage column `column` from a table's own columns."""
    if column == "created_on":
        return event_date("created_at")
    if column == "bucket":
        return dimension_bucket("id")
    if column == "log_month":
        return F.date_format(F.col("created_on"), "yyyy-MM")
    return F.substring(F.col("created_month"), 1, 4)


def stored_schema(name: str) -> T.StructType:
    """Columns as stored: the table's own, then its storage column."""
    schema = TABLE_SCHEMAS[name]
    column = PARTITION_COLUMN[name]
    if column in schema.fieldNames():
        return T.StructType([f for f in schema.fields if f.name != column] + [schema[column]])
    return T.StructType(schema.fields + [T.StructField(column, _STORAGE_TYPES[column])])


# File names of an exported warehouse snapshot, per table.
SNAPSHOT_FILES = {
    "events": "stored_events.parquet",
    "users": "stored_users.parquet",
    "repos": "stored_repos.parquet",
    "orgs": "stored_orgs.parquet",
    "type_log": "type_count_log.parquet",
}


def read_snapshot_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """One table of an exported snapshot, read with its declared schema."""
    schema = schemas.EVENTS if name == FACTS else TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{snapshot_dir.rstrip('/')}/{SNAPSHOT_FILES[name]}")


def dimension_bucket(column: str = "id"):
    """The storage bucket of a dimension id: a stable hash, modulo `DIMENSION_BUCKETS`."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(DIMENSION_BUCKETS)).cast("int")


#: Models that are views of a stored table, and that table.
SHOWN_TABLES = {"staged_events": FACTS, "staged_users": "users", "staged_repos": "repos", "staged_orgs": "orgs",
                "dim_users": "users", "dim_repos": "repos", "dim_orgs": "orgs"}


INDEX = T.StructType([T.StructField("number", T.LongType()), T.StructField("name", T.StringType()),
                      T.StructField("folder", T.StringType())])
_OTHER = {"a": "b", "b": "a"}


class _Release(NamedTuple):
    """The folders valid before a release, and what it has written so far: folder and rows by name."""

    valid: dict[str, str]
    written: dict[str, tuple[str, DataFrame]]


class Warehouse:
    """Tables of one warehouse root; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._known: set[str] = set()
        self._release: _Release | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Reading.
    def exists(self, name: str) -> bool:
        """Whether table `name` has been written; remembered once seen, since
        tables are replaced but never dropped."""
        if name in self._known:
            return True
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        self._known.add(name)
        return True

    def read(self, name: str, with_layout: bool = False) -> DataFrame:
        """A table with its declared columns; a table never written reads as empty.

        `with_layout` keeps the storage column (`bucket`, `log_month`, ...).
        """
        schema = TABLE_SCHEMAS.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        stored = stored_schema(name)
        if self.exists(name):
            df = self.spark.read.schema(stored).parquet(self.path(name))
        else:
            df = self.spark.createDataFrame([], stored)
        return df.select(*(stored.fieldNames() if with_layout else schema.fieldNames()))

    def facts(self) -> DataFrame:
        return self.read(FACTS)

    # Creating.
    def create_if_absent(self, *names: str) -> None:
        """Write an empty table for each name that has no table yet."""
        for name in names or TABLE_SCHEMAS:
            if not self.exists(name):
                self.write_table(name, self.spark.createDataFrame([], TABLE_SCHEMAS[name]))

    def import_snapshot(self, snapshot_dir: str, names: tuple[str, ...] | None = None) -> "Warehouse":
        """Load an exported snapshot (`stored_*.parquet`, `type_count_log.parquet`)
        into this warehouse's layout; `names` limits it to some tables."""
        for name in names or tuple(SNAPSHOT_FILES):
            self.write_table(name, read_snapshot_table(self.spark, snapshot_dir, name))
        return self

    # Writing.
    def with_layout(self, name: str, df: DataFrame) -> DataFrame:
        """`df` with the storage column of table `name` added if missing."""
        column = PARTITION_COLUMN[name]
        if column in df.columns:
            return df
        return df.withColumn(column, storage_value(column))

    def _writer(self, name: str, df: DataFrame):
        column = PARTITION_COLUMN[name]
        df = self.with_layout(name, df).select(*stored_schema(name).fieldNames())
        # Rebalancing gathers small partition values in one task and splits
        # large ones, so files follow the size of the data, not the task count.
        order = [column, "id"] if "id" in df.columns else [column]
        return df.hint("rebalance", F.col(column)).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(column)

    def write_table(self, name: str, df: DataFrame) -> None:
        """Replace table `name` in full with `df`, which must not read the table itself."""
        self._writer(name, df).option("partitionOverwriteMode", "static").parquet(self.path(name))
        self._known.add(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions of table `name` that `df` has rows for.

        `df` may be derived from the table itself. New files go to a staging
        folder and are swapped in per partition when the job commits, so a job
        that fails before its commit leaves the table as it was.
        """
        self._writer(name, df).option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        self._known.add(name)

    def overwrite_days(self, df: DataFrame) -> None:
        """Replace exactly the fact days that `df` has rows for."""
        self.replace_partitions(FACTS, df)

    def clear_day(self, day: str | dt.date) -> None:
        """Empty one fact partition, even when nothing replaces it."""
        empty = self.spark.createDataFrame([], schemas.EVENTS)
        empty.write.mode("overwrite").parquet(f"{self.path(FACTS)}/created_on={as_date(day).isoformat()}")

    # What was loaded and purged.
    def loads(self) -> dict[dt.date, set[dt.date]]:
        """Every loaded archive day whose staged copy is kept, with the fact days that it supplied."""
        try:
            rows = self.spark.read.schema("created_on date, archive_date date").parquet(self.path("loads")).collect()
        except AnalysisException:
            return {}
        found: dict[dt.date, set[dt.date]] = {}
        for row in rows:
            found.setdefault(row.archive_date, set()).add(row.created_on)
        return found

    def record_load(self, day: dt.date, fact_days: list[dt.date]) -> None:
        """Record which fact days the staged batch of `day` supplied; none if the batch is gone."""
        self.spark.createDataFrame([(d,) for d in fact_days], "created_on date").coalesce(1) \
            .write.mode("overwrite").parquet(self.path(f"loads/archive_date={day.isoformat()}"))

    def purged_before(self) -> dt.date | None:
        """The day before which facts have been purged for good, if any have."""
        try:
            return self.spark.read.schema("cutoff date").parquet(self.path("retention")).agg(F.max("cutoff")).first()[0]
        except AnalysisException:
            return None

    def set_purged_before(self, cutoff: dt.date) -> None:
        """Record a purge, so that a day loaded again later does not bring purged facts back."""
        self.spark.createDataFrame([(cutoff,)], "cutoff date").coalesce(1).write.mode("append").parquet(self.path("retention"))

    # Publishing. Each result has two folders, written in turn, and so has the
    # index that says which of them is valid.
    def _index(self) -> tuple[int, str, dict[str, str]]:
        """The newest index: its number, its folder, and the valid folder of every published result."""
        newest: tuple[int, str, dict[str, str]] = (0, "b", {})
        for folder in ("a", "b"):
            try:
                rows = self.spark.read.schema(INDEX).parquet(self.path(f"published_index/{folder}")).collect()
            except AnalysisException:
                continue
            if rows and rows[0].number > newest[0]:
                newest = (rows[0].number, folder, {r.name: r.folder for r in rows})
        return newest

    @contextmanager
    def release(self) -> Iterator[None]:
        """Results published inside become valid together, at the end.

        If anything fails before, readers keep the former version of all of them.
        """
        if self._release is not None:
            yield
            return
        number, index_folder, valid = self._index()
        self._release = _Release(valid, {})
        try:
            yield
            done = self._release.written
            if done:
                rows = [(number + 1, *entry) for entry in sorted({**valid, **{n: f for n, (f, _) in done.items()}}.items())]
                # One small file, which appears as a whole or not at all.
                self.spark.createDataFrame(rows, INDEX).coalesce(1).write.mode("overwrite") \
                    .parquet(self.path(f"published_index/{_OTHER[index_folder]}"))
            for name, (_, df) in done.items():
                df.createOrReplaceTempView(name)
        finally:
            self._release = None

    def publish(self, name: str, df: DataFrame, as_table: bool = True) -> DataFrame:
        """Publish a model under `name`, replacing any earlier version in full.

        A table is written once, into the folder that readers do not use, and
        becomes valid when it is complete. Whoever reads the former version
        can finish until the next publishing. A view is registered as a
        temporary view of the same name. Either way the returned DataFrame is
        what readers will see.
        """
        if not as_table:
            df.createOrReplaceTempView(name)
            return df
        with self.release():
            folder = _OTHER[self._release.valid.get(name, "b")]
            path = self.path(f"published/{name}/{folder}")
            df.write.mode("overwrite").parquet(path)
            df = self.spark.read.schema(df.schema).parquet(path)
            self._release.written[name] = (folder, df)
        return df

    def read_published(self, name: str) -> DataFrame:
        """A published model, in any session; models that show a stored table read that table."""
        if name in SHOWN_TABLES:
            return self.read(SHOWN_TABLES[name])
        folder = self._index()[2].get(name)
        if folder is None:
            raise LookupError(f"no result named {name} is published in {self.root}")
        return self.spark.read.parquet(self.path(f"published/{name}/{folder}"))
