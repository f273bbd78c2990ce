"""Landing CSVs and staged Parquet: the two file hops of a daily load.

Landing: one headed CSV per entity and archive hour, under
`<root>/<entity>/archive_date=D/archive_hour=H/`. Text is quoted the CSV way
(a quote inside a value is doubled), so names holding `"` and `,` survive.
Dimension files carry the `event_id` and `created_at` of the line they came
from, so that staging can keep the latest version of each id.

Staged: the deduplicated day as Parquet under
`<root>/<entity>/archive_date=D/`; writing a day never touches another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart import schemas
from eventmart.functions.dates import as_date

ENTITIES = ("events", "users", "repos", "orgs")

_PROVENANCE = [T.StructField("event_id", T.LongType()), T.StructField("created_at", T.TimestampType())]

LANDED_SCHEMAS = {
    "events": schemas.LANDED_EVENTS,
    "users": T.StructType(schemas.USERS.fields + _PROVENANCE),
    "repos": T.StructType(schemas.REPOS.fields + _PROVENANCE),
    "orgs": T.StructType(schemas.ORGS.fields + _PROVENANCE),
}

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"}


def day_folder(root: str, entity: str, day: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{entity}/archive_date={as_date(day).isoformat()}"


def write_hourly_csv(df: DataFrame, root: str, entity: str, day: str | dt.date,
                     files_per_hour: int = 1, spread_by: str | None = None) -> None:
    """Replace day D's landing files of one entity: headed CSVs per archive hour.

    The day's folder is overwritten as a whole, so earlier output of D is
    cleared first and other days are untouched. With the default of one file
    per hour, an hour is written by one task; `files_per_hour` > 1 spreads
    an hour over that many tasks and files, hashed on column `spread_by`.
    """
    if files_per_hour > 1 and spread_by:
        spread = F.pmod(F.xxhash64(spread_by), F.lit(files_per_hour))
        df = df.repartition("archive_hour", spread)
    else:
        df = df.repartition("archive_hour")
    (df.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("archive_hour")
     .csv(day_folder(root, entity, day)))


def write_empty_hours(spark: SparkSession, root: str, entity: str, day: str | dt.date, columns: list[str],
                      hours: list[int]) -> None:
    """A CSV with nothing but the header for each hour in which an entity has no rows."""
    header = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    for hour in hours:
        header.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS) \
            .csv(f"{day_folder(root, entity, day)}/archive_hour={hour}")


def read_typed_csv(spark: SparkSession, root: str, entity: str, day: str | dt.date) -> DataFrame:
    """A day's landed CSVs of one entity, with the header and the declared schema.

    Adds `archive_hour` from the folder names. Empty fields read as NULL.
    """
    schema = T.StructType(LANDED_SCHEMAS[entity].fields
                          + [T.StructField("archive_hour", T.IntegerType())])
    try:
        return spark.read.options(**CSV_OPTIONS).schema(schema).csv(day_folder(root, entity, day))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSVs under `path` read without a schema: every column is text,
    named by the header. Folder names add no columns."""
    return (spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                               recursiveFileLookup="true").csv(path))


def write_staged_day(df: DataFrame, root: str, entity: str, day: str | dt.date) -> None:
    """Overwrite one entity-day of staged Parquet, leaving other days alone."""
    df.write.mode("overwrite").parquet(day_folder(root, entity, day))


def read_staged_day(spark: SparkSession, root: str, entity: str, day: str | dt.date) -> DataFrame:
    """The staged Parquet files of one entity-day."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(day_folder(root, entity, day))
