"""Hourly event archives: where their lines come from and how a line is parsed.

An archive day is up to 24 files named `YYYY-MM-DD-H.json.gz` (hour not
zero-padded), one JSON event per line. Two sources give the same
`(archive_file, line)` rows:

* `ArchiveFiles` reads the gzipped files themselves from any Hadoop
  filesystem. Gzip is not splittable, so a day is read by at most 24 tasks;
  the lines are then spread round-robin over the cluster, so the JSON parse
  (the costlier step) and everything after it run on every core.
* `ArchiveTable` reads a Parquet table that already holds one row per line,
  with the file name beside it.

`parse_lines` turns those rows into typed nested events with one JSON parse
per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.dates import as_date
from eventmart.schemas import RAW_EVENT

FILE_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$"
HOURS = range(24)
_CORRUPT = "_corrupt_record"
#: Follows every line when it is parsed; a line that hides it is not one JSON value.
_END = "\\u0001end of line"
_END_READ = "\u0001end of line"
LINE_SCHEMA = T.StructType([T.StructField("archive_file", T.StringType()),
                            T.StructField("line", T.StringType())])
_BINARY_FILE = T.StructType([T.StructField("path", T.StringType()),
                             T.StructField("modificationTime", T.TimestampType()),
                             T.StructField("length", T.LongType()),
                             T.StructField("content", T.BinaryType())])


def archive_file_name(day: str | dt.date, hour: int) -> str:
    return f"{as_date(day).isoformat()}-{hour}.json.gz"


def day_prefix(day: str | dt.date) -> str:
    return f"{as_date(day).isoformat()}-"


class ArchiveSource:
    """Where archive lines come from; see the module docstring."""

    def lines(self, spark: SparkSession, day: str | dt.date | None = None) -> DataFrame:
        raise NotImplementedError

    def file_names(self, spark: SparkSession, day: str | dt.date) -> list[str]:
        """Names of the archive files of `day` (at most 24)."""
        raise NotImplementedError

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """A streaming DataFrame with an `archive_file` column naming new input.

        Only the names matter: a consumer reloads whole days from `lines`.
        """
        raise NotImplementedError


class ArchiveFiles(ArchiveSource):
    """A folder of gzipped hourly archive files."""

    def __init__(self, root: str, spread: bool = True):
        self.root = root.rstrip("/")
        self.spread = spread

    def lines(self, spark, day=None):
        pattern = f"{day_prefix(day)}*.json.gz" if day is not None else "*.json.gz"
        try:
            df = spark.read.text(f"{self.root}/{pattern}")
        except AnalysisException as err:
            # A day without any file is an empty day, reported by
            # `missing_hours`, not an error.
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return spark.createDataFrame([], LINE_SCHEMA)
            raise
        df = df.select(F.col("_metadata.file_name").alias("archive_file"),
                       F.col("value").alias("line"))
        if self.spread:
            df = df.hint("rebalance")
        return df

    def file_names(self, spark, day):
        try:
            files = spark.read.text(f"{self.root}/{day_prefix(day)}*.json.gz").inputFiles()
        except AnalysisException:
            return []
        return sorted(f.rsplit("/", 1)[-1] for f in files)

    def stream(self, spark, max_files_per_trigger=None):
        # The binary-file source lists new files without reading them when
        # their content is not selected, so discovery decompresses nothing.
        reader = (spark.readStream.format("binaryFile").schema(_BINARY_FILE)
                  .option("pathGlobFilter", "*.json.gz"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(self.root).select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_file"))


class ArchiveTable(ArchiveSource):
    """A Parquet table (file or folder) of `archive_file, line` rows."""

    def __init__(self, path: str):
        self.path = path

    def lines(self, spark, day=None):
        df = spark.read.schema(LINE_SCHEMA).parquet(self.path)
        if day is not None:
            # A prefix match on the name reaches the Parquet reader as a
            # pushed-down StringStartsWith filter.
            df = df.where(F.col("archive_file").startswith(day_prefix(day)))
        return df

    def file_names(self, spark, day):
        rows = self.lines(spark, day).select("archive_file").distinct().collect()
        return sorted(r.archive_file for r in rows)

    def stream(self, spark, max_files_per_trigger=None):
        reader = spark.readStream.schema(LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.path.rstrip("/")
        files = spark.read.schema(LINE_SCHEMA).parquet(path).inputFiles()
        if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rsplit("/", 1)[-1]):
            # A file stream watches a folder: watch the table file's folder
            # for that one name.
            folder, name = path.rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder).select("archive_file")
        return reader.parquet(path).select("archive_file")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed events from `(archive_file, line)` rows, one row per line.

    Adds `archive_date`, `archive_hour` from the file name and `bad_json`,
    true for a line that is not exactly one valid JSON value. A line is read as
    the first of two elements of an array, since the parser ignores text after
    the value that it reads; the second one shows that it read everything. Lines
    that do not fit the declared types are read again field by field and checked
    for plain JSON validity; a clean line is parsed once.
    The payload is never materialised. Other columns of `lines` are kept.
    """
    schema = T.StructType(RAW_EVENT.fields + [T.StructField(_CORRUPT, T.StringType())])
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.concat(F.lit("["), "line", F.lit(f',{{"type":"{_END}"}}]'))
    extra = [c for c in lines.columns if c not in ("archive_file", "line")]
    df = lines.select(*extra, "archive_file", "line",
                      F.from_json(alone, T.ArrayType(RAW_EVENT), strict).alias("_a"))
    fits = (F.size("_a") == 2) & F.get("_a", F.lit(0)).isNotNull() & (F.get("_a", F.lit(1))["type"] == F.lit(_END_READ))
    by_field = F.from_json("line", schema, {**strict, "columnNameOfCorruptRecord": _CORRUPT}).dropFields(_CORRUPT)
    df = df.withColumn("_j", F.when(fits, F.get("_a", F.lit(0))).otherwise(by_field)) \
        .withColumn("_v", F.when(~F.coalesce(fits, F.lit(False)), F.try_parse_json(alone)))
    bad = F.when(F.coalesce(fits, F.lit(False)), F.lit(False)).otherwise(
        F.col("_j").isNull() | F.col("_v").isNull() | F.try_variant_get("_v", "$[2]", "variant").isNotNull()
        | ~F.coalesce(F.try_variant_get("_v", "$[1].type", "string") == F.lit(_END_READ), F.lit(False)))
    return df.select(
        *extra,
        "archive_file",
        F.to_date(F.regexp_extract("archive_file", FILE_PATTERN, 1)).alias("archive_date"),
        F.regexp_extract("archive_file", FILE_PATTERN, 2).cast("int").alias("archive_hour"),
        bad.alias("bad_json"),
        *[F.col(f"_j.{f}").alias(f) for f in RAW_EVENT.fieldNames()],
    )


def require_valid_json(parsed: DataFrame) -> DataFrame:
    """Fail the query, when it runs, on the first line that is not valid JSON.

    The check is a filter, so Catalyst can neither prune it nor run it on a
    different set of rows than the query reads.
    """
    return parsed.where(
        F.when(F.col("bad_json"),
               F.raise_error(F.concat(F.lit("invalid JSON line in "), F.col("archive_file"))))
        .otherwise(F.lit(True))
    ).drop("bad_json")


def read_archive_day(source: ArchiveSource, spark: SparkSession, day: str | dt.date) -> DataFrame:
    """Typed nested events of one archive day, tagged with file date and hour.

    Lines that are not valid JSON fail the query. Missing hours add no rows.
    """
    parsed = require_valid_json(parse_lines(source.lines(spark, day)))
    return parsed.select(*RAW_EVENT.fieldNames(), "archive_date", "archive_hour")


def missing_hours(source: ArchiveSource, spark: SparkSession, day: str | dt.date) -> DataFrame:
    """One row per hour of `day` that has no archive file."""
    have = {archive_file_name(day, h) for h in HOURS} & set(source.file_names(spark, day))
    rows = [(as_date(day), h) for h in HOURS if archive_file_name(day, h) not in have]
    return spark.createDataFrame(rows, "archive_date date, archive_hour int")
