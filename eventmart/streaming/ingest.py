"""Load archive files as they arrive, a whole day at a time, oldest day first.

The stream only discovers which archive days received new files. Each
micro-batch then reloads every such day in full from the source, exactly as
the daily job does, so a day is never written from part of its hours: a day
whose hours arrive over several batches is simply reloaded, and reloading a
day gives the same tables as loading it once. That also makes the
at-least-once replay of a batch after a restart harmless.

The only state is the stream's checkpoint (the files already seen). There
is no watermark: a late file still reloads its day instead of being dropped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans import jobs as J
from eventmart.schemas import EVENT_COLUMNS
from eventmart.session import configure, new_run_folder
from eventmart.sources.archive import FILE_PATTERN, ArchiveSource, ArchiveTable
from eventmart.sources.warehouse import Warehouse


@dataclass
class IngestResult:
    loaded_days: list[dt.date] = field(default_factory=list)
    error: str | None = None


def ingest_new_archives(source: ArchiveSource, warehouse: Warehouse, checkpoint: str,
                        build_models: bool = True, max_files_per_trigger: int | None = None
                        ) -> IngestResult:
    """Process every archive file not yet seen by the checkpoint, then stop.

    A day is loaded as a whole and takes effect as if the days were loaded in
    their order, so files may arrive in any order. Only the days with new files
    are read. The models are rebuilt once per batch, for the newest loaded day;
    the logs are corrected for every fact day that changed.

    The first day that is rejected stops the stream with its error, recorded
    in the result; the tables stay as the previous day left them and the
    failed batch is retried on the next start. Any other failure is raised.
    """
    spark = configure(warehouse.spark)
    result = IngestResult()

    def load_touched_days(batch: DataFrame, _epoch: int) -> None:
        days = sorted(r.day for r in batch.select(
            F.to_date(F.regexp_extract("archive_file", FILE_PATTERN, 1)).alias("day"))
            .where(F.col("day").isNotNull()).distinct().collect())
        touched: set[dt.date] = set()
        for day in days:
            try:
                touched.update(J.load_day(source, warehouse, day).touched_days)
            except J.LoadRejected as err:
                result.error = str(err)
                break
            result.loaded_days.append(day)
        if build_models and touched:
            refresh_models(warehouse, touched)
        if result.error:
            raise RuntimeError(result.error)

    query = (source.stream(spark, max_files_per_trigger).select("archive_file")
             .writeStream.foreachBatch(load_touched_days)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if result.error is None:
            raise
    return result


def refresh_models(warehouse: Warehouse, changed: set[dt.date]) -> None:
    """Correct the daily logs of the changed fact days and rebuild the models of the newest loaded day."""
    J.backfill_logs(warehouse, min(changed), max(changed))
    J.build_daily_models(warehouse, max(warehouse.loads(), default=max(changed)))


def ingest_new_archives_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the exported archive lines into a fresh copy of the exported
    warehouse; returns the fact table once the stream stops."""
    configure(spark)
    root = new_run_folder(spark, "ingest_new_archives")
    warehouse = Warehouse(spark, f"{root}/warehouse").import_snapshot(tables_dir)
    source = ArchiveTable(f"{tables_dir.rstrip('/')}/archive_lines.parquet")
    ingest_new_archives(source, warehouse, f"{root}/checkpoint")
    return warehouse.facts().select(*EVENT_COLUMNS)
