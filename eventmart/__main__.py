"""Command line for the warehouse jobs, for `spark-submit` or `python -m eventmart`.

    python -m eventmart daily    --archive DIR --warehouse DIR --day YYYY-MM-DD
    python -m eventmart monthly  --warehouse DIR --run-date YYYY-MM-DD
    python -m eventmart land     --archive DIR --landing DIR --day YYYY-MM-DD [--files-per-hour N]
    python -m eventmart stage    --landing DIR --warehouse DIR --day YYYY-MM-DD
    python -m eventmart reload   --warehouse DIR --day YYYY-MM-DD
    python -m eventmart backfill --warehouse DIR --first YYYY-MM-DD --last YYYY-MM-DD
    python -m eventmart stream   --archive DIR --warehouse DIR --checkpoint DIR
    python -m eventmart check    --archive DIR --day YYYY-MM-DD

`--archive` is a folder of hourly `.json.gz` files, or a Parquet table of
`archive_file, line` rows with `--archive-table`. The session comes from
`spark-submit` (or a local one); `spark.checkpoint.dir` must name a shared
folder on a cluster. The daily job's day is the day before the run date.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from eventmart.operators import quality as Q
from eventmart.plans import jobs as J
from eventmart.session import configure
from eventmart.sources.archive import ArchiveFiles, ArchiveTable, parse_lines
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.ingest import ingest_new_archives


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventmart", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def add(name, *args):
        cmd = sub.add_parser(name)
        for a in args:
            cmd.add_argument(f"--{a}", required=True)
        if "archive" in args:
            cmd.add_argument("--archive-table", action="store_true",
                             help="--archive is a Parquet table of archive lines")
        return cmd

    add("daily", "archive", "warehouse", "day")
    add("land", "archive", "landing", "day").add_argument("--files-per-hour", type=int, default=1)
    add("stage", "landing", "warehouse", "day")
    add("monthly", "warehouse", "run-date")
    add("reload", "warehouse", "day")
    add("backfill", "warehouse", "first", "last")
    add("stream", "archive", "warehouse", "checkpoint").add_argument(
        "--max-files-per-trigger", type=int, default=None,
        help="bound each micro-batch when a backlog of files arrives at once")
    add("check", "archive", "day")
    return p


def _source(args):
    return ArchiveTable(args.archive) if args.archive_table else ArchiveFiles(args.archive)


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    """Run one command; returns a small JSON-able report."""
    args = _parser().parse_args(argv)
    # The jobs report through their JSON line and logs; no web UI is started.
    spark = configure(spark or SparkSession.builder.appName(f"eventmart-{args.command}")
                      .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "daily":
        load = J.daily_refresh(_source(args), Warehouse(spark, args.warehouse), args.day)
        return {"day": str(load.day), "missing_hours": load.missing_hours,
                "touched_days": [str(d) for d in load.touched_days]}
    if args.command == "land":
        rows = J.land_day(_source(args), args.landing, spark, args.day, args.files_per_hour)
        return {"landed": [r.asDict() for r in rows.orderBy("entity", "archive_hour").collect()]}
    if args.command == "stage":
        staged = J.stage_day(spark, args.landing, Warehouse(spark, args.warehouse), args.day)
        return {entity: df.count() for entity, df in staged.items()}
    if args.command == "monthly":
        purged = J.monthly_close(Warehouse(spark, args.warehouse), args.run_date)
        return {"purged_days": [str(d) for d in purged]}
    if args.command == "reload":
        touched = J.reload_staged_day(Warehouse(spark, args.warehouse), args.day)
        return {"touched_days": [str(d) for d in touched]}
    if args.command == "backfill":
        logs = J.backfill_logs(Warehouse(spark, args.warehouse), args.first, args.last)
        return {name: df.count() for name, df in logs.items()}
    if args.command == "stream":
        result = ingest_new_archives(_source(args), Warehouse(spark, args.warehouse), args.checkpoint,
                                     max_files_per_trigger=args.max_files_per_trigger)
        return {"loaded_days": [str(d) for d in result.loaded_days], "error": result.error}
    parsed = parse_lines(_source(args).lines(spark, args.day))
    return {"violations": [r.asDict() for r in Q.validate_archive_day(parsed).collect()]}


def main() -> int:
    report = run(sys.argv[1:])
    print(json.dumps(report))
    return 1 if report.get("error") or report.get("violations") else 0


if __name__ == "__main__":
    sys.exit(main())
