"""Archive files on disk, the stream with a restart, and the exported-table entry points."""

from __future__ import annotations

import gzip
import os

from eventmart.plans import jobs as J
from eventmart.sources.archive import ArchiveFiles, ArchiveTable, missing_hours, parse_lines
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.ingest import ingest_new_archives
from tests.conftest import normalized
from tests.helpers import event_line, facts_frame, warehouse_with, write_archive

D = "2024-03-01"


def _write_gz(folder: str, name: str, lines: list[str]) -> None:
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_gzip_files_read_like_the_line_table(spark, tmp_path):
    folder = tmp_path / "gz"
    folder.mkdir()
    by_file = {f"{D}-0.json.gz": [event_line(1), event_line(2, org=5)],
               f"{D}-13.json.gz": [event_line(3, created="2024-03-01T13:00:00Z"), event_line(1)],
               "2024-03-02-0.json.gz": [event_line(9, created="2024-03-02T00:10:00Z")]}
    for name, lines in by_file.items():
        _write_gz(str(folder), name, lines)
    files = ArchiveFiles(str(folder))
    table = ArchiveTable(write_archive(spark, str(tmp_path / "t"),
                                       [(f, line) for f, ls in by_file.items() for line in ls]))
    a = parse_lines(files.lines(spark, D)).drop("bad_json").collect()
    b = parse_lines(table.lines(spark, D)).drop("bad_json").collect()
    assert normalized(a) == normalized(b) and len(a) == 4
    assert {r.archive_hour for r in a} == {0, 13}
    hours = [r.archive_hour for r in missing_hours(files, spark, D).collect()]
    assert 0 not in hours and 13 not in hours and len(hours) == 22
    assert len(missing_hours(files, spark, "2024-03-05").collect()) == 24
    assert files.lines(spark, "2024-03-05").count() == 0


def _stream_setup(spark, tmp_path, label):
    stored = facts_frame(spark, [(100, "Push", 1, 10, "2024-02-28 10:00:00")])
    return warehouse_with(spark, str(tmp_path / label), stored)


def test_stream_with_restart_equals_batch_loads(spark, tmp_path):
    day2 = "2024-03-02"
    files = {
        f"{D}-0.json.gz": [event_line(1, created="2024-02-29T23:59:00Z"), event_line(2)],
        f"{D}-5.json.gz": [event_line(3, actor=2, created="2024-03-01T05:00:00Z")],
        f"{D}-20.json.gz": [event_line(4, actor=2, repo=11, created="2024-03-01T20:00:00Z"), event_line(3, actor=2)],
        f"{day2}-1.json.gz": [event_line(5, actor=3, created="2024-03-02T01:00:00Z")],
    }
    folder = tmp_path / "incoming"
    folder.mkdir()
    order = list(files)

    # Stream: the first two files, a stop, then the rest from the checkpoint.
    streamed = _stream_setup(spark, tmp_path, "streamed")
    checkpoint = str(tmp_path / "checkpoint")
    for name in order[:2]:
        _write_gz(str(folder), name, files[name])
    first = ingest_new_archives(ArchiveFiles(str(folder)), streamed, checkpoint, build_models=False)
    assert first.error is None and first.loaded_days[0].isoformat() == D
    for name in order[2:]:
        _write_gz(str(folder), name, files[name])
    second = ingest_new_archives(ArchiveFiles(str(folder)), streamed, checkpoint, build_models=False)
    assert second.error is None
    assert [d.isoformat() for d in second.loaded_days] == [D, day2]

    # Batch: each day once, in order, with all of its files.
    batch = _stream_setup(spark, tmp_path, "batch")
    for day in (D, day2):
        J.load_day(ArchiveFiles(str(folder)), batch, day)
    for table in ("events", "users", "repos", "orgs"):
        assert normalized(streamed.read(table).collect()) == normalized(batch.read(table).collect())
    assert sorted(r.id for r in streamed.facts().collect()) == [1, 2, 3, 4, 5, 100]

    # Nothing new: the checkpoint stops a third run from reloading anything.
    third = ingest_new_archives(ArchiveFiles(str(folder)), streamed, checkpoint, build_models=False)
    assert third.loaded_days == []


def test_stream_stops_at_a_day_that_cannot_load(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    _write_gz(str(folder), f"{D}-1.json.gz", [event_line(1)])
    _write_gz(str(folder), "2024-03-02-1.json.gz", [event_line(2, created="2024-03-02T01:00:00Z"), '{"id":'])
    wh = _stream_setup(spark, tmp_path, "wh")
    result = ingest_new_archives(ArchiveFiles(str(folder)), wh, str(tmp_path / "ck"), build_models=False)
    assert result.error is not None and "2024-03-02" in result.error
    assert sorted(r.id for r in wh.facts().collect()) == [1, 100]


def test_monthly_close_then_purge(spark, tmp_path):
    stored = facts_frame(spark, [(1, "Push", 1, 10, "2024-01-31 23:00:00"),
                                 (2, "Push", 2, 10, "2024-02-10 10:00:00"),
                                 (3, "Fork", 2, 11, "2024-02-29 10:00:00"),
                                 (4, "Push", 3, 12, "2024-03-01 10:00:00")])
    wh = warehouse_with(spark, str(tmp_path / "wh"), stored)
    purged = J.monthly_close(wh, "2024-03-02")
    assert [d.isoformat() for d in purged] == ["2024-01-31"]
    assert sorted(r.id for r in wh.facts().collect()) == [2, 3, 4]
    log = {(r.actor_id, r.created_month): r.cnt_event_actor for r in wh.read("top_users_monthly_log").collect()}
    assert log == {(2, "2024-02"): 2}
    board = [(r.actor_id, r.cnt_event_actor) for r in wh.read_published("top_users_month").collect()]
    assert board == [(2, 2)]
    assert {(r.repo_id, r.cnt_event_repo) for r in spark.table("top_repos_month").collect()} == {(10, 1), (11, 1)}


def test_odd_tables_load(spark, data_root):
    """The copy with nulls, repeats and repeated keys: checks and loads behave."""
    from eventmart.plans import named
    # The odd copy sits beside the scale folders, or inside the data folder.
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    log = spark.read.parquet(f"{odd}/type_count_log.parquet")
    repeated = log.groupBy("type", "created_on").count().where("count > 1").count()
    assert named.type_log_duplicates(spark, odd).select("type", "created_on").distinct().count() == repeated
    assert named.dangling_references(spark, odd).columns
    stats = named.archive_file_stats(spark, odd).collect()
    assert sum(r.lines for r in stats) == spark.read.parquet(f"{odd}/archive_lines.parquet").count()
    facts = named.replace_event_day(spark, odd)
    assert facts.groupBy("id").count().where("count > 1").count() == 0


def test_command_line_daily_monthly_and_check(spark, tmp_path):
    from eventmart.__main__ import run
    folder = tmp_path / "gz"
    folder.mkdir()
    _write_gz(str(folder), f"{D}-0.json.gz", [event_line(1), event_line(2, actor=2)])
    _write_gz(str(folder), f"{D}-1.json.gz", [event_line(3, created="2024-03-01T01:00:00Z")])
    wh = str(tmp_path / "wh")
    report = run(["daily", "--archive", str(folder), "--warehouse", wh, "--day", D], spark)
    assert len(report["missing_hours"]) == 22 and report["touched_days"] == [D]
    assert sorted(r.id for r in Warehouse(spark, wh).facts().collect()) == [1, 2, 3]
    assert run(["monthly", "--warehouse", wh, "--run-date", "2024-03-02"], spark) == {"purged_days": []}
    assert run(["check", "--archive", str(folder), "--day", D], spark) == {"violations": []}

    # The CSV path: land (two files per hour), stage, reload into a second warehouse.
    landed = run(["land", "--archive", str(folder), "--landing", str(tmp_path / "land"), "--day", D,
                  "--files-per-hour", "2"], spark)["landed"]
    assert {(r["entity"], r["archive_hour"]): r["rows"] for r in landed}[("events", 0)] == 2
    other = str(tmp_path / "wh2")
    staged = run(["stage", "--landing", str(tmp_path / "land"), "--warehouse", other, "--day", D], spark)
    assert staged == {"events": 3, "users": 2, "repos": 1, "orgs": 0}
    run(["reload", "--warehouse", other, "--day", D], spark)
    assert sorted(r.id for r in Warehouse(spark, other).facts().collect()) == [1, 2, 3]
