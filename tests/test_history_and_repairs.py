"""Name history, safe publishing, late files after a purge, and salvaged days. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventmart.operators.history import NAME_COLUMN, name_history
from eventmart.plans import jobs as J
from eventmart.sources.archive import ArchiveTable, parse_lines
from eventmart.sources.warehouse import TABLE_SCHEMAS, Warehouse
from tests.conftest import normalized
from tests.helpers import event_line, facts_frame, warehouse_with, write_archive

D = "2024-03-01"


def archive_of(spark, path, *lines, day=D):
    return ArchiveTable(write_archive(spark, str(path), [(f"{day}-{i}.json.gz", line) for i, line in enumerate(lines)]))


def test_name_history_equals_brute_force(spark):
    rng = random.Random(2)
    seen = [(rng.randint(0, 3), f"name-{rng.randint(0, 2)}", dt.datetime(2024, 3, 1, 10, rng.randint(0, 5), rng.choice([0, 30])), i)
            for i in range(300)]
    lines = [event_line(i, actor=actor, login=name, repo=None, created=f"{at:%Y-%m-%dT%H:%M:%SZ}") for actor, name, at, i in seen]
    lines += lines[:50] + ['{"id": "7"', event_line(900, actor=1, repo=None, extra={"actor": {"id": 1, "login": ""}})]
    rng.shuffle(lines)
    parsed = parse_lines(spark.createDataFrame([("2024-03-01-1.json.gz", x) for x in lines], "archive_file string, line string").repartition(5))
    stored = {e: spark.createDataFrame([], TABLE_SCHEMAS[e]) for e in NAME_COLUMN}
    stored["users"] = spark.createDataFrame([(i, f"name-{i}", None, None, "u", None) for i in (0, 1, 9)], TABLE_SCHEMAS["users"])
    expected = []
    for actor in (0, 1, 2, 3, 9):
        names = [(None, f"name-{actor}")] if actor in (0, 1, 9) else []
        names += [(at, name) for a, name, at, i in sorted(seen, key=lambda s: (s[2], s[3])) if a == actor]
        runs = [n for i, n in enumerate(names) if i == 0 or names[i - 1][1] != n[1]]
        expected += [("user", actor, i + 1, name, at, runs[i + 1][0] if i + 1 < len(runs) else None) for i, (at, name) in enumerate(runs)]
    assert normalized(name_history(parsed, stored).collect()) == normalized(expected)


def test_readers_keep_the_old_result_when_a_publish_fails_half_way(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish("board", spark.range(3))
    wh.publish("board", spark.range(5))
    fresh = Warehouse(spark, str(tmp_path))
    # One task writes its rows before another one fails.
    broken = spark.range(0, 4, 1, 2).selectExpr("if(id = 3, raise_error('made-up failure'), id) as id")
    with pytest.raises(Exception, match="made-up failure"):
        wh.publish("board", broken)
    assert fresh.read_published("board").count() == 5
    with pytest.raises(RuntimeError, match="later step"):
        with wh.release():
            wh.publish("board", spark.range(7))
            raise RuntimeError("later step")
    assert fresh.read_published("board").count() == 5
    with wh.release():
        wh.publish("board", spark.range(8))
        wh.publish("other", spark.range(1))
        assert fresh.read_published("board").count() == 5
    assert (fresh.read_published("board").count(), fresh.read_published("other").count()) == (8, 1)
    with pytest.raises(LookupError):
        fresh.read_published("never published")


def test_marts_change_together(spark, tmp_path):
    wh = warehouse_with(spark, str(tmp_path), facts_frame(spark, [
        (1, "PushEvent", 1, 10, "2024-03-01T10:00:00"), (2, "WatchEvent", 1, 11, "2024-02-01T10:00:00")]),
        users=spark.createDataFrame([(1, "a", None, None, "u", None)], TABLE_SCHEMAS["users"]))
    once = normalized(J.publish_dashboard_marts(wh, D).collect())
    assert normalized(J.publish_dashboard_marts(wh, D).collect()) == once
    assert ("top_repos_month", "11", 1) in once and ("type_counts_day", "PushEvent", 1) in once
    assert Warehouse(spark, str(tmp_path)).read_published("dim_users").count() == 1


def test_a_late_file_after_a_purge_changes_only_its_own_days(spark, tmp_path):
    days = ["2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02"]
    rows = [(f"{day}-{h}.json.gz", event_line(10 * i + h, repo=1, repo_name=f"owner/name-{i}", created=f"{day}T0{h}:30:00Z"))
            for i, day in enumerate(days) for h in (1, 2)]
    # The file of the next day holds an event of the day before.
    rows.append(("2024-02-02-0.json.gz", event_line(77, repo=1, repo_name="owner/name-3", created="2024-02-01T23:59:00Z")))
    wh, path = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "lines")
    source = ArchiveTable(write_archive(spark, path, rows))
    for day in days:
        J.load_day(source, wh, day)
    J.monthly_close(wh, "2024-03-02")
    assert sorted(r.id for r in wh.facts().collect()) == [21, 22, 31, 32, 77]

    late = [(f"{day}-5.json.gz", event_line(10 * i + 5, repo=1, repo_name="owner/late", created=f"{day}T05:30:00Z"))
            for i, day in enumerate(days[:3])]
    source = ArchiveTable(write_archive(spark, path, rows + late))
    corrected = J.load_late_files(source, wh, "2024-02-01").collect()
    assert [tuple(r) for r in corrected] == [("PushEvent", dt.date(2024, 2, 1), 3, 4)]
    assert J.load_day(source, wh, "2024-01-31").touched_days == [dt.date(2024, 1, 31)]
    assert sorted(r.id for r in wh.facts().collect()) == [21, 22, 25, 31, 32, 77]
    assert [r.name for r in wh.read("repos").collect()] == ["owner/name-3"]
    assert {(r.created_on, r.cnt_event_type) for r in wh.read("type_log").collect()} == {(dt.date(2024, 2, 1), 4)}


def test_salvage_loads_the_sound_lines_and_keeps_the_others(spark, tmp_path):
    faulty = ['{"id": "5", "ty', event_line(6, actor=None), event_line(7, repo=8, extra={"repo": {"id": 8, "name": "", "url": ""}})]
    source = archive_of(spark, tmp_path / "lines", event_line(1), event_line(2, actor=3), *faulty, faulty[0])
    wh = warehouse_with(spark, str(tmp_path / "wh"), facts_frame(spark, [(9, "PushEvent", 1, 10, "2024-03-01T10:00:00")]))
    with pytest.raises(J.LoadRejected):
        J.load_day(source, wh, D)
    for _ in range(2):
        left = J.salvage_day(source, wh, D)
        assert sorted((r.line, r.reasons) for r in left.collect()) == sorted([
            (faulty[0], ["line.json"]), (faulty[0], ["line.json"]), (faulty[1], ["events.actor_id"]),
            (faulty[2], ["repos.name", "repos.url"])])
        assert sorted(r.id for r in wh.facts().collect()) == [1, 2]
        assert {r.id for r in wh.read("repos").collect()} == {10} and {r.id for r in wh.read("users").collect()} == {1, 3}
    clean = archive_of(spark, tmp_path / "clean", event_line(1))
    assert J.salvage_day(clean, wh, D).count() == 0 and wh.facts().count() == 1


def test_salvage_reads_and_parses_each_line_once(spark, tmp_path):
    lines = [event_line(i, actor=i % 3) for i in range(20)] + ['{"id": "5", "ty']
    source = archive_of(spark, tmp_path / "lines", *lines)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    class CountedTable(ArchiveTable):
        def lines(self, spark, day=None):
            return source.lines(spark, day).mapInArrow(counted, "archive_file string, line string")

        def file_names(self, spark, day):
            return source.file_names(spark, day)

    wh = warehouse_with(spark, str(tmp_path / "wh"), facts_frame(spark, []))
    assert J.salvage_day(CountedTable(source.path), wh, D).count() == 1
    assert read.value == len(lines) and wh.facts().count() == 20
