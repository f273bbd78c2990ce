"""Reloads, late files, strict JSON and exact CSV text. All events are made up for the tests."""

from __future__ import annotations

import os

import pytest

from eventmart.operators import maintenance as W
from eventmart.plans import jobs as J
from eventmart.sources import landing
from eventmart.sources.archive import ArchiveTable, parse_lines
from eventmart.sources.warehouse import Warehouse
from eventmart.streaming.ingest import ingest_new_archives
from tests.helpers import event_line, facts_frame, warehouse_with, write_archive


def test_a_day_whose_only_row_moves_ends_up_empty(spark, tmp_path):
    wh = warehouse_with(spark, str(tmp_path), facts_frame(spark, [
        (1, "PushEvent", 1, 10, "2024-02-29T10:00:00"), (2, "PushEvent", 1, 10, "2024-02-28T10:00:00")]))
    batch = facts_frame(spark, [(1, "PushEvent", 1, 10, "2024-03-01T00:10:00")])
    for _ in range(2):
        W.replace_event_day(wh, batch, "2024-03-01")
        assert sorted((r.id, str(r.created_on)) for r in wh.facts().collect()) == \
            [(1, "2024-03-01"), (2, "2024-02-28")]


def test_a_late_file_gives_the_tables_of_one_run(spark, tmp_path):
    first = [("2024-03-01-0.json.gz", event_line(1, created="2024-03-01T00:10:00Z", repo_name="owner/old"))]
    second = [("2024-03-02-0.json.gz", event_line(2, created="2024-03-01T23:50:00Z", repo_name="owner/new"))]
    late = [("2024-03-01-5.json.gz", event_line(3, created="2024-03-01T05:00:00Z", repo_name="owner/old"))]

    def run(name, *arrivals):
        folder = tmp_path / name
        wh = Warehouse(spark, str(folder / "wh"))
        for i, rows in enumerate(arrivals):
            write_archive(spark, str(folder / "in" / "lines.parquet"), rows) if i == 0 else \
                spark.createDataFrame(rows, "archive_file string, line string").coalesce(1) \
                .write.mode("append").parquet(str(folder / "in" / "lines.parquet"))
            result = ingest_new_archives(ArchiveTable(str(folder / "in" / "lines.parquet")), wh,
                                         str(folder / "checkpoint"), build_models=False)
            assert result.error is None
        return (sorted(r.id for r in wh.facts().collect()), [r.name for r in wh.read("repos").collect()])

    assert run("late", first + second, late) == run("once", first + second + late) == ([1, 2, 3], ["owner/new"])


@pytest.mark.parametrize("line, bad", [
    ('{"id": "1"} tail', True), ('{"id": "1"}] tail', True), ('{"id": "1"}], "x": [1', True), ('{"id": "1", "actor": 5}] tail', True),
    ('{"id": "1"} {"id": "2"}', True), ('{"id": "1"}, {"id": "2"}', True),
    ("{'id': '1'}", True), ('{"id": NaN}', True), ('{"id": "1"', True), ("", True),
    ('{"id": "1"}', False), ('{"id": "1", "actor": 5}', False), (event_line(1), False)])
def test_only_one_valid_json_value_is_a_line(spark, line, bad):
    lines = spark.createDataFrame([("2024-03-01-0.json.gz", line)], "archive_file string, line string")
    assert parse_lines(lines).first().bad_json is bad


def test_landing_keeps_spaces_and_has_a_file_for_every_hour(spark, tmp_path):
    lines = [("2024-03-01-0.json.gz", event_line(1, repo_name="  owner/spaced ")),
             ("2024-03-01-1.json.gz", event_line(2, org=7))]
    source = ArchiveTable(write_archive(spark, str(tmp_path / "lines.parquet"), lines))
    J.land_day(source, str(tmp_path / "land"), spark, "2024-03-01")
    repos = landing.read_typed_csv(spark, str(tmp_path / "land"), "repos", "2024-03-01")
    assert "  owner/spaced " in {r.name for r in repos.collect()}
    empty_hour = f"{landing.day_folder(str(tmp_path / 'land'), 'orgs', '2024-03-01')}/archive_hour=0"
    texts = [open(os.path.join(empty_hour, f)).read() for f in os.listdir(empty_hour) if f.endswith(".csv")]
    assert [t.split(",")[0] for t in texts] == ["id"]


def test_models_outlive_the_session_and_a_failed_publish(spark, tmp_path):
    wh = warehouse_with(spark, str(tmp_path), facts_frame(spark, [(1, "PushEvent", 1, 10, "2024-03-01T10:00:00")]))
    names = list(J.build_daily_models(wh, "2024-03-01"))
    assert len(names) == 25
    fresh = Warehouse(spark, str(tmp_path))
    logs = {"type_count_log", "top_repos_daily_log", "top_users_daily_log"}
    for name in set(names) - logs:
        fresh.read_published(name).collect()
    assert [tuple(r) for r in fresh.read_published("top_repos_day").select("repo_id", "cnt_event_repo").collect()] == [(10, 1)]
    with pytest.raises(Exception, match="made-up failure"):
        wh.publish("top_repos_day", spark.range(1).selectExpr("raise_error('made-up failure') as repo_id"))
    assert fresh.read_published("top_repos_day").count() == 1
