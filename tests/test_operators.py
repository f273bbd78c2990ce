"""Operators on small invented rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventmart.operators import activity as A
from eventmart.operators import normalize as N
from eventmart.operators import quality as Q
from eventmart.schemas import EVENTS
from eventmart.sources.archive import ArchiveTable, parse_lines
from eventmart.sources.tables import append_rows
from eventmart.sources.warehouse import TABLE_SCHEMAS
from tests.helpers import event_line, facts_frame, write_archive

D = "2024-03-01"


def _parsed(spark, tmp_path, by_hour):
    rows = [(f"{D}-{h}.json.gz", line) for h, lines in by_hour.items() for line in lines]
    return parse_lines(ArchiveTable(write_archive(spark, str(tmp_path / "a"), rows)).lines(spark, D))


def test_validate_archive_day_counts_each_problem(spark, tmp_path):
    parsed = _parsed(spark, tmp_path, {
        0: [event_line(1), '{"id": "2", "type": ', event_line(3, actor=None),
            event_line(4, extra={"id": "x4"}), event_line(5, extra={"type": ""}),
            event_line(6, org=7, extra={"org": {"id": 7, "login": "", "url": None}})],
        1: [event_line(8, repo=None), '[1, 2]'],
    })
    got = {(r.entity, r.column_name): r.violations for r in Q.validate_archive_day(parsed).collect()}
    assert got == {("line", "json"): 1, ("events", "actor_id"): 2, ("events", "id"): 2,
                   ("events", "type"): 2, ("events", "repo_id"): 2, ("events", "public"): 1,
                   ("events", "created_at"): 1, ("orgs", "login"): 1, ("orgs", "url"): 1}


def test_archive_file_stats_brute_force(spark, tmp_path):
    lines = {
        0: [event_line(1, created="2024-02-29T23:50:00Z"), event_line(1, created="2024-02-29T23:50:00Z"),
            event_line(2), "not json"],
        5: [event_line(3), event_line(1, created="2024-02-29T23:50:00Z")],
    }
    stats = {r.archive_file: r for r in Q.archive_file_stats(_parsed(spark, tmp_path, lines)).collect()}
    f0, f5 = stats[f"{D}-0.json.gz"], stats[f"{D}-5.json.gz"]
    assert (f0.lines, f0.bad_lines, f0.distinct_events, f0.off_day_events) == (4, 1, 2, 1)
    assert (f5.lines, f5.bad_lines, f5.distinct_events, f5.off_day_events) == (2, 0, 2, 1)
    assert f0.archive_date == dt.date(2024, 3, 1) and f5.archive_hour == 5


def test_duplicates_off_day_and_versions(spark, tmp_path):
    parsed = _parsed(spark, tmp_path, {
        0: [event_line(1, created="2024-02-29T23:00:00Z"), event_line(2, login="Ann")],
        2: [event_line(1, created="2024-02-29T23:00:00Z"), event_line(3, login="ann"),
            event_line(4, actor=9, repo=20, org=5)],
        4: [event_line(1, created="2024-02-29T23:00:00Z")],
    })
    assert {(r.id, r.lines) for r in Q.duplicate_ids(parsed).collect()} == {(1, 3)}
    assert [(r.id, r.created_on, r.archive_hour) for r in Q.off_day_archive_events(parsed, D).collect()] \
        == [(1, dt.date(2024, 2, 29), 0)]
    versions = {(r.entity, r.id): r.versions for r in Q.dimension_versions_in_day(parsed).collect()}
    assert versions == {("user", 1): 3}


def test_dangling_references_and_drift(spark):
    facts = facts_frame(spark, [(1, "Push", 1, 10, "2024-03-01 01:00:00"),
                                (2, "Push", 2, 10, "2024-03-01 02:00:00"),
                                (3, "push", 2, 11, "2024-03-02 02:00:00")])
    facts = facts.withColumn("org_id", F.when(F.col("id") == 3, F.lit(99)).cast("bigint"))
    users = spark.createDataFrame([(1, "u", None, None, "x", None)], TABLE_SCHEMAS["users"])
    repos = spark.createDataFrame([(10, "r", "x")], TABLE_SCHEMAS["repos"])
    orgs = spark.createDataFrame([], TABLE_SCHEMAS["orgs"])
    got = {(r.ref_column, r.ref_id): r.events for r in Q.dangling_references(facts, users, repos, orgs).collect()}
    assert got == {("actor_id", 2): 2, ("repo_id", 11): 1, ("org_id", 99): 1}
    day1, day2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    log = spark.createDataFrame([("Push", day1, 1), ("Push", day1, 1), ("Fork", day2, 4),
                                 ("Fork", dt.date(2024, 1, 1), 7)], TABLE_SCHEMAS["type_log"])
    drift = {(r.type, r.created_on): (r.log_count, r.fact_count) for r in Q.type_log_drift(facts, log).collect()}
    assert drift == {("Fork", day2): (4, 0), ("push", day2): (0, 1)}


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, None)], "id long, v string")
    assert {(r.column_name, r.nulls) for r in Q.check_not_null(df, ["id", "v"]).collect()} == {("v", 2)}
    assert [(r.id, r["count"]) for r in Q.check_primary_key(df).collect()] == [(1, 2)]
    assert Q.check_unique_combination(df, ["id", "v"]).count() == 0


def test_counts_and_top_k_brute_force(spark):
    rows = [(i, "Push", (i * 7) % 13, (i * 5) % 11, f"2024-03-0{1 + i % 3} {i % 24:02d}:00:00")
            for i in range(300)]
    facts = facts_frame(spark, rows)
    want = Counter(r[2] for r in rows)
    got = {r.actor_id: r.c for r in A.count_by_key(facts, "actor_id", "c").collect()}
    assert got == dict(want)
    best = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.actor_id, r.c) for r in A.top_k(A.count_by_key(facts, "actor_id", "c"), "c", "actor_id").collect()] == best
    per_day = Counter((r[2], r[4][:10]) for r in rows)
    want_days = {}
    for (actor, day), n in per_day.items():
        want_days.setdefault(day, []).append((actor, n))
    want_top = {(a, d, n) for d, v in want_days.items()
                for a, n in sorted(v, key=lambda kv: (-kv[1], kv[0]))[:10]}
    got_top = {(r.actor_id, r.created_on.isoformat(), r.c) for r in
               A.top_k_per(A.count_by_day(facts, "actor_id", "c"), "created_on", "c", "actor_id").collect()}
    assert got_top == want_top


def test_conform_types_and_union(spark):
    text = spark.createDataFrame([("7", "Push", "1", "2", "true", "2024-03-01 00:00:00", ""),
                                  ("x", "", "1", "2", "maybe", "bad", "5")],
                                 ", ".join(f"{c} string" for c in EVENTS.fieldNames()))
    rows = N.conform_types(text, EVENTS).collect()
    assert rows[0].id == 7 and rows[0].org_id is None and rows[0].public is True
    assert rows[1].id is None and rows[1].type is None and rows[1].public is None and rows[1].org_id == 5
    a = spark.createDataFrame([(1, "a")], "id long, v string")
    b = spark.createDataFrame([("b", 2)], "v string, id long")
    assert sorted(tuple(r) for r in N.union_batches(a, b).collect()) == [(1, "a"), (2, "b")]


def test_append_rows_matches_columns_by_name(spark):
    name = "appended_events_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = spark.createDataFrame([(1, "Push")], "id long, type string")
    append_rows(first, name)
    second = spark.createDataFrame([("Fork", 2)], "type string, id long")
    append_rows(second, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "Push"), (2, "Fork")]
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    from eventmart.operators import maintenance as W
    from eventmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stored = spark.createDataFrame([(i, f"r{i}", f"u{i}") for i in range(1, 41)], TABLE_SCHEMAS["repos"])
    wh.write_table("repos", stored)
    batch = spark.createDataFrame([(3, "renamed", "u3"), (99, "new", "u99")], TABLE_SCHEMAS["repos"])
    buckets = W.touched_buckets(wh, {"repos": batch})["repos"]
    assert 1 <= len(buckets) <= 2
    before = {r.id: r.bucket for r in wh.read("repos", with_layout=True).collect()}
    W.upsert_dimension(wh, "repos", batch, buckets)
    after = {r.id: (r.name, r.bucket) for r in wh.read("repos", with_layout=True).collect()}
    assert len(after) == 41 and after[3][0] == "renamed" and after[99][0] == "new"
    assert all(after[i] == (f"r{i}", before[i]) for i in range(1, 41) if i != 3)
