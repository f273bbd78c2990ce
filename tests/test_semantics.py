"""Edge semantics on small invented inputs: period boundaries, ties, profiles,
late events, reloads, dirty lines and time zones."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from eventmart.operators import activity as A
from eventmart.operators import maintenance as W
from eventmart.plans import jobs as J
from eventmart.plans import models as M
from eventmart.session import configure
from eventmart.sources.archive import ArchiveTable
from eventmart.sources.warehouse import TABLE_SCHEMAS, Warehouse
from tests.helpers import event_line, facts_frame, warehouse_with, write_archive

D = "2024-03-01"

# Events around the edges of every period for D = 2024-03-01 (a leap year).
BOUNDARY = [
    (1, "Push", 1, 10, "2024-01-30 23:59:59"),
    (2, "Push", 1, 10, "2024-01-31 00:00:00"),
    (3, "Fork", 2, 20, "2024-02-01 00:00:00"),
    (4, "Push", 2, 10, "2024-02-22 23:59:59"),
    (5, "Watch", 1, 20, "2024-02-23 00:00:00"),
    (6, "Push", 2, 20, "2024-02-24 00:00:00"),
    (7, "Fork", 3, 30, "2024-02-29 23:59:59"),
    (8, "Push", 3, 10, "2024-03-01 00:00:00"),
    (9, "Push", 1, 10, "2024-03-01 23:59:59"),
    (10, "Watch", 3, 30, "2024-03-02 00:00:00"),
]


def as_map(df, key, measure):
    return {r[key]: r[measure] for r in df.collect()}


@pytest.fixture(scope="module")
def boundary(spark):
    configure(spark)
    return facts_frame(spark, BOUNDARY)


def full_type_log(facts):
    return A.count_by_day(facts, "type", "cnt_event_type")


def test_day_counts(boundary):
    assert as_map(M.repo_activity_day(boundary, D), "repo_id", "cnt_event_repo") == {10: 2}
    assert as_map(M.user_activity_day(boundary, D), "actor_id", "cnt_event_user") == {1: 1, 3: 1}
    log = full_type_log(boundary)
    assert as_map(M.type_counts_day(log, D), "type", "cnt_event_type") == {"Push": 2}


def test_seven_days_have_no_upper_bound(boundary):
    assert as_map(M.repo_activity_7d(boundary, D), "repo_id", "cnt_event_repo") == {10: 2, 30: 2, 20: 1}
    assert as_map(M.user_activity_7d(boundary, D), "actor_id", "cnt_event_user") == {3: 3, 1: 1, 2: 1}


def test_thirty_days_have_no_upper_bound(boundary):
    assert as_map(M.repo_activity_30d(boundary, D), "repo_id", "cnt_event_repo") == {10: 3, 20: 3, 30: 2}
    assert as_map(M.user_activity_30d(boundary, D), "actor_id", "cnt_event_user") == {2: 3, 3: 3, 1: 2}


def test_type_totals_span_n_plus_one_days(boundary):
    log = full_type_log(boundary)
    assert as_map(M.type_counts_7d(log, D), "type", "cnt_event_type") == {"Push": 3, "Fork": 1, "Watch": 1}
    assert as_map(M.type_counts_30d(log, D), "type", "cnt_event_type") == {"Push": 5, "Fork": 2, "Watch": 1}


def test_previous_month(boundary):
    assert as_map(M.top_repos_monthly_batch(boundary, D), "repo_id", "cnt_event_repo") == {20: 3, 10: 1, 30: 1}
    assert as_map(M.top_users_monthly_batch(boundary, D), "actor_id", "cnt_event_actor") == {2: 3, 1: 1, 3: 1}
    labels = {r.created_month for r in M.top_repos_monthly_batch(boundary, D).collect()}
    assert labels == {"2024-02"}
    log = full_type_log(boundary)
    assert as_map(M.type_counts_month(log, D), "type", "cnt_event_type") == {"Fork": 2, "Push": 2, "Watch": 1}


def test_rollup_equals_direct_counts(boundary):
    rollup = M.activity_rollup(boundary, D)
    for key, measure in (("repo_id", "cnt_event_repo"), ("actor_id", "cnt_event_user")):
        for n in (7, 30):
            direct = as_map(M._activity_since(boundary, D, n, key, measure), key, measure)
            assert as_map(M.activity_since_from_rollup(rollup, D, n, key, measure), key, measure) == direct
        direct = as_map(M._activity_day(boundary, D, key, measure), key, measure)
        assert as_map(M.activity_day_from_rollup(rollup, D, key, measure), key, measure) == direct
    batch = M.type_count_batch_from_rollup(rollup, D)
    assert as_map(batch, "type", "cnt_event_type") == {"Push": 2}


def test_retention_keeps_previous_month(spark, tmp_path, boundary):
    wh = warehouse_with(spark, str(tmp_path / "wh"), boundary)
    purged = W.apply_retention(wh, "2024-03-02")
    assert purged == [dt.date(2024, 1, 30), dt.date(2024, 1, 31)]
    assert sorted(r.id for r in wh.facts().collect()) == list(range(3, 11))
    assert sorted(r.id for r in W.apply_retention_rows(boundary, "2024-03-02").collect()) == list(range(3, 11))


def test_ties_break_on_smaller_id(spark):
    # Users 1..12 with one event each, in shuffled order.
    rows = [(i, "Push", a, 10, "2024-03-01 12:00:00") for i, a in enumerate([7, 3, 12, 1, 9, 5, 11, 2, 8, 4, 10, 6])]
    counts = M.user_activity_day(facts_frame(spark, rows), D)
    top = [r.actor_id for r in M.top_users_daily_batch(counts).collect()]
    assert top == list(range(1, 11))


def test_missing_profile_lets_next_user_move_up(spark):
    rows = [(i, "Push", a, 10, "2024-03-01 12:00:00") for i, a in enumerate(range(1, 13))]
    counts = M.user_activity_day(facts_frame(spark, rows), D)
    users = spark.createDataFrame(
        [(a, f"user-{a}", None, None, f"https://example.test/u/{a}", None) for a in range(2, 13)],
        TABLE_SCHEMAS["users"])
    board = M.top_users_day(counts, users).collect()
    assert [r.actor_id for r in board] == list(range(2, 12))
    assert all(r.actor_id == r.id for r in board)
    log = [r.actor_id for r in M.top_users_daily_batch(counts).collect()]
    assert log == list(range(1, 11))


def test_merge_log_keeps_displaced_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    day = dt.date(2024, 3, 1)
    first = spark.createDataFrame([(r, day, 20 - r) for r in range(1, 11)], TABLE_SCHEMAS["top_repos_daily_log"])
    W.merge_log(wh, "top_repos_daily_log", first, J.LOG_KEYS["top_repos_daily_log"])
    second = spark.createDataFrame([(r, day, 30 - r) for r in range(1, 10)] + [(11, day, 50)],
                                   TABLE_SCHEMAS["top_repos_daily_log"])
    log = W.merge_log(wh, "top_repos_daily_log", second, J.LOG_KEYS["top_repos_daily_log"])
    rows = {r.repo_id: r.cnt_event_repo for r in log.collect()}
    assert len(rows) == 11 and rows[10] == 10 and rows[11] == 50 and rows[1] == 29


def test_type_log_merge_replaces_every_copy_of_a_key(spark):
    day = dt.date(2024, 3, 1)
    log = spark.createDataFrame([("Push", day, 1), ("Push", day, 2), ("push", day, 3), ("Fork", day, 4)],
                                TABLE_SCHEMAS["type_log"])
    batch = spark.createDataFrame([("Push", day, 9)], TABLE_SCHEMAS["type_log"])
    merged = sorted(tuple(r) for r in W.merge_log_rows(log, batch, ["type", "created_on"]).collect())
    assert merged == [("Fork", day, 4), ("Push", day, 9), ("push", day, 3)]
    assert W.merge_log_rows(log, batch.limit(0), ["type", "created_on"]).count() == 4


def _archive_rows(lines_by_hour: dict[int, list[str]], day=D):
    return [(f"{day}-{h}.json.gz", line) for h, lines in lines_by_hour.items() for line in lines]


def test_load_day_dedupes_latest_version_and_late_events(spark, tmp_path):
    stored = facts_frame(spark, [(500, "Push", 1, 10, "2024-02-29 22:00:00"),
                                 (501, "Push", 1, 10, "2024-02-29 21:00:00"),
                                 (502, "Push", 1, 10, "2024-03-01 05:00:00")])
    users = spark.createDataFrame([(1, "user-1", "user-1", None, "https://example.test/u/1", "keep-me"),
                                   (2, "user-2", None, None, "https://example.test/u/2", "x")],
                                  TABLE_SCHEMAS["users"])
    wh = warehouse_with(spark, str(tmp_path / "wh"), stored, users=users)
    rows = _archive_rows({
        0: [event_line(500, created="2024-02-29T22:00:00Z"),                 # late event, already stored
            event_line(600, created="2024-02-29T23:30:00Z")],                # late event, new
        1: [event_line(601, repo=10, repo_name="owner/old", created="2024-03-01T01:00:00Z"),
            event_line(601, repo=10, repo_name="owner/old", created="2024-03-01T01:00:00Z")],
        2: [event_line(602, repo=10, repo_name="owner/new", created="2024-03-01T02:00:00Z", avatar=None),
            event_line(601, repo=10, repo_name="owner/old", created="2024-03-01T01:00:00Z")],
    })
    src = ArchiveTable(write_archive(spark, str(tmp_path / "archive"), rows))
    first = J.load_day(src, wh, D)
    assert 0 not in first.missing_hours and 5 in first.missing_hours
    snapshot = sorted(tuple(r) for r in wh.facts().collect())
    J.load_day(src, wh, D)
    assert sorted(tuple(r) for r in wh.facts().collect()) == snapshot
    ids = {r.id: r.created_on for r in wh.facts().collect()}
    assert ids == {500: dt.date(2024, 2, 29), 501: dt.date(2024, 2, 29), 600: dt.date(2024, 2, 29),
                   601: dt.date(2024, 3, 1), 602: dt.date(2024, 3, 1)}
    repos = {r.id: r.name for r in wh.read("repos").collect()}
    assert repos == {10: "owner/new"}
    users_after = {r.id: r.avatar_url for r in wh.read("users").collect()}
    assert users_after == {1: None, 2: "x"}


def test_reload_with_empty_batch_empties_the_day(spark, tmp_path):
    stored = facts_frame(spark, [(1, "Push", 1, 10, "2024-03-01 05:00:00"),
                                 (2, "Push", 1, 10, "2024-02-29 05:00:00")])
    wh = warehouse_with(spark, str(tmp_path / "wh"), stored)
    empty = spark.createDataFrame([], stored.schema)
    assert [r.id for r in W.replace_event_day_rows(stored, empty, D).collect()] == [2]
    W.replace_event_day(wh, empty, D)
    assert [r.id for r in wh.facts().collect()] == [2]


def test_org_absent_null_or_empty_gives_no_org(spark, tmp_path):
    from eventmart.sources.archive import parse_lines
    from eventmart.operators import normalize as N
    rows = _archive_rows({3: [event_line(1, org="absent"), event_line(2, org="null"),
                              event_line(3, org="empty"), event_line(4, org=77)]})
    parsed = parse_lines(ArchiveTable(write_archive(spark, str(tmp_path / "a"), rows)).lines(spark, D))
    facts = {r.id: r.org_id for r in N.flatten_events(parsed).collect()}
    assert facts == {1: None, 2: None, 3: None, 4: 77}
    orgs = N.extract_orgs(parsed).collect()
    assert [(r.id, r.gravatar_id, r.avatar_url, r.event_id) for r in orgs] == [(77, None, None, 4)]
    users = N.extract_users(parsed).collect()
    assert {r.gravatar_id for r in users} == {None}


def test_bare_number_id_and_escaped_text(spark, tmp_path):
    from eventmart.sources.archive import parse_lines
    from eventmart.operators import normalize as N
    escaped = event_line(5, login="café")  # json.dumps writes the accent as an escape
    raw = event_line(6).replace('"id": "6"', '"id": 6')
    rows = _archive_rows({4: [escaped, raw]})
    parsed = parse_lines(ArchiveTable(write_archive(spark, str(tmp_path / "a"), rows)).lines(spark, D))
    assert sorted(r.id for r in N.flatten_events(parsed).collect()) == [5, 6]
    assert {r.login for r in N.extract_users(parsed).collect()} == {"café", "user-1"}


def test_bad_line_rejects_day_before_any_write(spark, tmp_path):
    stored = facts_frame(spark, [(1, "Push", 1, 10, "2024-03-01 05:00:00")])
    wh = warehouse_with(spark, str(tmp_path / "wh"), stored)
    rows = _archive_rows({1: [event_line(10), '{"id":"11","type":"Push","actor":{"id":1,'],
                          2: [event_line(12, actor=None)]})
    src = ArchiveTable(write_archive(spark, str(tmp_path / "a"), rows))
    with pytest.raises(J.LoadRejected) as err:
        J.load_day(src, wh, D)
    assert ("line", "json", 1) in err.value.violations
    assert ("events", "actor_id", 1) in err.value.violations
    assert [r.id for r in wh.facts().collect()] == [1]
    assert not wh.exists("staged/events")


def test_days_are_utc_whatever_the_session_zone(spark, tmp_path):
    wh = warehouse_with(spark, str(tmp_path / "wh"),
                        facts_frame(spark, [(1, "Push", 1, 10, "2024-03-01 23:00:00")]))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        facts = Warehouse(spark, wh.root).facts()
        assert as_map(M.user_activity_day(facts, D), "actor_id", "cnt_event_user") == {1: 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_landing_csv_round_trip_keeps_quotes_and_commas(spark, tmp_path):
    from eventmart.sources import landing
    name = 'owner/a"b,c'
    rows = _archive_rows({0: [event_line(1, repo_name=name)], 3: [event_line(2, repo=11)]})
    src = ArchiveTable(write_archive(spark, str(tmp_path / "a"), rows))
    counts = {(r.entity, r.archive_hour): r.rows for r in J.land_day(src, str(tmp_path / "land"), spark, D).collect()}
    assert counts[("orgs", 0)] == 0 and counts[("events", 3)] == 1 and len(counts) == 8
    repos = {r.id: r.name for r in landing.read_typed_csv(spark, str(tmp_path / "land"), "repos", D).collect()}
    assert repos == {10: name, 11: "owner/repo-11"}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_plans_prune_and_limit_without_python(spark, tmp_path, boundary):
    wh = warehouse_with(spark, str(tmp_path / "wh"), boundary)
    counts = M.user_activity_7d(wh.facts(), D)
    users = spark.createDataFrame([], TABLE_SCHEMAS["users"])
    plan = physical_plan(M.top_users_7d(counts, users))
    assert "TakeOrderedAndProject" in plan
    assert "PartitionFilters: [isnotnull(created_on" in plan
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    per_day = A.top_k_per(A.count_by_day(wh.facts(), "actor_id", "c"), "created_on", "c", "actor_id")
    assert "WindowGroupLimit" in physical_plan(per_day)
