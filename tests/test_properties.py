"""Laws over the sf0.01 tables: backfill equals replay, totals agree, partitioning does not matter."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import activity as A
from eventmart.operators.dedupe import dedupe_dimension, dedupe_events
from eventmart.operators import normalize as N
from eventmart.plans import jobs as J
from eventmart.plans import models as M
from eventmart.plans import named
from eventmart.schemas import USER_COLUMNS
from tests.conftest import normalized

DAYS = [dt.date(2024, 2, 10) + dt.timedelta(days=i) for i in range(6)]


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return named.stored(spark, sf001, "events")


def test_backfill_equals_day_by_day_replay(facts):
    replay = None
    for day in DAYS:
        rows = M.top_users_daily_batch(M.user_activity_day(facts, day))
        replay = rows if replay is None else replay.unionByName(rows)
    backfill = J.backfill_top_users_daily(facts, DAYS[0], DAYS[-1])
    assert normalized(backfill.collect()) == normalized(replay.collect())


def test_monthly_backfill_equals_monthly_replay(facts):
    replay = M.top_repos_monthly_batch(facts, "2024-02-15").unionByName(
        M.top_repos_monthly_batch(facts, "2024-03-01"))
    backfill = J.backfill_top_repos_monthly(facts, "2024-01", "2024-02")
    assert normalized(backfill.collect()) == normalized(replay.collect())


@pytest.mark.parametrize("day", ["2024-02-01", "2024-02-27"])
def test_day_totals_agree(facts, day):
    repo = M.repo_activity_day(facts, day).agg(F.sum("cnt_event_repo")).first()[0]
    user = M.user_activity_day(facts, day).agg(F.sum("cnt_event_user")).first()[0]
    typ = M.type_count_batch(facts, day).agg(F.sum("cnt_event_type")).first()[0]
    assert repo == user == typ > 0


def test_window_totals_agree(facts):
    for n, fn_repo, fn_user in ((7, M.repo_activity_7d, M.user_activity_7d),
                                (30, M.repo_activity_30d, M.user_activity_30d)):
        repo = fn_repo(facts, "2024-02-20").agg(F.sum("cnt_event_repo")).first()[0]
        user = fn_user(facts, "2024-02-20").agg(F.sum("cnt_event_user")).first()[0]
        kept = facts.where(F.to_date("created_at") > F.date_sub(F.lit("2024-02-20").cast("date"), n)).count()
        assert repo == user == kept


def test_results_do_not_depend_on_partitioning(spark, sf001):
    parsed = named.valid_day(spark, sf001, named.ARCHIVE_DAY)
    spread = parsed.repartition(7, F.rand(seed=3))
    single = parsed.coalesce(1)
    for df in (spread, single):
        assert normalized(dedupe_events(N.flatten_events(df)).collect()) == \
            normalized(dedupe_events(N.flatten_events(parsed)).collect())
        assert normalized(dedupe_dimension(N.extract_users(df), USER_COLUMNS).collect()) == \
            normalized(dedupe_dimension(N.extract_users(parsed), USER_COLUMNS).collect())
    counts = A.count_by_key(named.stored(spark, sf001, "events").repartition(5, "id"), "actor_id", "c")
    direct = A.count_by_key(named.stored(spark, sf001, "events"), "actor_id", "c")
    assert normalized(counts.collect()) == normalized(direct.collect())


def test_backfill_logs_job_equals_single_backfills(spark, sf001, facts):
    wh = named.loaded_warehouse(spark, sf001, "backfill_job", ("events",))
    logs = J.backfill_logs(wh, DAYS[0], DAYS[-1])
    assert normalized(logs["top_users_daily_log"].collect()) == \
        normalized(J.backfill_top_users_daily(facts, DAYS[0], DAYS[-1]).collect())
    assert normalized(logs["top_repos_daily_log"].collect()) == \
        normalized(J.backfill_top_repos_daily(facts, DAYS[0], DAYS[-1]).collect())
    types = A.count_by_day(facts.where(F.to_date("created_at").between(DAYS[0], DAYS[-1])), "type", "cnt_event_type")
    assert normalized(logs["type_log"].collect()) == normalized(types.collect())


def test_monthly_rollup_equals_direct_batches(facts):
    rollup = M.previous_month_rollup(facts, "2024-02-20")
    for key, measure, direct in (("repo_id", "cnt_event_repo", M.top_repos_monthly_batch),
                                 ("actor_id", "cnt_event_actor", M.top_users_monthly_batch)):
        assert normalized(M.monthly_batch_from_rollup(rollup, "2024-02-20", key, measure).collect()) == \
            normalized(direct(facts, "2024-02-20").collect())
