"""The analytical models: live counts, leaderboards and type totals.

Each model is a function of DataFrames and the processed day `day` (the day
before a run's logical date). Two meanings of a multi-day period coexist:

* user and repo counts keep rows dated after `day - n`, with no upper bound,
  so events loaded for later days count too (`since_days`);
* type totals sum the stored daily log from `day - n` to `day`, that is
  n + 1 days (`closing_days`).

Leaderboards always sort (count descending, then id ascending) before they
limit, so their rows never depend on storage order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import dates
from eventmart.operators import activity as A

Day = str | dt.date

USER_PROFILE = ["id", "login", "display_login", "gravatar_id", "url", "avatar_url"]


# Staged views: the warehouse tables as published to readers.
def staged_events(facts: DataFrame) -> DataFrame:
    return facts.select("id", "type", "actor_id", "repo_id", "public", "created_at", "org_id")


def staged_users(users: DataFrame) -> DataFrame:
    return users.select(*USER_PROFILE)


def staged_repos(repos: DataFrame) -> DataFrame:
    return repos.select("id", "name", "url")


def staged_orgs(orgs: DataFrame) -> DataFrame:
    return orgs.select("id", "login", "gravatar_id", "url", "avatar_url")


# Live counts per repo and per user.
def _activity_day(facts: DataFrame, day: Day, key: str, measure: str) -> DataFrame:
    kept = dates.on_day(facts, day)
    return (A.count_by_key(kept, key, measure)
            .select(key, F.lit(dates.as_date(day)).alias("created_on"), measure))


def _activity_since(facts: DataFrame, day: Day, n: int, key: str, measure: str) -> DataFrame:
    return A.count_by_key(dates.since_days(facts, day, n), key, measure)


def repo_activity_day(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_day(facts, day, "repo_id", "cnt_event_repo")


def repo_activity_7d(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_since(facts, day, 7, "repo_id", "cnt_event_repo")


def repo_activity_30d(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_since(facts, day, 30, "repo_id", "cnt_event_repo")


def user_activity_day(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_day(facts, day, "actor_id", "cnt_event_user")


def user_activity_7d(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_since(facts, day, 7, "actor_id", "cnt_event_user")


def user_activity_30d(facts: DataFrame, day: Day) -> DataFrame:
    return _activity_since(facts, day, 30, "actor_id", "cnt_event_user")


# One scan for all six live counts.
def activity_rollup(facts: DataFrame, day: Day, n: int = 30) -> DataFrame:
    """Daily counts per actor, per repo and per type for rows dated after `day - n`.

    `(grain, actor_id, repo_id, type, created_on, cnt)`: one grouping set per
    key, `grain` ('actor_id', 'repo_id' or 'type') tells them apart. The day,
    7-day and 30-day counts of users and repos and the day's type counts all
    derive from it, so a daily run scans the 30-day window once instead of
    seven times, and the rollup is far smaller than the events.
    """
    return key_day_rollup(dates.since_days(facts, day, n))


def key_day_rollup(kept: DataFrame) -> DataFrame:
    """`activity_rollup` of the rows given, whatever their period."""
    kept = A.with_event_date(kept)
    grain = (F.when(F.grouping("actor_id") == 0, F.lit("actor_id"))
             .when(F.grouping("repo_id") == 0, F.lit("repo_id")).otherwise(F.lit("type")))
    return (kept.groupingSets([["actor_id", "created_on"], ["repo_id", "created_on"],
                               ["type", "created_on"]],
                              "actor_id", "repo_id", "type", "created_on")
            .agg(F.count(F.lit(1)).alias("cnt"), grain.alias("grain")))


def rollup_counts(rollup: DataFrame, key: str, measure: str) -> DataFrame:
    """`(key, created_on, measure)` rows of one grain of a rollup."""
    return _from_rollup(rollup, key, measure).withColumnRenamed("cnt", measure)


def _from_rollup(rollup: DataFrame, key: str, measure: str) -> DataFrame:
    return rollup.where(F.col("grain") == F.lit(key)).select(key, "created_on", "cnt")


def type_count_batch_from_rollup(rollup: DataFrame, day: Day) -> DataFrame:
    """`type_count_batch` read from `activity_rollup`."""
    rows = _from_rollup(rollup, "type", "cnt_event_type")
    return (rows.where(F.col("created_on") == F.lit(dates.as_date(day)))
            .select("type", "created_on", F.col("cnt").alias("cnt_event_type")))


def activity_day_from_rollup(rollup: DataFrame, day: Day, key: str, measure: str) -> DataFrame:
    rows = _from_rollup(rollup, key, measure)
    return (rows.where(F.col("created_on") == F.lit(dates.as_date(day)))
            .select(key, "created_on", F.col("cnt").alias(measure)))


def activity_since_from_rollup(rollup: DataFrame, day: Day, n: int, key: str,
                               measure: str) -> DataFrame:
    rows = _from_rollup(rollup, key, measure)
    kept = rows.where(F.col("created_on") >= F.lit(dates.days_before(day, n - 1)))
    return kept.groupBy(key).agg(F.sum("cnt").cast("bigint").alias(measure))


# Repo leaderboards: no details are joined, so a repo without a stored row still ranks.
def top_repos_day(repo_day: DataFrame) -> DataFrame:
    return A.top_k(repo_day, "cnt_event_repo", "repo_id")


def top_repos_7d(repo_7d: DataFrame) -> DataFrame:
    return A.top_k(repo_7d, "cnt_event_repo", "repo_id")


def top_repos_30d(repo_30d: DataFrame) -> DataFrame:
    return A.top_k(repo_30d, "cnt_event_repo", "repo_id")


# User leaderboards with profile: the join comes before the limit.
def _top_users_with_profile(counts: DataFrame, users: DataFrame, leading: list[str]) -> DataFrame:
    top = A.top_k_with_profile(counts, staged_users(users), "cnt_event_user")
    return top.select(*leading, *USER_PROFILE)


def top_users_day(user_day: DataFrame, users: DataFrame) -> DataFrame:
    return _top_users_with_profile(user_day, users, ["actor_id", "created_on", "cnt_event_user"])


def top_users_7d(user_7d: DataFrame, users: DataFrame) -> DataFrame:
    return _top_users_with_profile(user_7d, users, ["actor_id", "cnt_event_user"])


def top_users_30d(user_30d: DataFrame, users: DataFrame) -> DataFrame:
    return _top_users_with_profile(user_30d, users, ["actor_id", "cnt_event_user"])


# Daily leaderboard log batches: the first ten of the day's counts.
def top_repos_daily_batch(repo_day: DataFrame) -> DataFrame:
    return top_repos_day(repo_day).select("repo_id", "created_on", "cnt_event_repo")


def top_users_daily_batch(user_day: DataFrame) -> DataFrame:
    return (A.top_k(user_day, "cnt_event_user", "actor_id")
            .select("actor_id", "created_on", "cnt_event_user"))


# Monthly leaderboards of the month before `day`'s month.
def _top_of_previous_month(facts: DataFrame, day: Day, key: str, measure: str) -> DataFrame:
    kept = dates.previous_month(facts, day)
    label = dates.month_label(dates.previous_month_start(day))
    counts = A.count_by_key(kept, key, measure)
    return (A.top_k(counts, measure, key)
            .select(key, F.lit(label).alias("created_month"), measure))


def top_repos_monthly_batch(facts: DataFrame, day: Day) -> DataFrame:
    return _top_of_previous_month(facts, day, "repo_id", "cnt_event_repo")


def previous_month_rollup(facts: DataFrame, day: Day) -> DataFrame:
    """Events per actor and per repo in the month before `day`'s month, in one
    scan: `(actor_id, repo_id, cnt)`, one of the two ids set per row."""
    kept = dates.previous_month(facts, day)
    return (kept.groupingSets([["actor_id"], ["repo_id"]], "actor_id", "repo_id")
            .agg(F.count(F.lit(1)).alias("cnt")))


def monthly_batch_from_rollup(rollup: DataFrame, day: Day, key: str, measure: str) -> DataFrame:
    """`top_*_monthly_batch` read from `previous_month_rollup`."""
    label = dates.month_label(dates.previous_month_start(day))
    counts = rollup.where(F.col(key).isNotNull()).select(key, F.col("cnt").alias(measure))
    return A.top_k(counts, measure, key).select(key, F.lit(label).alias("created_month"), measure)


def top_users_monthly_batch(facts: DataFrame, day: Day) -> DataFrame:
    return _top_of_previous_month(facts, day, "actor_id", "cnt_event_actor")


def _month_from_log(log: DataFrame, day: Day, key: str, measure: str) -> DataFrame:
    label = dates.month_label(dates.previous_month_start(day))
    return A.top_k(log.where(F.col("created_month") == F.lit(label)), measure, key) \
        .select(key, "created_month", measure)


def top_repos_month(monthly_log: DataFrame, day: Day) -> DataFrame:
    return _month_from_log(monthly_log, day, "repo_id", "cnt_event_repo")


def top_users_month(monthly_log: DataFrame, day: Day) -> DataFrame:
    return _month_from_log(monthly_log, day, "actor_id", "cnt_event_actor")


# Type totals, read from the daily type log rather than from the facts.
def type_count_batch(facts: DataFrame, day: Day) -> DataFrame:
    """`(type, created_on, cnt_event_type)` for the events dated `day`."""
    kept = dates.on_day(facts, day)
    return (kept.groupBy("type").agg(F.count(F.lit(1)).alias("cnt_event_type"))
            .select("type", F.lit(dates.as_date(day)).alias("created_on"), "cnt_event_type"))


def type_counts_day(type_log: DataFrame, day: Day) -> DataFrame:
    return (type_log.where(F.col("created_on") == F.lit(dates.as_date(day)))
            .select("type", "cnt_event_type"))


def type_counts_7d(type_log: DataFrame, day: Day) -> DataFrame:
    kept = dates.day_range(type_log, dates.days_before(day, 7), day)
    return A.sum_counts(kept, "type", "cnt_event_type")


def type_counts_30d(type_log: DataFrame, day: Day) -> DataFrame:
    kept = dates.day_range(type_log, dates.days_before(day, 30), day)
    return A.sum_counts(kept, "type", "cnt_event_type")


def type_counts_month(type_log: DataFrame, day: Day) -> DataFrame:
    first = dates.previous_month_start(day)
    kept = dates.day_range(type_log, first, dates.month_start(day) - dt.timedelta(days=1))
    return A.sum_counts(kept, "type", "cnt_event_type")


# Published dimensions.
def user_dimension(users: DataFrame) -> DataFrame:
    return staged_users(users)


def repo_dimension(repos: DataFrame) -> DataFrame:
    return staged_repos(repos)


def org_dimension(orgs: DataFrame) -> DataFrame:
    return staged_orgs(orgs)
