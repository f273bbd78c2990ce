"""Activity counts and leaderboards.

Counts are `COUNT(*)` per key over a period; leaderboards keep the k highest
counts, ties broken by the smaller id. A single top-k plans as
`TakeOrderedAndProject` (each task keeps k rows, no global sort); a top-k per
period plans as a partial `WindowGroupLimit` before the shuffle, so no task
ever sorts a whole day or month of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.dates import event_date, month_label_of

K = 10


def with_event_date(events: DataFrame) -> DataFrame:
    """Ensure a `created_on` column: the UTC date of `created_at`."""
    if "created_on" in events.columns:
        return events
    return events.withColumn("created_on", event_date("created_at"))


def count_by_key(events: DataFrame, key: str, measure: str) -> DataFrame:
    """`(key, measure)`: events per key over the rows given."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias(measure))


def count_by_day(events: DataFrame, key: str, measure: str) -> DataFrame:
    """`(key, created_on, measure)`: events per key and UTC day."""
    return (with_event_date(events).groupBy(key, "created_on")
            .agg(F.count(F.lit(1)).alias(measure)).select(key, "created_on", measure))


def count_by_month(events: DataFrame, key: str, measure: str) -> DataFrame:
    """`(key, created_month, measure)`: events per key and `yyyy-MM` month."""
    return (events.groupBy(key, month_label_of("created_at").alias("created_month"))
            .agg(F.count(F.lit(1)).alias(measure)).select(key, "created_month", measure))


def sum_counts(counts: DataFrame, key: str, measure: str) -> DataFrame:
    """Sum stored counts per key, kept as a 64-bit integer."""
    return counts.groupBy(key).agg(F.sum(measure).cast("bigint").alias(measure))


def leaderboard_order(measure: str, key: str):
    return [F.col(measure).desc(), F.col(key).asc()]


def order_by_activity(counts: DataFrame, measure: str, key: str) -> DataFrame:
    """All rows, highest `measure` first, ties by the smaller `key`; for reading, not storing."""
    return counts.orderBy(*leaderboard_order(measure, key))


def top_k(counts: DataFrame, measure: str, key: str, k: int = K) -> DataFrame:
    """The k rows with the highest `measure`, ties broken by the smaller `key`."""
    return counts.orderBy(*leaderboard_order(measure, key)).limit(k)


def top_k_per(counts: DataFrame, period: str, measure: str, key: str, k: int = K) -> DataFrame:
    """`top_k` within every value of `period`, in one pass over all periods."""
    rank = F.row_number().over(Window.partitionBy(period).orderBy(*leaderboard_order(measure, key)))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def top_k_with_profile(counts: DataFrame, users: DataFrame, measure: str, k: int = K) -> DataFrame:
    """The k actors with the highest `measure` among those with a stored
    profile, joined to that profile (both key columns kept).

    Exactly `top_k(join_user_profile(counts, users))`, planned so that no
    profile row is shuffled: the semi-join moves only user ids (the counts
    are already partitioned by `actor_id`), the limit keeps k rows, and those
    k rows (a bound set by k, not by the data) are broadcast to pick their
    profiles out of one scan of `users`.
    """
    profiled = counts.join(users.select(F.col("id").alias("actor_id")), "actor_id", "left_semi")
    leaders = F.broadcast(top_k(profiled, measure, "actor_id", k))
    joined = leaders.join(users, leaders["actor_id"] == users["id"], "inner")
    return top_k(joined, measure, "actor_id", k)


def join_user_profile(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Counts per `actor_id` with the stored profile; actors without one drop out.

    Both key columns are kept. The join runs before any limit, so a missing
    profile lets the next actor move up. Counts arrive hash-partitioned by
    `actor_id` from their aggregation, so only the profiles shuffle (or are
    broadcast, when AQE measures them small enough).
    """
    return counts.join(users, counts["actor_id"] == users["id"], "inner")


def active_counts_by_day(facts: DataFrame) -> DataFrame:
    """How many different users and repositories were active on each day, and in the 7 and 30 days ending on it.

    An id that is active on a day counts from then on for as many days as the
    window has, or until its next active day, which takes over. So each active
    day is counted once, however long the windows are. Days without events
    have rows too.
    """
    active = facts.select(event_date("created_at").alias("day"), F.inline(F.array(
        F.struct(F.lit("users").alias("kind"), F.col("actor_id").alias("id")),
        F.struct(F.lit("repos").alias("kind"), F.col("repo_id").alias("id"))))).where("id is not null").distinct()
    until_next = F.date_diff(F.lead("day").over(Window.partitionBy("kind", "id").orderBy("day")), "day")
    spells = active.select("kind", "day", F.least(F.coalesce(until_next, F.lit(30)), F.lit(30)).alias("lasts")) \
        .groupBy("kind", "day", "lasts").agg(F.count(F.lit(1)).alias("ids"))
    steps = spells.select("kind", "day", "lasts", "ids", F.explode(F.array(*map(F.lit, (1, 7, 30)))).alias("days"))
    steps = steps.select("kind", "days", F.inline(F.array(
        F.struct(F.col("day").alias("created_on"), F.col("ids").alias("change")),
        F.struct(F.date_add("day", F.least("lasts", "days")).alias("created_on"), (-F.col("ids")).alias("change")))))
    names = [(kind, days) for kind in ("users", "repos") for days in (1, 7, 30)]
    changes = steps.groupBy("created_on").agg(*[
        F.sum(F.when((F.col("kind") == kind) & (F.col("days") == days), F.col("change"))).alias(f"{kind}_{days}d")
        for kind, days in names])
    span = facts.agg(F.min(event_date("created_at")).alias("first"), F.max(event_date("created_at")).alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("created_on"))
    # One row per day is left, so a running sum over all of them is small.
    so_far = Window.orderBy("created_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "created_on", "left").select("created_on", *[
        F.coalesce(F.sum(f"{kind}_{days}d").over(so_far), F.lit(0)).cast("bigint").alias(f"{kind}_{days}d")
        for kind, days in names])


def wide_events(facts: DataFrame, users: DataFrame, repos: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each fact with the current names of its user, repository and organization; NULL where none is stored."""
    named = facts.withColumn("created_on", event_date("created_at"))
    for key, dimension, column, name in (("actor_id", users, "login", "actor_login"),
                                         ("repo_id", repos, "name", "repo_name"),
                                         ("org_id", orgs, "login", "org_login")):
        named = named.join(dimension.select(F.col("id").alias(key), F.col(column).alias(name)), key, "left")
    return named.select("id", "type", "public", "created_at", "created_on", "actor_id", "actor_login",
                        "repo_id", "repo_name", "org_id", "org_login")
