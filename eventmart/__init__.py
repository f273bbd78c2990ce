"""eventmart: a Spark warehouse for code-hosting activity events.

It loads hourly JSON event archives into a date-partitioned fact table with
user, repository and organization dimensions, keeps them current through
daily loads, upserts, quality checks, backfills and retention, and computes
activity counts and top-10 leaderboards by day, 7 and 30 days and month.
"""

__version__ = "0.1.0"
