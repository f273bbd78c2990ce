"""Calendar arithmetic on UTC days, as column expressions and driver-side literals.

Every period filter is written on the event timestamp as a half-open range
of UTC midnights. Such a range reaches the Parquet reader as a pushed-down
filter, and on tables partitioned by `created_on` the matching partition
predicate is added as well, so both layouts prune.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    """A `yyyy-MM-dd` text or a date, as a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def days_before(day: str | dt.date, n: int) -> dt.date:
    return as_date(day) - dt.timedelta(days=n)


def month_start(day: str | dt.date) -> dt.date:
    return as_date(day).replace(day=1)


def add_months(day: str | dt.date, n: int) -> dt.date:
    d = as_date(day)
    index = d.year * 12 + (d.month - 1) + n
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, 1) if d.day == 1 else _clamp(year, month + 1, d.day)


def _clamp(year: int, month: int, day: int) -> dt.date:
    while True:
        try:
            return dt.date(year, month, day)
        except ValueError:
            day -= 1


def previous_month_start(day: str | dt.date) -> dt.date:
    """First day of the month before `day`'s month."""
    return add_months(month_start(day), -1)


def month_label(day: str | dt.date) -> str:
    d = as_date(day)
    return f"{d.year:04d}-{d.month:02d}"


def parse_month_label(label: str) -> dt.date:
    year, month = label.split("-")
    return dt.date(int(year), int(month), 1)


def utc_midnight(day: str | dt.date) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def event_date(ts: Column | str) -> Column:
    """The UTC date of an event time; the session zone is UTC (see `session`)."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def month_label_of(ts: Column | str) -> Column:
    return F.date_format(ts if isinstance(ts, Column) else F.col(ts), "yyyy-MM")


def _ts_literal(day: dt.date) -> Column:
    return F.lit(utc_midnight(day)).cast("timestamp")


def between_days(df: DataFrame, first: str | dt.date | None, last: str | dt.date | None,
                 ts: str = "created_at", day_column: str = "created_on") -> DataFrame:
    """Rows whose UTC date of `ts` lies in [first, last]; either end may be open."""
    cond = F.lit(True)
    if first is not None:
        lo = as_date(first)
        cond = cond & (F.col(ts) >= _ts_literal(lo))
        if day_column in df.columns:
            cond = cond & (F.col(day_column) >= F.lit(lo))
    if last is not None:
        hi = as_date(last) + dt.timedelta(days=1)
        cond = cond & (F.col(ts) < _ts_literal(hi))
        if day_column in df.columns:
            cond = cond & (F.col(day_column) < F.lit(hi))
    return df.where(cond)


def on_day(df: DataFrame, day: str | dt.date, **kw) -> DataFrame:
    """Rows dated `day` (UTC)."""
    return between_days(df, day, day, **kw)


def since_days(df: DataFrame, day: str | dt.date, n: int, **kw) -> DataFrame:
    """Rows dated after `day - n`, with no upper bound: later rows count too."""
    return between_days(df, days_before(day, n - 1), None, **kw)


def closing_days(df: DataFrame, day: str | dt.date, n: int, **kw) -> DataFrame:
    """Rows dated from `day - n` to `day`, both included: n + 1 days."""
    return between_days(df, days_before(day, n), day, **kw)


def previous_month(df: DataFrame, day: str | dt.date, **kw) -> DataFrame:
    """Rows of the calendar month before `day`'s month."""
    start = previous_month_start(day)
    end = month_start(day) - dt.timedelta(days=1)
    return between_days(df, start, end, **kw)


def day_range(df: DataFrame, first: str | dt.date, last: str | dt.date,
              column: str = "created_on") -> DataFrame:
    """Rows of a date column (not a timestamp) from `first` to `last`, inclusive."""
    return df.where(F.col(column).between(F.lit(as_date(first)), F.lit(as_date(last))))
