"""Reports over all archive days, on small archives made up for the tests."""

from __future__ import annotations

import datetime as dt

from eventmart.operators import quality as Q
from eventmart.plans import named
from eventmart.sources.archive import parse_lines
from tests.helpers import event_line


def test_load_report_of_a_good_and_a_rejected_day(spark):
    rows = [(f"2024-03-01-{hour}.json.gz", event_line(hour, created="2024-03-01T00:30:00Z", org=7))
            for hour in range(23)]
    rows += [("2024-03-01-0.json.gz", event_line(90, actor=2, created="2024-02-29T23:59:59Z")), rows[0]]
    rows += [("2024-03-02-5.json.gz", event_line(91, actor=None)), ("2024-03-02-5.json.gz", '{"id": ')]
    report = Q.daily_load_report(parse_lines(spark.createDataFrame(rows, "archive_file string, line string")))
    good, rejected = report.orderBy("archive_date").collect()
    assert tuple(good) == (dt.date(2024, 3, 1), [23], 24, 2, 1, 1,
                           [dt.date(2024, 2, 29), dt.date(2024, 3, 1)], False, [])
    assert tuple(rejected) == (dt.date(2024, 3, 2), [h for h in range(24) if h != 5], 0, 0, 0, 0, [], True,
                               ["events.actor_id=1", "line.json=1"])


def test_load_report_agrees_with_the_daily_batches(spark, sf001):
    report = {str(r.archive_date): r for r in named.daily_load_report(spark, sf001).collect()}
    day = named.LOAD_DAY
    assert report[day].staged_events == named.dedupe_events_day(spark, sf001, day).count()
    assert report[day].staged_users == named.dedupe_users(spark, sf001, day).count()
    assert report[named.REJECTED_DAY].rejected
