"""Every entry point with reference SQL returns exactly what the SQL returns (sf0.01)."""

from __future__ import annotations

import pytest

from eventmart.plans import named
from eventmart.plans.reference_sql import BY_QUERY
from tests.conftest import duckdb_rows, normalized

ENTRY = {name: getattr(named, name) for name in BY_QUERY if hasattr(named, name)}
ENTRY["dedupe_events"] = named.dedupe_events_day
ENTRY["ingest_new_archives"] = None


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, sf001, name):
    fn = ENTRY.get(name)
    if fn is None:
        from eventmart.streaming.ingest import ingest_new_archives_from_tables
        fn = ingest_new_archives_from_tables
    got = fn(spark, sf001)
    want = duckdb_rows(sf001, BY_QUERY[name])
    assert normalized(got.collect()) == normalized(want)


# The copy with NULLs, repeated rows and repeated keys; the slow whole-job
# entry points are covered on it by the law tests instead.
ODD_SKIP = {"daily_refresh", "ingest_new_archives", "monthly_close", "apply_retention",
            "relog_day_after_late_events", "replace_event_day", "build_daily_models"}


@pytest.mark.parametrize("name", sorted(set(BY_QUERY) - ODD_SKIP))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    fn = ENTRY.get(name)
    got = fn(spark, odd)
    assert normalized(got.collect()) == normalized(duckdb_rows(odd, BY_QUERY[name]))
