"""Reference SQL (DuckDB dialect) for the entry points in `named`, at their default parameters.

Each constant is an independent statement of what one entry point returns,
written over the exported tables registered as views under their names
(`archive_lines`, `stored_events`, `stored_users`, `stored_repos`,
`stored_orgs`, `type_count_log`). The tests run them with DuckDB and compare.
The days below are the defaults of `named`.
"""

from __future__ import annotations

import datetime as dt

from eventmart.plans import named

LOAD = named.LOAD_DAY
ARCH = named.ARCHIVE_DAY
REJ = named.REJECTED_DAY
REP = named.REPORT_DAY
TYP = named.TYPE_DAY

# Stored facts with their UTC day.
FACTS = "facts AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_on FROM stored_events)"


def lines_of(day: str, p: str = "") -> str:
    """CTE `<p>j`: the parsed lines of one archive day, with their hour."""
    return f"""{p}lines AS (
  SELECT archive_file, line FROM archive_lines WHERE starts_with(archive_file, '{day}-')
), {p}j AS (
  SELECT archive_file,
         CAST(regexp_extract(archive_file, '-(\\d{{1,2}})\\.json\\.gz$', 1) AS INTEGER) AS archive_hour,
         CAST(line AS JSON) AS j
  FROM {p}lines
)"""


def flat_of(day: str, p: str = "") -> str:
    """CTE `<p>flat`: the flattened fact rows of one archive day."""
    return f"""{lines_of(day, p)}, {p}flat AS (
  SELECT TRY_CAST(NULLIF(j->>'id', '') AS BIGINT) AS id,
         NULLIF(j->>'type', '') AS type,
         CAST(j->'actor'->>'id' AS BIGINT) AS actor_id,
         CAST(j->'repo'->>'id' AS BIGINT) AS repo_id,
         CAST(j->>'public' AS BOOLEAN) AS public,
         CAST(j->>'created_at' AS TIMESTAMPTZ) AS created_at,
         CAST(j->'org'->>'id' AS BIGINT) AS org_id,
         archive_hour
  FROM {p}j
)"""


def batch_of(day: str, name: str) -> str:
    """CTE `<name>`: one fact row per event id of one archive day."""
    return f"""{flat_of(day, name + "_")}, {name} AS (
  SELECT DISTINCT ON (id) id, type, actor_id, repo_id, public, created_at, org_id
  FROM {name}_flat ORDER BY id
)"""


USER_FIELDS = ["id", "login", "display_login", "gravatar_id", "url", "avatar_url"]
REPO_FIELDS = ["id", "name", "url"]
ORG_FIELDS = ["id", "login", "gravatar_id", "url", "avatar_url"]
OBJECTS = {"users": ("actor", USER_FIELDS), "repos": ("repo", REPO_FIELDS), "orgs": ("org", ORG_FIELDS)}


def extracted(entity: str) -> str:
    """SELECT of one entity's rows from CTE `j` (present objects only)."""
    obj, fields = OBJECTS[entity]
    cols = ", ".join(
        (f"CAST(j->'{obj}'->>'id' AS BIGINT) AS id" if f == "id"
         else f"NULLIF(j->'{obj}'->>'{f}', '') AS {f}") for f in fields)
    present = " OR ".join(f"(j->'{obj}'->>'{f}') IS NOT NULL" for f in fields)
    return (f"SELECT {cols}, TRY_CAST(NULLIF(j->>'id', '') AS BIGINT) AS event_id, "
            f"CAST(j->>'created_at' AS TIMESTAMPTZ) AS created_at, archive_hour FROM j "
            f"WHERE json_type(j->'{obj}') = 'OBJECT' AND ({present})")


def deduped(entity: str) -> str:
    fields = ", ".join(OBJECTS[entity][1])
    return (f"SELECT {fields} FROM ({extracted(entity)}) "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, event_id DESC) = 1")


def activity_day(key: str, measure: str, day: str) -> str:
    return (f"WITH {FACTS} SELECT {key}, DATE '{day}' AS created_on, COUNT(*) AS {measure} "
            f"FROM facts WHERE created_on = DATE '{day}' GROUP BY {key}")


def activity_since(key: str, measure: str, day: str, n: int) -> str:
    return (f"WITH {FACTS} SELECT {key}, COUNT(*) AS {measure} FROM facts "
            f"WHERE created_on > DATE '{day}' - INTERVAL {n} DAY GROUP BY {key}")


def top(sql: str, key: str, measure: str, cols: str = "*") -> str:
    return f"SELECT {cols} FROM ({sql}) ORDER BY {measure} DESC, {key} ASC LIMIT 10"


def top_users_profile(counts_sql: str, leading: str) -> str:
    return (f"SELECT {leading}, u.id, u.login, u.display_login, u.gravatar_id, u.url, u.avatar_url "
            f"FROM ({counts_sql}) c JOIN stored_users u ON c.actor_id = u.id "
            f"ORDER BY c.cnt_event_user DESC, c.actor_id ASC LIMIT 10")


def previous_month_top(key: str, measure: str, day: str) -> str:
    return (f"WITH {FACTS}, m AS (SELECT date_trunc('month', DATE '{day}') AS m) "
            f"SELECT {key}, strftime(m - INTERVAL 1 MONTH, '%Y-%m') AS created_month, COUNT(*) AS {measure} "
            f"FROM facts, m WHERE created_on >= m - INTERVAL 1 MONTH AND created_on < m "
            f"GROUP BY {key}, m ORDER BY {measure} DESC, {key} ASC LIMIT 10")


def merged_type_log(day: str) -> str:
    return f"""{FACTS}, batch AS (
  SELECT type, DATE '{day}' AS created_on, COUNT(*) AS cnt_event_type
  FROM facts WHERE created_on = DATE '{day}' GROUP BY type
), log AS (
  SELECT l.type, l.created_on, l.cnt_event_type FROM type_count_log l
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.type = l.type AND b.created_on = l.created_on)
  UNION ALL SELECT type, created_on, cnt_event_type FROM batch
)"""


def type_sum(day: str, where: str) -> str:
    return (f"WITH {merged_type_log(day)} SELECT type, CAST(SUM(cnt_event_type) AS BIGINT) AS cnt_event_type "
            f"FROM log WHERE {where} GROUP BY type")


def replaced(prev: str, batch: str, day: str, name: str) -> str:
    """CTE `<name>`: facts `prev` after replacing `day` with `batch`."""
    return f"""{name} AS (
  SELECT id, type, actor_id, repo_id, public, created_at, org_id FROM {prev}
  WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) <> DATE '{day}'
    AND id NOT IN (SELECT id FROM {batch})
  UNION ALL SELECT id, type, actor_id, repo_id, public, created_at, org_id FROM {batch}
)"""


def upserted(entity: str, day: str) -> str:
    fields = ", ".join(OBJECTS[entity][1])
    return (f"WITH {lines_of(day)}, batch AS ({deduped(entity)}) "
            f"SELECT {fields} FROM stored_{entity} WHERE id NOT IN (SELECT id FROM batch) "
            f"UNION ALL SELECT {fields} FROM batch")


def top_daily_of(facts_cte: str, day: str) -> str:
    return (f"SELECT actor_id, DATE '{day}' AS created_on, COUNT(*) AS cnt_event_user FROM {facts_cte} "
            f"WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '{day}' "
            f"GROUP BY actor_id ORDER BY cnt_event_user DESC, actor_id ASC LIMIT 10")


def backfill_daily(key: str, measure: str) -> str:
    return (f"WITH {FACTS}, c AS (SELECT {key}, created_on, COUNT(*) AS {measure} FROM facts "
            f"GROUP BY {key}, created_on) SELECT {key}, created_on, {measure} FROM c "
            f"QUALIFY row_number() OVER (PARTITION BY created_on ORDER BY {measure} DESC, {key}) <= 10")


def backfill_monthly(key: str, measure: str) -> str:
    return (f"WITH {FACTS}, c AS (SELECT {key}, strftime(created_on, '%Y-%m') AS created_month, "
            f"COUNT(*) AS {measure} FROM facts GROUP BY ALL) SELECT {key}, created_month, {measure} FROM c "
            f"QUALIFY row_number() OVER (PARTITION BY created_month ORDER BY {measure} DESC, {key}) <= 10")


def _day(offset: int) -> str:
    """The load day shifted by `offset` days, as text."""
    return (dt.date.fromisoformat(LOAD) + dt.timedelta(days=offset)).isoformat()


_P = _day(-1)

REPO_ACTIVITY_DAY = activity_day("repo_id", "cnt_event_repo", REP)
REPO_ACTIVITY_7D = activity_since("repo_id", "cnt_event_repo", REP, 7)
REPO_ACTIVITY_30D = activity_since("repo_id", "cnt_event_repo", REP, 30)
USER_ACTIVITY_DAY = activity_day("actor_id", "cnt_event_user", REP)
USER_ACTIVITY_7D = activity_since("actor_id", "cnt_event_user", REP, 7)
USER_ACTIVITY_30D = activity_since("actor_id", "cnt_event_user", REP, 30)

TOP_REPOS_DAY = top(REPO_ACTIVITY_DAY, "repo_id", "cnt_event_repo")
TOP_REPOS_7D = top(REPO_ACTIVITY_7D, "repo_id", "cnt_event_repo")
TOP_REPOS_30D = top(REPO_ACTIVITY_30D, "repo_id", "cnt_event_repo")
TOP_REPOS_DAILY_LOG = TOP_REPOS_DAY
TOP_USERS_DAILY_LOG = top(USER_ACTIVITY_DAY, "actor_id", "cnt_event_user")
TOP_USERS_DAY = top_users_profile(USER_ACTIVITY_DAY, "c.actor_id, c.created_on, c.cnt_event_user")
TOP_USERS_7D = top_users_profile(USER_ACTIVITY_7D, "c.actor_id, c.cnt_event_user")
TOP_USERS_30D = top_users_profile(USER_ACTIVITY_30D, "c.actor_id, c.cnt_event_user")
TOP_REPOS_MONTHLY_LOG = previous_month_top("repo_id", "cnt_event_repo", REP)
TOP_USERS_MONTHLY_LOG = previous_month_top("actor_id", "cnt_event_actor", REP)
TOP_REPOS_MONTH = TOP_REPOS_MONTHLY_LOG
TOP_USERS_MONTH = TOP_USERS_MONTHLY_LOG

TYPE_COUNT_DAY_LOG = f"WITH {merged_type_log(TYP)} SELECT * FROM log"
TYPE_COUNTS_DAY = (f"WITH {merged_type_log(TYP)} SELECT type, cnt_event_type FROM log "
                   f"WHERE created_on = DATE '{TYP}'")
TYPE_COUNTS_7D = type_sum(TYP, f"created_on BETWEEN DATE '{TYP}' - INTERVAL 7 DAY AND DATE '{TYP}'")
TYPE_COUNTS_30D = type_sum(TYP, f"created_on BETWEEN DATE '{TYP}' - INTERVAL 30 DAY AND DATE '{TYP}'")
TYPE_COUNTS_MONTH = type_sum(
    TYP, f"created_on >= date_trunc('month', DATE '{TYP}') - INTERVAL 1 MONTH "
         f"AND created_on < date_trunc('month', DATE '{TYP}')")

FLATTEN_EVENTS = (f"WITH {flat_of(ARCH)} SELECT id, type, actor_id, repo_id, public, created_at, org_id "
                  f"FROM flat")
EXTRACT_USERS = (f"WITH {lines_of(ARCH)} SELECT * EXCLUDE (archive_hour) FROM ({extracted('users')})")
EXTRACT_REPOS = (f"WITH {lines_of(ARCH)} SELECT * EXCLUDE (archive_hour) FROM ({extracted('repos')})")
EXTRACT_ORGS = (f"WITH {lines_of(ARCH)} SELECT * EXCLUDE (archive_hour) FROM ({extracted('orgs')})")
DEDUPE_EVENTS = f"WITH {batch_of(ARCH, 'batch')} SELECT * FROM batch"
DEDUPE_USERS = f"WITH {lines_of(ARCH)} {deduped('users')}"
DEDUPE_REPOS = f"WITH {lines_of(ARCH)} {deduped('repos')}"
DEDUPE_ORGS = f"WITH {lines_of(ARCH)} {deduped('orgs')}"

OFF_DAY_ARCHIVE_EVENTS = (
    f"WITH {flat_of(ARCH)} SELECT id, MIN(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS created_on, "
    f"MIN(archive_hour) AS archive_hour FROM flat "
    f"WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) <> DATE '{ARCH}' GROUP BY id")
DUPLICATE_IDS = (f"WITH {flat_of(ARCH)} SELECT id, COUNT(*) AS lines FROM flat WHERE id IS NOT NULL "
                 f"GROUP BY id HAVING COUNT(*) > 1")
DIMENSION_VERSIONS_IN_DAY = f"""WITH {lines_of(ARCH)},
u AS (SELECT DISTINCT {", ".join(USER_FIELDS)} FROM ({extracted('users')})),
r AS (SELECT DISTINCT {", ".join(REPO_FIELDS)} FROM ({extracted('repos')})),
o AS (SELECT DISTINCT {", ".join(ORG_FIELDS)} FROM ({extracted('orgs')}))
SELECT 'user' AS entity, id, COUNT(*) AS versions FROM u GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'repo', id, COUNT(*) FROM r GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'org', id, COUNT(*) FROM o GROUP BY id HAVING COUNT(*) > 1"""
MISSING_ARCHIVE_HOURS = (
    f"SELECT DATE '{ARCH}' AS archive_date, CAST(h AS INTEGER) AS archive_hour FROM range(24) t(h) "
    f"WHERE '{ARCH}-' || h || '.json.gz' NOT IN (SELECT archive_file FROM archive_lines)")

_REQUIRED_CHECKS = [
    ("events", "id", "TRY_CAST(NULLIF(j->>'id', '') AS BIGINT) IS NULL", "TRUE"),
    ("events", "type", "NULLIF(j->>'type', '') IS NULL", "TRUE"),
    ("events", "actor_id", "(j->'actor'->>'id') IS NULL", "TRUE"),
    ("events", "repo_id", "(j->'repo'->>'id') IS NULL", "TRUE"),
    ("events", "public", "(j->>'public') IS NULL", "TRUE"),
    ("events", "created_at", "(j->>'created_at') IS NULL", "TRUE"),
]
for _entity, (_obj, _fields) in OBJECTS.items():
    _present = (f"json_type(j->'{_obj}') = 'OBJECT' AND ("
                + " OR ".join(f"(j->'{_obj}'->>'{f}') IS NOT NULL" for f in _fields) + ")")
    for _c in ("id", "name" if _entity == "repos" else "login", "url"):
        _miss = (f"(j->'{_obj}'->>'id') IS NULL" if _c == "id"
                 else f"NULLIF(j->'{_obj}'->>'{_c}', '') IS NULL")
        _REQUIRED_CHECKS.append((_entity, _c, _miss, _present))

VALIDATE_ARCHIVE_DAY = (
    f"WITH l AS (SELECT line, json_valid(line) AS ok FROM archive_lines "
    f"WHERE starts_with(archive_file, '{REJ}-')), j AS (SELECT CAST(line AS JSON) AS j FROM l WHERE ok), "
    f"v AS (SELECT 'line' AS entity, 'json' AS column_name, COUNT(*) AS violations FROM l WHERE NOT ok "
    + "".join(f"UNION ALL SELECT '{e}', '{c}', COUNT(*) FROM j WHERE ({p}) AND ({m}) "
              for e, c, m, p in _REQUIRED_CHECKS)
    + ") SELECT * FROM v WHERE violations > 0")

TYPE_LOG_DUPLICATES = ("SELECT type, created_on, COUNT(*) AS n_rows FROM type_count_log "
                       "GROUP BY type, created_on HAVING COUNT(*) > 1")
DANGLING_REFERENCES = """
SELECT 'actor_id' AS ref_column, actor_id AS ref_id, COUNT(*) AS events FROM stored_events
WHERE actor_id NOT IN (SELECT id FROM stored_users) GROUP BY actor_id
UNION ALL SELECT 'repo_id', repo_id, COUNT(*) FROM stored_events
WHERE repo_id NOT IN (SELECT id FROM stored_repos) GROUP BY repo_id
UNION ALL SELECT 'org_id', org_id, COUNT(*) FROM stored_events
WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT id FROM stored_orgs) GROUP BY org_id"""
ARCHIVE_FILE_STATS = r"""
WITH l AS (
  SELECT archive_file, line, json_valid(line) AS ok,
         CAST(regexp_extract(archive_file, '^(\d{4}-\d{2}-\d{2})-', 1) AS DATE) AS archive_date,
         CAST(regexp_extract(archive_file, '-(\d{1,2})\.json\.gz$', 1) AS INTEGER) AS archive_hour
  FROM archive_lines
), r AS (
  SELECT archive_file, archive_date, CAST(line AS JSON)->>'id' AS id,
         CAST(CAST(line AS JSON)->>'created_at' AS TIMESTAMPTZ) AS created_at
  FROM l WHERE ok
)
SELECT l.archive_file, MIN(l.archive_date) AS archive_date, MIN(l.archive_hour) AS archive_hour,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE NOT ok) AS bad_lines,
       (SELECT COUNT(DISTINCT id) FROM r WHERE r.archive_file = l.archive_file) AS distinct_events,
       (SELECT COUNT(DISTINCT id) FROM r WHERE r.archive_file = l.archive_file
          AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) <> r.archive_date) AS off_day_events
FROM l GROUP BY l.archive_file"""
TYPE_LOG_DRIFT = f"""WITH {FACTS}, rng AS (SELECT MIN(created_on) AS lo, MAX(created_on) AS hi FROM facts),
lg AS (SELECT type, created_on, CAST(SUM(cnt_event_type) AS BIGINT) AS log_count FROM type_count_log, rng
       WHERE created_on BETWEEN lo AND hi GROUP BY type, created_on),
fc AS (SELECT type, created_on, COUNT(*) AS fact_count FROM facts GROUP BY type, created_on)
SELECT COALESCE(lg.type, fc.type) AS type, COALESCE(lg.created_on, fc.created_on) AS created_on,
       COALESCE(log_count, 0) AS log_count, COALESCE(fact_count, 0) AS fact_count
FROM lg FULL OUTER JOIN fc ON lg.type = fc.type AND lg.created_on = fc.created_on
WHERE COALESCE(log_count, 0) <> COALESCE(fact_count, 0)"""

REPLACE_EVENT_DAY = (f"WITH {batch_of(LOAD, 'batch')}, {replaced('stored_events', 'batch', LOAD, 'after')} "
                     f"SELECT * FROM after")
DAILY_REFRESH = REPLACE_EVENT_DAY
UPSERT_USERS = upserted("users", LOAD)
UPSERT_REPOS = upserted("repos", LOAD)
UPSERT_ORGS = upserted("orgs", LOAD)
APPLY_RETENTION = (f"SELECT * FROM stored_events WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) >= "
                   f"date_trunc('month', DATE '{named.RUN_DATE}') - INTERVAL 1 MONTH")
MONTHLY_CLOSE = APPLY_RETENTION
RELOG_DAY_AFTER_LATE_EVENTS = (
    f"WITH {batch_of(LOAD, 'batch')}, {replaced('stored_events', 'batch', LOAD, 'after')}, "
    f"run1 AS ({top_daily_of('stored_events', _P)}), run2 AS ({top_daily_of('after', _P)}) "
    f"SELECT * FROM run1 WHERE (actor_id, created_on) NOT IN (SELECT (actor_id, created_on) FROM run2) "
    f"UNION ALL SELECT * FROM run2")
BACKFILL_TOP_REPOS_DAILY = backfill_daily("repo_id", "cnt_event_repo")
BACKFILL_TOP_USERS_DAILY = backfill_daily("actor_id", "cnt_event_user")
BACKFILL_TOP_REPOS_MONTHLY = backfill_monthly("repo_id", "cnt_event_repo")
BACKFILL_TOP_USERS_MONTHLY = backfill_monthly("actor_id", "cnt_event_actor")
BACKFILL_TYPE_LOG = f"""WITH {FACTS}, batch AS (
  SELECT type, created_on, COUNT(*) AS cnt_event_type FROM facts GROUP BY type, created_on)
SELECT l.type, l.created_on, l.cnt_event_type FROM type_count_log l
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.type = l.type AND b.created_on = l.created_on)
UNION ALL SELECT * FROM batch"""


# The stream loads the archive days in order and stops at the first that
# cannot load: the rejected day's rows never reach the facts.
INGEST_NEW_ARCHIVES = (
    f"WITH {batch_of(_day(0), 'b0')}, {batch_of(_day(1), 'b1')}, {batch_of(_day(2), 'b2')}, "
    f"{replaced('stored_events', 'b0', _day(0), 'f0')}, {replaced('f0', 'b1', _day(1), 'f1')}, "
    f"{replaced('f1', 'b2', _day(2), 'f2')} SELECT * FROM f2")

LAND_HOURLY_CSV = f"""WITH {lines_of(ARCH)},
hours AS (SELECT DISTINCT archive_hour FROM j),
n AS (
  SELECT 'events' AS entity, archive_hour, COUNT(*) AS rows FROM j GROUP BY archive_hour
  UNION ALL SELECT 'users', archive_hour, COUNT(*) FROM ({extracted('users')}) GROUP BY archive_hour
  UNION ALL SELECT 'repos', archive_hour, COUNT(*) FROM ({extracted('repos')}) GROUP BY archive_hour
  UNION ALL SELECT 'orgs', archive_hour, COUNT(*) FROM ({extracted('orgs')}) GROUP BY archive_hour
), e AS (SELECT * FROM (VALUES ('events'), ('users'), ('repos'), ('orgs')) t(entity))
SELECT e.entity, h.archive_hour, COALESCE(n.rows, 0) AS rows
FROM e CROSS JOIN hours h LEFT JOIN n ON n.entity = e.entity AND n.archive_hour = h.archive_hour"""

DAILY_ACTIVITY_ROLLUP = f"""WITH {FACTS}, kept AS (
  SELECT * FROM facts WHERE created_on > DATE '{REP}' - INTERVAL 30 DAY)
SELECT actor_id, CAST(NULL AS BIGINT) AS repo_id, CAST(NULL AS VARCHAR) AS type, created_on,
       COUNT(*) AS cnt, 'actor_id' AS grain FROM kept GROUP BY actor_id, created_on
UNION ALL SELECT NULL, repo_id, NULL, created_on, COUNT(*), 'repo_id' FROM kept GROUP BY repo_id, created_on
UNION ALL SELECT NULL, NULL, type, created_on, COUNT(*), 'type' FROM kept GROUP BY type, created_on"""

# Entry point name -> reference SQL.
ACTIVE_COUNTS_BY_DAY = """
WITH seen AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, actor_id, repo_id FROM stored_events),
     days AS (SELECT CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS created_on FROM seen)
SELECT created_on,
       COUNT(DISTINCT actor_id) FILTER (day = created_on) AS users_1d,
       COUNT(DISTINCT actor_id) FILTER (day > created_on - 7) AS users_7d,
       COUNT(DISTINCT actor_id) AS users_30d,
       COUNT(DISTINCT repo_id) FILTER (day = created_on) AS repos_1d,
       COUNT(DISTINCT repo_id) FILTER (day > created_on - 7) AS repos_7d,
       COUNT(DISTINCT repo_id) AS repos_30d
FROM days LEFT JOIN seen ON day BETWEEN created_on - 29 AND created_on
GROUP BY created_on
"""

WIDE_EVENTS = """
SELECT e.id, e.type, e.public, e.created_at, CAST(e.created_at AS DATE) AS created_on, e.actor_id,
       u.login AS actor_login, e.repo_id, r.name AS repo_name, e.org_id, o.login AS org_login
FROM stored_events e
LEFT JOIN stored_users u ON u.id = e.actor_id
LEFT JOIN stored_repos r ON r.id = e.repo_id
LEFT JOIN stored_orgs o ON o.id = e.org_id
"""

# Every line of all archive files; a line that is not valid JSON gives no row.
_SIGHTED = "\nUNION ALL ".join(
    f"SELECT '{label}' AS entity, CAST(j->'{obj}'->>'id' AS BIGINT) AS id, NULLIF(j->'{obj}'->>'{column}', '') AS name, "
    f"CAST(j->>'created_at' AS TIMESTAMPTZ) AS seen_at, TRY_CAST(j->>'id' AS BIGINT) AS event_id FROM j"
    for label, obj, column in (("user", "actor", "login"), ("repo", "repo", "name"), ("org", "org", "login")))
NAME_HISTORY = f"""WITH j AS (SELECT CAST(line AS JSON) AS j FROM archive_lines WHERE json_valid(line)),
seen AS (
  SELECT DISTINCT * FROM ({_SIGHTED}) WHERE id IS NOT NULL AND name IS NOT NULL AND seen_at IS NOT NULL AND event_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'user', id, login, NULL, NULL FROM stored_users WHERE id IS NOT NULL AND login <> ''
  UNION ALL SELECT DISTINCT 'repo', id, name, NULL, NULL FROM stored_repos WHERE id IS NOT NULL AND name <> ''
  UNION ALL SELECT DISTINCT 'org', id, login, NULL, NULL FROM stored_orgs WHERE id IS NOT NULL AND login <> ''
), runs AS (
  SELECT * FROM seen WINDOW w AS (PARTITION BY entity, id ORDER BY seen_at NULLS FIRST, event_id, name)
  QUALIFY lag(name) OVER w IS DISTINCT FROM name
)
SELECT entity, id, row_number() OVER w AS version, name, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to FROM runs
WINDOW w AS (PARTITION BY entity, id ORDER BY seen_at NULLS FIRST, event_id, name)"""

_REP_LOG_PERIODS = {
    "type_counts_7d": f"created_on BETWEEN DATE '{REP}' - INTERVAL 7 DAY AND DATE '{REP}'",
    "type_counts_30d": f"created_on BETWEEN DATE '{REP}' - INTERVAL 30 DAY AND DATE '{REP}'",
    "type_counts_month": f"created_on >= date_trunc('month', DATE '{REP}') - INTERVAL 1 MONTH "
                         f"AND created_on < date_trunc('month', DATE '{REP}')"}
PUBLISH_DASHBOARD_MARTS = " UNION ALL ".join(
    [f"SELECT '{mart}' AS mart, CAST({item} AS VARCHAR) AS item, {count} AS events FROM ({sql})" for mart, item, count, sql in (
        ("top_repos_day", "repo_id", "cnt_event_repo", TOP_REPOS_DAY), ("top_repos_7d", "repo_id", "cnt_event_repo", TOP_REPOS_7D),
        ("top_repos_30d", "repo_id", "cnt_event_repo", TOP_REPOS_30D), ("top_repos_month", "repo_id", "cnt_event_repo", TOP_REPOS_MONTH),
        ("top_users_day", "actor_id", "cnt_event_user", TOP_USERS_DAY), ("top_users_7d", "actor_id", "cnt_event_user", TOP_USERS_7D),
        ("top_users_30d", "actor_id", "cnt_event_user", TOP_USERS_30D), ("top_users_month", "actor_id", "cnt_event_actor", TOP_USERS_MONTH),
        ("type_counts_day", "type", "cnt_event_type", f"WITH {merged_type_log(REP)} SELECT * FROM log WHERE created_on = DATE '{REP}'"))]
    + [f"SELECT '{mart}', type, cnt_event_type FROM ({type_sum(REP, period)})" for mart, period in _REP_LOG_PERIODS.items()])

SALVAGE_REJECTED_DAY = (
    f"WITH l AS (SELECT row_number() OVER () AS n, archive_file, line, json_valid(line) AS ok FROM archive_lines "
    f"WHERE starts_with(archive_file, '{REJ}-')), j AS (SELECT n, CAST(line AS JSON) AS j FROM l WHERE ok), "
    f"v AS (SELECT n, 'line.json' AS reason FROM l WHERE NOT ok "
    + "".join(f"UNION ALL SELECT n, '{e}.{c}' FROM j WHERE ({p}) AND ({m}) " for e, c, m, p in _REQUIRED_CHECKS)
    + ") SELECT archive_file, line, list_sort(list(reason)) AS reasons FROM v JOIN l USING (n) GROUP BY n, archive_file, line")


BY_QUERY: dict[str, str] = {
    "name_history": NAME_HISTORY,
    "publish_dashboard_marts": PUBLISH_DASHBOARD_MARTS,
    "salvage_rejected_day": SALVAGE_REJECTED_DAY,
    "repo_activity_day": REPO_ACTIVITY_DAY,
    "repo_activity_7d": REPO_ACTIVITY_7D,
    "repo_activity_30d": REPO_ACTIVITY_30D,
    "user_activity_day": USER_ACTIVITY_DAY,
    "user_activity_7d": USER_ACTIVITY_7D,
    "user_activity_30d": USER_ACTIVITY_30D,
    "top_repos_day": TOP_REPOS_DAY,
    "top_repos_7d": TOP_REPOS_7D,
    "top_repos_30d": TOP_REPOS_30D,
    "top_repos_daily_log": TOP_REPOS_DAILY_LOG,
    "top_users_daily_log": TOP_USERS_DAILY_LOG,
    "top_users_day": TOP_USERS_DAY,
    "top_users_7d": TOP_USERS_7D,
    "top_users_30d": TOP_USERS_30D,
    "top_repos_monthly_log": TOP_REPOS_MONTHLY_LOG,
    "top_users_monthly_log": TOP_USERS_MONTHLY_LOG,
    "top_repos_month": TOP_REPOS_MONTH,
    "top_users_month": TOP_USERS_MONTH,
    "type_count_day_log": TYPE_COUNT_DAY_LOG,
    "type_counts_day": TYPE_COUNTS_DAY,
    "type_counts_7d": TYPE_COUNTS_7D,
    "type_counts_30d": TYPE_COUNTS_30D,
    "type_counts_month": TYPE_COUNTS_MONTH,
    "flatten_events": FLATTEN_EVENTS,
    "extract_users": EXTRACT_USERS,
    "extract_repos": EXTRACT_REPOS,
    "extract_orgs": EXTRACT_ORGS,
    "dedupe_events": DEDUPE_EVENTS,
    "dedupe_users": DEDUPE_USERS,
    "dedupe_repos": DEDUPE_REPOS,
    "dedupe_orgs": DEDUPE_ORGS,
    "off_day_archive_events": OFF_DAY_ARCHIVE_EVENTS,
    "duplicate_ids": DUPLICATE_IDS,
    "dimension_versions_in_day": DIMENSION_VERSIONS_IN_DAY,
    "missing_archive_hours": MISSING_ARCHIVE_HOURS,
    "validate_archive_day": VALIDATE_ARCHIVE_DAY,
    "type_log_duplicates": TYPE_LOG_DUPLICATES,
    "dangling_references": DANGLING_REFERENCES,
    "archive_file_stats": ARCHIVE_FILE_STATS,
    "type_log_drift": TYPE_LOG_DRIFT,
    "replace_event_day": REPLACE_EVENT_DAY,
    "daily_refresh": DAILY_REFRESH,
    "upsert_users": UPSERT_USERS,
    "upsert_repos": UPSERT_REPOS,
    "upsert_orgs": UPSERT_ORGS,
    "apply_retention": APPLY_RETENTION,
    "monthly_close": MONTHLY_CLOSE,
    "relog_day_after_late_events": RELOG_DAY_AFTER_LATE_EVENTS,
    "backfill_top_repos_daily": BACKFILL_TOP_REPOS_DAILY,
    "backfill_top_users_daily": BACKFILL_TOP_USERS_DAILY,
    "backfill_top_repos_monthly": BACKFILL_TOP_REPOS_MONTHLY,
    "backfill_top_users_monthly": BACKFILL_TOP_USERS_MONTHLY,
    "backfill_type_log": BACKFILL_TYPE_LOG,
    "ingest_new_archives": INGEST_NEW_ARCHIVES,
    "land_hourly_csv": LAND_HOURLY_CSV,
    "daily_activity_rollup": DAILY_ACTIVITY_ROLLUP,
    "build_daily_models": TOP_USERS_7D,
    "active_counts_by_day": ACTIVE_COUNTS_BY_DAY,
    "wide_events": WIDE_EVENTS,
}
