"""DuckDB SQL stating what each deterministic job returns; the tests compare the Spark jobs with it.

Each constant is named for the result it computes.  Tables are DuckDB views
named like the dataset's tables.  Counts are cast to BIGINT and ratios to
DOUBLE so both engines return the same types.
"""

FLAT_VIEW = """
WITH flat AS (
  SELECT id, type, public,
    (try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_time,
    actor.login AS actor_login,
    CASE WHEN contains(actor.login, '[bot]') OR actor.login IN ('Copilot', 'web-flow', 'github-actions')
         THEN 'Automation & Bots' ELSE 'Human Developers' END AS actor_type,
    repo.name AS repo_name, org.login AS org_login,
    coalesce(payload.action, 'action') AS action,
    payload."release".tag_name AS release_tag, payload.issue.title AS issue_title
  FROM activity)
"""

DAY_NAME = "(['1. Mon','2. Tue','3. Wed','4. Thu','5. Fri','6. Sat','7. Sun'])[isodow(event_time)]"

EVENTS_FLAT = FLAT_VIEW + f"""
SELECT id, type, public, event_time, CAST(event_time AS DATE) AS event_date,
  CAST(hour(event_time) AS INTEGER) AS event_hour, {DAY_NAME} AS day_name,
  actor_login, actor_type, repo_name, org_login, action, release_tag, issue_title
FROM flat
"""

TIME_PARTS = f"""
WITH t AS (SELECT id, created_at, (try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_time FROM activity)
SELECT id, created_at, event_time, CAST(event_time AS DATE) AS event_date,
  CAST(hour(event_time) AS INTEGER) AS event_hour, {DAY_NAME} AS day_name
FROM t
"""

CLASSIFY_ACTOR = """
SELECT DISTINCT actor.login AS actor_login,
  CASE WHEN contains(actor.login, '[bot]') OR actor.login IN ('Copilot', 'web-flow', 'github-actions')
       THEN 'Automation & Bots' ELSE 'Human Developers' END AS actor_type
FROM activity
"""

DASHBOARD_ROWS = FLAT_VIEW + """
SELECT id, type, event_time, actor_login, actor_type, repo_name, org_login, action FROM flat
"""

TOTAL_EVENTS_TREND = FLAT_VIEW + """
SELECT date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS events,
  CAST((SELECT count(*) FROM activity) AS BIGINT) AS total_events
FROM flat WHERE event_time IS NOT NULL GROUP BY 1
"""

ACTIVITY_HEATMAP = FLAT_VIEW + f"""
SELECT {DAY_NAME} AS day_name, CAST(hour(event_time) AS INTEGER) AS event_hour, CAST(count(*) AS BIGINT) AS events
FROM flat WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

EVENTS_BY_TYPE = """
SELECT type, CAST(count(*) AS BIGINT) AS events FROM activity GROUP BY type
"""

HOURLY_VOLUME_TOP_TYPES = FLAT_VIEW + """
, top AS (SELECT type FROM flat GROUP BY type ORDER BY count(*) DESC, type LIMIT 5)
SELECT date_trunc('hour', event_time) AS hour, type, CAST(count(*) AS BIGINT) AS events
FROM flat WHERE event_time IS NOT NULL AND type IN (SELECT type FROM top) GROUP BY 1, 2
"""


def _top(column: str, where: str) -> str:
    return FLAT_VIEW + f"""
, c AS (SELECT {column}, count(*) AS events FROM flat WHERE {column} IS NOT NULL AND {where} GROUP BY {column})
SELECT CAST(row_number() OVER (ORDER BY events DESC, {column}) AS INTEGER) AS rank, {column},
  CAST(events AS BIGINT) AS events
FROM c ORDER BY events DESC, {column} LIMIT 10
"""


TOP_REPOSITORIES = _top("repo_name", "TRUE")
TOP_DEVELOPERS = _top("actor_login", "actor_type = 'Human Developers'")
TOP_ORGANIZATIONS = _top("org_login", "org_login <> ''")
TRENDING_REPOSITORIES = _top("repo_name", "type = 'WatchEvent'")
MOST_FORKED_REPOSITORIES = _top("repo_name", "type = 'ForkEvent'")
TOP_BOTS = _top("actor_login", "actor_type = 'Automation & Bots'")

EVENT_TYPE_SHARE = """
WITH c AS (SELECT type, count(*) AS events FROM activity GROUP BY type)
SELECT CAST(row_number() OVER (ORDER BY events DESC, type) AS INTEGER) AS rank, type, CAST(events AS BIGINT) AS events,
  100.0 * events / (SELECT count(*) FROM activity) AS pct
FROM c
"""

RECENT_EVENTS = FLAT_VIEW + """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, id ASC NULLS LAST) AS INTEGER) AS rank,
  id, event_time, type, actor_login
FROM flat WHERE event_time IS NOT NULL ORDER BY event_time DESC, id ASC NULLS LAST LIMIT 20
"""

PULL_REQUEST_LIFECYCLE = FLAT_VIEW + """
, c AS (SELECT count_if(action = 'opened') AS o, count_if(action = 'merged') AS m, count_if(action = 'closed') AS cl
        FROM flat WHERE type = 'PullRequestEvent')
SELECT a.action, CAST(a.events AS BIGINT) AS events,
  CASE WHEN o + m + cl = 0 THEN NULL ELSE CAST(a.events AS DOUBLE) / (o + m + cl) END AS share,
  CASE WHEN m + cl = 0 THEN NULL ELSE CAST(m AS DOUBLE) / (m + cl) END AS merge_rate
FROM c, (SELECT 'opened' AS action, o AS events FROM c UNION ALL SELECT 'merged', m FROM c
         UNION ALL SELECT 'closed', cl FROM c) a
"""

ISSUE_RESOLUTION = FLAT_VIEW + """
SELECT CAST(count_if(action = 'opened') AS BIGINT) AS opened, CAST(count_if(action = 'closed') AS BIGINT) AS closed,
  CASE WHEN count_if(action = 'opened') = 0 THEN NULL
       ELSE CAST(count_if(action = 'closed') AS DOUBLE) / count_if(action = 'opened') END AS close_rate
FROM flat WHERE type = 'IssuesEvent'
"""

HUMANS_VS_BOTS = FLAT_VIEW + """
SELECT actor_type, CAST(count(*) AS BIGINT) AS events, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM activity) AS share
FROM flat GROUP BY actor_type
"""

PARTITION_DISTRIBUTION = EVENTS_BY_TYPE

COUNT_RECORDS = "SELECT CAST(count(*) AS BIGINT) AS rows FROM activity"

LOOKUP_BY_GREATEST_ID = """
SELECT id, type, created_at, actor.login AS actor_login, commit_time FROM activity
WHERE id = (SELECT max(id) FROM activity)
"""

LOOKUP_BY_MOST_ACTIVE_LOGIN = """
WITH top AS (SELECT actor.login AS login FROM activity WHERE actor.login IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT id, type, created_at, commit_time FROM activity WHERE actor.login = (SELECT login FROM top)
"""

LATEST_BATCH_ROWS = """
SELECT id, type, created_at, commit_time FROM activity WHERE commit_time = (SELECT max(commit_time) FROM activity)
"""

_LATEST = "(SELECT * FROM activity WHERE commit_time = (SELECT max(commit_time) FROM activity))"

CHECK_VOLUME = f"SELECT 'volume' AS check, CAST(count(*) AS BIGINT) AS observed, count(*) > 0 AS passed FROM {_LATEST}"

CHECK_KEY_PRESENT = f"""
SELECT 'key_present' AS check, CAST(count_if(id IS NULL OR regexp_matches(id, '^\\s*$')) AS BIGINT) AS observed,
  count_if(id IS NULL OR regexp_matches(id, '^\\s*$')) = 0 AS passed
FROM {_LATEST}
"""

CHECK_KEY_UNIQUE = f"""
SELECT 'key_unique' AS check, CAST(count(id) - count(DISTINCT id) AS BIGINT) AS observed,
  count(id) - count(DISTINCT id) = 0 AS passed
FROM {_LATEST}
"""

#: Freshness at the newest commit's instant.
CHECK_FRESHNESS_AT_NEWEST_COMMIT = f"""
WITH b AS {_LATEST},
now AS (SELECT strptime(max(commit_time), '%Y%m%d%H%M%S%g') AS now FROM activity)
SELECT 'freshness' AS check, min(created_at) AS min_created_at, max(created_at) AS max_created_at,
  coalesce((try_cast(max(created_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC') >= (SELECT now FROM now) - INTERVAL 24 HOUR, false) AS passed
FROM b
"""

CHECK_PARTITION_DIVERSITY = f"""
SELECT 'partition_diversity' AS check, CAST(count(DISTINCT type) AS BIGINT) AS observed, count(DISTINCT type) >= 2 AS passed
FROM {_LATEST}
"""

LIST_COMMITS = """
SELECT CAST(row_number() OVER (ORDER BY commit_time DESC) AS INTEGER) AS position, commit_time
FROM (SELECT DISTINCT commit_time FROM activity) ORDER BY commit_time DESC LIMIT 5
"""

ROWS_PER_COMMIT = "SELECT commit_time, CAST(count(*) AS BIGINT) AS rows FROM activity GROUP BY commit_time"

REQUIRE_NEW_RECORDS_OF_NEWEST = """
SELECT max(commit_time) AS commit_time, CAST(count(*) AS BIGINT) AS rows, count(*) > 0 AS passed
FROM activity WHERE commit_time = (SELECT max(commit_time) FROM activity)
"""

ERASURE_REPORT = """
SELECT r.request_id, r.login, CAST(count(a.actor.login) AS BIGINT) AS erased_rows
FROM erasure_requests r LEFT JOIN activity a ON a.actor.login = r.login
GROUP BY r.request_id, r.login
"""

STORED_ROWS = "SELECT id, type, created_at, commit_time FROM activity"

ROWS_BY_DAY = """
SELECT id, type, created_at, strftime(try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m-%d') AS event_date
FROM activity
"""

ROWS_PER_TYPE = "SELECT type, CAST(count(*) AS BIGINT) AS rows FROM activity GROUP BY type"

WIDENED_NUMBERS = """
SELECT 'stored' AS source, id, CAST(payload.number AS BIGINT) AS number FROM activity
UNION ALL
SELECT 'incoming' AS source, id, payload.number AS number FROM event_batches
"""

UNREADABLE_LINES = """
SELECT archive_file, line_no, CAST(length(line) AS INTEGER) AS line_length FROM archive_lines
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
"""

#: Coverage of the first full staged day (window = 24 hours from the earliest staged hour).
FIRST_DAY_COVERAGE = """
WITH s AS (SELECT min(hour_start AT TIME ZONE 'UTC') AS t0 FROM archive_files),
h AS (SELECT unnest(generate_series(t0, t0 + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start FROM s),
e AS (SELECT hour_start, strftime(hour_start, '%Y-%m-%d-') || CAST(hour(hour_start) AS VARCHAR) || '.json.gz' AS file_name FROM h),
c AS (SELECT archive_file, count(*) AS n FROM archive_lines GROUP BY 1)
SELECT e.hour_start, e.file_name, f.size_bytes, CAST(coalesce(c.n, 0) AS BIGINT) AS line_count,
  CASE WHEN f.size_bytes IS NULL THEN 'missing' WHEN f.size_bytes < 1024 THEN 'too_small' ELSE 'staged' END AS status
FROM e LEFT JOIN archive_files f ON f.file_name = e.file_name LEFT JOIN c ON c.archive_file = e.file_name
"""

#: Stored rows left after every delete batch (keys matched by id only).
ROWS_AFTER_ALL_DELETES = """
SELECT id, type, created_at, commit_time FROM activity
WHERE id IS NULL OR id NOT IN (SELECT id FROM event_deletes WHERE id IS NOT NULL)
"""

ROWS_AFTER_ERASURE = """
SELECT id, type, actor.login AS actor_login, commit_time FROM activity
WHERE actor.login IS NULL OR actor.login NOT IN (SELECT login FROM erasure_requests WHERE login IS NOT NULL)
"""

VOLUME_AGAINST_OTHER_DAYS = """
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-08 23:00', INTERVAL 1 HOUR)) AS hour),
counts AS (
  SELECT date_trunc('hour', try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS hour, count(*) AS events FROM activity GROUP BY 1),
filled AS (SELECT h.hour, coalesce(c.events, 0) AS events FROM hours h LEFT JOIN counts c USING (hour)),
usual AS (
  SELECT a.hour, any_value(a.events) AS events, median(b.events) AS usual_events
  FROM filled a JOIN filled b ON hour(a.hour) = hour(b.hour) AND a.hour <> b.hour GROUP BY a.hour)
SELECT hour, CAST(events AS BIGINT) AS events, CAST(usual_events AS DOUBLE) AS usual_events,
  CASE WHEN events * 2 < usual_events THEN 'drop' WHEN events > usual_events * 2 THEN 'spike' ELSE 'normal' END AS status
FROM usual
"""

RETURNING_DEVELOPERS = FLAT_VIEW + """
, days AS (
  SELECT DISTINCT actor_login, CAST(event_time AS DATE) AS day FROM flat
  WHERE actor_type = 'Human Developers' AND actor_login IS NOT NULL AND event_time IS NOT NULL),
firsts AS (SELECT actor_login, min(day) AS first_day FROM days GROUP BY 1),
sizes AS (SELECT first_day, count(*) AS newcomers FROM firsts GROUP BY 1)
SELECT first_day, day, CAST(newcomers AS BIGINT) AS newcomers, CAST(count(*) AS BIGINT) AS developers,
  CAST(count(*) AS DOUBLE) / newcomers AS share
FROM days JOIN firsts USING (actor_login) JOIN sizes USING (first_day) GROUP BY first_day, day, newcomers
"""

REPOSITORY_NAME_PERIODS = """
WITH named AS (
  SELECT repo.id AS repo_id, repo.name AS repo_name, (try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t FROM activity
  WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL AND try_cast(created_at AS TIMESTAMPTZ) IS NOT NULL),
marked AS (
  SELECT *, lag(repo_name) OVER (PARTITION BY repo_id ORDER BY t, repo_name) IS DISTINCT FROM repo_name AS starts FROM named),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY repo_id ORDER BY t, repo_name) AS period FROM marked),
periods AS (
  SELECT repo_id, period, any_value(repo_name) AS repo_name, min(t) AS valid_from, CAST(count(*) AS BIGINT) AS events
  FROM numbered GROUP BY repo_id, period)
SELECT repo_id, repo_name, valid_from, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY period) AS valid_to, events,
  last_value(repo_name) OVER (PARTITION BY repo_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_name
FROM periods
"""

HOURS_NOT_STAGED_IN_TIME = """
WITH files AS (
  SELECT date_trunc('hour', hour_start AT TIME ZONE 'UTC') AS hour, staged_at AT TIME ZONE 'UTC' AS staged, size_bytes FROM archive_files),
watched AS (
  SELECT unnest(generate_series(min(hour), max(staged), INTERVAL 1 HOUR)) AS hour_start, max(staged) AS newest FROM files),
judged AS (
  SELECT w.hour_start, w.hour_start + INTERVAL 4 HOUR AS due_at,
    min(f.staged) FILTER (f.size_bytes >= 1024) AS arrived_at, count(f.staged) AS any_size
  FROM watched w LEFT JOIN files f ON f.hour = w.hour_start WHERE w.hour_start + INTERVAL 4 HOUR < w.newest GROUP BY 1)
SELECT hour_start, due_at,
  CASE WHEN arrived_at IS NOT NULL THEN 'late' WHEN any_size > 0 THEN 'too_small' ELSE 'missing' END AS status, arrived_at
FROM judged WHERE arrived_at IS NULL OR arrived_at > due_at
"""

NEWEST_DAY_BY_ARCHIVE_FILE = """
WITH timed AS (SELECT id, created_at, (try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS t FROM activity),
newest AS (SELECT date_trunc('hour', max(t)) AS hour FROM timed)
SELECT id, created_at, strftime(t, '%Y-%m-%d-%-H') || '.json.gz' AS archive_file
FROM timed, newest WHERE t >= hour - INTERVAL 23 HOUR AND t < hour + INTERVAL 1 HOUR
"""

ROWS_WITH_REPOSITORY = "SELECT id, type, created_at, commit_time, repo.name AS repo_name FROM activity"

EVENTS_AND_ACTORS_PER_TYPE = """
SELECT type, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT actor.login) AS BIGINT) AS actors FROM activity GROUP BY type
"""

ROWS_PER_CHART = " UNION ALL ".join(
    f"SELECT '{name}' AS chart, CAST(count(*) AS BIGINT) AS result_rows FROM ({text})" for name, text in {
        "total_events_trend": TOTAL_EVENTS_TREND, "activity_heatmap": ACTIVITY_HEATMAP, "events_by_type": EVENTS_BY_TYPE,
        "hourly_volume_top_types": HOURLY_VOLUME_TOP_TYPES, "top_repositories": TOP_REPOSITORIES, "top_developers": TOP_DEVELOPERS,
        "top_organizations": TOP_ORGANIZATIONS, "event_type_share": EVENT_TYPE_SHARE, "recent_events": RECENT_EVENTS,
        "trending_repositories": TRENDING_REPOSITORIES, "most_forked_repositories": MOST_FORKED_REPOSITORIES,
        "pull_request_lifecycle": PULL_REQUEST_LIFECYCLE, "issue_resolution": ISSUE_RESOLUTION, "humans_vs_bots": HUMANS_VS_BOTS, "top_bots": TOP_BOTS,
    }.items()
)
