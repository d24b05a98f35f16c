"""DuckDB SQL stating what the run-ledger jobs return, used to test them."""

RUN_STATS_SQL = """
SELECT 'all' AS grouping, NULL::VARCHAR AS value, count(*) AS runs, coalesce(sum(row_count), 0)::BIGINT AS rows
FROM load_runs
UNION ALL
SELECT 'service', service, count(*), coalesce(sum(row_count), 0)::BIGINT FROM load_runs GROUP BY service
UNION ALL
SELECT 'status', status, count(*), coalesce(sum(row_count), 0)::BIGINT FROM load_runs GROUP BY status"""

RUN_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, load_id ASC) AS position, load_id, service, object_name,
       organisation_id, status, row_count, retry_count, error, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at,
       CASE WHEN updated_at IS NULL THEN 0.0
            ELSE greatest(0.0, round((epoch_us(updated_at) - epoch_us(created_at)) / 1000000.0, 2)) END
         AS duration_seconds
FROM load_runs"""

AUDIT_TRAIL_SQL = """
SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY created_at, event_id) AS position, event_id,
       event, detail, timezone('UTC', created_at) AS created_at
FROM run_events"""

FAILED_RUNS_SQL = """
WITH last_event AS (
  SELECT load_id, arg_max(event, (created_at, event_id)) AS last_event, max(created_at) AS last_event_at
  FROM run_events GROUP BY load_id)
SELECT r.load_id, r.service, r.object_name, r.organisation_id, r.status, r.retry_count AS retries, r.error,
       e.last_event, timezone('UTC', e.last_event_at) AS last_event_at
FROM load_runs r LEFT JOIN last_event e ON e.load_id = r.load_id
WHERE r.status = 'FAILED' OR (r.status IN ('RUNNING', 'PAUSED') AND r.updated_at IS NULL)"""

LOAD_VOLUME_DAILY_SQL = """
SELECT service, timezone('UTC', created_at)::DATE AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, coalesce(sum(row_count), 0)::BIGINT AS rows_reported,
       count(*) FILTER (WHERE updated_at IS NULL) AS open
FROM load_runs GROUP BY ALL"""

_PAGE_SHAPE = '{"results":[{"id":"VARCHAR"}]}'

LOAD_PROGRESS_SQL = f"""
WITH crm AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_transform(body, '{_PAGE_SHAPE}').results END
              AS res
  FROM (SELECT DISTINCT * FROM crm_pages)),
pages AS (
  SELECT 'hubspot' AS service, load_id, object_name AS chain, organisation_id, page_no, next_cursor,
         body IS NOT NULL AS content, error IS NOT NULL AS err, coalesce(len(res), 0) AS n,
         CASE WHEN organisation_id IS NULL OR organisation_id = '' THEN coalesce(len(res), 0)
              ELSE coalesce(len(list_filter(res, lambda r: r.id IS NULL OR r.id = '')), 0) END AS bad
  FROM crm
  UNION ALL
  SELECT 'slack', load_id, channel_id, organisation_id, page_no, next_cursor, true, false,
         CASE WHEN api_call = 'replies' AND thread_ts IS NOT DISTINCT FROM ts THEN 0 ELSE 1 END, 0
  FROM (SELECT DISTINCT * FROM chat_messages)),
chains AS (
  SELECT service, load_id, chain, max(organisation_id) AS organisation_id,
         count(DISTINCT CASE WHEN content THEN page_no END)::INTEGER AS pages,
         sum(n - bad)::BIGINT AS valid_rows, sum(bad)::BIGINT AS rejected_rows,
         arg_max_null(next_cursor, (page_no, next_cursor IS NOT NULL)) FILTER (WHERE content) AS last_cursor,
         bool_or(err) AS any_error
  FROM pages GROUP BY ALL)
SELECT service, load_id, chain, organisation_id, pages, valid_rows, rejected_rows, last_cursor,
       last_cursor IS NULL AND NOT any_error AS completed,
       CASE WHEN last_cursor IS NULL THEN '0' ELSE substr(sha1(last_cursor), 1, 12) END AS page_label
FROM chains"""
