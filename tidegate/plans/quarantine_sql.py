"""Expected results of the quarantine plans, as DuckDB SQL queries."""

from tidegate.plans.common_sql import (
    AUDIT_PASSES,
    WINDOW_STATES,
    iso_text,
    rows_per_window,
    utc,
    checked_payloads_cte,
)

_WITH_CHECKED = checked_payloads_cte("quarantine_events")

QUARANTINE_RETENTION = """
SELECT job_run_id, max(quarantined_at) AS newest_quarantined_at, count(*) AS rows_before,
    newest_quarantined_at < TIMESTAMPTZ '2026-10-19 00:00:00+00' AS dropped, if(dropped, 0, rows_before) AS rows_after
FROM quarantine_events GROUP BY job_run_id"""

QUARANTINE_REDRIVE = f"""{_WITH_CHECKED}
SELECT job_run_id, count(*) FILTER (valid) AS released, count(*) FILTER (valid AND held IS NULL) AS added_to_staging,
    count(*) FILTER (NOT valid) AS quarantined_rows, coalesce(max(staged), 0) + added_to_staging AS staged_rows
FROM (SELECT DISTINCT job_run_id, hashed_json, valid FROM checked)
LEFT JOIN (SELECT DISTINCT job_run_id, hashed_json, true AS held FROM stg_events) USING (job_run_id, hashed_json)
LEFT JOIN {rows_per_window("stg_events", "staged")} USING (job_run_id)
GROUP BY job_run_id"""

QUARANTINE_REPAIR_REDRIVE = f"""{_WITH_CHECKED},
repaired AS (
    SELECT id, if(list_contains(keys, 'event_type'), event_type, renamed_type) AS event_type,
        if(list_contains(keys, 'event_ts'), event_ts, {iso_text("loaded_at")}) AS event_ts,
        message, hashed_json, batch_id, source_loaded_at, job_run_id,
        [key FOR key IN ['event_type', 'event_ts'] IF NOT list_contains(keys, key)] AS repairs
    FROM (SELECT DISTINCT * EXCLUDE (validation_errors, error_count, quarantined_at) FROM checked))
SELECT * FROM repaired
WHERE len(repairs) > 0 AND id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL AND message IS NOT NULL"""

QUARANTINE_TO_PROD = f"""{_WITH_CHECKED},
recovered AS (
    SELECT DISTINCT job_run_id, hashed_json, id, message FROM checked
    WHERE id IS NOT NULL AND message IS NOT NULL AND (event_ts IS NOT NULL OR NOT list_contains(keys, 'event_ts'))
        AND if(list_contains(keys, 'event_type'), event_type, renamed_type) IS NOT NULL),
held AS (
    SELECT job_run_id, hashed_json, id, message FROM stg_events
    UNION ALL SELECT job_run_id, hashed_json, id, message FROM prod_events ANTI JOIN stg_events USING (job_run_id)),
audited AS (
    SELECT job_run_id, count(*) AS n, {AUDIT_PASSES} AS passed
    FROM (FROM held UNION ALL FROM recovered ANTI JOIN held USING (job_run_id, hashed_json)) GROUP BY job_run_id)
SELECT job_run_id, payloads AS recovered, done IS TRUE AND passed AS published, if(published, 0, n) AS staging_rows,
    if(published, n, coalesce(in_prod, 0)) AS prod_rows
FROM {rows_per_window("recovered", "payloads")} JOIN audited USING (job_run_id)
LEFT JOIN {WINDOW_STATES} USING (job_run_id) LEFT JOIN {rows_per_window("prod_events", "in_prod")} USING (job_run_id)"""

QUARANTINE_LONG_RETENTION = f"""
SELECT job_run_id, hashed_json, batch_id, data, loaded_at, validation_errors, error_count, quarantined_at,
    strftime({utc("loaded_at")}, '%Y%m') AS ym
FROM quarantine_events
QUALIFY row_number() OVER (PARTITION BY job_run_id, hashed_json
    ORDER BY quarantined_at DESC, loaded_at DESC, batch_id DESC, error_count DESC, validation_errors DESC) = 1"""

QUARANTINE_ERROR_REPORT = f"""
WITH lists AS (
    SELECT *, json_extract(if(json_valid(validation_errors), validation_errors, '[]'), '$[*]') AS elements
    FROM quarantine_events),
errors AS (
    SELECT *, unnest(if(len(elements) > 0, elements, ['{{"type": "unreadable"}}'::JSON])) AS element FROM lists)
SELECT {utc("loaded_at")}::DATE AS load_date,
    if(json_type(element, '$.type') = 'VARCHAR', element ->> '$.type', '') AS error_type,
    if(json_type(element, '$.loc[0]') = 'VARCHAR', element ->> '$.loc[0]', '') AS field,
    count(*) AS errors, count(DISTINCT hashed_json) AS payloads, count(DISTINCT batch_id) AS batches,
    count(DISTINCT job_run_id) AS windows
FROM errors GROUP BY 1, 2, 3"""

QUARANTINE_REPEAT_PAYLOADS = """
SELECT hashed_json, min(data) AS data, count(DISTINCT job_run_id) AS windows, count(DISTINCT batch_id) AS batches,
    count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM quarantine_events GROUP BY hashed_json HAVING windows > 1"""

QUARANTINE_RESOLVED_IDS = f"""{_WITH_CHECKED},
rejected AS (
    SELECT id, count(DISTINCT hashed_json) AS payloads, min(loaded_at) AS first_loaded_at
    FROM checked WHERE id IS NOT NULL GROUP BY id)
SELECT id, payloads, first_loaded_at, least(in_prod, in_staging) AS resolved_at,
    CASE WHEN in_prod IS NOT NULL THEN 'published' WHEN in_staging IS NOT NULL THEN 'staged' ELSE 'open' END AS state
FROM (SELECT *,
    (SELECT min(source_loaded_at) FROM prod_events WHERE id = r.id AND source_loaded_at > first_loaded_at) AS in_prod,
    (SELECT min(source_loaded_at) FROM stg_events WHERE id = r.id AND source_loaded_at > first_loaded_at) AS in_staging
    FROM rejected r)"""
