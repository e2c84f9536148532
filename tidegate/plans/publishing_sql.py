"""Expected results of the publishing plans, as DuckDB SQL queries."""

from tidegate.plans.common_sql import (
    AUDIT_PASSES,
    EVENT_COLUMNS,
    NOW,
    WINDOW_STATES,
    WITH_RAW,
    parse_instant,
    rows_per_window,
    truncated,
    utc,
)

PUBLISHABLE_WINDOWS = f"""(
    SELECT job_run_id FROM stg_events JOIN {WINDOW_STATES} USING (job_run_id)
    WHERE done GROUP BY job_run_id HAVING {AUDIT_PASSES})"""

RAW_TO_PROD = f"""{WITH_RAW},
audited AS (SELECT job_run_id, {AUDIT_PASSES} AS passed FROM raw WHERE valid GROUP BY job_run_id)
SELECT job_run_id, rows_read, passed IS TRUE AS published, if(passed, rows_written_staging, 0) AS prod_rows,
    if(passed, 0, rows_written_staging) AS staging_rows, rows_quarantined AS quarantine_rows
FROM window_counts LEFT JOIN audited USING (job_run_id)"""

PUBLISH_AUDITED_WINDOWS = f"""
SELECT * FROM stg_events WHERE job_run_id IN {PUBLISHABLE_WINDOWS}
UNION ALL SELECT * FROM prod_events WHERE job_run_id NOT IN {PUBLISHABLE_WINDOWS}"""

PUBLISH_AFTER_RETRY_DEDUP = f"""
SELECT job_run_id, rows_before, done IS TRUE AND passed AS published,
    CASE WHEN published THEN 0 WHEN done THEN distinct_rows ELSE rows_before END AS staging_rows,
    if(published, distinct_rows, coalesce(in_prod, 0)) AS prod_rows
FROM (SELECT job_run_id, count(*) AS distinct_rows, {AUDIT_PASSES} AS passed
      FROM (SELECT DISTINCT job_run_id, {EVENT_COLUMNS} FROM stg_events) GROUP BY job_run_id)
JOIN {rows_per_window("stg_events", "rows_before")} USING (job_run_id)
LEFT JOIN {rows_per_window("prod_events", "in_prod")} USING (job_run_id)
LEFT JOIN {WINDOW_STATES} USING (job_run_id)"""

PUBLISH_TYPED_EVENTS = f"""
SELECT id, event_type, event_ts, {parse_instant("event_ts")} AS event_time, {utc("event_time")}::DATE AS event_date,
    message, hashed_json, job_run_id
FROM stg_events"""

PUBLISH_UPSERT_BY_ID = f"""
SELECT {EVENT_COLUMNS},
    CASE WHEN NOT staged THEN 'kept' WHEN id IN (SELECT id FROM prod_events) THEN 'updated' ELSE 'inserted' END
        AS action
FROM (SELECT *, true AS staged FROM stg_events UNION ALL SELECT *, false FROM prod_events)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_loaded_at DESC, staged DESC, hashed_json DESC,
    batch_id DESC, event_type DESC, event_ts DESC, message DESC) = 1"""

PUBLISH_UNSEEN_PAYLOADS = f"""
SELECT job_run_id, count(*) AS staged_rows, count(*) FILTER (known) AS already_published,
    count(*) FILTER (NOT known AND copy_no = 1) AS inserted,
    count(*) FILTER (NOT known AND copy_no > 1) AS repeats_skipped,
    coalesce(max(published), 0) + inserted AS prod_rows
FROM (SELECT job_run_id, hashed_json IN (SELECT hashed_json FROM prod_events) AS known,
          row_number() OVER (PARTITION BY hashed_json ORDER BY job_run_id) AS copy_no
      FROM stg_events)
LEFT JOIN {rows_per_window("prod_events", "published")} USING (job_run_id)
GROUP BY job_run_id"""

PUBLISH_PREVIEW_DIFF = f"""
WITH s AS (SELECT * EXCLUDE (processed_at) FROM stg_events), p AS (SELECT * EXCLUDE (processed_at) FROM prod_events)
SELECT job_run_id, staged - coalesce(gained, 0) AS unchanged, coalesce(gained, 0) AS added,
    coalesce(lost, 0) AS removed,
    CASE WHEN published IS NULL THEN 'new' WHEN added + removed = 0 THEN 'same' ELSE 'changed' END AS change
FROM {rows_per_window("s", "staged")}
LEFT JOIN {rows_per_window("p", "published")} USING (job_run_id)
LEFT JOIN {rows_per_window("(FROM s EXCEPT ALL FROM p)", "gained")} USING (job_run_id)
LEFT JOIN {rows_per_window("(FROM p EXCEPT ALL FROM s)", "lost")} USING (job_run_id)"""

STAGING_BACKLOG = f"""
SELECT job_run_id, count(*) AS row_count,
    floor((epoch_us({NOW}) - epoch_us(min(source_loaded_at))) / 60000000)::BIGINT AS age_minutes,
    job_run_id IN (SELECT job_run_id FROM prod_events) AS in_prod,
    CASE WHEN done IS NULL THEN 'no_run' WHEN NOT done THEN 'run_failed'
         WHEN {AUDIT_PASSES} THEN 'publishable' ELSE 'audit_failed' END AS state
FROM stg_events LEFT JOIN {WINDOW_STATES} USING (job_run_id) GROUP BY job_run_id, done"""

PUBLISHED_HOURLY_COUNTS = f"""
SELECT *, events / sum(events) OVER (PARTITION BY event_hour) AS share
FROM (SELECT {truncated(parse_instant("event_ts"), "1 hour")} AS event_hour, event_type, count(*) AS row_count,
          count(DISTINCT hashed_json) AS events, count(DISTINCT id) AS distinct_ids
      FROM prod_events GROUP BY 1, 2)
WHERE event_hour IS NOT NULL"""
