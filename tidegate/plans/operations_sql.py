"""Expected results of the operations plans, as DuckDB SQL queries."""

from tidegate.plans.common_sql import (
    NOW,
    WINDOW_STATES,
    WITH_RAW,
    rows_per_window,
    truncated,
    utc,
    window_grid,
    window_id,
)
from tidegate.plans.publishing_sql import PUBLISHABLE_WINDOWS

LATEST_RUN_STATS = """
SELECT job_run_id, created_at, status, run_completed_at, rows_read, rows_written_staging, rows_quarantined,
    latency_seconds, error_message, count(*) OVER (PARTITION BY job_run_id) AS attempts
FROM (SELECT DISTINCT * FROM run_stats)
QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY created_at DESC, status, run_completed_at DESC,
    rows_read DESC, rows_written_staging DESC, rows_quarantined DESC, latency_seconds DESC,
    error_message DESC NULLS LAST) = 1"""

RUN_STATS_UPSERT = f"""
SELECT strftime({utc("window_start")}, '%Y%m') AS ym, count(*) AS windows,
    count(*) FILTER (status <> 'success') AS failed_windows, sum(rows_read)::BIGINT AS rows_read,
    sum(rows_quarantined)::BIGINT AS rows_quarantined
FROM (SELECT * FROM run_stats QUALIFY row_number() OVER (PARTITION BY job_run_id
    ORDER BY created_at DESC, status, rows_read DESC, rows_quarantined DESC, window_start DESC) = 1)
GROUP BY 1"""

RUN_HEALTH_DAILY = f"""
WITH runs AS (SELECT DISTINCT *, {utc("window_start")}::DATE AS run_date FROM run_stats),
per_day AS (
    SELECT run_date, count(*) AS attempts, count(DISTINCT job_run_id) AS windows,
        count(*) FILTER (status <> 'success') AS failed_attempts,
        list(latency_seconds ORDER BY latency_seconds) FILTER (status = 'success') AS latencies
    FROM runs GROUP BY run_date)
SELECT * EXCLUDE (latencies),
    (SELECT error_message FROM runs WHERE run_date = d.run_date AND status <> 'success' AND error_message IS NOT NULL
     GROUP BY error_message ORDER BY count(*) DESC, error_message LIMIT 1) AS top_error,
    latencies[(len(latencies) * 50 + 99) // 100] AS p50_latency,
    latencies[(len(latencies) * 95 + 99) // 100] AS p95_latency
FROM per_day d"""

UNFINISHED_WINDOW_RANGES = f"""
SELECT min(window_start) AS range_start, to_timestamp(epoch(max(window_start)) + 600) AS range_end,
    count(*) AS windows, count(*) - count(done) AS never_run, count(done) AS failed
FROM (SELECT window_start, done, count(*) FILTER (done) OVER (ORDER BY window_start) AS done_before
      FROM ({window_grid("2026-10-01")}) LEFT JOIN {WINDOW_STATES} ON job_run_id = {window_id("window_start")})
WHERE done IS NOT TRUE GROUP BY done_before"""

LATE_ROW_WINDOWS = f"""
SELECT job_run_id, created_at AS last_success_at, rows_read, rows_now, rows_now - rows_read AS late_rows
FROM (SELECT * FROM run_stats WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY job_run_id ORDER BY created_at DESC, rows_read DESC) = 1)
JOIN (SELECT {window_id("loaded_at")} AS job_run_id, count(*) AS rows_now FROM raw_events GROUP BY 1) USING (job_run_id)
WHERE rows_now > rows_read"""

QUALITY_ROLLUP = WITH_RAW + " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {truncated("loaded_at", period)} AS period_start, count(*) AS rows_read,
    count(*) FILTER (valid) AS staged_rows,
    count(DISTINCT (job_run_id, hashed_json)) FILTER (NOT valid) AS quarantined_rows,
    rows_read - staged_rows - quarantined_rows AS collapsed_rows, count(DISTINCT batch_id) AS batches,
    count(*) FILTER (NOT valid) / count(*) AS invalid_ratio
FROM raw GROUP BY 2"""
    for level, period in {
        "window": "10 minutes",
        "hour": "1 hour",
        "day": "1 day",
        "month": "1 month",
    }.items()
)

STORED_VS_RECOMPUTED = f"""{WITH_RAW},
good AS (SELECT job_run_id, batch_id, hashed_json FROM raw WHERE valid),
staged AS (SELECT job_run_id, batch_id, hashed_json FROM stg_events),
bad AS (SELECT DISTINCT job_run_id, hashed_json FROM raw WHERE NOT valid),
quarantined AS (SELECT job_run_id, hashed_json FROM quarantine_events)
SELECT job_run_id, coalesce(a, 0) AS missing_staged, coalesce(b, 0) AS surplus_staged,
    coalesce(c, 0) AS missing_quarantined, coalesce(d, 0) AS surplus_quarantined,
    coalesce(a, b, c, d) IS NOT NULL AS needs_replay
FROM (SELECT job_run_id FROM raw
      UNION SELECT job_run_id FROM staged WHERE job_run_id >= 'w202610310000'
      UNION SELECT job_run_id FROM quarantined WHERE job_run_id >= 'w202610310000')
LEFT JOIN {rows_per_window("(FROM good EXCEPT ALL FROM staged)", "a")} USING (job_run_id)
LEFT JOIN {rows_per_window("(FROM staged EXCEPT ALL FROM good)", "b")} USING (job_run_id)
LEFT JOIN {rows_per_window("(FROM bad EXCEPT ALL FROM quarantined)", "c")} USING (job_run_id)
LEFT JOIN {rows_per_window("(FROM quarantined EXCEPT ALL FROM bad)", "d")} USING (job_run_id)"""

RECONCILE_STATS_WITH_TABLES = f"""
SELECT job_run_id, coalesce(staged, published) AS stored_rows, coalesce(quarantined, 0) AS stored_quarantined,
    rows_written_staging AS reported_rows, rows_quarantined AS reported_quarantined,
    CASE WHEN reported_rows IS NULL THEN 'unreported'
         WHEN stored_rows = reported_rows AND stored_quarantined = reported_quarantined THEN 'match'
         ELSE 'mismatch' END AS verdict
FROM {rows_per_window("stg_events", "staged")}
FULL JOIN {rows_per_window("prod_events", "published")} USING (job_run_id)
LEFT JOIN {rows_per_window("quarantine_events", "quarantined")} USING (job_run_id)
LEFT JOIN (SELECT * FROM run_stats WHERE status = 'success' QUALIFY row_number() OVER (PARTITION BY job_run_id
    ORDER BY created_at DESC, rows_written_staging DESC, rows_quarantined DESC) = 1) USING (job_run_id)"""

BATCH_LINEAGE = """
SELECT batch_id, min(loaded_at) AS loaded_at, count(*) FILTER (place = 'raw') AS raw_rows,
    count(*) FILTER (place = 'staging') AS staged_rows, count(*) FILTER (place = 'quarantine') AS quarantined_rows,
    count(*) FILTER (place = 'prod') AS published_rows, list_sort(list_distinct(list(job_run_id))) AS job_run_ids
FROM (SELECT batch_id, loaded_at, NULL::VARCHAR AS job_run_id, 'raw' AS place FROM raw_events
      UNION ALL SELECT batch_id, source_loaded_at, job_run_id, 'staging' FROM stg_events
      UNION ALL SELECT batch_id, loaded_at, job_run_id, 'quarantine' FROM quarantine_events
      UNION ALL SELECT batch_id, source_loaded_at, job_run_id, 'prod' FROM prod_events)
GROUP BY batch_id"""

PARTITION_LIFECYCLE = f"""
SELECT table_name, count(*) AS partitions, min(part) AS oldest_partition, max(part) AS newest_partition,
    sum(n)::BIGINT AS row_count, max(n) AS largest_partition_rows,
    count(*) FILTER (overdue) AS overdue_partitions,
    count(*) FILTER (table_name = 'staging' AND NOT overdue) AS held_back_partitions, 0 AS empty_partitions
FROM (SELECT table_name, part, count(*) AS n, bool_and(due) AS overdue
      FROM (SELECT 'raw', strftime({utc("loaded_at")}, '%Y%m'), false FROM raw_events
            UNION ALL SELECT 'staging', job_run_id, job_run_id IN {PUBLISHABLE_WINDOWS} FROM stg_events
            UNION ALL SELECT 'quarantine', job_run_id, epoch_us(quarantined_at) + 14 * 86400000000 < epoch_us({NOW})
                FROM quarantine_events
            UNION ALL SELECT 'statistics', substring(job_run_id, 2, 6), false FROM run_stats
            UNION ALL SELECT 'prod', job_run_id, false FROM prod_events) AS stored (table_name, part, due)
      GROUP BY table_name, part)
GROUP BY table_name"""
