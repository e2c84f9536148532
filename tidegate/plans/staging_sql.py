"""Expected results of the staging plans, as DuckDB SQL queries. Excludes write times, latencies and error text."""

from tidegate.plans.common_sql import (
    CONCURRENT_WINDOWS,
    EVENT_COLUMNS,
    LIVE_WINDOW,
    WINDOW_STATES,
    WITH_RAW,
    parse_instant,
    rows_per_window,
    utc,
    window_grid,
    window_id,
)

_COUNTS = """coalesce(rows_read, 0) AS rows_read, coalesce(rows_written_staging, 0) AS rows_written_staging,
    coalesce(rows_quarantined, 0) AS rows_quarantined"""

_REQUESTS = f"""(
    SELECT *, {parse_instant("window_start")} AS start_utc, {parse_instant("window_end")} AS end_utc,
        CASE WHEN start_utc IS NOT NULL THEN 'ok'
             WHEN {parse_instant("(window_start || 'Z')")} IS NOT NULL THEN 'naive' ELSE 'unreadable' END AS outcome,
        CASE WHEN start_utc IS NULL THEN outcome || '_start'
             WHEN {parse_instant("(window_end || 'Z')")} IS NOT NULL THEN 'naive_end'
             WHEN end_utc IS NULL THEN 'unreadable_end'
             WHEN epoch_us(start_utc) % 600000000 <> 0 THEN 'off_grid'
             WHEN epoch_us(end_utc) - epoch_us(start_utc) <> 600000000 THEN 'wrong_length' END AS rejection
    FROM window_requests)"""

_RANGE_STATISTICS = f"""
SELECT {window_id("window_start")} AS job_run_id, window_start, to_timestamp(epoch(window_start) + 600) AS window_end,
    {_COUNTS}, coalesce(unexpected_columns, []) AS unexpected_columns, 'success' AS status
FROM ({window_grid("2026-10-31")}) FULL JOIN window_counts USING (window_start)"""


def _rows_after_replay_sql(replayed_ids: str) -> str:
    """Build a subquery of staged ids, plus a null per quarantined row, after restaging the ``replayed_ids`` windows."""
    return f"""(
    SELECT job_run_id, id FROM stg_events WHERE job_run_id NOT IN {replayed_ids}
    UNION ALL SELECT job_run_id, NULL FROM quarantine_events WHERE job_run_id NOT IN {replayed_ids}
    UNION ALL SELECT job_run_id, id FROM raw WHERE valid AND job_run_id IN {replayed_ids}
    UNION ALL SELECT job_run_id, NULL FROM raw WHERE NOT valid AND job_run_id IN {replayed_ids}
        GROUP BY job_run_id, hashed_json)"""


WINDOW_SCAN = f"SELECT * FROM raw_events WHERE {window_id('loaded_at')} = {LIVE_WINDOW}"

DERIVE_JOB_RUN_IDS = f"""
SELECT request_id, outcome, start_utc, strftime({utc("start_utc")}, 'w%Y%m%d%H%M') AS job_run_id FROM {_REQUESTS}"""

REJECTED_WINDOW_REQUESTS = f"""
SELECT request_id, window_start, window_end, rejection FROM {_REQUESTS} WHERE rejection IS NOT NULL"""

STAGE_WINDOW = f"""{WITH_RAW}
SELECT job_run_id, 'raw.raw_events' AS source_table, * EXCLUDE (job_run_id), NULL::VARCHAR AS error_message
FROM ({_RANGE_STATISTICS}) WHERE job_run_id = {LIVE_WINDOW}"""

STAGE_WINDOW_RANGE = WITH_RAW + _RANGE_STATISTICS

STAGE_VALID_ROWS = f"{WITH_RAW} SELECT {EVENT_COLUMNS}, job_run_id FROM raw WHERE valid"

QUARANTINE_INVALID_ROWS = f"""{WITH_RAW}
SELECT job_run_id, hashed_json, batch_id, data, loaded_at,
    CASE WHEN kind = 'OBJECT' THEN 4 - list_count([id::VARCHAR, event_type, event_ts, message]) ELSE 1 END::INT
        AS error_count
FROM raw WHERE NOT valid
QUALIFY row_number() OVER (PARTITION BY job_run_id, hashed_json ORDER BY loaded_at, batch_id) = 1"""

STAGE_REQUESTED_WINDOWS = f"""{WITH_RAW}
SELECT job_run_id, requests, {_COUNTS}
FROM (SELECT {window_id("start_utc")} AS job_run_id, count(*) AS requests
      FROM {_REQUESTS} WHERE rejection IS NULL GROUP BY 1)
LEFT JOIN window_counts USING (job_run_id)"""

REPLAY_OVER_STALE_WINDOWS = f"""{WITH_RAW}, replayed AS ({_RANGE_STATISTICS})
SELECT job_run_id, count(id) AS staged_rows, count(DISTINCT id) AS distinct_ids,
    count(*) - count(id) AS quarantined_rows
FROM {_rows_after_replay_sql("(SELECT job_run_id FROM replayed)")} GROUP BY job_run_id"""

STAGE_CONCURRENT_WINDOWS = f"""{WITH_RAW}
SELECT job_run_id, count(id) AS staged_rows, count(*) - count(id) AS quarantined_rows
FROM {_rows_after_replay_sql(CONCURRENT_WINDOWS)} GROUP BY job_run_id"""

STAGE_CATCH_UP = f"""{WITH_RAW}
SELECT job_run_id, done IS NOT TRUE AS restaged,
    if(restaged, rows_written_staging, coalesce(staged, 0)) AS staged_rows,
    if(restaged, rows_quarantined, coalesce(quarantined, 0)) AS quarantined_rows
FROM window_counts LEFT JOIN {WINDOW_STATES} USING (job_run_id)
LEFT JOIN {rows_per_window("stg_events", "staged")} USING (job_run_id)
LEFT JOIN {rows_per_window("quarantine_events", "quarantined")} USING (job_run_id)"""

REPLAY_LATE_WINDOWS = f"""{WITH_RAW}
SELECT job_run_id, rows_read, rows_written_staging AS staged_rows, rows_quarantined AS quarantined_rows
FROM window_counts
JOIN (SELECT job_run_id, first(rows_read ORDER BY created_at DESC, rows_read DESC) AS read_before
      FROM run_stats WHERE status = 'success' GROUP BY job_run_id) USING (job_run_id)
WHERE rows_read > read_before"""

STAGE_ATOMIC_REPLACE = f"""{WITH_RAW}
SELECT {EVENT_COLUMNS}, job_run_id FROM stg_events WHERE job_run_id NOT IN {CONCURRENT_WINDOWS}
UNION ALL SELECT {EVENT_COLUMNS}, job_run_id FROM raw WHERE valid AND job_run_id IN {CONCURRENT_WINDOWS}"""
