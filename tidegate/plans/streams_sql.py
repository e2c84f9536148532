"""DuckDB SQL equivalents of the streaming plans, whose results match a single batch run over all rows."""

from tidegate.plans.common_sql import (
    AUDIT_PASSES,
    EVENT_COLUMNS,
    WITH_RAW,
    rows_per_window,
)
from tidegate.plans.publishing_sql import RAW_TO_PROD
from tidegate.plans.staging_sql import QUARANTINE_INVALID_ROWS, STAGE_VALID_ROWS

STREAM_STAGE_EVENTS = STAGE_VALID_ROWS

# Deduplication keeps the earliest row as long as all duplicates of a payload arrive in the same micro-batch.
STREAM_QUARANTINE = QUARANTINE_INVALID_ROWS

STREAM_WINDOW_STATS = f"{WITH_RAW} SELECT * RENAME (rows_written_staging AS valid_rows) FROM window_counts"

STREAM_RETRY_DEDUP = "SELECT DISTINCT * FROM raw_events"

STREAM_UPSERT_BY_ID = f"""{WITH_RAW}
SELECT {EVENT_COLUMNS} FROM raw WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, hashed_json DESC, batch_id DESC) = 1"""

STREAM_NEW_KEY_ALERTS = f"""{WITH_RAW}
SELECT key_name, min(loaded_at) AS first_loaded_at, first(batch_id ORDER BY loaded_at, batch_id) AS first_batch_id,
    count(*) AS row_count
FROM (SELECT loaded_at, batch_id, unnest(extra_keys) AS key_name FROM raw) GROUP BY key_name"""

STREAM_PUBLISH_ON_SUCCESS = f"""
SELECT job_run_id, moves IS TRUE AS published, if(moves, 0, coalesce(staged, 0)) AS staging_rows,
    if(moves, staged, coalesce(in_prod, 0)) AS prod_rows
FROM (SELECT job_run_id, count(*) AS staged,
          {AUDIT_PASSES} AND job_run_id IN (SELECT job_run_id FROM run_stats WHERE status = 'success') AS moves
      FROM stg_events GROUP BY job_run_id)
FULL JOIN {rows_per_window("prod_events", "in_prod")} USING (job_run_id)"""

STREAM_RAW_TO_PROD = f"""
SELECT job_run_id, published AS passed, if(published, prod_rows, NULL) AS prod_rows, staging_rows, quarantine_rows
FROM ({RAW_TO_PROD})"""

# The file count before compaction is omitted because it depends on how the rows arrive.
COMPACT_STREAMED_TABLES = f"""{WITH_RAW}
SELECT if(valid, 'staging', 'quarantine') AS table_name, job_run_id, count(DISTINCT hashed_json) AS payloads,
    if(valid, count(*), payloads) AS row_count, 1 AS live_partitions, (row_count - 1) // 1000000 + 1 AS files_after
FROM raw GROUP BY valid, job_run_id"""
