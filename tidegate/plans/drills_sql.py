"""DuckDB reference queries for the fault injection drills."""

from tidegate.plans.common_sql import AUDIT_PASSES, WITH_RAW, rows_per_window
from tidegate.plans.loading_sql import LOAD_BATCHES_WITH_DEFECTS, NUMBERED_RECORDS
from tidegate.plans.publishing_sql import PUBLISHABLE_WINDOWS

STAGE_CRASH_AND_RETRY = f"""{WITH_RAW}
SELECT job_run_id, 1 AS attempt, 'failed' AS status, 'quarantine_write_failed' AS error_message,
    0 AS rows_written_staging, 0 AS rows_quarantined, w.rows_written_staging AS stored_staging, 0 AS stored_quarantine
FROM window_counts w
UNION ALL
SELECT job_run_id, 2, 'success', NULL, rows_written_staging, rows_quarantined, rows_written_staging, rows_quarantined
FROM window_counts"""

PUBLISH_RESUME_AFTER_STOP = f"""
SELECT job_run_id, staged AS staging_rows_at_stop, if(moves, staged, published) AS prod_rows_at_stop,
    if(moves, 0, staged) AS staging_rows, prod_rows_at_stop AS prod_rows
FROM (SELECT job_run_id, coalesce(s, 0) AS staged, coalesce(p, 0) AS published,
          job_run_id IN {PUBLISHABLE_WINDOWS} AS moves
      FROM {rows_per_window("stg_events", "s")} FULL JOIN {rows_per_window("prod_events", "p")} USING (job_run_id))"""

PUBLISH_BESIDE_REPLAY = f"""{WITH_RAW},
audited AS (SELECT job_run_id, {AUDIT_PASSES} AS passed FROM raw WHERE valid GROUP BY job_run_id),
final AS (
    SELECT job_run_id, if(passed, 0, coalesce(rows_written_staging, staging_rows)) AS staged,
        if(passed, rows_written_staging, coalesce(prod_rows, 0)) AS published
    FROM window_counts LEFT JOIN audited USING (job_run_id) FULL JOIN ({PUBLISH_RESUME_AFTER_STOP}) USING (job_run_id))
SELECT job_run_id, staged AS staging_rows, published AS prod_rows FROM final WHERE staged + published > 0"""

LOAD_RESUME_AFTER_STOP = f"""
SELECT batch_id, 5000000000 + min(id) AS first_id, 5000000000 + max(id) AS last_id, count(*) AS distinct_ids,
    count(*) * if(run_ts < TIMESTAMPTZ '2026-11-02 03:00:00+00', 1, 2) AS row_count,
    5000000000 + max(max(id)) OVER () AS final_state
FROM {NUMBERED_RECORDS} GROUP BY batch_id, run_ts"""

# Defective row counts are omitted because they depend on how the random defect masks overlap.
DEFECT_ROUTING_DRILL = f"""
SELECT batch_id, row_count AS loaded_rows, 0 AS misplaced_rows, 0 AS missing_rows, true AS as_expected
FROM ({LOAD_BATCHES_WITH_DEFECTS}) WHERE row_count > 0"""
