"""DuckDB reference queries for the audit plans."""

from tidegate.plans.common_sql import (
    AUDIT_PASSES,
    parse_instant,
    truncated,
    window_grid,
    window_id,
)

AUDIT_STAGED_WINDOWS = f"""
SELECT * EXCLUDE (passed),
    if(distinct_id_ratio < 0.9, ['distinct_ids'], []) || if(empty_message_ratio > 0.05, ['empty_messages'], [])
        AS failed_checks,
    passed
FROM (SELECT job_run_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
          distinct_ids / row_count AS distinct_id_ratio, avg((event_type = '')::INT) AS empty_type_ratio,
          avg((event_ts = '')::INT) AS empty_ts_ratio, avg((message = '')::INT) AS empty_message_ratio,
          {AUDIT_PASSES} AS passed
      FROM stg_events GROUP BY job_run_id)"""

AUDIT_IDS_AGAINST_PROD = """
WITH staged AS (
    SELECT job_run_id, id,
        EXISTS (FROM prod_events p WHERE p.id = s.id AND p.job_run_id <> s.job_run_id) AS known,
        EXISTS (FROM prod_events p WHERE p.id = s.id AND p.job_run_id <> s.job_run_id
                AND p.hashed_json = s.hashed_json) AS resent
    FROM stg_events s)
SELECT job_run_id, count(*) AS distinct_ids, count(*) FILTER (known) AS known_ids,
    count(*) FILTER (resent) AS resent_ids, count(*) FILTER (known AND NOT resent) AS conflicting_ids
FROM (SELECT job_run_id, id, bool_or(known) AS known, bool_and(resent) AS resent FROM staged GROUP BY job_run_id, id)
GROUP BY job_run_id"""

AUDIT_VALUE_RULES = f"""
SELECT job_run_id, count(*) AS row_count, count(*) FILTER (odd_type) AS unknown_type_rows,
    count(*) FILTER (bad_ts) AS bad_ts_rows, count(*) FILTER (non_utc) AS non_utc_rows,
    count(*) FILTER (NOT (odd_type OR bad_ts OR non_utc)) AS clean_rows,
    list_sort(list_distinct(list(if(odd_type, event_type, NULL)))) AS unknown_types
FROM (SELECT *, event_type NOT IN ('event_one', 'event_two', 'event_three') AS odd_type,
          {parse_instant("event_ts")} IS NULL AS bad_ts,
          NOT bad_ts AND event_ts NOT LIKE '%Z' AND event_ts NOT LIKE '%00:00' AS non_utc
      FROM stg_events)
GROUP BY job_run_id"""

AUDIT_TYPE_DRIFT = """
WITH history AS (SELECT event_type, count(*) / sum(count(*)) OVER () AS usual FROM prod_events GROUP BY event_type),
mixes AS (
    SELECT job_run_id, event_type, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY job_run_id) AS share
    FROM stg_events GROUP BY job_run_id, event_type)
SELECT job_run_id, sum(n)::BIGINT AS row_count,
    CASE WHEN EXISTS (FROM prod_events)
         THEN (sum(abs(share - coalesce(usual, 0))) + 1 - sum(coalesce(usual, 0))) / 2 END AS distance,
    sum(if(usual IS NULL, n, 0))::BIGINT AS unseen_type_rows
FROM mixes LEFT JOIN history USING (event_type) GROUP BY job_run_id"""

AUDIT_VOLUME_TREND = f"""
WITH sizes AS (SELECT {truncated("loaded_at", "10 minutes")} AS window_start, count(*) AS n FROM raw_events GROUP BY 1),
lookbacks AS (
    SELECT window_start, coalesce(n, 0) AS row_count, epoch(window_start) - 600 * unnest(range(1, 13)) AS earlier
    FROM ({window_grid("2026-10-31")}) FULL JOIN sizes USING (window_start))
SELECT {window_id("l.window_start")} AS job_run_id, row_count, median(coalesce(n, 0)) AS baseline,
    CASE WHEN baseline = 0 THEN 'unknown' WHEN row_count > 3 * baseline THEN 'spike'
         WHEN 3 * row_count < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM lookbacks l LEFT JOIN sizes s ON epoch(s.window_start) = earlier GROUP BY 1, 2"""

STAGED_COLUMN_PROFILE = """
SELECT job_run_id, column_name, count(*) AS row_count, count(*) FILTER (text = '') AS empty_rows,
    count(DISTINCT text) AS distinct_values, min(length(text))::INT AS min_length,
    max(length(text))::INT AS max_length, avg(length(text)) AS mean_length,
    first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_rows
FROM (SELECT *, count(*) OVER (PARTITION BY job_run_id, column_name, text) AS n
      FROM (UNPIVOT stg_events ON event_type, event_ts, message INTO NAME column_name VALUE text))
GROUP BY job_run_id, column_name"""
