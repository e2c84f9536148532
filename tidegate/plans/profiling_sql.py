"""Expected results of the profiling plans, as DuckDB SQL queries. The nondeterministic preview has no query."""

from tidegate.plans.common_sql import (
    EVENT_COLUMNS,
    FIELDS,
    WITH_RAW,
    parse_instant,
    utc,
    window_id,
)

RETRY_DEDUP = "SELECT batch_id, data, hashed_json, loaded_at, count(*) AS copies FROM raw_events GROUP BY ALL"

DIGEST_CHECK = """
SELECT batch_id, hashed_json, loaded_at, sha256(data) AS expected_hash, count(*) AS copies,
    lower(hashed_json) = sha256(data) AS case_only
FROM raw_events WHERE hashed_json <> sha256(data) GROUP BY batch_id, hashed_json, loaded_at, data"""

BATCH_SUMMARY = f"""
SELECT batch_id, min(r.loaded_at) AS loaded_at, {window_id("min(r.loaded_at)")} AS job_run_id, count(*) AS row_count,
    count(DISTINCT hashed_json) AS distinct_payloads, sum(strlen(data))::BIGINT AS data_bytes,
    row_number() OVER (ORDER BY min(r.loaded_at), batch_id) AS run_no
FROM raw_events r GROUP BY batch_id"""

DEFECT_PROFILE = f"""{WITH_RAW}
SELECT batch_id, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS retry_rows,
    count(*) FILTER (kind IS DISTINCT FROM 'OBJECT') AS not_object,
    count(*) FILTER (list_contains(null_keys, 'message')) AS null_message,
    count(*) FILTER (kind = 'OBJECT' AND NOT list_contains(keys, 'event_ts')) AS missing_event_ts,
    count(*) FILTER (list_contains(keys, 'type') AND NOT list_contains(keys, 'event_type')) AS renamed_event_type,
    count(*) FILTER (list_contains(keys, 'user_id')) AS extra_user_id,
    count(id) - count(DISTINCT id) AS duplicate_id
FROM ({RETRY_DEDUP}) JOIN decoded USING (data) GROUP BY batch_id"""

BATCH_STAMP_CHECK = f"""{WITH_RAW}
SELECT batch_id, count(event_ts) AS stamped_rows, count(event_ts) - count(behind) AS unparsed_rows,
    count(*) FILTER (behind = 0) AS on_time_rows, count(*) FILTER (behind > 0) AS late_rows,
    count(*) FILTER (behind < 0) AS future_rows, count(DISTINCT event_ts) AS distinct_stamps,
    max(behind) AS max_lag_micros
FROM (SELECT *, epoch_us(loaded_at) - epoch_us({parse_instant("event_ts")}) AS behind FROM raw) GROUP BY batch_id"""

DUPLICATE_ID_PROFILE = f"""{WITH_RAW}
SELECT id, count(*) AS occurrences, count(DISTINCT data) AS distinct_payloads, count(DISTINCT batch_id) AS batches,
    CASE WHEN distinct_payloads > 1 THEN 'conflict' WHEN batches > 1 THEN 'resent' ELSE 'retry' END AS kind,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

DEDUP_EVENTS_BY_ID = f"""{WITH_RAW}
SELECT {EVENT_COLUMNS}, count(*) OVER (PARTITION BY id) - 1 AS dropped_rows
FROM raw WHERE valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at, batch_id, hashed_json) = 1"""

ID_SEQUENCE_GAPS = f"""{WITH_RAW},
neighbours AS (
    SELECT id::HUGEINT AS low, lead(id) OVER (ORDER BY id) AS high, batch_id AS batch_before,
        lead(batch_id) OVER (ORDER BY id) AS batch_after
    FROM (SELECT id, min(batch_id) AS batch_id FROM raw WHERE id IS NOT NULL GROUP BY id))
SELECT (low + 1)::BIGINT AS gap_start, high - 1 AS gap_end, batch_before, batch_after
FROM neighbours WHERE high - low > 1"""

ID_REUSE_ACROSS_BATCHES = f"""{WITH_RAW},
holdings AS (
    SELECT DISTINCT id, batch_id, min(loaded_at) OVER (PARTITION BY batch_id) AS began FROM raw WHERE id IS NOT NULL),
claims AS (SELECT *, first(batch_id) OVER (PARTITION BY id ORDER BY began, batch_id) AS holder FROM holdings)
SELECT batch_id, count(*) AS distinct_ids, count(*) FILTER (holder <> batch_id) AS reused_ids,
    min(id) FILTER (holder <> batch_id) AS min_reused_id, max(id) FILTER (holder <> batch_id) AS max_reused_id,
    count(DISTINCT holder) FILTER (holder <> batch_id) AS owners
FROM claims GROUP BY batch_id HAVING reused_ids > 0"""

ID_COLLISION_GROUPS = f"""{WITH_RAW},
chain AS (SELECT DISTINCT batch_id AS a, lag(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS b
          FROM raw WHERE id IS NOT NULL),
links AS MATERIALIZED (SELECT a, b FROM chain WHERE a <> b UNION SELECT b, a FROM chain WHERE a <> b),
reached(batch_id, origin) AS (
    SELECT batch_id, batch_id FROM raw_events
    UNION SELECT b, origin FROM reached JOIN links ON a = batch_id WHERE origin < b),
labels AS (SELECT batch_id, min(origin) AS group_id FROM reached GROUP BY batch_id)
SELECT batch_id, group_id, group_batches, group_ids
FROM labels JOIN (
    SELECT group_id, count(DISTINCT batch_id) AS group_batches, count(DISTINCT id) AS group_ids
    FROM raw JOIN labels USING (batch_id) GROUP BY group_id) USING (group_id)"""

VALIDATION_ERROR_DETAILS = f"""{WITH_RAW},
fields AS (
    SELECT data, unnest({FIELDS}) AS key, unnest([1, 2, 3, 4]) AS place FROM kinds WHERE kind = 'OBJECT'),
errors AS (
    SELECT data, 0 AS place, if(kind IS NULL, 'json_parse_error', 'model_type') AS error_type, '' AS field
    FROM kinds WHERE kind IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT data, place, if(json_type IS NULL, 'missing', if(key = 'id', 'int_type', 'string_type')), key
    FROM fields LEFT JOIN members USING (data, key)
    WHERE json_type IS DISTINCT FROM if(key = 'id', 'integer', 'string'))
SELECT batch_id, hashed_json, (row_number() OVER (payload ORDER BY place))::INT AS error_no, error_type, field,
    (count(*) OVER payload)::INT AS error_count
FROM (SELECT DISTINCT batch_id, hashed_json, data FROM raw_events) JOIN errors USING (data)
WINDOW payload AS (PARTITION BY batch_id, hashed_json)"""

UNEXPECTED_KEYS = f"""{WITH_RAW}
SELECT job_run_id, key_name, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    count(*) / max(rows_written_staging) AS share
FROM (SELECT job_run_id, batch_id, unnest(extra_keys) AS key_name FROM raw) JOIN window_counts USING (job_run_id)
GROUP BY job_run_id, key_name"""

SCHEMA_DRIFT_TIMELINE = f"""{WITH_RAW}
SELECT key AS key_name, json_type, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(batch_id ORDER BY loaded_at, batch_id) AS first_batch_id,
    list_contains({FIELDS}, key) AND json_type = if(key = 'id', 'integer', 'string') AS in_contract
FROM raw_events JOIN members USING (data) GROUP BY key, json_type"""

RECORD_SHAPES = f"""{WITH_RAW}
SELECT key_names, null_keys, [key FOR key IN {FIELDS} IF NOT list_contains(key_names, key)] AS missing_keys,
    row_count, batches, row_count / sum(row_count) OVER () AS share
FROM (SELECT keys AS key_names, null_keys, count(*) AS row_count, count(DISTINCT batch_id) AS batches
      FROM raw WHERE kind = 'OBJECT' GROUP BY keys, null_keys)"""

CONTRACT_DRY_RUN = f"""{WITH_RAW},
checks AS (
    SELECT data, kind, unnest((SELECT list(f) FROM contract_fields f), recursive := true) FROM kinds),
verdicts AS (
    SELECT c.data, contract_name, if(kind = 'OBJECT', count(*) FILTER (CASE
        WHEN m.json_type IS NULL THEN is_required
        WHEN m.json_type = 'null' THEN NOT is_nullable
        ELSE m.json_type <> c.json_type OR c.json_type NOT IN ('integer', 'string') END), 1) AS broken
    FROM checks c LEFT JOIN members m ON m.data = c.data AND m.key = c.field_name
    GROUP BY c.data, kind, contract_name)
SELECT contract_name, {utc("loaded_at")}::DATE AS load_date, count(*) FILTER (broken = 0) AS accepted_rows,
    count(*) FILTER (broken > 0) AS rejected_rows, sum(broken)::BIGINT AS violations
FROM raw_events JOIN verdicts USING (data) GROUP BY 1, 2"""
