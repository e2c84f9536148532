"""DuckDB reference queries for the loading plans, except those that return randomly selected rows."""

from tidegate.operators.defects import DEFECTS
from tidegate.plans.common_sql import iso_text, utc

NUMBERED_RECORDS = """(
    SELECT *, row_number() OVER (ORDER BY run_ts, batch_id, record_no) AS id
    FROM pending_records JOIN load_requests USING (batch_id))"""


def _escape_json(text: str) -> str:
    """Return SQL that escapes each character for an ASCII-only JSON string, without the enclosing quotes."""
    return rf"""coalesce(array_to_string([CASE
        WHEN c IN ('"', '\') THEN '\' || c
        WHEN unicode(c) BETWEEN 32 AND 126 THEN c
        WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || substring('btn_fr', unicode(c) - 7, 1)
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024) END
        FOR c IN regexp_extract_all({text}, '(?s).')], ''), '')"""


def _defect_row_count(defect: str, population: str = "n") -> str:
    requested_count = (
        f"if(upper({defect}) = 'ALL', n, coalesce(TRY_CAST({defect} AS DOUBLE), 0))"
    )
    return f"if(n = 0, 0, least({requested_count}, {population}))::BIGINT"


_ALL_COUNTS_VALID = " AND ".join(
    f"regexp_full_match(coalesce({name}, '0'), '(?i)[0-9]+|all')" for name in DEFECTS
)

LOAD_BATCHES = f"""
SELECT id, batch_id, data, sha256(data) AS hashed_json, run_ts AS loaded_at
FROM (SELECT *, '{{"id": ' || id || ', "event_type": "' || {_escape_json("event_type")} || '", "event_ts": "'
          || {iso_text("run_ts")} || '", "message": "' || {_escape_json("message")} || '"}}' AS data
      FROM {NUMBERED_RECORDS})"""

LOAD_BATCHES_WITH_DEFECTS = f"""
SELECT batch_id, accepted, n AS row_count,
    if(n > 0, sum(n) OVER (ORDER BY run_ts, batch_id) - n + 1, NULL)::BIGINT AS first_id,
    n - {_defect_row_count("duplicate_id", "n - 1")} AS distinct_ids,
    {_defect_row_count("null_message")} AS null_message_rows, {_defect_row_count("extra_user_id")} AS extra_user_id_rows,
    {_defect_row_count("missing_event_ts")} AS missing_event_ts_rows, {_defect_row_count("rename_event_type")} AS renamed_rows
FROM (SELECT *, {_ALL_COUNTS_VALID} AS accepted, if(accepted, coalesce(records, 0), 0) AS n
      FROM load_requests
      LEFT JOIN (SELECT batch_id, count(*) AS records FROM pending_records GROUP BY 1) USING (batch_id))"""

RAW_APPEND_BY_MONTH = f"""
SELECT strftime({utc("loaded_at")}, '%Y%m') AS ym, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    sum(strlen(data))::BIGINT AS data_bytes, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_events GROUP BY 1"""

ASSIGN_CONTIGUOUS_IDS = """
SELECT 5000000000 + row_number() OVER (ORDER BY source_loaded_at, batch_id, id, hashed_json) AS new_id,
    source_loaded_at, batch_id, id, hashed_json
FROM stg_events"""
