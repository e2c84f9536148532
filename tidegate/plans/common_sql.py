"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each snapshot table is exposed as a view of the same name."""

from __future__ import annotations

FIELDS = "['id', 'event_type', 'event_ts', 'message']"
NOW = "TIMESTAMPTZ '2026-11-02 00:00:00+00'"
LIVE_WINDOW = "'w202610311420'"
CONCURRENT_WINDOWS = (
    f"('w202610310110', 'w202610310150', 'w202610310230', {LIVE_WINDOW})"
)
EVENT_COLUMNS = (
    "id, event_type, event_ts, message, hashed_json, batch_id, source_loaded_at"
)


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def truncated(timestamp: str, interval: str) -> str:
    """Return SQL that truncates a timestamp to the start of its UTC interval."""
    return f"timezone('UTC', time_bucket(INTERVAL '{interval}', {utc(timestamp)}))"


def window_id(timestamp: str) -> str:
    """Return SQL for the ``job_run_id`` of the window containing a timestamp."""
    return (
        f"strftime(time_bucket(INTERVAL '10 minutes', {utc(timestamp)}), 'w%Y%m%d%H%M')"
    )


def parse_instant(text: str) -> str:
    """Return SQL that parses a strict ISO-8601 string to a timestamp, or null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    well_formed = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\dT{time_pattern}{offset_pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def iso_text(timestamp: str) -> str:
    """Return SQL that formats a timestamp in the ISO-8601 format used by producers."""
    return f"replace(strftime({utc(timestamp)}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def window_grid(start_date: str) -> str:
    """Return a query that generates every ``window_start`` from ``start_date`` up to, but excluding, ``NOW``."""
    start_epoch = f"epoch(TIMESTAMP '{start_date}')::BIGINT"
    return f"SELECT to_timestamp(range) AS window_start FROM range({start_epoch}, epoch({NOW})::BIGINT, 600)"


def checked_payloads_cte(table: str) -> str:
    """Return a ``WITH`` clause that parses and validates the payloads in a table of envelopes.

    ``members`` holds the top-level keys of each distinct payload. ``checked`` extends the table with the decoded
    fields, the sorted ``keys`` and ``null_keys``, ``kind`` (the JSON type, null for malformed JSON) and ``valid``.
    """
    return rf"""
WITH RECURSIVE
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside of strings.
kinds AS MATERIALIZED (
    SELECT data, CASE WHEN json_valid(data) AND NOT regexp_matches(
        regexp_replace(data, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN json_type(data) END AS kind
    FROM (SELECT DISTINCT data FROM {table})),
members AS MATERIALIZED (
    SELECT data, e.key, e.value ->> '$' AS text,
        CASE WHEN e.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(e.value ->> '$' AS BIGINT) IS NOT NULL THEN 'integer'
             WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS json_type
    FROM kinds, json_each(CASE WHEN kind = 'OBJECT' THEN data ELSE '{{}}' END) e
    QUALIFY row_number() OVER (PARTITION BY data, e.key ORDER BY e.id DESC) = 1),
decoded AS (
    SELECT data, kind,
        max(text) FILTER (key = 'id' AND json_type = 'integer')::BIGINT AS id,
        max(text) FILTER (key = 'event_type' AND json_type = 'string') AS event_type,
        max(text) FILTER (key = 'event_ts' AND json_type = 'string') AS event_ts,
        max(text) FILTER (key = 'message' AND json_type = 'string') AS message,
        max(text) FILTER (key = 'type' AND json_type = 'string') AS renamed_type,
        coalesce(list(key ORDER BY key) FILTER (key IS NOT NULL), []) AS keys,
        coalesce(list(key ORDER BY key) FILTER (json_type = 'null'), []) AS null_keys
    FROM kinds LEFT JOIN members USING (data) GROUP BY data, kind),
checked AS MATERIALIZED (
    SELECT *, id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL AND message IS NOT NULL AS valid,
        loaded_at AS source_loaded_at
    FROM {table} JOIN decoded USING (data))"""


# Adds two CTEs: ``raw`` (validated raw rows with their windows) and ``window_counts`` (expected staging statistics).
WITH_RAW = f"""{checked_payloads_cte("raw_events")},
raw AS (
    SELECT *, {window_id("loaded_at")} AS job_run_id, {truncated("loaded_at", "10 minutes")} AS window_start,
        [key FOR key IN keys IF valid AND NOT list_contains({FIELDS}, key)] AS extra_keys
    FROM checked),
window_counts AS (
    SELECT job_run_id, window_start, count(*) AS rows_read, count(*) FILTER (valid) AS rows_written_staging,
        count(DISTINCT hashed_json) FILTER (NOT valid) AS rows_quarantined,
        list_sort(list_distinct(flatten(list(extra_keys)))) AS unexpected_columns
    FROM raw GROUP BY job_run_id, window_start)"""

AUDIT_PASSES = "10 * count(DISTINCT id) >= 9 * count(*) AND 20 * count(*) FILTER (message = '') <= count(*)"

WINDOW_STATES = """(
    SELECT job_run_id, bool_and(status = 'success') AS done
    FROM (SELECT * FROM run_stats QUALIFY created_at = max(created_at) OVER (PARTITION BY job_run_id))
    GROUP BY job_run_id)"""


def rows_per_window(table: str, alias: str) -> str:
    """Return a subquery that counts a table's rows per window, naming the count ``alias``."""
    return f"(SELECT job_run_id, count(*) AS {alias} FROM {table} GROUP BY job_run_id)"
