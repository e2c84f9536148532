"""Reading and appending to the raw table."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tidegate import schemas
from tidegate.functions.instants import require_timezone
from tidegate.functions.literals import is_in
from tidegate.functions.windows import Windows, timestamp_to_slot, floor_to_window
from tidegate.sources import layouts
from tidegate.sources.tables import AppendOnlyTable

RAW_TABLE = "raw.raw_events"
DEFAULT_CHUNK_ROWS = 50_000

_MONTH = layouts.RAW.partition
_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)


def scan_range(raw: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the envelopes with ``start <= loaded_at < end``, so that adjacent ranges never overlap.

    The bounds are pushed down to the Parquet scan. Spark cannot derive a partition filter from them, so one is added
    for tables partitioned by month.
    """
    start = require_timezone(start)
    end = require_timezone(end)
    if _MONTH in raw.columns:
        raw = raw.filter(
            col(_MONTH).between(f"{start:%Y%m}", f"{end - timedelta.resolution:%Y%m}")
        )
    return raw.filter(_loaded_at_predicate([(start, end)])).select(
        *schemas.ENVELOPE.names
    )


def scan_since(raw: DataFrame, start: datetime | None) -> DataFrame:
    """Return the envelopes from the window containing ``start`` onward, or all envelopes if ``start`` is None."""
    return (
        raw
        if start is None
        else scan_range(raw, floor_to_window(start), _MAX_TIMESTAMP)
    )


def scan_windows(raw: DataFrame, windows: Windows) -> DataFrame:
    """Read the envelopes in ``windows`` in one scan. Adjacent windows are pushed down to Parquet as a single range."""
    if _MONTH in raw.columns:
        raw = raw.filter(is_in(_MONTH, windows.months))
    return raw.filter(_loaded_at_predicate(windows.spans())).select(
        *schemas.ENVELOPE.names
    )


def _loaded_at_predicate(ranges: list[tuple[datetime, datetime]]) -> Column:
    """Build the ``loaded_at`` filter as SQL, because the parser turns a long OR chain into a balanced tree."""
    clauses = [
        f"loaded_at >= TIMESTAMP_LTZ '{start}' AND loaded_at < TIMESTAMP_LTZ '{end}'"
        for start, end in ranges
    ]
    return expr(" OR ".join(clauses) or "false")


def is_in_window_order(envelopes: DataFrame) -> bool:
    """Check whether scanned envelopes are clustered by time well enough to be written by window without a shuffle."""
    return layouts.is_clustered(envelopes, timestamp_to_slot("loaded_at"))


def validate_chunk_size(chunk_rows: int) -> None:
    """Raise ``ValueError`` for a chunk size below 1, which Spark would treat as unlimited."""
    if chunk_rows < 1:
        raise ValueError(f"a chunk holds at least 1 row, got {chunk_rows}")


def append_envelopes(
    table: AppendOnlyTable,
    envelopes: DataFrame,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    clustered: bool = False,
) -> int:
    """Append envelopes unchanged, with at most ``chunk_rows`` rows per file, and return the row count.

    The table is created if it does not exist.
    """
    validate_chunk_size(chunk_rows)
    return table.ensure().append(
        envelopes, rows_per_file=chunk_rows, clustered=clustered
    )
