"""Fixed dates, high-water mark and seed that the plans pass to the jobs. The jobs accept arbitrary values."""

from __future__ import annotations

from datetime import UTC, datetime

from tidegate.functions.windows import WINDOW_LENGTH

NOW = datetime(2026, 11, 2, tzinfo=UTC)

# Start of the run history and of the period still retained in the raw table. Both ranges end at NOW.
HISTORY_START = datetime(2026, 10, 1, tzinfo=UTC)
RAW_START = datetime(2026, 10, 31, tzinfo=UTC)

# The window processed by single-window plans.
LIVE_START = datetime(2026, 10, 31, 14, 20, tzinfo=UTC)
LIVE_END = LIVE_START + WINDOW_LENGTH

HIGH_WATER_MARK = 5_000_000_000
SEED = 42
