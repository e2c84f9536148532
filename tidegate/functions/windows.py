"""Load windows: half-open 10-minute UTC intervals, each identified by a ``job_run_id``.

The id is a pure function of the window start, so a rerun overwrites the partitions of the previous run. A *slot* is a
window's index since the epoch, which is cheaper to use for grouping and arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    inline,
    lit,
    struct,
    timestamp_seconds,
    to_timestamp,
    unix_seconds,
)

from tidegate.functions.instants import (
    DAY_SECONDS,
    HOUR_SECONDS,
    floor_timestamp,
    month_start,
    require_timezone,
    utc_digits,
)
from tidegate.functions.literals import literal_rows

WINDOW_SECONDS = 600
WINDOW_LENGTH = timedelta(seconds=WINDOW_SECONDS)
WINDOWS_PER_DAY = DAY_SECONDS // WINDOW_SECONDS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# job_run_id format: "w" followed by the window start in UTC, to the minute.
_ID_FORMAT = "w%Y%m%d%H%M"


def derive_job_run_id(window_start: datetime) -> str:
    """Return the id of the window starting at ``window_start``, regardless of the input time zone."""
    return format(require_timezone(window_start), _ID_FORMAT)


def floor_to_window(timestamp: datetime) -> datetime:
    """Return the start of the window containing ``timestamp``."""
    return _slot_to_boundary((require_timezone(timestamp) - _EPOCH) // WINDOW_LENGTH)


def job_run_id(window_start: Column | str) -> Column:
    """Build the column expression equivalent to :func:`derive_job_run_id`."""
    return concat(lit("w"), utc_digits(window_start, 12))


def window_bounds(run_id: Column | str) -> dict[str, Column]:
    """Derive the ``window_start`` and ``window_end`` columns from a ``job_run_id``."""
    start = to_timestamp(concat(run_id, lit("Z")), "'w'yyyyMMddHHmmX")
    return {
        "window_start": start,
        "window_end": timestamp_seconds(unix_seconds(start) + WINDOW_SECONDS),
    }


def timestamp_to_slot(timestamp: Column | str) -> Column:
    """Return the slot containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / WINDOW_SECONDS)


def slot_start(slot: Column) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_seconds(slot * WINDOW_SECONDS)


def slot_id(slot: Column) -> Column:
    """Return the ``job_run_id`` of a slot."""
    return job_run_id(slot_start(slot))


def enclosing_periods(start: Column, levels: Sequence[str]) -> Column:
    """Generate one ``(level, period_start)`` row per requested level: ``window``, ``hour``, ``day`` or ``month``."""
    period_starts = {
        "window": start,
        "hour": floor_timestamp(start, HOUR_SECONDS),
        "day": floor_timestamp(start, DAY_SECONDS),
        "month": month_start(start),
    }
    periods = [
        struct(lit(level).alias("level"), period_starts[level].alias("period_start"))
        for level in levels
    ]
    return inline(array(*periods))


def _boundary_to_slot(boundary: datetime) -> int:
    slot, remainder = divmod(require_timezone(boundary) - _EPOCH, WINDOW_LENGTH)
    if remainder:
        raise ValueError(f"{boundary.isoformat()} is not on a 10-minute UTC boundary")
    return slot


def _slot_to_boundary(slot: int) -> datetime:
    return _EPOCH + slot * WINDOW_LENGTH


@dataclass(frozen=True)
class Windows:
    """The set of windows that a job processes.

    Windows identify partitions, so the set grows with the time range (144 per day), not with the row count.
    """

    slots: frozenset[int]

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Windows:
        """Return all windows in ``[start, end)``. Unaligned bounds would overwrite a window with partial data."""
        start_slot = _boundary_to_slot(start)
        end_slot = _boundary_to_slot(end)
        if end_slot <= start_slot:
            raise ValueError(
                f"the end {end.isoformat()} is not after the start {start.isoformat()}"
            )
        return cls(frozenset(range(start_slot, end_slot)))

    @classmethod
    def single(cls, start: datetime, end: datetime) -> Windows:
        """Return the single window with exactly these bounds."""
        if _boundary_to_slot(end) - _boundary_to_slot(start) != 1:
            raise ValueError(
                f"{start.isoformat()} to {end.isoformat()} is not one 10-minute window"
            )
        return cls.between(start, end)

    @classmethod
    def named(cls, ids: Iterable[str]) -> Windows:
        """Return the windows with the given ``job_run_id`` values."""
        return cls(
            frozenset(
                _boundary_to_slot(
                    datetime.strptime(run_id, _ID_FORMAT).replace(tzinfo=UTC)
                )
                for run_id in ids
            )
        )

    @classmethod
    def holding(cls, df: DataFrame, timestamp_col: str = "loaded_at") -> Windows:
        """Return the windows containing the rows of ``df``. Only ``timestamp_col`` is read."""
        return cls(
            frozenset(
                slot
                for (slot,) in df.select(timestamp_to_slot(timestamp_col))
                .distinct()
                .collect()
            )
        )

    def __len__(self) -> int:
        return len(self.slots)

    def __or__(self, other: Windows) -> Windows:
        return Windows(self.slots | other.slots)

    def __sub__(self, other: Windows) -> Windows:
        return Windows(self.slots - other.slots)

    @property
    def ids(self) -> set[str]:
        """The ``job_run_id`` of each window."""
        return {derive_job_run_id(_slot_to_boundary(slot)) for slot in self.slots}

    @property
    def months(self) -> set[str]:
        """The monthly partitions (``yyyyMM``) containing these windows."""
        return {f"{_slot_to_boundary(slot):%Y%m}" for slot in self.slots}

    @property
    def days(self) -> set[str]:
        """The daily partitions (``yyyyMMdd``) containing these windows."""
        return {f"{_slot_to_boundary(slot):%Y%m%d}" for slot in self.slots}

    def spans(self) -> list[tuple[datetime, datetime]]:
        """Return the bounds of each contiguous range of windows, in chronological order."""
        groups = groupby(
            enumerate(sorted(self.slots)),
            key=lambda indexed_slot: indexed_slot[1] - indexed_slot[0],
        )
        slot_ranges = ([slot for _, slot in group] for _, group in groups)
        return [
            (_slot_to_boundary(slots[0]), _slot_to_boundary(slots[-1] + 1))
            for slots in slot_ranges
        ]

    def split(self, size: int) -> Iterator[Windows]:
        """Split the windows into groups of at most ``size``, oldest first."""
        if size < 1:
            raise ValueError(f"a group needs at least 1 window, got {size}")
        sorted_slots = sorted(self.slots)
        return (
            Windows(frozenset(sorted_slots[i : i + size]))
            for i in range(0, len(sorted_slots), size)
        )

    def slot_rows(self, spark: SparkSession) -> DataFrame:
        """Create a DataFrame with a ``slot`` column and one row per window."""
        return literal_rows(spark, "slot", sorted(self.slots), "bigint")

    def id_rows(self, spark: SparkSession) -> DataFrame:
        """Create a DataFrame with a ``job_run_id`` column and one row per window."""
        return literal_rows(spark, "job_run_id", sorted(self.ids), "string")
