"""Parse, format and truncate timestamps in UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def require_timezone(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are ambiguous, so they are rejected."""
    if timestamp.utcoffset() is None:
        raise ValueError(
            f"{timestamp.isoformat()} has no zone: times must be timezone-aware"
        )
    return timestamp.astimezone(UTC)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict ISO-8601 timestamp with a time zone. Return null for anything else, including invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def _format_utc_datetime(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC; ``date_format`` would use the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO-8601 with offset ``+00:00`` and six fractional digits, which are omitted for whole seconds."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = when(
        micros != 0, concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    return concat(
        replace(_format_utc_datetime(timestamp), lit(" "), lit("T")),
        fraction,
        lit("+00:00"),
    )


def utc_digits(timestamp: Column | str, length: int) -> Column:
    """Return the first ``length`` digits of ``yyyyMMddHHmm`` in UTC. Arithmetic is far cheaper than formatting."""
    day = utc_date(timestamp)
    minute = floor(pmod(unix_seconds(timestamp), lit(DAY_SECONDS)) / 60)
    date_digits = (year(day) * 100 + month(day)) * 100 + F.day(day)
    digits = (
        date_digits.cast("bigint") * 10_000 + floor(minute / 60) * 100 + minute % 60
    )
    return substring(lpad(digits.cast("string"), 12, "0"), 1, length)


def year_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``yyyyMM``."""
    return utc_digits(timestamp, 6)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC month."""
    return timestamp_seconds(
        unix_date(trunc(utc_date(timestamp), "month")).cast("bigint") * DAY_SECONDS
    )
