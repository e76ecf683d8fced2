"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

VERSION_TIME = "coalesce(source_updated_at, source_created_at)"


def timestamp_literal(dt: datetime | None = None) -> str:
    """Format `dt` (default: now) as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    dt = dt or datetime.now(UTC)
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"TIMESTAMP '{aware_dt.isoformat()}'"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Perform exact integer division, rounding towards negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) DIV ({divisor}))"


def epoch_period(timestamp: str, period_micros: int | str) -> str:
    """Return the number of whole periods of the given length between the Unix epoch and `timestamp`."""
    return floor_div(f"unix_micros({timestamp})", period_micros)


def epoch_minute(timestamp: str) -> str:
    return epoch_period(timestamp, MICROS_PER_MINUTE)


def utc_hour(timestamp: str) -> str:
    return f"timestamp_micros({epoch_period(timestamp, MICROS_PER_HOUR)} * {MICROS_PER_HOUR})"


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(int({epoch_period(timestamp, MICROS_PER_DAY)}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def is_older(timestamp: str, other: str) -> str:
    """Check whether `timestamp` is earlier than `other`, with nulls ordered first."""
    return f"coalesce({timestamp} < {other}, {other} IS NOT NULL)"
