"""Timestamp and date expressions. All use UTC, regardless of the session time zone."""

from datetime import date

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_DAY = 86_400


def to_epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def truncate_to_second(instant: str) -> str:
    """Truncate a timestamp to the second, the precision at which pointers store load times."""
    return f"date_trunc('SECOND', {instant})"


def truncate_to_utc_hour(instant: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({instant}) / 3600) * 3600)"


def to_utc_epoch_day(instant: str) -> str:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return f"CAST(floor(unix_seconds({instant}) / {_SECONDS_PER_DAY}) AS INT)"


def to_utc_date(instant: str) -> str:
    """Return a timestamp's UTC date."""
    return f"date_from_unix_date({to_utc_epoch_day(instant)})"


def is_on_or_before_day(instant: str, day: date) -> str:
    """Test whether a timestamp is on or before a UTC date, allowing predicate pushdown."""
    return (
        f"{instant} < timestamp_seconds({(to_epoch_day(day) + 1) * _SECONDS_PER_DAY})"
    )


def utc_clock(instant: str) -> str:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"


def ntz_to_utc_timestamp(timestamp_ntz: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return f"timestamp_seconds(CAST({timestamp_ntz} - {_EPOCH} AS DECIMAL(19, 6)))"
