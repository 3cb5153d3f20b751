"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp. Midnight belongs to the new day."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def week_start(day: str) -> str:
    """Return SQL for the Monday on or before a date. The offset is 3 because the Unix epoch was a Thursday."""
    return f"date_sub({day}, pmod(unix_date({day}) + 3, 7))"


def utc_week(timestamp: str) -> str:
    """Return SQL for the Monday of a timestamp's UTC week."""
    return week_start(utc_day(timestamp))


def iso_utc(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 UTC string with microsecond precision."""
    timestamp_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ'1970-01-01')"
    return f"concat(replace(string({timestamp_ntz}), ' ', 'T'), '+00:00')"


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string, for report timestamps."""
    return datetime.now(UTC).isoformat()
