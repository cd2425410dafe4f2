"""Date expressions and helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

MILLIS_PER_DAY = 86_400_000


def from_epoch_days(days: str) -> str:
    """Convert days since 1970-01-01 to a date."""
    return f"date_from_unix_date(CAST({days} AS int))"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return from_epoch_days(f"floor(unix_millis({timestamp}) / {MILLIS_PER_DAY})")


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def month_number(day: str) -> str:
    """Return a sequential month index, for month differences and window frames."""
    return f"(year({day}) * 12 + month({day}))"


def months_spanned(start_date: str, end_date: str) -> str:
    """Return the first day of each month in an inclusive range, or null if it is reversed or a bound is null."""
    start_month = month_start(start_date)
    end_month = month_start(end_date)
    return f"IF({start_month} <= {end_month}, sequence({start_month}, {end_month}, INTERVAL 1 MONTH), NULL)"


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month at an offset of `months`, which may be negative, from a date."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date, months: int = 0) -> date:
    """Return the last day of the month at an offset of `months`, which may be negative, from a date."""
    return shift_month(day, months + 1) - timedelta(days=1)


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the last `count` month ends on or before `as_of`, oldest first."""
    latest_offset = 0 if as_of == month_end(as_of) else -1
    return [
        month_end(as_of, latest_offset - months_back)
        for months_back in reversed(range(count))
    ]
