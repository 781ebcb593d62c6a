"""Date and time expressions that are independent of the session time zone."""

from shelfcast.defaults import BREAK_START, COUNTDOWN_DAYS

MICROS_PER_DAY = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def day_name(day: str) -> str:
    """Return the full English name of the weekday."""
    return f"date_format({day}, 'EEEE')"


def month_name(day: str) -> str:
    """Return the full English name of the month."""
    return f"date_format({day}, 'MMMM')"


def days_to_break(day: str, break_start: tuple[int, int] = BREAK_START) -> str:
    """Return the days until the next annual break: 0 on its start date, about 364 the day after."""
    break_date = f"make_date(year({day}), {break_start[0]}, {break_start[1]})"
    return f"datediff(add_months({break_date}, IF({day} > {break_date}, 12, 0)), {day})"


def countdown_fraction(days_left: str, countdown_days: int = COUNTDOWN_DAYS) -> str:
    """Return the remaining fraction of a countdown: 1 until it starts, 0 when it ends."""
    return f"(least(greatest({days_left}, 0), {countdown_days}) / {countdown_days})"


def to_micros(timestamp: str) -> str:
    """Convert a date or TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return f"bigint(CAST(CAST({timestamp} AS TIMESTAMP_NTZ) - {_EPOCH} AS DECIMAL(18, 6)) * 1000000)"


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * ({micros}))"
