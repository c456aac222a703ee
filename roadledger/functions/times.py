"""Wall-clock arithmetic in integer microseconds, independent of the session time zone."""

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel for times beyond the maximum timestamp. Use it only in comparisons.
MAX_MICROS = f"{2**63 - 1}L"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def add_hours(start_micros: str, hours: str) -> str:
    """Add non-negative ``hours`` to ``start_micros``, saturating at ``MAX_MICROS`` on overflow."""
    checked_sum = f"try_add({start_micros}, try_multiply({hours}, {HOUR}))"
    return f"coalesce({checked_sum}, IF(({start_micros}) IS NOT NULL AND {hours} > 0, {MAX_MICROS}, NULL))"


def floor_div(dividend: str, divisor: int) -> str:
    """Perform exact integer division, rounding towards negative infinity."""
    return f"((CAST({dividend} AS BIGINT) - pmod({dividend}, {divisor})) DIV {divisor})"


def format_month(timestamp: str) -> str:
    """Format a DATE or TIMESTAMP_NTZ as ``yyyy-MM``."""
    return f"substring(CAST(CAST({timestamp} AS DATE) AS STRING), 1, 7)"


def count_weekdays_before(day: str) -> str:
    """Count the weekdays (Monday to Friday) from 1970-01-05 up to but not including ``day``."""
    offset = f"(unix_date({day}) - 4)"
    return f"({floor_div(offset, 7)} * 5 + least(pmod({offset}, 7), 5))"


def nth_weekday(index: str) -> str:
    """Return the date of the weekday for which ``count_weekdays_before`` equals ``index``."""
    return f"date_from_unix_date(CAST({floor_div(index, 5)} * 7 + pmod({index}, 5) + 4 AS INT))"
