"""Arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.schemas import DATE, TEXT, TIMESTAMP

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

# Archive timestamp format: YYYY-MM-DDTHH:MM:SS, optional fractional seconds, and a Z suffix.
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z\z"
)


def at(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a timezone-naive timestamp literal."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.call_function("div", end - start, F.lit(_MICROSECOND))


def periods_between(start: Column, end: Column, period: timedelta | Column) -> Column:
    """Count the periods between two timestamps, rounding down. The count is negative if ``end`` precedes ``start``."""
    elapsed_micros = micros_between(start, end)
    period_micros = _to_micros(period)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def weekdays_between(start: Column, end: Column) -> Column:
    """Count weekdays (Monday to Friday) from the ``start`` date, exclusive, to the ``end`` date, inclusive."""

    def cumulative_weekdays(timestamp: Column) -> Column:
        day = timestamp.cast(DATE)
        return F.floor((F.unix_date(day) - F.weekday(day)) / 7) * 5 + F.least(
            F.weekday(day), F.lit(4)
        )

    return cumulative_weekdays(end) - cumulative_weekdays(start)


def period_number(timestamp: Column, period: timedelta | Column) -> Column:
    """Return the index of the period containing ``timestamp``, counting from the Unix epoch."""
    return periods_between(at(_EPOCH), timestamp, period)


def period_start(timestamp: Column, period: timedelta | Column) -> Column:
    """Floor ``timestamp`` to the start of its period. Periods are aligned to the Unix epoch."""
    return timestamp - F.lit(_MICROSECOND) * F.pmod(
        micros_between(at(_EPOCH), timestamp), _to_micros(period)
    )


def calendar_start(timestamp: Column, unit: str) -> Column:
    """Truncate ``timestamp`` to the start of its ``'week'`` (Monday), ``'month'`` or ``'year'``."""
    return F.trunc(timestamp.cast(DATE), unit).cast(TIMESTAMP)


def month_label(timestamp: Column, separator: str = "-") -> Column:
    """Format a timestamp as ``YYYY-MM``, with a configurable separator."""
    return F.format_string(
        f"%04d{separator}%02d", F.year(timestamp), F.month(timestamp)
    )


def minute_label(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM``."""
    return F.substring_index(timestamp.cast(TEXT), ":", 2)


def to_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return at(_EPOCH) + F.lit(_MICROSECOND) * F.unix_micros(timestamp)


def parse_utc(text: Column) -> Column:
    """Parse text like ``2024-03-05T07:00:00Z``, truncating to microseconds. Return null for invalid text or dates."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.substring_index(text, "Z", 1).try_cast(TIMESTAMP),
    )


def _to_micros(period: timedelta | Column) -> Column:
    return F.call_function("div", F.lit(period), F.lit(_MICROSECOND))
