"""The thirteen supported candle intervals and the metadata used to load them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions.literals import is_one_of


@dataclass(frozen=True)
class Interval:
    """A candle interval.

    ``code`` is stored in ``interval_type`` and ``text`` is the user-facing short name. ``length`` is the nominal
    duration of one candle. ``unit`` is the time unit of the broker's request limit; a series
    is due for an update once its latest candle is more than one unit old.
    """

    code: str
    text: str
    length: timedelta
    unit: timedelta

    @property
    def is_intraday(self) -> bool:
        return self.length < _DAY

    @property
    def slots_per_year(self) -> int:
        """Number of complete intervals in 365 days."""
        return 365 * _DAY // self.length


_MINUTE = timedelta(minutes=1)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)

# The broker's interval codes with their short names, durations and request units.
INTERVALS = (
    Interval("CANDLE_INTERVAL_1_MIN", "1min", _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_2_MIN", "2min", 2 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_3_MIN", "3min", 3 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_5_MIN", "5min", 5 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_10_MIN", "10min", 10 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_15_MIN", "15min", 15 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_30_MIN", "30min", 30 * _MINUTE, _MINUTE),
    Interval("CANDLE_INTERVAL_HOUR", "1hour", _HOUR, _MINUTE),
    Interval("CANDLE_INTERVAL_2_HOUR", "2hour", 2 * _HOUR, _HOUR),
    Interval("CANDLE_INTERVAL_4_HOUR", "4hour", 4 * _HOUR, _HOUR),
    Interval("CANDLE_INTERVAL_DAY", "1day", _DAY, _DAY),
    Interval("CANDLE_INTERVAL_WEEK", "1week", 7 * _DAY, 7 * _DAY),
    Interval("CANDLE_INTERVAL_MONTH", "1month", 30 * _DAY, 30 * _DAY),
)


def parse_interval(name: Interval | str) -> Interval:
    """Look up an interval by short name or code. Raise ``ValueError`` if it is unknown."""
    for interval in INTERVALS:
        if name in (interval, interval.text, interval.code):
            return interval
    raise ValueError(
        f"unknown interval {name!r}; use one of {', '.join(supported.text for supported in INTERVALS)}"
    )


def parse_intervals(names: Iterable[Interval | str]) -> list[Interval]:
    """Parse and deduplicate intervals, keeping the last occurrence of each."""
    intervals = [parse_interval(name) for name in names]
    if not intervals:
        raise ValueError("name at least one interval")
    return [
        interval
        for index, interval in enumerate(intervals)
        if interval not in intervals[index + 1 :]
    ]


MINUTE = parse_interval("1min")
HOUR = parse_interval("1hour")
DAY = parse_interval("1day")
WEEK = parse_interval("1week")
MONTH = parse_interval("1month")


def has_interval(*intervals: Interval) -> Column:
    """Return a predicate for rows whose ``interval_type`` exactly matches the code of one of ``intervals``."""
    return is_one_of("interval_type", [interval.code for interval in intervals])


def interval_property(getter: Callable[[Interval], Any], default: Any = None) -> Column:
    """Map each row's ``interval_type`` to ``getter(interval)``, or to ``default`` for unknown codes."""
    intervals_by_value: dict[Any, list[Interval]] = {}
    for interval in INTERVALS:
        intervals_by_value.setdefault(getter(interval), []).append(interval)
    cases = [
        F.when(has_interval(*intervals), F.lit(value))
        for value, intervals in intervals_by_value.items()
    ]
    return F.coalesce(*cases, F.lit(default))
