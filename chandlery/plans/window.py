"""The time range that a load covers."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

DEFAULT_HISTORY_YEARS = 5


@dataclass(frozen=True)
class LoadWindow:
    """The time range to load, from ``start`` to ``now``; both are naive UTC datetimes.

    Jobs never read the system clock themselves, so rerunning one with the same window gives the same result.
    """

    start: datetime
    now: datetime

    def __post_init__(self) -> None:
        if self.start > self.now:
            raise ValueError(
                f"the start date {self.start:%Y-%m-%d} lies after now, {self.now:%Y-%m-%d %H:%M}"
            )

    @classmethod
    def since(cls, start_date: date | str, now: datetime) -> "LoadWindow":
        """Create a window from a user-supplied ``YYYY-MM-DD`` date. Raise ``ValueError`` if invalid or after now."""
        start = _parse_date(start_date)
        if start is None:
            raise ValueError(
                f"cannot read the start date {start_date!r}; write it as YYYY-MM-DD"
            )
        return cls(start, now)

    @classmethod
    def configured(cls, start_date: date | str | None, now: datetime) -> "LoadWindow":
        """Create a window from a configured date, defaulting to five years before ``now`` if empty or unparseable."""
        return cls(
            _parse_date(start_date) or years_before(now, DEFAULT_HISTORY_YEARS), now
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def years_before(timestamp: datetime, years: int) -> datetime:
    """Subtract ``years`` from ``timestamp``. In a non-leap year, 29 February becomes 1 March."""
    return timestamp.replace(year=timestamp.year - years, day=1) + timedelta(
        days=timestamp.day - 1
    )


def _parse_date(value: date | str | None) -> datetime | None:
    if isinstance(value, date):
        return datetime.combine(value, time())
    try:
        return datetime.strptime(value or "", "%Y-%m-%d")
    except ValueError:
        return None
