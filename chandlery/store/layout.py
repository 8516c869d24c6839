"""Table definitions and partitioning for the store.

Spark stages a dynamic partition overwrite and commits it only after the job succeeds, whereas a static
overwrite truncates the table first. Every table is therefore partitioned, even if it has a single partition.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql.types import ArrayType, StructType

from chandlery import schemas
from chandlery.intervals import INTERVALS, MINUTE, Interval
from chandlery.schemas import (
    DELIVERY,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    extend_schema,
    record,
)


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column: its name, its SQL type (``int`` or ``string``) and the SQL expression that computes it."""

    name: str
    type: str
    expression: str


# The only partition of a table that is always overwritten in full.
SINGLE_PARTITION = ("current",)
_SINGLE_PARTITION_COLUMN = PartitionColumn("edition", "string", "'current'")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, the ``key`` by which its files are sorted, and its partition columns.

    Partition values must be derived from the key, so that an update never moves a row to another partition.
    ``defaults`` provides values for columns added after the table was first written.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitions: tuple[PartitionColumn, ...] = (_SINGLE_PARTITION_COLUMN,)
    defaults: Mapping[str, bool] = field(default_factory=dict)

    @property
    def is_whole(self) -> bool:
        """Whether ``SINGLE_PARTITION`` is the table's only partition."""
        return self.partitions == (_SINGLE_PARTITION_COLUMN,)

    def named(self, name: str) -> "TableSpec":
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


def month_number(timestamp: datetime) -> int:
    """Return the ``month`` partition value for a timestamp, as YYYYMM."""
    return timestamp.year * 100 + timestamp.month


def grain_of(interval: Interval) -> str:
    """Return the ``grain`` partition value for an interval, without the day suffix.

    Minute candles make up most of the data and are updated often, so they get one grain per day, ``minute-01``
    to ``minute-31``. One partition per interval would create small files for weekly and monthly candles.
    """
    if interval == MINUTE:
        return "minute"
    return "intraday" if interval.is_intraday else "daily"


def _by_grain() -> PartitionColumn:
    day_suffix = " || '-' || lpad(string(day(candle_time)), 2, '0')"
    cases = [
        f"WHEN '{i.code}' THEN '{grain_of(i)}'{day_suffix if i == MINUTE else ''}"
        for i in INTERVALS
    ]
    return PartitionColumn(
        "grain", "string", f"CASE interval_type {' '.join(cases)} ELSE 'other' END"
    )


def by_day(time_column: str) -> PartitionColumn:
    """Return a partition column for the date of a timestamp, as YYYYMMDD."""
    return PartitionColumn(
        "day", "int", f"({by_month(time_column).expression}) * 100 + day({time_column})"
    )


def by_month(time_column: str) -> PartitionColumn:
    """Return a partition column for the calendar month of a timestamp, as YYYYMM."""
    return PartitionColumn(
        "month", "int", f"year({time_column}) * 100 + month({time_column})"
    )


DATA_SOURCES = TableSpec("data_sources", schemas.DATA_SOURCES, ("id",))

INSTRUMENTS = TableSpec(
    "instruments",
    schemas.INSTRUMENTS,
    ("figi",),
    defaults={"enabled": False, "short_enabled_flag": False},
)

CANDLES = TableSpec(
    "candles",
    extend_schema(schemas.CANDLES, delivery=DELIVERY),
    schemas.CANDLE_KEY,
    (by_month("candle_time"), _by_grain()),
)

CANDLES_ARCHIVE = CANDLES.named("candles_archive")

DIVIDENDS = TableSpec(
    "dividends",
    extend_schema(schemas.DIVIDENDS, delivery=DELIVERY),
    schemas.DIVIDEND_KEY,
    (PartitionColumn("year", "int", "year(payment_date)"),),
)

RENAME_LOG = TableSpec(
    "rename_log",
    record(edit_id=LONG, figi=TEXT, new_figi=TEXT, refusal=TEXT, pending=BOOLEAN),
    ("edit_id",),
)

LOAD_LOG = TableSpec(
    "load_log",
    record(
        run_time=TIMESTAMP,
        figi=TEXT,
        ticker=TEXT,
        interval_type=TEXT,
        action=TEXT,
        loaded=LONG,
        last_time=TIMESTAMP,
        last_close=schemas.PRICE,
        total_volume=LONG,
    ),
    ("run_time", *schemas.SERIES_KEY),
    (by_day("run_time"),),
)

CORE_TABLES = {
    spec.name: spec for spec in (DATA_SOURCES, INSTRUMENTS, CANDLES, DIVIDENDS)
}


def derived_bars(interval: Interval) -> TableSpec:
    """Return the table spec for bars aggregated from minute candles, such as ``bars_1day``."""
    return TableSpec(
        f"bars_{interval.text}",
        schemas.BARS,
        ("figi", "candle_time"),
        (by_month("candle_time"),),
    )


def stale_bars(interval: Interval) -> TableSpec:
    """Return the table spec for derived bars pending a refresh, each with its changed ``minutes``."""
    schema = record(figi=TEXT, candle_time=TIMESTAMP, minutes=ArrayType(TIMESTAMP))
    return replace(
        derived_bars(interval), name=f"stale_bars_{interval.text}", schema=schema
    )


def report_table_spec(name: str, schema: StructType) -> TableSpec:
    """Return the spec for a report table, partitioned by run."""
    return TableSpec(
        name, schema, partitions=(PartitionColumn("run", "string", "run"),)
    )


def quarantine(name: str, schema: StructType, *key_columns: str) -> TableSpec:
    """Return the spec for a table of rejected rows, unique on ``key_columns`` and partitioned by month received."""
    return TableSpec(name, schema, key_columns, (by_month("received_at"),))


REJECTED_CANDLES = quarantine(
    "rejected_candles", extend_schema(schemas.CANDLE_FEED, reason=TEXT), "feed_id"
)

REJECTED_DIVIDENDS = quarantine(
    "rejected_dividends", extend_schema(schemas.DIVIDEND_FEED, reason=TEXT), "feed_id"
)

REJECTED_ARCHIVES = quarantine(
    "rejected_archives",
    record(archive_id=LONG, file_name=TEXT, received_at=TIMESTAMP, reason=TEXT),
    "archive_id",
)

_LINE_POSITION_SCHEMA = record(
    archive_id=LONG, member_no=schemas.INT, line_no=schemas.INT
)
REJECTED_ARCHIVE_LINES = quarantine(
    "rejected_archive_lines",
    extend_schema(
        _LINE_POSITION_SCHEMA,
        file_name=TEXT,
        line=TEXT,
        reason=TEXT,
        received_at=TIMESTAMP,
    ),
    *_LINE_POSITION_SCHEMA.names,
)
