"""Queries that inspect, parse and load zipped yearly archives."""

from pyspark.sql import DataFrame, SparkSession

from chandlery.intervals import MINUTE
from chandlery.jobs import archives as archive_jobs
from chandlery.operators.audits import reconcile_minutes
from chandlery.plans.archives import filter_planned_archives
from chandlery.queries.common import (
    NOW,
    WINDOW,
    read,
    read_tables,
    create_scratch_store,
)
from chandlery.runtime import checkpointed
from chandlery.sources.archives import build_inventory, read_archives
from chandlery.store import Store, layout


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed archive with its name, whether it is readable, and its contents."""
    return build_inventory(read(spark, data_dir, "candle_archives"))


def parse_archive_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid archives into typed minute candles, each with its source location."""
    return read_archives(read(spark, data_dir, "candle_archives")).candles()


def rejected_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archive lines that cannot be parsed into candles and return the quarantine table."""
    store = Store.scratch(spark)
    contents = read_archives(read(spark, data_dir, "candle_archives"))
    store.quarantine(
        layout.REJECTED_ARCHIVE_LINES,
        checkpointed(contents.rejected_lines("received_at")),
    )
    return store.table(layout.REJECTED_ARCHIVE_LINES).read().drop("received_at")


def archive_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, parsed candle count and time range of each archived file."""
    return read_archives(read(spark, data_dir, "candle_archives")).member_stats()


def archive_candle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candles in the planned archives per instrument and year, per instrument, and overall."""
    planned = filter_planned_archives(
        *read_tables(spark, data_dir, "instruments", "candle_archives"),
        WINDOW.start.year,
        NOW.year
    )
    return read_archives(planned).totals()


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived minute candles against the stored ones, by day."""
    archived = read_archives(read(spark, data_dir, "candle_archives")).latest_candles()
    return reconcile_minutes(archived, read(spark, data_dir, "candles"))


def load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the enabled instruments' archives and return all stored minute candles."""
    store = create_scratch_store(spark, data_dir, "instruments", "candles")
    archive_jobs.load_archives(
        store, read(spark, data_dir, "candle_archives"), WINDOW.start.year, NOW
    )
    return store.read_candles([MINUTE])
