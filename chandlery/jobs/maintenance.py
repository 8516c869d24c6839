"""Store maintenance jobs: schema migration, file compaction, and retention and archival of candle partitions."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import calendar_start, month_label
from chandlery.intervals import INTERVALS
from chandlery.jobs.dividends import dedupe_dividends
from chandlery.plans.window import years_before
from chandlery.runtime import run_concurrently
from chandlery.schemas import TIMESTAMP
from chandlery.store import Store, Table, layout
from chandlery.store.table import Partition

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def migrate(store: Store) -> None:
    """Migrate an empty store or any older one to the current schema. This is a no-op on an up-to-date store.

    Each step inspects the data to decide whether it is needed, so rerunning resumes an interrupted migration.
    """
    upgrade_schema(store)
    dedupe_dividends(store)


def upgrade_schema(store: Store) -> None:
    """Run the ``migrate`` steps every job needs (tables, columns, defaults and the view) without scanning history."""
    tables = [store.data_sources, store.instruments, *store.child_tables()]
    for table in tables:
        if added_columns := table.add_missing_columns():
            log.info("added the columns %s to %s", ", ".join(added_columns), table.name)
    store.recover()
    run_concurrently(store.spark, *[partial(_fill_defaults, table) for table in tables])
    store.create_view()


def summarise_months(candles: DataFrame) -> DataFrame:
    """Return one row per monthly partition, named ``candles_YYYY_MM``, with its time bounds and statistics."""
    month_start = F.col("month_start")
    monthly_stats = candles.groupBy(
        calendar_start(F.col("candle_time"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("candles"),
        F.count_distinct("figi").alias("instruments"),
        F.sum("volume").alias("total_volume"),
    )
    return monthly_stats.select(
        _partition_name(month_start),
        "month_start",
        F.add_months(month_start, 1).cast(TIMESTAMP).alias("next_month_start"),
        "candles",
        "instruments",
        "total_volume",
    )


def drop_expired_months(store: Store, now: datetime, years: int = 5) -> list[int]:
    """Drop candle partitions entirely older than the retention period of ``years`` and return their months as YYYYMM.

    This applies to both live and archived candles, and to the bars derived from them.
    """
    if years < 0:
        raise ValueError("the number of years to keep cannot be negative")
    store.recover()
    cutoff, dropped = years_before(now, years), set()
    for table in store.existing(*map(layout.derived_bars, INTERVALS)):
        table.drop(_partitions_before(table, cutoff))
    for table in store.candle_tables():
        expired = _partitions_before(table, cutoff)
        table.drop(expired)
        dropped |= expired
    return _partition_months(dropped)


def archive_months(store: Store, before: datetime) -> list[int]:
    """Move complete months of candles earlier than ``before`` to ``candles_archive`` and return them as YYYYMM.

    A month is removed from the live table only after it is archived, so retries neither duplicate nor lose
    data. Archived candles still count as stored: loads resume after them and apply corrections in the archive.
    """
    store.finish_interrupted_writes()
    partitions = _partitions_before(store.candles, before)
    store.move_to_archive(partitions)
    return _partition_months(partitions)


def summarise_files(table: Table) -> DataFrame:
    """Return the number of ``rows``, ``files`` and ``bytes`` in each partition of a table."""
    by_file = table.scan().groupBy(
        *table.partition_names, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        by_file.count()
        .groupBy(*table.partition_names)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def compact(
    store: Store, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, set[Partition]]:
    """Compact partitions that have too many files for their size and return them by table. Rows are unchanged."""
    store.recover()
    return {
        table.spec.name: _compact_table(table, target_file_bytes)
        for table in store.child_tables()
    }


def _compact_table(table: Table, target_file_bytes: int) -> set[Partition]:
    target_files = F.ceil(F.col("bytes") / target_file_bytes)
    compacted = set()
    # Compacted files compress better, so another pass may reduce the file count further.
    while (
        rows := summarise_files(table)
        .where(F.col("files") > target_files)
        .select(*table.partition_names, target_files)
        .collect()
    ):
        file_counts = {row[:-1]: row[-1] for row in rows}
        table.overwrite_as_files(
            table.read(table.within(file_counts)),
            file_counts,
            sum(file_counts.values()),
        )
        compacted |= file_counts.keys()
    return compacted


def _fill_defaults(table: Table) -> None:
    defaults = dict(table.spec.defaults)
    if (
        defaults
        and not table.read(
            F.expr(" OR ".join(f"{name} IS NULL" for name in defaults))
        ).isEmpty()
    ):
        table.overwrite(table.read().fillna(defaults))


def _partition_name(month_start: Column) -> Column:
    return F.concat(F.lit("candles_"), month_label(month_start, "_")).alias(
        "partition_name"
    )


def _partitions_before(table: Table, cutoff: datetime) -> set[Partition]:
    return {
        partition
        for partition in table.partitions()
        if partition[0] < layout.month_number(cutoff)
    }


def _partition_months(partitions: set[Partition]) -> list[int]:
    return sorted({partition[0] for partition in partitions})
