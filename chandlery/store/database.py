"""Manage a store's data tables, instrument view, quarantine tables and report tables."""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery import files
from chandlery.functions.literals import is_one_of, sql_literal
from chandlery.functions.times import at
from chandlery.intervals import INTERVALS, Interval, has_interval
from chandlery.operators.universe import INSTRUMENT_VIEW
from chandlery.runtime import (
    run_concurrently,
    get_checkpoint_dir,
    small_splits,
    unique_name,
)
from chandlery.store import layout
from chandlery.store.table import Partition, Table, attach_partitions
from chandlery.store.upsert import replace_rows, upsert

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Store:
    """The tables under one root folder, registered as a database so that they can be queried with SQL.

    Tables are created on first use. Only one job may write to a store at a time, and it must call
    ``recover`` before reading.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str, external: bool
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and underscores, unlike {database!r}"
            )
        self.spark = spark
        self.database = database
        self.location = str(location).rstrip("/")
        self._external = external
        self._is_writer = False
        self._tables: dict[str, Table] = {}

        # By default, partition discovery runs one task for each of thousands of partitions after every write.
        if spark.conf.get(_LISTING_TASKS, None) is None:
            spark.conf.set(_LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)

        location_literal = sql_literal(self.location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {location_literal} LOCATION {location_literal}"
        )

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str = "market"
    ) -> "Store":
        """Open the store at ``location``, a folder shared by all executors. It may be empty or not exist yet."""
        store = cls(
            spark, database, files.qualify_path(spark, str(location)), external=True
        )
        if spark.catalog.getDatabase(database).description != store.location:
            raise ValueError(
                f"the database {database!r} already stands for another folder; choose another name"
            )
        return store

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared checkpoint folder, for testing a job on a copy of the data."""
        name = unique_name("store")
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}", external=False)

    def table(self, spec: layout.TableSpec) -> Table:
        """Get or create the table described by ``spec``."""
        if spec.name not in self._tables or self._tables[spec.name].spec != spec:
            table = Table(
                self.spark, self.database, self.location, spec, self._external
            )
            table.create_if_missing()
            if self._is_writer:
                table.finish_interrupted_overwrite()
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def existing(self, *specs: layout.TableSpec) -> list[Table]:
        """Return the tables in ``specs`` that already exist, including those created in earlier sessions."""
        return [
            self.table(spec)
            for spec in specs
            if files.is_folder(self.spark, f"{self.location}/{spec.name}")
        ]

    def finish_interrupted_writes(self) -> None:
        """Complete overwrites left by a killed application: immediately for open tables, otherwise on first use."""
        self._is_writer = True
        if files.glob(self.spark, f"{self.location}/*/.spark-staging-*/_SUCCESS"):
            for table in self._tables.values():
                table.finish_interrupted_overwrite()

    def recover(self) -> None:
        """Complete interrupted writes and move any misplaced candles to their correct partitions."""
        self.finish_interrupted_writes()
        if files.glob(self.spark, f"{self.location}/*/month=*/grain=minute"):
            for table in self.candle_tables():
                if monthly_partitions := {
                    partition
                    for partition in table.partitions()
                    if partition[1] == "minute"
                }:
                    table.replace(
                        monthly_partitions, table.read(table.within(monthly_partitions))
                    )
        if cutoff_month := self._last_archived_month():
            self.move_to_archive(
                {
                    partition
                    for partition in self.candles.partitions()
                    if partition[0] <= cutoff_month
                }
            )

    @property
    def data_sources(self) -> Table:
        return self.table(layout.DATA_SOURCES)

    @property
    def instruments(self) -> Table:
        return self.table(layout.INSTRUMENTS)

    @property
    def candles(self) -> Table:
        return self.table(layout.CANDLES)

    @property
    def dividends(self) -> Table:
        return self.table(layout.DIVIDENDS)

    def child_tables(self) -> list[Table]:
        """Return the tables that reference instruments: candles, dividends, and any archive or derived bars."""
        bar_specs = [
            make_spec(interval)
            for make_spec in (layout.derived_bars, layout.stale_bars)
            for interval in INTERVALS
        ]
        return [*self.candle_tables(), self.dividends, *self.existing(*bar_specs)]

    def candle_tables(self) -> list[Table]:
        """Return the archive table, if it exists, and the live candle table."""
        return [*self.existing(layout.CANDLES_ARCHIVE), self.candles]

    def candle_homes(self) -> list[tuple[Table, Column]]:
        """Return (target table, routing predicate) pairs for writing candles, with the archive first."""
        if cutoff_month := self._last_archived_month():
            is_archived = (
                F.expr(layout.by_month("candle_time").expression) <= cutoff_month
            )
            return [
                (self.table(layout.CANDLES_ARCHIVE), is_archived),
                (self.candles, ~is_archived),
            ]
        return [(self.candles, F.lit(True))]

    def move_to_archive(self, partitions: Collection[Partition]) -> None:
        """Merge live candle partitions into the archive, dropping them only after the merge succeeds.

        Partitions not yet in the archive are copied as is, without a comparison or a shuffle.
        """
        if partitions:
            live = self.candles
            archive = self.table(layout.CANDLES_ARCHIVE)
            overlapping_partitions = archive.partitions().intersection(partitions)
            if overlapping_partitions:
                upsert(
                    archive,
                    live.read(live.within(overlapping_partitions)),
                    keep=["created_at"],
                )
            if new_partitions := set(partitions) - overlapping_partitions:
                archive.overwrite(
                    live.read(F.lit(False)),
                    None,
                    live.read(live.within(new_partitions)),
                )
            live.drop(partitions)

    def read_candles(
        self,
        intervals: Sequence[Interval] = (),
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read live and archived candles with optional interval and inclusive time filters, pruning partitions."""
        predicate = F.lit(True)
        if intervals:
            grains = sorted({layout.grain_of(interval) for interval in intervals})
            predicate &= is_one_of(
                "substring_index(grain, '-', 1)", grains
            ) & has_interval(*intervals)
        if since:
            predicate &= (F.col("month") >= layout.month_number(since)) & (
                F.col("candle_time") >= at(since)
            )
        if until:
            predicate &= (F.col("month") <= layout.month_number(until)) & (
                F.col("candle_time") <= at(until)
            )
        return self._read_candles(predicate)

    def read_candle_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read live and archived candles from the given partitions."""
        return self._read_candles(self.candles.within(partitions))

    def read_dividends(self) -> DataFrame:
        """Read all stored dividends."""
        return self.dividends.read().drop("delivery")

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Import exported tables, keyed by name, overwriting each partition present in the input.

        Unlike a regular load, an import does not propagate to derived bars, so rebuild them afterwards.
        """

        def write_table(table: Table, df: DataFrame) -> None:
            table.overwrite(df, None if table.spec.is_whole else table.sizes_of(df))

        self.finish_interrupted_writes()
        targets = {name: self.table(layout.CORE_TABLES[name]) for name in tables}
        with small_splits(self.spark):
            run_concurrently(
                self.spark,
                *[
                    partial(write_table, targets[name], df)
                    for name, df in tables.items()
                ],
            )

    def create_view(self) -> None:
        """Create or replace ``instrument_view`` in the store's database."""
        query = INSTRUMENT_VIEW.format(
            instruments=self.instruments.name, data_sources=self.data_sources.name
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.instrument_view AS {query}"
        )

    def register_all(self) -> None:
        """Register all of the store's tables and its view, for sessions without a persistent catalog."""
        for spec in layout.CORE_TABLES.values():
            self.table(spec)
        self.create_view()
        for name in self._folders():
            table = f"{self.database}.{name}"
            folder = f"{self.location}/{name}"
            if files.glob(
                self.spark, f"{folder}/*=*"
            ) and not self.spark.catalog.tableExists(table):
                self.spark.catalog.createTable(
                    table, folder, "parquet", partitionOverwriteMode="dynamic"
                )
                attach_partitions(self.spark, table, folder)

    def record(self, name: str, run: str, rows: DataFrame) -> DataFrame:
        """Write or overwrite the ``run`` partition of the report table ``name``, and return the written rows."""
        table = self.table(layout.report_table_spec(name, rows.schema))
        existing_partitions = (
            {(run,)}
            if files.is_folder(self.spark, f"{table.location}/run={run}")
            else set()
        )
        table.replace(existing_partitions, rows.withColumn("run", F.lit(run)))
        return table.read(F.col("run") == run)

    def quarantine(self, spec: layout.TableSpec, rows: DataFrame) -> None:
        """Upsert rejected ``rows`` into quarantine, keeping one row per delivery across runs with its latest reason."""
        table = self.table(spec)
        rows = rows.select(*spec.schema.names)
        partition_sizes = table.sizes_of(rows)
        if partition_sizes and partition_sizes.keys() & table.partitions():
            rows = rows.subtract(table.read(table.within(partition_sizes)))
            partition_sizes = table.sizes_of(rows)
        replace_rows(table, rows, partition_sizes)

    def _read_candles(self, predicate: Column) -> DataFrame:
        df = self.candles.read(predicate)
        for archive in self.existing(layout.CANDLES_ARCHIVE):
            archived_df = archive.read(predicate)
            if (
                overlapping_partitions := archive.partitions()
                & self.candles.partitions()
            ):
                archived_df = archived_df.join(
                    self.candles.read(archive.within(overlapping_partitions)),
                    list(archive.spec.key),
                    "anti",
                )
            df = df.unionByName(archived_df)
        return df.drop("delivery")

    def _last_archived_month(self) -> int | None:
        months = [
            month
            for archive in self.existing(layout.CANDLES_ARCHIVE)
            for month, _ in archive.partitions()
        ]
        return max(months, default=None)

    def _folders(self) -> set[str]:
        names = (
            path.rpartition("/")[2]
            for path in files.glob(self.spark, f"{self.location}/*")
        )
        return {name for name in names if name.isidentifier()}


def run_name(job: str, now: datetime) -> str:
    """Return the run identifier used in report tables, such as ``archives-20250115T120000``."""
    return f"{job}-{now:%Y%m%dT%H%M%S}"
