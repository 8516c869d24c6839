"""A partitioned table in the Spark catalog."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from contextlib import nullcontext
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chandlery import files
from chandlery.functions.literals import sql_literal
from chandlery.runtime import counts_from_footers, even_splits, small_splits
from chandlery.schemas import TIMESTAMP
from chandlery.store.layout import TableSpec

Partition = tuple[int | str, ...]
PartitionSizes = Mapping[Partition, int]

# Bounds on the target rows per file. The target is chosen to keep all cores busy, and larger partitions are split.
# Each task sorts the rows it writes, so the upper bound also limits task memory.
LEAST_FILE_ROWS = 25_000
MOST_FILE_ROWS = 400_000

# Marker file for a directory that is no longer part of its table and that the store's owner may delete.
DROPPED_MARKER = "_DROPPED"
_RECOVERED_MARKER = "_RECOVERED"


class Table:
    """Partition-level reads and writes for a table. A partition is identified by the tuple of its partition values.

    An ``external`` table is stored in a directory owned by the caller. Dropping one of its partitions
    unregisters and marks the directory without deleting it. For managed tables, the Spark catalog deletes the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        spec: TableSpec,
        external: bool,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.location = f"{location}/{spec.name}"
        self.external = external
        self.partition_names = [column.name for column in spec.partitions]

    def create_if_missing(self) -> None:
        """Create the table if needed, and register any partitions that an earlier session left in its directory."""
        if self.spark.catalog.tableExists(self.name):
            return
        partition_ddl = ", ".join(
            f"{column.name} {column.type}" for column in self.spec.partitions
        )
        statement = (
            f"CREATE TABLE {self.name} ({self.spec.schema.toNullable().toDDL()}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY ({partition_ddl})"
        )
        if self.external:
            files.make_folder(self.spark, self.location)
            self.spark.sql(f"{statement} LOCATION {sql_literal(self.location)}")
            attach_partitions(self.spark, self.name, self.location)
        else:
            self.spark.sql(statement)

    def add_missing_columns(self) -> list[str]:
        """Add the spec columns that are missing from the catalog table, and return their names."""
        existing_columns = self.scan().columns
        missing = StructType(
            [field for field in self.spec.schema if field.name not in existing_columns]
        )
        if missing.fields:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})")
        return missing.names

    def scan(self) -> DataFrame:
        """Return all rows, including the partition columns."""
        return self.spark.table(self.name)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return rows without the partition columns; ``predicate`` may reference them for partition pruning."""
        df = self.scan() if predicate is None else self.scan().where(predicate)
        return df.selectExpr(*self.spec.schema.names)

    def partitions(self) -> set[Partition]:
        """Return the table's current partitions."""
        return {
            self._parse(row.partition)
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def with_partition_columns(self, rows: DataFrame) -> DataFrame:
        """Add the derived partition columns to ``rows``."""
        return rows.withColumns(
            {column.name: F.expr(column.expression) for column in self.spec.partitions}
        )

    def sizes_of(self, rows: DataFrame) -> PartitionSizes:
        """Count ``rows`` by target partition."""
        counts_df = (
            self.with_partition_columns(rows).groupBy(*self.partition_names).count()
        )
        return {row[:-1]: row[-1] for row in counts_df.collect()}

    def rows_and_files(
        self, partitions: Collection[Partition]
    ) -> dict[Partition, tuple[int, int]]:
        """Return the row and file counts of the non-empty ``partitions``, reading only metadata."""
        paths = self.scan().where(self.within(partitions)).inputFiles()
        folders = Counter(unquote(path).rpartition("/")[0] for path in paths)
        if not folders:
            return {}
        with counts_from_footers(self.spark):
            reader = self.spark.read.schema(self.scan().schema).option(
                "basePath", self.location
            )
            counts_df = (
                reader.parquet(*map(files.literal_pattern, folders))
                .groupBy(*self.partition_names)
                .count()
            )
            row_counts = {row[:-1]: row[-1] for row in counts_df.collect()}
        file_counts = {self._parse(folder): count for folder, count in folders.items()}
        return {
            partition: (count, file_counts[partition])
            for partition, count in row_counts.items()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a partition filter that matches exactly the given ``partitions``."""
        leading_name, *other_names = self.partition_names
        leading_values = defaultdict(list)
        for leading, *others in sorted(partitions):
            leading_values[tuple(others)].append(sql_literal(leading))
        predicates = [
            " AND ".join(
                [
                    f"{leading_name} IN ({', '.join(values)})",
                    *_equality_predicates(dict(zip(other_names, others))),
                ]
            )
            for others, values in leading_values.items()
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def overwrite(
        self,
        rows: DataFrame,
        sizes: PartitionSizes | None = None,
        passthrough_df: DataFrame | None = None,
        scan_row_count: int = 0,
    ) -> None:
        """Dynamically overwrite every partition present in ``rows``, which may be read from this same table.

        If the job fails, the table is unchanged. ``sizes``, even if approximate, are used to balance the write tasks.
        ``passthrough_df`` holds extra rows already partitioned into well-sized files, which are copied without a shuffle.
        If ``scan_row_count``, the total row count of those files, is given, copy tasks are sized like the other tasks.
        """
        total = sum(sizes.values()) if sizes else 0
        rows_per_file = self._file_rows(total)
        file_counts = {
            part: max(math.ceil(size / rows_per_file), 1)
            for part, size in (sizes or {}).items()
        }
        largest_first = sorted(
            file_counts.items(), key=lambda item: sizes[item[0]] / item[1], reverse=True
        )
        num_copy_tasks = math.ceil(scan_row_count / self._file_rows(scan_row_count))
        self.overwrite_as_files(
            rows,
            dict(largest_first),
            math.ceil(total / rows_per_file),
            passthrough_df,
            num_copy_tasks,
        )

    def overwrite_as_files(
        self,
        rows: DataFrame,
        file_counts: PartitionSizes,
        min_tasks: int,
        passthrough_df: DataFrame | None = None,
        num_copy_tasks: int = 0,
    ) -> None:
        """Like ``overwrite``, but write ``rows`` to at most ``file_counts`` files per partition. Used by all writes."""
        rows = self._spread(self._in_table_columns(rows), file_counts, min_tasks)
        split_context = nullcontext()
        if passthrough_df is not None:
            rows = rows.union(self._in_table_columns(passthrough_df))
            # A scan uses the config of the session that opened the table. In a stream, `rows` has a different session.
            scan_session = passthrough_df.sparkSession
            split_context = (
                even_splits(scan_session, num_copy_tasks)
                if num_copy_tasks
                else small_splits(scan_session)
            )
        with split_context:
            # Sort by key so that readers can skip most of a file using its Parquet statistics.
            rows.sortWithinPartitions(
                *self.partition_names, *self.spec.key
            ).write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def finish_interrupted_overwrite(self) -> None:
        """Complete an overwrite whose application was killed while Spark was committing the new partitions.

        In that case the staging directory has a ``_SUCCESS`` marker and holds the partitions not yet moved.
        """
        for success_marker in files.glob(
            self.spark, f"{self.location}/.spark-staging-*/_SUCCESS"
        ):
            staging_dir = success_marker.removesuffix("/_SUCCESS")
            if files.glob(self.spark, f"{staging_dir}/{_RECOVERED_MARKER}"):
                continue
            attach_partitions(self.spark, self.name, self.location)
            if staged_paths := files.glob(self.spark, f"{staging_dir}/*=*"):
                self.overwrite(
                    self.spark.read.schema(self.spec.schema).parquet(
                        *staged_paths, recursiveFileLookup=True
                    )
                )
            files.touch(self.spark, f"{staging_dir}/{_RECOVERED_MARKER}")

    def replace(self, partitions: Collection[Partition], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, dropping any that receive no rows."""
        sizes = self.sizes_of(rows) if partitions else {}
        self.overwrite(rows, sizes)
        self.drop(set(partitions) - sizes.keys())

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the table without reading or rewriting any data."""
        folders = [
            "/".join(map("{}={}".format, self.partition_names, partition))
            for partition in partitions
        ]
        if self.external:
            for folder in folders:
                files.touch(self.spark, f"{self.location}/{folder}/{DROPPED_MARKER}")
        _unregister_partitions(self.spark, self.name, folders)

    def dropped_folders(self) -> list[str]:
        """List the remaining directories of dropped partitions. The store's owner is responsible for deleting them."""
        return [
            f"{self.location}/{folder}"
            for folder in _list_dropped_folders(self.spark, self.location)
        ]

    def _file_rows(self, total: int) -> int:
        return min(
            max(
                total // (2 * self.spark.sparkContext.defaultParallelism),
                LEAST_FILE_ROWS,
            ),
            MOST_FILE_ROWS,
        )

    def _in_table_columns(self, rows: DataFrame) -> DataFrame:
        available_columns = {*rows.columns, *self.partition_names}
        select_exprs = [
            (
                field.name
                if field.name in available_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in self.scan().schema
        ]
        return self.with_partition_columns(rows).selectExpr(*select_exprs)

    def _spread(
        self, rows: DataFrame, file_counts: PartitionSizes, min_tasks: int
    ) -> DataFrame:
        """Repartition so that a small table partition becomes one file and a large one is split across tasks.

        Files are assigned to tasks round-robin. Hashing would cause skew, giving some tasks several large files and others none.
        """
        if self.spec.is_whole or not self.spec.key:
            return rows.hint("rebalance", *self.spec.key)
        if not file_counts:
            return rows.hint("rebalance", *self.partition_names)
        num_tasks = max(
            min(self.spark.sparkContext.defaultParallelism, len(file_counts)), min_tasks
        )
        counts = list(file_counts.values())
        if max(min_tasks, *counts) <= 1:
            return rows.repartition(num_tasks, *self.partition_names)
        columns = [*zip(*file_counts), counts, list(accumulate(counts[:-1], initial=0))]
        file_ranges_df = self.spark.createDataFrame(
            pa.table(columns, [*self.partition_names, "_files", "_first_file"])
        )
        # Bucket by series and day, which compresses well and still splits the largest series.
        bucket_keys = [
            F.to_date(name) if self.spec.schema[name].dataType == TIMESTAMP else name
            for name in self.spec.key
        ]
        file_index = F.col("_first_file") + F.pmod(F.xxhash64(*bucket_keys), "_files")
        task_id = F.pmod(
            F.coalesce(file_index, F.xxhash64(*self.partition_names)), F.lit(num_tasks)
        ).cast("int")
        assigned_df = rows.join(
            F.broadcast(file_ranges_df), self.partition_names, "left"
        ).select(*rows.columns, task_id.alias("_task"))
        return assigned_df.repartitionById(num_tasks, "_task").drop("_task")

    def _parse(self, folder: str) -> Partition:
        values = _parse_partition_path(folder)
        return tuple(
            (int if column.type == "int" else str)(values[column.name])
            for column in self.spec.partitions
        )


def attach_partitions(spark: SparkSession, table: str, location: str) -> None:
    """Register the partitions found in an external table's directory, except those marked as dropped."""
    spark.catalog.recoverPartitions(table)
    _unregister_partitions(spark, table, _list_dropped_folders(spark, location))


def _equality_predicates(values: Mapping[str, int | str]) -> list[str]:
    return [f"{name} = {sql_literal(value)}" for name, value in values.items()]


def _parse_partition_path(folder: str) -> dict[str, str]:
    """The values in a partition's folder name, such as ``month=202401/grain=daily``."""
    return {
        name: unquote(value)
        for name, _, value in (segment.partition("=") for segment in folder.split("/"))
    }


def _list_dropped_folders(spark: SparkSession, location: str) -> list[str]:
    marker_paths = files.glob(spark, f"{location}/{{*,*/*}}/{DROPPED_MARKER}")
    return [
        path.removeprefix(f"{location}/").removesuffix(f"/{DROPPED_MARKER}")
        for path in marker_paths
    ]


def _unregister_partitions(
    spark: SparkSession, table: str, folders: Collection[str]
) -> None:
    if folders:
        specs = [
            f"PARTITION ({', '.join(_equality_predicates(_parse_partition_path(folder)))})"
            for folder in folders
        ]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
