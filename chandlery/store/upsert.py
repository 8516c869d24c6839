"""Keyed upserts into Parquet tables, which do not support MERGE.

Cost scales with the incoming data rather than the table size. Only partitions with incoming rows are read;
unchanged partitions are skipped, and the rest are rewritten together in a single staged overwrite.
In a large partition, only rows that may match an incoming key are shuffled; the rest are copied without a shuffle.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chandlery.functions.literals import is_one_of
from chandlery.operators.joins import split_by_bloom_filter
from chandlery.operators.keys import last_per_key, reorder_sort_keys, union_all
from chandlery.runtime import checkpointed, run_concurrently
from chandlery.store.layout import SINGLE_PARTITION
from chandlery.store.table import Partition, PartitionSizes, Table

log = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
# Same values as the stored row, but from a newer delivery, which is recorded so that older ones cannot overwrite it.
CONFIRMED = "confirmed"
UNCHANGED = "unchanged"

# Maximum number of incoming figis to list in the filter on the stored rows.
MAX_LISTED_FIGIS = 500

# A partition averaging fewer passthrough rows per file than this is fully shuffled, which compacts its files.
LEAST_COPIED_ROWS = 5_000


@dataclass(frozen=True)
class Upsert:
    """An upsert that has been prepared but not yet committed.

    ``compared`` holds the ``outcomes``, plus the stored candidate rows that did not match, with a null outcome.
    ``others`` holds the remaining stored rows, which cannot match any incoming row.
    ``touched`` holds the partitions with incoming rows, and ``occupied`` the subset that already exists.
    """

    table: Table
    compared: DataFrame
    others: DataFrame | None
    touched: PartitionSizes
    occupied: Collection[Partition]

    @property
    def outcomes(self) -> DataFrame:
        """Each incoming row as it would be stored, with its partition columns and ``outcome``."""
        return self.compared.where("outcome IS NOT NULL").drop("_staying")

    @property
    def written(self) -> Collection[Partition]:
        """The partitions that ``commit`` writes to, or a slight superset."""
        return (self._changed if self.occupied else self.touched).keys()

    def preview(self) -> DataFrame:
        """Return the rows that the changed partitions will contain after the commit."""
        return self._merged(self._changed) if self.occupied else self.outcomes

    def commit(self) -> None:
        """Write all changes at once, so that an interruption leaves no gap before the latest row of a series."""
        to_write = self._changed if self.occupied else self.touched
        if self.occupied and to_write:
            to_copy = {
                part
                for part, stats in to_write.items()
                if stats.others >= max(stats.files, 1) * LEAST_COPIED_ROWS
            }
            sizes = {
                part: stats.compared + (0 if part in to_copy else stats.others)
                for part, stats in to_write.items()
            }
            passthrough_df = self._others_in(to_copy) if to_copy else None
            scan_row_count = sum(to_write[part].rows for part in to_copy)
            self.table.overwrite(
                self._merged(to_write.keys() - to_copy),
                sizes,
                passthrough_df,
                scan_row_count,
            )
        elif to_write:
            self.table.overwrite(self.outcomes, to_write)
        log.info("%s: wrote %d partitions", self.table.name, len(to_write))

    @cached_property
    def _changed(self) -> dict[Partition, Row]:
        """Counts per changed partition: existing ``rows`` and ``files``, and rows in ``compared`` and ``others``."""
        partition_cols = self.table.partition_names
        outcome = F.col("outcome")
        summary_df = self.compared.groupBy(*partition_cols).agg(
            F.count_if(outcome != UNCHANGED).alias("changes"),
            F.count("*").alias("compared"),
            F.count_if(~outcome.eqNullSafe(INSERTED)).alias("stored"),
        )
        changed = {
            row[: len(partition_cols)]: row
            for row in summary_df.collect()
            if row.changes
        }
        stored_counts = self.table.rows_and_files(changed.keys() & self.occupied)
        stats = {}
        for part, row in changed.items():
            row_count, file_count = stored_counts.get(part, (0, 0))
            stats[part] = Row(
                rows=row_count,
                files=file_count,
                compared=row.compared,
                others=row_count - row.stored,
            )
        return stats

    def _merged(self, full_partitions: Collection[Partition]) -> DataFrame:
        """Return the merged ``compared`` rows of the changed partitions, plus the ``others`` in ``full_partitions``."""
        spec, compared_df = self.table.spec, self.compared
        if unchanged := self.touched.keys() - self._changed.keys():
            compared_df = compared_df.where(~self.table.within(unchanged))
        select_exprs = [
            (
                name
                if name in spec.key
                else f"if(_staying IS NULL, {name}, _staying.{name}) AS {name}"
            )
            for name in spec.schema.names
        ]
        return compared_df.selectExpr(*select_exprs).union(
            self._others_in(full_partitions)
        )

    def _others_in(self, partitions: Collection[Partition]) -> DataFrame:
        return self.others.where(self.table.within(partitions)).selectExpr(
            *self.table.spec.schema.names
        )


def prepare_upsert(
    table: Table,
    incoming_df: DataFrame,
    keep: Sequence[str] = (),
    by_delivery: bool = False,
    keys: DataFrame | None = None,
    candidate_keys: DataFrame | None = None,
) -> Upsert:
    """Compare ``incoming_df`` with the stored rows. It must have one row per key and must not be read from ``table``.

    An incoming row overwrites the stored row, nulls included, except for the columns in ``keep``. With
    ``by_delivery``, it does so only if its ``delivery`` is newer, so batches may arrive out of order.
    Pass ``keys`` if the incoming keys, or a superset, are cheaper to compute from another DataFrame.
    If only a few stored keys can match, pass them, or a superset, as ``candidate_keys``.
    """
    if table.spec.is_whole:
        affected = {SINGLE_PARTITION: 0}
        existing_affected = table.partitions()
    else:
        keys = (incoming_df if keys is None else keys).select(*table.spec.key).dropna()
        affected, existing = run_concurrently(
            table.spark, lambda: table.sizes_of(keys), table.partitions
        )
        existing_affected = affected.keys() & existing
    if not existing_affected:
        inserted_df = incoming_df.selectExpr(
            *table.spec.schema.names, f"'{INSERTED}' AS outcome"
        )
        return Upsert(
            table,
            table.with_partition_columns(inserted_df),
            None,
            affected,
            existing_affected,
        )
    lookup_keys, sizes = (
        (keys, affected)
        if candidate_keys is None
        else (candidate_keys, table.sizes_of(candidate_keys))
    )
    candidates_df, remaining_df = _split_match_candidates(
        table, lookup_keys, sum(sizes.values()), sizes.keys() & existing_affected
    )
    compared_df = checkpointed(
        table.with_partition_columns(
            _compare_with_stored(table, incoming_df, candidates_df, keep, by_delivery)
        )
    )
    return Upsert(table, compared_df, remaining_df, affected, existing_affected)


def upsert(
    table: Table,
    incoming_df: DataFrame,
    keep: Sequence[str] = (),
    by_delivery: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Prepare and commit an upsert, and return the ``outcome`` of each incoming row."""
    pending = prepare_upsert(table, incoming_df, keep, by_delivery, keys)
    pending.commit()
    return pending.outcomes


def merge_into_partitions(
    table: Table,
    incoming_df: DataFrame,
    partitions: Collection[Partition],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite ``partitions``, which must cover all incoming rows, in a single job. Intended for small derived tables.

    ``merge_fn`` receives the union of stored and incoming rows, flagged by ``is_new``, and returns one row per key.
    """
    if partitions:
        stored_df = table.read(table.within(partitions)).withColumn(
            "is_new", F.lit(False)
        )
        table.overwrite(
            merge_fn(
                union_all([incoming_df.withColumn("is_new", F.lit(True)), stored_df])
            )
        )


def replace_rows(
    table: Table, incoming_df: DataFrame, partitions: Collection[Partition]
) -> None:
    """Run ``merge_into_partitions`` with each incoming row replacing the stored row that has the same key."""
    merge_into_partitions(
        table,
        incoming_df,
        partitions,
        lambda df: last_per_key(df, table.spec.key, ["is_new"]),
    )


def _split_match_candidates(
    table: Table,
    keys: DataFrame | None,
    key_count: int,
    partitions: Collection[Partition],
) -> list[DataFrame]:
    """Split the stored rows into those in ``partitions`` that may match ``keys``, and all the rest.

    Backfilling a few instruments or correcting a few candles touches every month, and must not shuffle the full history.
    """
    if table.spec.is_whole:
        return [table.scan(), table.scan().where(F.lit(False))]
    figis = [
        row.figi for row in keys.select("figi").distinct().take(MAX_LISTED_FIGIS + 1)
    ]
    figi_filter = (
        is_one_of("figi", figis) if len(figis) <= MAX_LISTED_FIGIS else F.lit(True)
    )
    # Inside a join, a single IN list is much cheaper than the many OR clauses that `within` builds.
    partition_expr = " || '/' || ".join(
        f"string({column})" for column in table.partition_names
    )
    partition_filter = is_one_of(
        f"({partition_expr})",
        ["/".join(map(str, partition)) for partition in partitions],
    )
    candidates_df, remaining_df = split_by_bloom_filter(
        table.scan(), keys, key_count, figi_filter & partition_filter
    )
    return [candidates_df.where(table.within(partitions)), remaining_df]


def _compare_with_stored(
    table: Table,
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keep: Sequence[str],
    by_delivery: bool,
) -> DataFrame:
    columns = table.spec.schema.names
    join_keys = reorder_sort_keys(table.spec.key, table.spec.schema)
    value_cols = [name for name in columns if name not in join_keys]
    old_df = stored_df.selectExpr(
        *join_keys,
        "true AS is_stored",
        *[f"{name} AS old_{name}" for name in value_cols],
    )

    values_match = F.expr(
        " AND ".join(
            f"{name} <=> old_{name}"
            for name in value_cols
            if name not in (*keep, "delivery")
        )
    )
    outcome = F.when(F.col("is_incoming").isNull(), None).when(
        F.col("is_stored").isNull(), INSERTED
    )
    if by_delivery:
        outcome = outcome.when(F.col("old_delivery") >= F.col("delivery"), UNCHANGED)
    outcome = outcome.when(~values_match, UPDATED).otherwise(
        CONFIRMED if by_delivery else UNCHANGED
    )

    select_exprs = [
        f"if(is_stored, old_{name}, {name}) AS {name}" if name in keep else name
        for name in columns
    ]
    old_values = ", ".join(f"old_{name} AS {name}" for name in value_cols)
    retained_values = (
        f"if(outcome <> '{UNCHANGED}', NULL, struct({old_values})) AS _staying"
    )
    joined_df = incoming_df.withColumn("is_incoming", F.lit(True)).join(
        old_df, join_keys, "full"
    )
    return joined_df.withColumn("outcome", outcome).selectExpr(
        *select_exprs, "outcome", retained_values
    )
