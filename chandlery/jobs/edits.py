"""Jobs that cascade instrument deletes and renames to candles and dividends.

Both jobs update the instrument table last, and rewrite only the partitions that contain an affected FIGI.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.edits import (
    get_figis_to_delete,
    validate_renames,
    with_renamed_figis,
)
from chandlery.operators.joins import skew_safe_join
from chandlery.runtime import checkpointed, run_concurrently
from chandlery.store import Store, Table, layout

log = logging.getLogger(__name__)


def cascade_delete(store: Store, edits: DataFrame) -> None:
    """Delete the instruments listed in ``'delete'`` requests, along with all rows that reference them.

    Child rows are deleted before their instrument, so a retry after an interruption can find any remaining rows.
    """
    store.recover()
    figis_to_delete = checkpointed(get_figis_to_delete(edits, store.instruments.read()))
    _cascade_change(
        store,
        figis_to_delete,
        lambda df: skew_safe_join(df, figis_to_delete, ["figi"], "anti"),
    )


def cascade_rename(store: Store, edits: DataFrame) -> DataFrame:
    """Apply unprocessed ``'rename'`` requests and return all rejected requests with their ``refusal`` reason.

    ``rename_log`` is a write-ahead log: decisions are recorded before any table changes. A retry therefore
    completes interrupted renames instead of rejecting them because their new FIGIs are already in use.
    """
    store.recover()
    rename_log = store.table(layout.RENAME_LOG)
    if rename_log.partitions():
        _apply_pending_renames(store, rename_log)
        edits = edits.join(rename_log.read(), "edit_id", "anti")

    decisions = validate_renames(
        edits,
        store.instruments.read(),
        [table.read() for table in store.child_tables()],
    )
    rename_log.overwrite(
        rename_log.read().unionByName(
            decisions.withColumn("pending", F.col("refusal").isNull())
        )
    )
    _apply_pending_renames(store, rename_log)

    rejected = rename_log.read(F.col("refusal").isNotNull()).drop("pending")
    log.info("refused renames: %s", dict(rejected.groupBy("refusal").count().collect()))
    return rejected


def _apply_pending_renames(store: Store, rename_log: Table) -> None:
    pending = rename_log.read(F.col("pending"))
    if not pending.isEmpty():
        _cascade_change(
            store, pending.select("figi"), lambda df: with_renamed_figis(df, pending)
        )
        rename_log.overwrite(rename_log.read().withColumn("pending", F.lit(False)))


def _cascade_change(
    store: Store, figis: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    def rewrite_partitions(table: Table) -> None:
        figi_partitions = table.scan().select("figi", *table.partition_names).distinct()
        affected = figi_partitions.join(figis, "figi", "semi").drop("figi").distinct()
        if partitions := {tuple(row) for row in affected.collect()}:
            table.replace(partitions, transform(table.read(table.within(partitions))))

    run_concurrently(
        store.spark,
        *[partial(rewrite_partitions, table) for table in store.child_tables()],
    )
    rewrite_partitions(store.instruments)
