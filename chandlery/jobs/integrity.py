"""Referential integrity job that quarantines rows referencing a missing instrument or data source."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.operators.audits import (
    find_rows_without_data_source,
    find_rows_without_instrument,
)
from chandlery.operators.keys import union_all
from chandlery.runtime import run_concurrently
from chandlery.store import Store, run_name


def quarantine_orphans(
    store: Store,
    instruments: DataFrame,
    data_sources: DataFrame,
    child_tables: Mapping[str, DataFrame],
    now: datetime,
) -> DataFrame:
    """Copy orphan rows from ``instruments`` and each of the ``child_tables`` to ``orphan_<name>`` tables in the store.

    The inputs are not modified. Returns the ``orphan_rows`` count per table and ``missing_key``.
    """

    def write_orphans(name: str) -> DataFrame:
        if name in child_tables:
            orphans = find_rows_without_instrument(child_tables[name], instruments)
        else:
            orphans = find_rows_without_data_source(instruments, data_sources)
        written = store.record(f"orphan_{name}", run_name("integrity", now), orphans)
        return written.select(F.lit(name).alias("table_name"), "missing_key")

    store.finish_interrupted_writes()
    keys = run_concurrently(
        store.spark,
        *[partial(write_orphans, name) for name in ("instruments", *child_tables)],
    )
    return (
        union_all(keys)
        .groupBy("table_name", "missing_key")
        .agg(F.count("*").alias("orphan_rows"))
    )
