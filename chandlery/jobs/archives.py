"""Backfill minute candles from yearly zip archives."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.intervals import MINUTE
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.keys import first_per_key
from chandlery.operators.tasks import repartition_by_row_count
from chandlery.plans.archives import filter_planned_archives
from chandlery.runtime import run_concurrently
from chandlery.sources.archives import ArchiveContents, read_archives, with_name_parts
from chandlery.store import Store, layout, run_name
from chandlery.store.history import prepare_candle_upsert

log = logging.getLogger(__name__)


def load_archives(
    store: Store, archives: DataFrame, start_year: int, now: datetime
) -> DataFrame:
    """Load archives for enabled, trading instruments from ``start_year`` (or their IPO, if later) to the current year.

    ``archives`` is the ``candle_archives`` feed or the output of ``read_zip_folder``.
    Returns the number of candles read per instrument and year, per instrument and in total.
    """
    if start_year > now.year:
        raise ValueError(f"the start year {start_year} lies after the current one")
    store.recover()
    planned_archives = filter_planned_archives(
        store.instruments.read(), archives, start_year, now.year
    )
    totals = save_archives(
        store, archives, planned_archives, now, run_name("archives", now)
    )
    grand_total = totals.where(F.col("level") == "total").first()
    log.info(
        "read %d candles from %d archives", grand_total.candles, grand_total.archives
    )
    return totals


def save_archives(
    store: Store,
    all_archives: DataFrame,
    selected_archives: DataFrame,
    now: datetime,
    run_id: str,
    by_delivery: bool = False,
) -> DataFrame:
    """Extract ``selected_archives`` (a subset of ``all_archives``) once and upsert the candles of known instruments.

    Invalid lines are quarantined in ``rejected_archive_lines`` and invalid archives in ``rejected_archives``, with
    reason ``corrupt``, ``misnamed`` or ``unknown figi``, in that order of precedence. Returns the totals, which are
    also recorded in ``archive_totals``.
    """
    figis = store.instruments.read().select("figi")
    contents = read_archives(selected_archives).checkpointed()
    matched_contents = ArchiveContents(
        skew_safe_join(contents.entries, figis, ["figi"], "semi")
    )
    candle_keys = matched_contents.candles().withColumn(
        "interval_type", F.lit(MINUTE.code)
    )
    minute_candles = ArchiveContents(
        repartition_by_row_count(matched_contents.entries, "candle_time", "figi")
    ).to_candles(now)

    corrupt = contents.corrupt_archives()
    unmatched = skew_safe_join(with_name_parts(all_archives), figis, ["figi"], "anti")
    unmatched = unmatched.withColumn(
        "reason", F.when(F.isnull("figi"), "misnamed").otherwise("unknown figi")
    )
    rejected = first_per_key(
        corrupt.union(unmatched.select(*corrupt.columns)), ["archive_id"], ["reason"]
    )
    *_, totals = run_concurrently(
        store.spark,
        lambda: prepare_candle_upsert(
            store, minute_candles, by_delivery, candle_keys
        ).commit(),
        lambda: store.quarantine(layout.REJECTED_ARCHIVES, rejected),
        lambda: store.quarantine(
            layout.REJECTED_ARCHIVE_LINES, contents.rejected_lines("received_at")
        ),
        lambda: store.record("archive_totals", run_id, matched_contents.totals()),
    )
    return totals
