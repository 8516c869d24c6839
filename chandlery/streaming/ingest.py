"""Streaming ingestion of feeds into the store, as an alternative to scheduled batch runs.

Each stored row records its source delivery, and only a later delivery overwrites it. The result is therefore
independent of batch boundaries, batch order and duplicate rows. New rows get ``now`` as their ``created_at``,
defaulting to the batch's processing time. ``every`` is the trigger interval; see ``batches.start``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chandlery.jobs.archives import save_archives
from chandlery.jobs.candles import upsert_candles
from chandlery.jobs.dividends import dedupe_dividends, save_dividends
from chandlery.operators.dividends import validate_dividends
from chandlery.plans.window import utc_now
from chandlery.sources.landing import read_empty_zip_files, stream_zip_folder
from chandlery.store import Store
from chandlery.streaming import batches


def stream_candles(
    store: Store, feed: DataFrame, now: datetime | None = None, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming candles for known instruments; invalid rows go to ``rejected_candles``."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        upsert_candles(store, batch_df, now or utc_now(), by_delivery=True)

    return batches.start(store, "candles", feed, process_batch, every)


def stream_dividends(
    store: Store, feed: DataFrame, now: datetime | None = None, every: str | None = None
) -> StreamingQuery:
    """Upsert arriving announcements and revisions of payments; unusable rows go to ``rejected_dividends``."""
    dedupe_dividends(store)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        validation_result = validate_dividends(batch_df, store.instruments.read())
        save_dividends(store, validation_result, now or utc_now(), by_delivery=True)

    return batches.start(store, "dividends", feed, process_batch, every)


def stream_archives(
    store: Store,
    archives: DataFrame,
    now: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming archives for any year and any known instrument, enabled or not."""

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        save_archives(
            store, batch_df, batch_df, now or utc_now(), run_id, by_delivery=True
        )

    return batches.start(store, "archives", archives, process_batch, every)


def stream_zip_files(
    store: Store,
    folder: str,
    now: datetime | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``stream_archives``, but for raw zip files landing in ``folder``. Empty files are reported as corrupt."""

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        archives_df = batch_df.union(
            read_empty_zip_files(batch_df.sparkSession, folder)
        )
        save_archives(
            store, archives_df, archives_df, now or utc_now(), run_id, by_delivery=True
        )

    return batches.start(
        store,
        "archives",
        stream_zip_folder(store.spark, folder, files_per_batch),
        process_batch,
        every,
    )
