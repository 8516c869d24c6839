"""Helpers for writing a stream to a store in micro-batches.

Corrections can arrive years late, so no watermark could safely evict a key. State of that size is kept in
the store's partitioned tables instead of Spark's state store. The checkpoint tracks which files have been
processed. After a restart the last batch may be replayed, which is safe because every write is idempotent.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chandlery.runtime import get_checkpoint_dir, unique_name
from chandlery.sources.landing import LandingZone
from chandlery.store import Store


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch of ``stream_df`` and its run ID.

    ``every`` is the trigger interval, such as ``'2 minutes'``. Without it, the query stops once all
    available files are processed. Restarting with the same ``name`` processes only new files.
    """
    store.recover()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{store.database}_{name}")
        .outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .start()
    )


def replay(landing: LandingZone, name: str, batches: int = 3) -> DataFrame:
    """Replay a landed feed as a stream of approximately ``batches`` micro-batches.

    A feed with enough files is streamed in place. Spark cannot split a file across micro-batches, so a feed
    with too few is first repartitioned into more files under the shared checkpoint directory.
    """
    spark, feed_df = landing.spark, landing.read(name)
    if len(feed_df.inputFiles()) < batches:
        landing = LandingZone(
            spark, f"{get_checkpoint_dir(spark)}/{unique_name('replay')}"
        )
        delivery_id_col = feed_df.columns[0]
        feed_df.repartition(
            batches * spark.sparkContext.defaultParallelism, delivery_id_col
        ).write.parquet(landing.path(name))
    return landing.stream(
        name, math.ceil(len(landing.read(name).inputFiles()) / batches)
    )
