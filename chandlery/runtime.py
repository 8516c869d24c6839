"""Spark session configuration and the shared directory for checkpoints and scratch data."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, small jobs are dominated by per-file overhead rather than row count. List directories on
# the driver instead of launching a job, and keep partitions small so that even small shuffles use every core.
_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# Input split size that gives each task a few hundred thousand candles.
SPLIT_BYTES = "12m"

# Without this lock, threads switching readers concurrently could restore each other's settings.
_READER_SWITCH_LOCK = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with ``local_cores`` cores, or use the master set by spark-submit.

    The library works with any session; these settings do not affect results.
    """
    builder = SparkSession.builder.appName("chandlery").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config(
            map={**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting. Streaming queries started inside the block keep the override."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size. Threads sharing a session must run inside the same block.

    A task buffers all its input rows when it sorts them or shuffles them to more than 200 partitions,
    and Spark's default 128 MB split holds many millions of compressed candles.
    """
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", SPLIT_BYTES),
        session_setting(spark, "spark.sql.files.openCostInBytes", "256k"),
    ):
        yield


@contextmanager
def even_splits(spark: SparkSession, pieces: int) -> Iterator[None]:
    """Apply ``small_splits`` and divide each scan into at least ``pieces`` partitions of similar byte size."""
    with (
        small_splits(spark),
        session_setting(
            spark,
            "spark.sql.files.minPartitionNum",
            max(pieces, spark.sparkContext.defaultParallelism),
        ),
        # The estimated open cost of small files would otherwise inflate the split size for large files.
        session_setting(spark, "spark.sql.files.openCostInBytes", "32k"),
    ):
        yield


@contextmanager
def counts_from_footers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable aggregate pushdown, so Parquet files read by path are counted without scanning rows."""
    with (
        _READER_SWITCH_LOCK,
        session_setting(spark, "spark.sql.sources.useV1SourceList", ""),
        session_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        small_splits(spark),
    ):
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chandlery-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(label: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"chandlery_{label}_{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory.

    The result survives executor loss and is unaffected by later changes to its source tables.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently; return their results in order, or raise the first error."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
