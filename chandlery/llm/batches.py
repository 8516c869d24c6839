"""Helpers for applying Python functions to a text column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Sequence],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one ``return_type`` value per UTF-8 text.

    Each call receives about 1 MB of texts, or more if one is long, as texts are never split. Nulls are passed as empty.
    """
    limit_arrow_batches(SparkSession.active())

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.array(func(chunk), return_type)
            for texts in batches
            for chunk in _iter_slices(texts)
        )
        release_memory()

    utf8 = F.coalesce(text, F.lit("")).cast("binary")
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer re-evaluating it per reference.
    return F.arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        utf8
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 1 MB, unless the session already has a limit configured.

    Spark's default lets a batch of texts grow to tens of megabytes. Each task holds several off-heap copies,
    which count against the executor's memory overhead. The limit does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for scalar in texts:
        if chunk_bytes >= _SLICE_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(scalar.as_py())
        chunk_bytes += len(chunk[-1])
    yield chunk


def column_to_numpy(batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a numeric column with no nulls to a NumPy array."""
    return batch.column(name).to_numpy()
