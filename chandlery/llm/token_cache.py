"""Per-word cache of token ids, which avoids re-encoding the words that a corpus repeats.

The cache is a direct-mapped NumPy table, so lookups are vectorised over a whole batch and memory use is fixed.
Each row stores the word itself, not a hash, and the location of its token ids in a pool.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Each word uses a 32-byte row plus its share of the pool, so the default cache takes about 100 MB.
CACHED_WORDS = 1 << 21
_POOL_BYTES_PER_WORD = 20
# A key is the zero-padded word with its length in the last byte. Words that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    "<u8"
)
_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=_KEY_BYTES // 8, dtype=np.uint64
) | np.uint64(1)

# Maps a list of words to their concatenated token ids and the token count of each word.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def create_worker_cache(spark: SparkSession, words: int = CACHED_WORDS) -> Broadcast:
    """Create an empty cache for about ``words`` entries. Each Python worker reuses its own copy across tasks."""
    return spark.sparkContext.broadcast({"row_bits": max(words.bit_length() - 1, 1)})


def encode_words(texts: pa.ListArray, encode: Encoder, cache: dict) -> list[np.ndarray]:
    """Return the 32-bit token ids of each list of words. Only distinct cache misses are passed to ``encode``."""
    row_bits = cache["row_bits"]
    if "pool" not in cache or len(cache["pool"]) > _POOL_BYTES_PER_WORD << row_bits:
        cache.update(
            table=np.zeros((1 << row_bits, _KEY_BYTES // 8 + 1), np.uint64),
            pool=bytearray(),
        )
    table = cache["table"]
    pool = cache["pool"]
    words = texts.values.view(pa.binary())

    keys, is_cacheable = _build_cache_keys(words)
    slots = (keys @ _MULTIPLIERS >> np.uint64(64 - row_bits)).view(np.int64)
    entries = table.take(slots, axis=0)
    starts, counts = np.divmod(entries[:, -1].view(np.int64), 1 << 32)
    misses = np.flatnonzero((entries[:, :-1] != keys).any(axis=1))

    new_words = words.take(misses).dictionary_encode()
    new_ids, new_counts = encode(new_words.dictionary.to_pylist())
    indices = new_words.indices.to_numpy()
    starts[misses], counts[misses] = (
        len(pool) // 4 + np.cumsum(new_counts) - new_counts
    )[indices], new_counts[indices]
    pool += new_ids.astype("<i4").tobytes()
    inserts = misses[is_cacheable[misses]]
    table[slots[inserts]] = np.column_stack(
        [keys[inserts], (starts[inserts] << 32 | counts[inserts]).view(np.uint64)]
    )

    offsets = np.concatenate([[0], np.cumsum(counts)])
    token_ids = np.frombuffer(pool, "<i4").take(
        np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
    )
    return np.split(token_ids, offsets[texts.offsets.to_numpy()])[1:-1]


def _build_cache_keys(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key as a row of integers, and a mask of the words short enough to cache."""
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.frombuffer(data_buffer.to_pybytes() + bytes(_KEY_BYTES), np.uint8)
    keys = sliding_window_view(padded, _KEY_BYTES)[offsets[:-1]].view(
        "<u8"
    ) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys, lengths < _KEY_BYTES
