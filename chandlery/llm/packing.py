"""Pack tokenized documents into training sequences using best-two-fit bin packing (Friesen and Langston 1991).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards, so each shard has the
length distribution of the corpus, and one task packs each shard. This takes a single shuffle and leaves about one
partially filled sequence per shard. Token ids are serialized as little-endian unsigned 32-bit integers.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from chandlery.llm.batches import map_texts, column_to_numpy, release_memory
from chandlery.llm.token_cache import CACHED_WORDS, encode_words, create_worker_cache

_ID_BYTES = 4
_PIECES_PER_BATCH = 256


def encode_text(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    cached_words: int = CACHED_WORDS,
) -> Column:
    """Encode the full text to token ids with a ``tokenizers`` file and append ``end_id``. Null is treated as empty.

    Special token strings are encoded as ordinary text. Set ``by_word`` if the tokenizer splits on whitespace and
    discards it: each worker then caches the ids of ``cached_words`` words, which is several times faster.
    """
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer.from_file(str(tokenizer_file))
    )
    cache = create_worker_cache(spark, cached_words)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def encode_parts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        strings = [part.decode(errors="replace") for part in parts]
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(parts)
        )

    def encode_batch(texts: list[bytes]) -> list[bytes]:
        if by_word:
            words = pc.ascii_split_whitespace(
                pa.array(texts, pa.binary()).view(pa.string())
            )
            encoded = encode_words(words, encode_parts, cache.value)
        else:
            ids, counts = encode_parts(texts)
            encoded = np.split(ids, np.cumsum(counts))[:-1]
        return [ids.tobytes() + end_bytes for ids in encoded]

    return map_texts(text, encode_batch, pa.binary())


def split_into_pieces(docs: DataFrame, ids: Column, capacity: int) -> DataFrame:
    """Split each document's ``ids`` into pieces of ``capacity`` tokens; only the last piece may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    """
    piece_bytes = capacity * _ID_BYTES
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("ids"), F.lit(1)), F.lit(piece_bytes)
    )
    slices = F.posexplode(
        F.transform(starts, lambda start: F.substring("ids", start, piece_bytes))
    )
    pieces = docs.select("doc_id", ids.alias("ids")).select(
        "doc_id", slices.alias("piece", "ids")
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {_ID_BYTES} AS length",
        "ids",
    )


def estimate_shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the shard count that gives about ``shard_bytes`` of text per shard, counting at least 256 bytes a row."""
    total_bytes = docs.agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(256)))
    ).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def pack_pieces(pieces: DataFrame, capacity: int, n_shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing these columns if present.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns, such as the ids,
    are passed through. The pieces of a sequence are emitted contiguously and in order. Ties in length are broken
    by ``doc_id`` and ``piece``. Null ids and duplicate rows are packed normally. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        table = pa.Table.from_batches(batches).combine_chunks()
        id_order = np.lexsort(
            [column_to_numpy(table, "piece"), table["doc_id"].fill_null(0).to_numpy()]
        )
        lengths = column_to_numpy(table, "length")[id_order]
        sequences = list(best_two_fit(lengths, capacity))
        pack_order = np.concatenate(sequences)
        counts = np.array([len(sequence) for sequence in sequences])
        shard_offsets = (
            np.cumsum(lengths[pack_order], dtype=np.int64) - lengths[pack_order]
        )
        sequence_ids = np.repeat(
            np.arange(len(sequences)) * n_shards + key[0].as_py(), counts
        )
        offsets = shard_offsets - np.repeat(
            shard_offsets[np.cumsum(counts) - counts], counts
        )
        for start in range(0, len(pack_order), _PIECES_PER_BATCH):
            batch_slice = slice(start, start + _PIECES_PER_BATCH)
            packed = table.take(id_order[pack_order[batch_slice]]).append_column(
                "sequence_id", [sequence_ids[batch_slice]]
            )
            yield from packed.append_column(
                "offset", [offsets[batch_slice]]
            ).to_batches()

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return pieces.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("pieces.doc_id AS doc_ids"),
            F.expr("pieces.offset AS offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the item indices in each bin.

    Each bin is filled greedily with the largest item that fits. If it then has several items and free space, its
    smallest item is replaced by the best-fitting pair of unpacked items, provided that leaves less free space.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must lie between 1 and {capacity}")
    unpacked = _ItemsBySize(lengths, capacity)
    while unpacked.sizes:
        items, free_space = [], capacity
        while size := unpacked.largest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        if free_space and len(items) > 1:
            smallest = int(lengths[items[-1]])
            pair = unpacked.fullest_pair_within(smallest + free_space)
            if sum(pair) > smallest:
                unpacked.put(items.pop(), smallest)
                items += map(unpacked.take, pair)
        yield items


class _ItemsBySize:
    """Unpacked items indexed by size. Lookup cost is bounded by the number of distinct sizes, not the item count."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.sizes: list[int] = []
        self._counts = np.zeros(capacity + 1, np.int64)
        self._items: dict[int, list[int]] = {}
        for item, size in reversed(list(enumerate(lengths.tolist()))):
            self.put(item, size)

    def put(self, item: int, size: int) -> None:
        if not self._counts[size]:
            insort(self.sizes, size)
        self._counts[size] += 1
        self._items.setdefault(size, []).append(item)

    def take(self, size: int) -> int:
        self._counts[size] -= 1
        if not self._counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._items[size].pop()

    def largest_within(self, free_space: int) -> int:
        """Return the largest size that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self.sizes, free_space)
        return self.sizes[index - 1] if index else 0

    def fullest_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the pair with the largest sum that fits, or ``()``. Ties leave small items unpacked."""
        sizes = np.flatnonzero(self._counts[:free_space] > 0)
        limits = np.minimum(free_space - sizes, sizes - (self._counts[sizes] == 1))
        partner_indices = np.searchsorted(sizes, limits, side="right") - 1
        sums = np.where(partner_indices >= 0, sizes + sizes[partner_indices], 0)
        if not sums.any():
            return ()
        best = sums.argmax()
        return int(sizes[best]), int(sizes[partner_indices[best]])
