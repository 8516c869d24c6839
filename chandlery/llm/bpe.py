"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken."""

import base64
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts
from chandlery.llm.token_cache import encode_words, create_worker_cache

# Pre-tokenization regex for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel greater than any valid rank.
_NO_RANK = (1 << 30) - 1
# Pre-tokens are merged in chunks of about this size. Each chunk shares one queue to amortize the rank search.
_RUN_BYTES = 1 << 15


class BytePairCodec:
    """Column functions that convert between text and token ids. The vocabulary is broadcast once, with no shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))
        self._cache = create_worker_cache(spark)
        self._pattern = regex.compile(pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an int array of token ids. Null is treated as empty; no special tokens are used."""
        vocabulary = self._vocabulary
        cache = self._cache
        pattern = self._pattern

        def encode_batch(texts: list[bytes]) -> list[np.ndarray]:
            pre_tokens = [
                pattern.findall(text.decode(errors="replace"), concurrent=False)
                for text in texts
            ]
            return encode_words(
                pa.array(pre_tokens, pa.list_(pa.string())),
                vocabulary.value.encode,
                cache.value,
            )

        return map_texts(text, encode_batch, pa.list_(pa.int32()))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        tokens_by_rank = {
            rank: token for token, rank in self._vocabulary.value.ranks.items()
        }
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

        def decode_batch(batch: pa.Array) -> pa.Array:
            flat_ids = batch.flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
                flat_ids,
                None,
            )
            end_offsets = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            token_lists = pa.ListArray.from_arrays(
                [0, *end_offsets], tokens.take(valid_ids), mask=batch.is_null()
            )
            return pc.binary_join(token_lists, b"")

        @F.arrow_udf("binary")
        def decode(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    decode_batch(batch[start : start + 256])
                    for start in range(0, len(batch), 256)
                ]
            )

        return decode(ids)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


class RankQueue(dict[int, list[int]]):
    """A bucket queue of positions keyed by merge rank, with a two-level bitmap of occupied buckets.

    Append positions to ``queue[rank]``. Bit r % 256 of leaf r // 256 marks rank r, and bit n of the summary marks
    leaf n. Finding the minimum rank therefore takes two find-first-set operations, regardless of queue size.
    """

    def __init__(self) -> None:
        self._summary = 0
        self._leaves: dict[int, int] = defaultdict(int)

    def __missing__(self, rank: int) -> list[int]:
        self._leaves[rank >> 8] |= 1 << (rank & 255)
        self._summary |= 1 << (rank >> 8)
        return self.setdefault(rank, [])

    def take_below(self, limit: int) -> tuple[int, Iterator[int]] | None:
        """Pop the minimum rank and its positions in ascending order, or return None if no rank is below ``limit``."""
        if not self._summary:
            return None
        leaf_bit = self._summary & -self._summary
        leaf_index = leaf_bit.bit_length() - 1
        leaf = self._leaves[leaf_index]
        rank_bit = leaf & -leaf
        rank = (leaf_index << 8) + rank_bit.bit_length() - 1
        if rank >= limit:
            return None
        self._leaves[leaf_index] = leaf ^ rank_bit
        if leaf == rank_bit:
            self._summary ^= leaf_bit
        return rank, iter(sorted(self.pop(rank)))


class Vocabulary:
    """Token ``ranks``, plus NumPy lookup tables for one- and two-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = dict(ranks)
        self._of_length = {
            length: np.full(256**length, _NO_RANK, np.int32) for length in (1, 2)
        }
        for token, rank in ranks.items():
            if len(token) in self._of_length:
                self._of_length[len(token)][int.from_bytes(token)] = rank

    def encode(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``pre_tokens`` and the number of ids per pre-token."""
        text = b"".join(pre_tokens)
        boundaries = np.cumsum([0, *map(len, pre_tokens)])
        values = np.frombuffer(text, np.uint8).astype(np.int32)
        ids = self._of_length[1][values]
        pair_ranks = self._of_length[2][values << 8 | np.roll(values, -1)]
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[boundaries] = True

        # A pre-token found in the vocabulary becomes a single token, even if no merge sequence would produce it.
        pre_token_ranks = np.array(
            [self.ranks.get(pre_token, _NO_RANK) for pre_token in pre_tokens], np.int32
        )
        in_vocabulary = pre_token_ranks != _NO_RANK
        skip_merge = np.repeat(in_vocabulary, np.diff(boundaries))
        ids[skip_merge] = pair_ranks[skip_merge | is_boundary[1:]] = _NO_RANK
        ids[boundaries[:-1][in_vocabulary]] = pre_token_ranks[in_vocabulary]

        splits = np.unique(
            boundaries[
                np.searchsorted(
                    boundaries, [*range(0, len(text), _RUN_BYTES), len(text)]
                )
            ]
        )
        for a, b in pairwise(splits):
            ids[a:b] = self._merge(
                text[a:b],
                is_boundary[a : b + 1].tobytes(),
                ids[a:b].tolist(),
                pair_ranks[a:b],
            )
        token_starts = np.flatnonzero(ids != _NO_RANK)
        return ids[token_starts], np.diff(np.searchsorted(token_starts, boundaries))

    def _merge(
        self, text: bytes, is_boundary: bytes, ids: list[int], initial_ranks: np.ndarray
    ) -> list[int]:
        """Merge adjacent pairs, lowest rank first, until no merge applies. Return ids at their tokens' start offsets.

        Tokens form a linked list indexed by start offset, and pairs never cross a pre-token boundary.
        Each merge enqueues only its two new pairs; stale entries are skipped when dequeued (lazy deletion).
        This keeps the runtime near-linear even for pre-tokens that are megabytes long.
        """
        get_rank = self.ranks.get
        no_rank = _NO_RANK
        queue = RankQueue()
        pair_ranks = initial_ranks.tolist()
        prev_start = list(range(-1, len(text) + 1))
        next_start = prev_start[2:]
        for start in np.flatnonzero(initial_ranks != no_rank).tolist():
            queue[pair_ranks[start]].append(start)

        def merge_bucket(rank: int, starts: Iterator[int]) -> bool:
            """Merge the pairs at ``starts``. Stop early and return True if a merge creates a lower-ranked pair."""
            for start in starts:
                if pair_ranks[start] != rank:
                    continue
                right_start = next_start[start]
                end = next_start[start] = next_start[right_start]
                prev_start[end], ids[start] = start, rank
                left_rank = right_rank = ids[right_start] = pair_ranks[right_start] = (
                    no_rank
                )
                if (
                    not is_boundary[end]
                    and (right_rank := get_rank(text[start : next_start[end]], no_rank))
                    != no_rank
                ):
                    queue[right_rank].append(start)
                pair_ranks[start] = right_rank
                if not is_boundary[start]:
                    left_start = prev_start[start]
                    left_rank = pair_ranks[left_start] = get_rank(
                        text[left_start:end], no_rank
                    )
                    if left_rank != no_rank:
                        queue[left_rank].append(left_start)
                if left_rank < rank or right_rank < rank:
                    return True
            return False

        # An interrupted bucket cannot gain positions before it resumes: all new pairs are longer than its token.
        interrupted = [(no_rank, iter(()))]
        while interrupted:
            bucket = queue.take_below(interrupted[-1][0]) or interrupted.pop()
            if merge_bucket(*bucket):
                interrupted.append(bucket)
        return ids
