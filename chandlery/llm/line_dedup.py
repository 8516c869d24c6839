"""Deduplication of repeated line sequences using winnowing (Schleimer, Wilkerson and Aiken 2003).

Each shortest line sequence that meets the length threshold forms a window, fingerprinted by its minimum line hash.
Identical sequences have the same fingerprint, so there are no false negatives. Each repeated fingerprint is expanded
in both directions to every window that contains it. Identical windows are grouped rather than compared pairwise,
and all but the first occurrence are removed; overlapping windows together cover longer sequences. Only hashes and
the affected texts are shuffled.

A line too short to form a window may be boilerplate, such as a footer, or may repeat by chance, like "And.". Corpus
statistics distinguish the two: boilerplate appears in far more documents than its word frequencies predict.
"""

import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts, release_memory
from chandlery.llm.skew import bloom_semi_join, salted_join, bloom_anti_join
from chandlery.runtime import checkpointed

_HASH_BYTES = 16
_PUNCTUATION = string.punctuation.encode()
_LINE_SUMMARY_TYPE = pa.struct(
    {
        "line_numbers": pa.list_(pa.int32()),
        "word_counts": pa.list_(pa.int32()),
        "line_hashes": pa.binary(),
        "fingerprints": pa.list_(
            pa.struct({"place": pa.int32(), "fingerprint": pa.int64()})
        ),
        "short_lines": pa.list_(
            pa.struct(
                {
                    "first": pa.int32(),
                    "digest": pa.binary(),
                    "words": pa.list_(pa.int64()),
                }
            )
        ),
    }
)
_WINDOW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first": pa.int32(),
        "last": pa.int32(),
        "digest": pa.binary(),
    }
)
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.int64(), "uses": pa.int64()})


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds that determine which line sequences are eligible for deduplication.

    A sequence is eligible if it has at least ``min_lines`` lines or at least ``min_words`` words. A shorter line is
    eligible if it is boilerplate: its document frequency is at least ``min_documents``, and at least ``min_excess``
    times the frequency expected if lines of its length were sampled from the corpus's unigram distribution.
    """

    min_lines: int = 2
    min_words: int = 5
    min_documents: int = 5
    min_excess: float = 10

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words, self.min_documents, self.min_excess) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")

    def window_ends(self, word_counts: Sequence[int], start: int) -> range:
        """Return the exclusive end indices of eligible sequences from ``start`` with at most ``min_lines`` lines."""
        max_end = min(start + self.min_lines, len(word_counts))
        n_words = 0
        for end in range(start + 1, max_end + 1):
            n_words += word_counts[end - 1]
            if n_words >= self.min_words or end - start == self.min_lines:
                return range(end, max_end + 1)
        return range(0)


def remove_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove all but the first occurrence of each eligible line sequence from ``text``, keeping all rows and columns.

    Occurrences are ordered by document id, then by starting line. Lines are split on line feeds and compared with
    surrounding whitespace stripped. Blank lines are ignored, and are removed only from inside a removed sequence.
    The zero-based numbers of the removed lines are returned in ``removed_lines``, which is overwritten if present.

    Text is never truncated. Rows with null or empty text or a null id are left unchanged. Duplicate input rows are
    treated as one document and get the same result, though each contributes to word frequencies. Empty input
    produces empty output.
    """
    rows = docs.drop("removed_lines").select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    texts = rows.select("doc_id", "row.text").dropna()
    summaries = checkpointed(_summarise_lines(texts, settings))
    candidate_windows = _expand_matches_to_windows(
        summaries, _find_repeated_fingerprints(summaries), settings
    )
    windows = checkpointed(
        candidate_windows.unionByName(_find_boilerplate(texts, summaries, settings))
    )
    removals = checkpointed(_find_duplicate_lines(windows))

    empty_array = F.array().cast("array<int>")
    affected = bloom_semi_join(rows, removals, "doc_id").join(
        removals, "doc_id", "left"
    )
    affected = affected.select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce("removed_lines", empty_array).alias("removed_lines"),
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    cleaned = affected.select(
        F.col("row").withField("text", text).alias("row"), "removed_lines"
    )
    unchanged = bloom_anti_join(rows, removals, "doc_id").select("row", empty_array)
    return cleaned.union(unchanged).select("row.*", "removed_lines")


def _summarise_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Summarise each document's non-blank lines: line numbers, word counts, hashes, fingerprints and short lines."""

    def summarise_text(text: bytes) -> tuple:
        lines = {
            line_no: stripped
            for line_no, line in enumerate(text.split(b"\n"))
            if (stripped := line.strip())
        }
        word_counts = [len(line.split()) for line in lines.values()]
        hashes = [xxhash.xxh3_128_digest(line) for line in lines.values()]
        min_hash_positions = {
            min(range(start, ends[0]), key=hashes.__getitem__)
            for start in range(len(lines))
            if (ends := settings.window_ends(word_counts, start))
        }
        fingerprints = [
            (pos, int.from_bytes(hashes[pos][-8:], signed=True))
            for pos in sorted(min_hash_positions)
        ]
        short_lines = [
            (line_no, digest, [_hash_word(word) for word in _tokenize(line)])
            for (line_no, line), digest, n_words in zip(
                lines.items(), hashes, word_counts
            )
            if n_words < settings.min_words
        ]
        return list(lines), word_counts, b"".join(hashes), fingerprints, short_lines

    summary = map_texts(
        "text",
        lambda texts: [summarise_text(text) for text in texts],
        _LINE_SUMMARY_TYPE,
    )
    return docs.select("doc_id", summary.alias("outline")).select("doc_id", "outline.*")


def _find_repeated_fingerprints(summaries: DataFrame) -> DataFrame:
    """Return, per document, the positions (``places``) of fingerprints that occur more than once in the corpus."""
    positions = summaries.select("doc_id", F.inline("fingerprints"))
    repeated = checkpointed(
        positions.groupBy("fingerprint")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    matches = salted_join(
        bloom_semi_join(positions, repeated, "fingerprint"), repeated, "fingerprint"
    )
    return matches.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def _expand_matches_to_windows(
    summaries: DataFrame, matches: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the ``first`` line, ``last`` line and content ``digest`` of each window containing a matched position."""

    def iter_windows(
        doc_id: int,
        line_numbers: list,
        word_counts: list,
        line_hashes: bytes,
        places: list,
    ) -> Iterable[dict]:
        spans = {
            (start, end)
            for pos in places
            for start in range(max(pos - settings.min_lines + 1, 0), pos + 1)
            for end in settings.window_ends(word_counts, start)
            if end > pos
        }
        for start, end in spans:
            digest = xxhash.xxh3_128_digest(
                line_hashes[start * _HASH_BYTES : end * _HASH_BYTES]
            )
            yield {
                "doc_id": doc_id,
                "first": line_numbers[start],
                "last": line_numbers[end - 1],
                "digest": digest,
            }

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                windows = [
                    window
                    for document in chunk.to_pylist()
                    for window in iter_windows(**document)
                ]
                yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)

    matched = summaries.drop("fingerprints", "short_lines").join(matches, "doc_id")
    return matched.mapInArrow(
        expand_batches, "doc_id long, first int, last int, digest binary"
    )


def _find_boilerplate(
    texts: DataFrame, summaries: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return each occurrence of a short boilerplate line as a window. Punctuation-only lines are never boilerplate."""
    lines = summaries.select("doc_id", F.inline("short_lines"))
    stats = lines.groupBy("digest", "words").agg(
        F.count_distinct("doc_id").alias("spread"), F.count("*").alias("size")
    )
    stats = checkpointed(stats.withColumn("length", F.size("words")))
    totals_by_length = stats.groupBy("length").agg(F.sum("spread").alias("draws"))
    total_words = summaries.select(F.explode("word_counts").alias("count")).agg(
        F.sum("count").alias("all_uses")
    )

    frequent = stats.where(F.col("spread") >= settings.min_documents).withColumn(
        "word", F.explode("words")
    )
    word_freqs = (
        bloom_semi_join(_count_words(texts), frequent, "word")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    scored = frequent.join(word_freqs, "word").join(
        F.broadcast(totals_by_length), "length"
    )
    line_prob = F.product(F.col("uses") / F.col("all_uses")).alias("chance")
    scored = (
        scored.withColumn("all_uses", total_words.scalar())
        .groupBy("digest", "size", "spread", "draws")
        .agg(line_prob)
    )
    is_overrepresented = F.col("spread") >= settings.min_excess * F.col(
        "draws"
    ) * F.col("chance")
    boilerplate = checkpointed(
        scored.where(is_overrepresented).select("digest", "size")
    )

    windows = lines.select("doc_id", "first", F.col("first").alias("last"), "digest")
    return salted_join(
        bloom_semi_join(windows, boilerplate, "digest"), boilerplate, "digest"
    ).drop("size")


def _count_words(texts: DataFrame) -> DataFrame:
    """Return per-batch word counts, with the word's hash in ``word`` and its count in ``uses``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text"):
                counts.update(_tokenize(text.as_py()))
            yield pa.record_batch(
                [list(map(_hash_word, counts)), list(counts.values())],
                _WORD_COUNT_SCHEMA,
            )
        release_memory()

    return texts.select(F.col("text").cast("binary")).mapInArrow(
        count_per_batch, "word long, uses long"
    )


def _tokenize(text: bytes) -> list[bytes]:
    """Split into words, ignoring ASCII case and punctuation so that sentence position does not affect counts."""
    return text.lower().translate(None, _PUNCTUATION).split()


def _hash_word(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by windows that duplicate an earlier window."""
    position = F.struct("doc_id", "first")
    groups = windows.groupBy("digest").agg(
        F.min(position).alias("earliest"), F.count("*").alias("size")
    )
    duplicates = salted_join(
        windows, checkpointed(groups.where("size > 1")), "digest"
    ).where(position > F.col("earliest"))
    lines = duplicates.select(
        "doc_id", F.explode(F.sequence("first", "last")).alias("line")
    )
    return lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )
