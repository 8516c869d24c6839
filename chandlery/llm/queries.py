"""Predefined queries that apply each operator to the full ``documents`` or ``embeddings`` table in a directory.

Vocabulary files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
Constants ending in ``_SQL`` are DuckDB reference queries that the tests compare results against.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm import packing, pii
from chandlery.llm.bpe import BytePairCodec, read_ranks
from chandlery.llm.embedding_dedup import find_embedding_duplicates
from chandlery.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from chandlery.llm.language import fit_language_model
from chandlery.llm.licenses import scan_licenses
from chandlery.llm.line_dedup import remove_repeated_lines
from chandlery.llm.near_dedup import NearDedupSettings, find_near_duplicates
from chandlery.llm.quality import fit_quality_model
from chandlery.llm.token_cache import CACHED_WORDS

SEQUENCE_TOKENS = 4096
_END_OF_DOCUMENT_ID = 1
_BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def build_training_pieces(
    docs: DataFrame, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Tokenize with the word-level vocabulary, append an end-of-document token and split to the sequence length."""
    spark = docs.sparkSession
    vocab_path = get_tokenizer_path("word_bpe_49k.json")
    ids = packing.encode_text(
        spark,
        "text",
        vocab_path,
        _END_OF_DOCUMENT_ID,
        by_word=True,
        cached_words=cached_words,
    )
    return packing.split_into_pieces(docs, ids, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), NearDedupSettings(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack pieces into 4,096-token sequences and return each piece's position, with a checksum in place of its ids."""
    docs = read(spark, data_dir, "documents")
    pieces = (
        build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(
        pieces,
        SEQUENCE_TOKENS,
        packing.estimate_shard_count(docs, shard_bytes=64 << 20),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read(spark, data_dir, "embeddings"), threshold=0.9)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_language_model(docs.where(~held_out))
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("prediction")
    )
    return predicted.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = (
        read(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    score = fit_quality_model(docs, labels).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and mark the longest in each group as kept."""
    docs = read(spark, data_dir, "documents")
    groups = find_exact_duplicates(
        docs, content=remove_whitespace(F.col("text")), merit=F.length("text")
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary; return digests of both results."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    )
    encoded = read(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in every document. The digest covers the four counted kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    doc_spans = read(spark, data_dir, "documents").select(
        "doc_id", pii.find_pii_spans("text").alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*_BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and previously seen runs of two lines or five words from every document."""
    cleaned = remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
"""
