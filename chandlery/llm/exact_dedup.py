"""Exact deduplication by 128-bit content hash with byte-for-byte verification, using only Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.skew import bloom_semi_join, salted_join
from chandlery.runtime import checkpointed

_ASCII_WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text`` so that duplicates match regardless of wrapping or indentation."""
    for character in _ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | str = "text",
    merit: Column | None = None,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents with byte-identical ``content`` and choose one to keep from each group.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the retained document), ``group_size``, ``kept`` and
    ``sha256`` (binary). The document with the highest ``merit`` is retained; on a tie, or without ``merit``, the
    one with the smallest id is. Rows are grouped by the first ``hash_bytes`` bytes of the content's SHA-256. Content
    is shuffled for verification only if its hash is shared, and is deduplicated within each task first.

    Null content is treated as empty, and content is never truncated. Rows with a null id are never grouped and are
    always kept. Duplicate input rows all count towards ``group_size`` and get the same result. Empty input produces
    empty output.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(content, F.lit("")).cast("binary").alias("content"),
        (F.lit(0) if merit is None else F.coalesce(merit, F.lit(0))).alias("merit"),
    )
    hashed = rows.withColumn("sha256", F.unhex(F.sha2("content", 256)))
    key = F.when(F.isnotnull("doc_id"), F.substring("sha256", 1, hash_bytes))
    digests = checkpointed(hashed.drop("content")).withColumn("key", key)
    groups = _find_duplicate_groups(digests)

    candidates = bloom_semi_join(
        hashed, bloom_semi_join(digests, groups, "key"), "doc_id"
    ).withColumn("key", key)
    distinct_contents = (
        candidates.dropna(subset="doc_id").select("key", "content").distinct()
    )
    collisions = checkpointed(
        distinct_contents.groupBy("key").count().where("count > 1")
    )
    if not collisions.isEmpty():
        digests = _resolve_hash_collisions(
            digests, bloom_semi_join(candidates, collisions, "key")
        )
        groups = _find_duplicate_groups(digests)

    keep_id = F.coalesce("keep_id", "doc_id")
    return salted_join(digests, groups, "key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "sha256",
    )


def _find_duplicate_groups(digests: DataFrame) -> DataFrame:
    """Return each key shared by multiple rows, with its group ``size`` and the id to keep."""
    keep_id = F.min_by("doc_id", F.struct(-F.col("merit"), "doc_id"))
    groups = digests.groupBy("key").agg(
        keep_id.alias("keep_id"), F.count("doc_id").alias("size")
    )
    return checkpointed(groups.where("size > 1"))


def _resolve_hash_collisions(
    digests: DataFrame, colliding_docs: DataFrame
) -> DataFrame:
    """Suffix each colliding document's key with the smallest id among documents with byte-identical content."""
    colliding_docs = colliding_docs.select("doc_id", "content")
    variants = colliding_docs.groupBy("content").agg(
        F.min("doc_id").alias("variant"), F.count("*").alias("size")
    )
    doc_variants = salted_join(colliding_docs, checkpointed(variants), "content")
    suffixes = doc_variants.groupBy("doc_id").agg(
        F.min("variant").cast("string").alias("suffix")
    )
    key = F.concat("key", F.coalesce("suffix", F.lit("")).cast("binary"))
    return (
        digests.join(suffixes, "doc_id", "left").withColumn("key", key).drop("suffix")
    )
