"""Joins between a large, skewed fact table and a lookup table with unique keys, such as candles and instruments."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chandlery.functions.literals import is_one_of
from chandlery.runtime import checkpointed

# Only the most frequent keys are salted. Any other key accounts for at most 1/_MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 512
_MAX_SALTS = 1024
_BYTES_PER_FIELD = 16

# Split-block Bloom filter: a key sets one bit in each word of its block. The words take at most 64 MB.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 48
_MOST_BLOCKS = 1 << 20


def skew_safe_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (inner, left, semi or anti) without sending a hot key to a single task.

    If its measured size allows, ``lookup`` is broadcast and ``facts`` is not shuffled. Otherwise ``lookup`` is
    filtered to the join keys present in ``facts`` and measured again. If it is still too large, both sides are
    shuffled, with the hot keys salted.
    """
    on = list(on)
    if not is_broadcastable(lookup):
        key_counts = checkpointed(facts.groupBy(*on).count())
        lookup = lookup.join(key_counts, on, "semi")
        if not is_broadcastable(lookup):
            return _salted_join(facts, lookup, on, how, key_counts)
    return facts.join(F.broadcast(lookup), on, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int, prefilter: Column | None = None
) -> list[DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    The Bloom filter is sized for about ``count`` keys. The first DataFrame has every match plus a few false
    positives, whose rate grows beyond 50 million keys. ``prefilter`` must hold for all keys and narrows the scan
    for matches. If broadcast joins are disabled, the split uses ``prefilter`` alone.
    """
    prefilter = F.lit(True) if prefilter is None else prefilter
    if not is_within_broadcast_threshold(rows.sparkSession, 0):
        return [rows.where(prefilter), rows.where(~prefilter | prefilter.isNull())]
    num_blocks = min(max(math.ceil(count / _KEYS_PER_BLOCK), 1), _MOST_BLOCKS)
    digest = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    ).alias("_digest")
    # The digest's upper 48 bits select the bit positions, using six bits per word.
    bits = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_digest, {16 + 6 * n}) & 63))"
        for n in range(_BLOCK_WORDS)
    }
    block = f"pmod(hash(_digest), {num_blocks})"
    bloom_filter = checkpointed(
        keys.select(digest)
        .repartition(F.expr(block))
        .groupBy(F.expr(block).alias("_block"))
        .agg(*[F.expr(f"bit_or({bit})").alias(word) for word, bit in bits.items()])
    )
    may_match = F.expr(
        " AND ".join(
            [
                f"{block} = _block",
                *[f"({word} & {bit}) <> 0" for word, bit in bits.items()],
            ]
        )
    )
    candidates = (
        rows.where(prefilter)
        .select("*", digest)
        .join(F.broadcast(bloom_filter), may_match, "semi")
    )
    unmatched = rows.select("*", digest).join(
        F.broadcast(bloom_filter), may_match & prefilter, "anti"
    )
    return [candidates.drop("_digest"), unmatched.drop("_digest")]


def is_broadcastable(rows: DataFrame) -> bool:
    """Scan ``rows`` to estimate its size and return whether it is small enough to broadcast."""
    return is_within_broadcast_threshold(
        rows.sparkSession,
        rows.agg(F.sum(estimate_row_bytes(rows.schema))).first()[0] or 0,
    )


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row with this flat schema, erring on the high side."""
    string_lengths = [
        F.octet_length(field.name)
        for field in schema
        if isinstance(field.dataType, StringType)
    ]
    return sum(
        (F.coalesce(length, F.lit(0)) for length in string_lengths),
        F.lit(_BYTES_PER_FIELD * len(schema)),
    )


def is_within_broadcast_threshold(spark: SparkSession, size: int) -> bool:
    """Whether ``size`` bytes are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size <= int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, key_counts: DataFrame
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(on)})"
    hot_keys = (
        key_counts.where(F.col("count") > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    is_hot = is_one_of(
        key_hash, [row[0] for row in hot_keys.selectExpr(key_hash).collect()]
    )
    num_salts = min(
        4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    # Derive the salt from the input partition id, so a hot key stays as widely distributed as its input
    # and a retried task assigns the same salts as the failed attempt.
    salted = facts.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
