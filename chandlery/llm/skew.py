"""Salted joins for skewed keys, and Bloom filter joins that keep unaffected texts out of a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the most frequent keys are salted. Any other key then accounts for at most 1/_MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 128
_MAX_SALTS = 16_384

# The Bloom filter has at most this many 64-bit words, so its broadcast is at most 16 MB of values.
_BLOOM_FILTER_WORDS = 1 << 20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting hot keys to spread them over many tasks.

    ``sizes`` (default: ``lookup``) holds the row count per key in its ``size`` column. It is read more than once,
    so it should be cheap to compute or checkpointed. Rows with a null join key match nothing and are also salted.
    """
    size = F.col("size")
    frequent_keys = (
        (lookup if sizes is None else sizes)
        .where(size > _ROWS_PER_SALT)
        .orderBy(size.desc(), key)
    )
    salts_needed = F.least(F.ceil(size / _ROWS_PER_SALT), F.lit(_MAX_SALTS))
    hot_keys = F.broadcast(
        frequent_keys.limit(_MAX_HOT_KEYS).select(key, salts_needed.alias("_salts"))
    )

    n_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(
        F.xxhash64(*df.columns), F.when(F.isnull(key), _MAX_SALTS).otherwise(n_salts)
    )
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys``, plus possible false positives, without shuffling ``df``.

    The Bloom filter has a bounded size, so the false positive rate climbs beyond roughly ten million keys.
    """
    return _bloom_join(df, keys, key, "semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys, key, "anti")


def _bloom_join(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    def hash_to_bit(seed: int) -> Column:
        bit_index = F.pmod(F.hash(key, F.lit(seed)), F.lit(64))
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    mask = hash_to_bit(1).bitwiseOR(hash_to_bit(2))
    bloom = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bloom),
        (word_index == bloom["_word"]) & (bloom["_bits"].bitwiseAND(mask) == mask),
        how,
    )
