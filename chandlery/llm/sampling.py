"""Bounded, stratified sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1024


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample at most ``max_per_label`` documents per ``label``, deterministically by a hash of ``doc_id``.

    Rows with a null id or label are excluded. Besides ``text`` and ``label``, each document gets ``place``, its
    1-based rank within its label, and ``weight``, the number of labelled rows it represents. The ids are
    sampled first and then broadcast, so that only the sampled texts are shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").count()
    if len(counts.take(MAX_LABELS + 1)) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    # Downsample before the window so that a frequent label does not send all its rows to one task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.join(F.broadcast(counts), "label").where(
        sample_key * F.col("count") <= 1.25 * max_per_label + 50
    )
    label_window = Window.partitionBy("label")
    ranked = candidates.withColumn(
        "place", F.row_number().over(label_window.orderBy(sample_key, "doc_id"))
    )
    sampled = ranked.where(F.col("place") <= max_per_label)
    sampled = sampled.withColumn(
        "weight", F.col("count") / F.count("*").over(label_window)
    ).drop("count")
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return texts.groupBy(*sampled.columns).agg(F.min("text").alias("text"))


def sample_excerpt(max_chars: int) -> Column:
    """Return a UTF-8 excerpt of ``text`` at an offset derived from ``doc_id``, to bound the size of a sample."""
    text = F.coalesce("text", F.lit(""))
    n_offsets = F.greatest(F.length(text) - max_chars, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.hash("doc_id"), n_offsets) + 1, max_chars).cast(
        "binary"
    )
