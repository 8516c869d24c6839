"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized as rows. Buckets with the same minimum document id form that *anchor's
neighbourhood*, so a document's shingles are shuffled once per anchor rather than once per band or candidate pair.
Neighbourhoods are split into tiles, and a task finds the exact connected components within a tile. A multi-tile
neighbourhood is verified in two passes: first each tile on its own, together with the anchor, then tile pairs, only
for documents outside the largest component. The work for a huge cluster of near-duplicates is therefore linear.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts, column_to_numpy
from chandlery.llm.components import EDGE_SCHEMA, connected_components
from chandlery.llm.skew import bloom_semi_join, salted_join, bloom_anti_join
from chandlery.llm.superminhash import (
    compute_band_keys,
    hash_shingles,
    compute_signatures,
)
from chandlery.runtime import checkpointed

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_hash": pa.binary(), "buckets": pa.list_(pa.int64())}
)
# The cost of the first pass does not depend on tile size, and small tiles increase parallelism.
_SINGLE_TILE_DOCUMENTS = 128
# In the second pass, task time is quadratic in the number of documents, however short they are.
_PAIRED_TILE_DOCUMENTS = 256


@dataclass(frozen=True)
class NearDedupSettings:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.

    A pair with similarity s shares no bucket with a probability of about (1 - s^band_rows)^bands: by default
    3e-6 at s = 0.8 and below 1e-8 for s >= 0.85. A lower threshold needs fewer ``band_rows``.
    ``tile_shingles`` is the tile size in shingles; a task holds at most two tiles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_shingles)
            < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all counts must be positive: {self}"
            )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Texts are never truncated. A text that is null or has no words has no shingles and matches nothing; a text
    shorter than a shingle counts as one shingle. A row with a null id matches nothing and is kept. Duplicate rows
    get the same result. Empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = checkpointed(_compute_sketches(docs, settings))
    distinct_sets = checkpointed(_dedupe_shingle_sets(sketches))
    members = checkpointed(_build_neighbourhoods(distinct_sets, settings))

    components = connected_components(
        _verify_candidates(docs, _assign_single_tiles(members), settings)
    )
    tile_pairs = checkpointed(
        _assign_tile_pairs(
            _with_component_label(members.where("tiles > 1"), components), settings
        )
    )
    if not tile_pairs.isEmpty():
        cross_tile_edges = checkpointed(_verify_candidates(docs, tile_pairs, settings))
        if not cross_tile_edges.isEmpty():
            components = connected_components(components.union(cross_tile_edges))

    labels = _with_component_label(distinct_sets, components).select(
        "set_hash", "label"
    )
    labelled = salted_join(
        sketches.drop("buckets"), labels, "set_hash", "left", sizes=distinct_sets
    )
    component = F.coalesce("label", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns and one row per non-null id."""
    doc_status = (
        find_near_duplicates(docs, settings).dropna(subset="doc_id").groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected = checkpointed(doc_status.where("NOT kept OR copies > 1"))

    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    candidates = bloom_semi_join(rows.dropna(subset="doc_id"), affected, "doc_id")
    deduped = candidates.join(
        affected.where("NOT kept"), "doc_id", "anti"
    ).dropDuplicates(["doc_id"])
    unaffected = bloom_anti_join(
        rows.dropna(subset="doc_id"), affected, "doc_id"
    ).union(rows.where("doc_id IS NULL"))
    return unaffected.union(deduped).select("row.*")


def _compute_sketches(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> list[tuple]:
        shingle_sets = [hash_shingles(text, settings.shingle_words) for text in texts]
        buckets = compute_band_keys(
            compute_signatures(shingle_sets, settings.bands * settings.band_rows),
            settings.bands,
        )
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), keys)
            for shingles, keys in zip(shingle_sets, buckets)
        ]

    df = docs.select(
        "doc_id", map_texts("text", sketch_batch, _SKETCH_TYPE).alias("sketch")
    ).select("doc_id", "sketch.*")
    return df.withColumn(
        "set_hash", F.expr("if(doc_id IS NOT NULL AND n_shingles > 0, set_hash, NULL)")
    )


def _dedupe_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep one representative document per shingle set, so that exact duplicates are compared only once."""
    return (
        sketches.dropna(subset="set_hash")
        .groupBy("set_hash", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"))
    )


def _build_neighbourhoods(
    distinct_sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the documents that share a bucket with each ``anchor``, and the number of ``tiles`` they need."""
    banded = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("size")
    )
    buckets = checkpointed(buckets.where("size > 1"))
    members = salted_join(bloom_semi_join(banded, buckets, "bucket"), buckets, "bucket")
    members = checkpointed(members.select("anchor", "doc_id", "n_shingles").distinct())

    n_tiles = F.ceil(
        F.greatest(
            F.sum("n_shingles") / settings.tile_shingles,
            F.count("*") / _SINGLE_TILE_DOCUMENTS,
        )
    )
    anchor_stats = members.groupBy("anchor").agg(
        F.count("*").alias("size"), n_tiles.alias("tiles")
    )
    return salted_join(members, checkpointed(anchor_stats), "anchor").drop("size")


def _assign_single_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, and replicate the anchor to every tile."""
    hashed_tile = F.array(F.pmod(F.xxhash64("doc_id", "anchor"), "tiles"))
    tiles = F.when(
        F.col("doc_id") == F.col("anchor"), _index_range(F.col("tiles"))
    ).otherwise(hashed_tile)
    return members.select(
        "doc_id",
        F.col("doc_id").alias("label"),
        "anchor",
        F.explode(tiles).alias("tile"),
    )


def _assign_tile_pairs(members: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Assign tile pairs so that members outside a neighbourhood's largest component are compared with all others."""
    load = F.greatest(
        "n_shingles", F.lit(settings.tile_shingles // _PAIRED_TILE_DOCUMENTS)
    )
    component_stats = members.groupBy("anchor", "label").agg(
        F.sum(load).alias("load"), F.count("*").alias("size")
    )
    tile_plans = component_stats.groupBy("anchor").agg(
        F.max(F.struct("load", "label"))["label"].alias("largest"),
        F.ceil(F.max("load") / settings.tile_shingles).alias("inner_tiles"),
        F.ceil((F.sum("load") - F.max("load")) / settings.tile_shingles).alias(
            "outer_tiles"
        ),
        F.sum("size").alias("size"),
    )
    planned = salted_join(
        members, checkpointed(tile_plans.where("outer_tiles > 0")), "anchor"
    )

    n_inner = F.col("inner_tiles")
    n_outer = F.col("outer_tiles")
    in_largest = F.col("label") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    hashed_tile = F.when(in_largest, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    paired = planned.withColumn(
        "partner",
        F.explode(
            _index_range(F.when(in_largest, n_outer).otherwise(n_outer + n_inner))
        ),
    )
    pair_id = F.least(hashed_tile, "partner") * (n_outer + n_inner) + F.greatest(
        hashed_tile, "partner"
    )
    return paired.select("doc_id", "label", "anchor", pair_id.alias("tile"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``label`` of each document's current connected component."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("parent", "doc_id")).drop("parent")


def _verify_candidates(
    docs: DataFrame, assignments: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges between the labels of documents that share a tile and pass the exact Jaccard check."""
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)

    def shingle_batch(texts: list[bytes]) -> list[bytes]:
        return [hash_shingles(text, settings.shingle_words).tobytes() for text in texts]

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        edges = np.array(
            list(
                find_spanning_edges(
                    shingle_sets, column_to_numpy(tile, "label"), threshold
                )
            ),
            np.int64,
        ).reshape(-1, 2)
        return pa.table(list(edges.T), ["node", "parent"])

    candidates = bloom_semi_join(docs, assignments, "doc_id")
    candidates = candidates.select(
        "doc_id", map_texts("text", shingle_batch, pa.binary()).alias("shingles")
    )
    tiled = salted_join(
        assignments,
        candidates,
        "doc_id",
        sizes=assignments.groupBy("doc_id").agg(F.count("*").alias("size")),
    )
    return tiled.groupBy("anchor", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def find_spanning_edges(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of label pairs connecting all sets with Jaccard similarity of at least ``threshold``.

    Sets with the same label are treated as already connected. Each component grows from a seed set, and each of
    its members is compared with only the unvisited sets, in one vectorized operation.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    _, tokens, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    tokens_by_set = np.split(tokens, np.cumsum(sizes)[:-1])

    # Prune sets with too many unique shingles to match any other. This skips texts that only share boilerplate.
    is_shared = counts[tokens] > 1
    unvisited = (
        np.bincount(set_ids[is_shared], minlength=len(sets)) * denominator
        >= sizes * numerator
    )
    tokens, set_ids = tokens[is_shared], set_ids[is_shared]
    in_probe = np.zeros(len(counts), bool)

    def visit(mask: np.ndarray) -> list[int]:
        nonlocal tokens, set_ids
        members = np.flatnonzero(unvisited & mask)
        unvisited[members] = False
        remaining = unvisited[set_ids]
        tokens, set_ids = tokens[remaining], set_ids[remaining]
        return members.tolist()

    while unvisited.any():
        root_label = labels[unvisited.argmax()]
        stack = visit(labels == root_label)
        while stack and len(tokens):
            probe = stack.pop()
            in_probe[tokens_by_set[probe]] = True
            overlap = np.bincount(set_ids[in_probe[tokens]], minlength=len(sets))
            in_probe[tokens_by_set[probe]] = False
            matched_labels = labels[
                overlap * denominator >= (sizes + sizes[probe] - overlap) * numerator
            ]
            if len(matched_labels):
                yield from (
                    (label, root_label) for label in set(matched_labels.tolist())
                )
                stack += visit(np.isin(labels, matched_labels))
