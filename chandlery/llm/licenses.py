"""License notice detection using an exact set-similarity join (PPJoin: Xiao, Wang, Lin and Yu 2008).

A text block matches a template if it contains a given fraction of the template's distinct words, in any order.
Words are sorted by ascending corpus frequency. A matching block and template must then share a word in their
prefixes, so only prefix words are used as join keys. Length and positional filters prune the candidate pairs
before their overlap is computed. Everything runs as Spark expressions. Only the templates, which the caller
already holds in memory, are broadcast, and no text is shuffled.

A notice may span any number of blocks, so the words around each block boundary (a boundary window, stored in
``seam``) are joined like a block. Adjacent blocks are often unrelated, and a word from one must not accidentally
complete a notice in the other. Words in a boundary window therefore count only if they appear in template order
within a span of 1.5 times the template length.
"""

import json
import math
import re
import string
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices and opening sentences of common licenses, mapped to their labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Redistribution and use in source and binary forms, with or without": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any": "isc",
    "under the terms of the GNU General Public License": "gpl",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "made available under the terms of the Eclipse Public License": "epl",
    "licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_PREFIX_INDEX_TYPE = (
    "array<struct<word string, position int, template string, label string, tokens array<string>, needed int,"
    " wording array<string>, stretch int>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
    block_separator: str = "\n",
) -> DataFrame:
    """Scan each document for exact ``phrases``, and its blocks and boundary windows for matching ``templates``.

    Returns ``doc_id``, ``n_words``, ``places`` (an array with the zero-based ``word`` offset and ``label`` of each
    phrase match), ``labels`` (the sorted, distinct labels of matched phrases and templates) and ``score`` (1 if a
    phrase matches, otherwise the highest containment of a matched template, or 0 if nothing matches).

    Text is never truncated, and null is treated as empty. Duplicate input rows get the same result. Rows with a null
    id are scanned for phrases only. Empty input produces empty output.
    """
    matches = _match_templates(docs, templates, threshold, block_separator).groupBy(
        "doc_id"
    )
    matches = matches.agg(
        F.collect_set("label").alias("met"), F.max("containment").alias("containment")
    )

    no_hits = F.array().cast("array<struct<word: bigint, label: string>>")
    hits = F.concat(
        no_hits,
        *[
            _phrase_positions(phrase, label).otherwise(no_hits)
            for phrase, label in phrases.items()
        ],
    )
    scanned = docs.select(
        "doc_id", _tokenize_column(F.coalesce("text", F.lit(""))).alias("words")
    )
    scanned = scanned.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(hits).alias("places"),
    )
    return scanned.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.sort_array(F.array_union("places.label", F.coalesce("met", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
    block_separator: str = "\n",
) -> DataFrame:
    """Find each (block, template) pair where the block has at least ``threshold`` of the template's distinct words.

    ``templates`` maps notice text to its label. ``block_separator`` is a regex that splits on lines by default.
    Returns ``doc_id``, ``block`` (zero-based), ``template``, ``label`` and ``containment``. Use ``scan_licenses``
    to also detect notices that span multiple blocks.
    """
    return (
        _match_templates(docs, templates, threshold, block_separator)
        .where(F.isnull("seam"))
        .drop("seam")
    )


def _match_templates(
    docs: DataFrame,
    templates: Mapping[str, str],
    threshold: float,
    block_separator: str,
) -> DataFrame:
    """Return matching blocks and boundary windows (whose words are in ``seam``). A notice may match more than once."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], unlike {threshold}")
    tokenized = docs.select(
        "doc_id",
        F.transform(F.split("text", block_separator), _tokenize_column).alias("blocks"),
    )
    tokenized = tokenized.withColumn("words", F.flatten("blocks"))
    word_order = _sort_by_frequency(
        tokenized, {word for template in templates for word in _tokenize_text(template)}
    )
    entries = _build_prefix_index(templates, word_order, threshold)
    prefix_index = docs.sparkSession.range(1).select(
        F.inline(_typed_literal(entries, _PREFIX_INDEX_TYPE))
    )

    has_prefix_word = F.exists(
        "words", lambda word: word.isin(sorted({entry["word"] for entry in entries}))
    )
    text_blocks = F.transform(
        "blocks", lambda words, block_index: _block(block_index, words, is_seam=False)
    )
    boundary_windows = _boundary_windows(
        reach=max((entry["stretch"] for entry in entries), default=1) - 1
    )
    blocks = tokenized.select(
        "doc_id",
        F.inline(F.when(has_prefix_word, F.concat(text_blocks, boundary_windows))),
    )

    # Only template words contribute to the overlap, so reduce each block to those, in global frequency order.
    ordered_words = F.when(
        has_prefix_word,
        F.array_intersect(_typed_literal(word_order, "array<string>"), "words"),
    )
    boundary_words = F.when(F.col("is_seam"), F.col("words")).alias("seam")
    reduced = blocks.select(
        "doc_id",
        "block",
        boundary_words,
        F.coalesce(ordered_words, F.array()).alias("present"),
    )
    global_min_overlap = min((entry["needed"] for entry in entries), default=1)
    prefix = F.slice(
        "present", 1, F.greatest(F.size("present") - global_min_overlap + 1, F.lit(0))
    )
    probes = reduced.select("*", F.posexplode(prefix).alias("block_position", "word"))

    min_overlap = F.col("needed")
    length_filter = F.size("present") >= min_overlap
    positional_filter = (
        F.least(
            F.size("present") - F.col("block_position"),
            F.size("tokens") - F.col("position"),
        )
        >= min_overlap
    )
    candidates = probes.join(F.broadcast(prefix_index), "word").where(
        length_filter & positional_filter
    )
    # A pair may share several prefix words. Keep only the first to avoid a shuffle for deduplication.
    common_words = F.array_intersect("tokens", "present")
    is_verified = (F.size(common_words) >= min_overlap) & (
        F.get(common_words, 0) == F.col("word")
    )
    overlap = (
        F.when(~is_verified, 0)
        .when(F.isnull("seam"), F.size(common_words))
        .otherwise(_windowed_lcs_length())
    )
    containment = (overlap / F.size("tokens")).alias("containment")
    return candidates.where(overlap >= min_overlap).select(
        "doc_id", "block", "template", "label", containment, "seam"
    )


def _block(block_index: Column, words: Column, is_seam: bool) -> Column:
    return F.struct(
        block_index.alias("block"),
        words.alias("words"),
        F.lit(is_seam).alias("is_seam"),
    )


def _boundary_windows(reach: int) -> Column:
    """Return a window of up to ``reach`` words on either side of each boundary between non-empty ``blocks``."""

    def mark_block_end(words: Column, block_index: Column) -> Column:
        return F.transform(
            words, lambda _, i: F.when(i == F.size(words) - 1, block_index)
        )

    def build_window(block_index: Column, i: Column) -> Column:
        n_before = F.least(i + 1, F.lit(reach))
        window = F.slice("words", i + 2 - n_before, n_before + reach)
        return F.when(
            block_index.isNotNull() & (i + 1 < F.size("words")),
            _block(block_index, window, is_seam=True),
        )

    return F.array_compact(
        F.transform(F.flatten(F.transform("blocks", mark_block_end)), build_window)
    )


def _windowed_lcs_length() -> Column:
    """Return the longest common subsequence (LCS) length of ``wording`` and any ``stretch``-word span of ``seam``."""

    def update_lengths(lengths: Column, pos: Column) -> Column:
        # lengths[n] is the LCS length so far against the first n words of ``wording``, which has no duplicates.
        return F.transform(
            lengths,
            lambda best, n: F.greatest(
                best, F.when(n >= pos, F.get(lengths, pos - 1) + 1)
            ),
        )

    def lcs_length_from(start: Column) -> Column:
        words = F.slice("seam", start, "stretch")
        positions = F.array_remove(
            F.transform(
                words, lambda word: F.array_position("wording", word).cast("int")
            ),
            0,
        )
        return F.array_max(
            F.aggregate(
                positions,
                F.array_repeat(F.lit(0), F.size("wording") + 1),
                update_lengths,
            )
        )

    return F.array_max(
        F.transform(F.sequence(F.lit(1), F.size("seam")), lcs_length_from)
    )


def _sort_by_frequency(tokenized: DataFrame, vocabulary: set[str]) -> list[str]:
    occurrences = tokenized.select(F.explode_outer("words").alias("word")).where(
        F.col("word").isin(sorted(vocabulary))
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: Mapping[str, str], word_order: list[str], threshold: float
) -> list[dict]:
    """Index each template by its prefix: its rarest words, at least one of which must occur in any matching block."""
    ranks = {word: rank for rank, word in enumerate(word_order)}
    entries = []
    for template, label in templates.items():
        words = _tokenize_text(template)
        tokens = sorted(set(words), key=ranks.get)
        min_overlap = math.ceil(
            Fraction(threshold).limit_denominator(1_000_000) * len(tokens)
        )
        metadata = {
            "template": template,
            "label": label,
            "tokens": tokens,
            "needed": min_overlap,
        }
        metadata |= {
            "wording": list(dict.fromkeys(words)),
            "stretch": len(words) * 3 // 2,
        }
        entries += [
            {"word": tokens[i], "position": i, **metadata}
            for i in range(len(tokens) - min_overlap + 1)
        ]
    return entries


def _phrase_positions(phrase: str, label: str) -> Column:
    """Return a phrase's positions in ``words``. Chain ``otherwise`` to handle rows that lack its first word."""
    tokens = _tokenize_text(phrase)
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.get("words", i) == tokens[0])
        & (F.slice("words", i + 1, len(tokens)) == F.lit(tokens)),
    )
    hits = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("word"), F.lit(label).alias("label")
        ),
    )
    return F.when(F.array_contains("words", tokens[0]), hits)


def _tokenize_column(text: Column) -> Column:
    # Lowercase ASCII letters only. For pure ASCII text, ``lower`` is equivalent and much faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _tokenize_text(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(
            f"a phrase or template needs at least one word, unlike {text!r}"
        )
    return words


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
