"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts
from chandlery.llm.byte_cnn import ByteCnn, split_into_windows, train
from chandlery.llm.sampling import sample_excerpt, sample_per_label

UNDETERMINED = "und"
_EXCERPT_CHARACTERS = 1024
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})
_MAY_BE_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``network`` is None when ``languages`` is empty."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its ``score`` between 0 and 1. Requires no shuffle.

        Every window is classified, regardless of text length. The score is the mean window probability weighted
        by letter count, so for mixed-language text it also indicates the proportion in that language. Ties are
        broken alphabetically. The result is ``und`` with a score of 0 if the text is null or has no letters,
        or if the model has no languages.
        """
        return map_texts(text, self._predict, _PREDICTION_TYPE)

    def _predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        if not (self.languages and texts):
            return [(UNDETERMINED, 0.0)] * len(texts)
        windows, offsets = split_into_windows([text.lower() for text in texts])
        letter_counts = np.count_nonzero(_MAY_BE_LETTER[windows], axis=1)
        weighted_probs = np.add.reduceat(
            self.network.probabilities(windows) * letter_counts[:, None], offsets
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return [
            (
                (self.languages[class_id], score)
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, class_id, score in zip(
                texts, weighted_probs.argmax(axis=1), scores.tolist()
            )
        ]


def fit_language_model(
    docs: DataFrame, per_language: int = 2000, filters: int = 16, steps: int = 400
) -> LanguageModel:
    """Train a classifier on 1,024-character excerpts of up to ``per_language`` documents per non-null ``lang``.

    The defaults suit a handful of languages. For many more, increase ``filters`` (per kernel width) and ``steps``.
    """
    sample = sample_per_label(
        docs, docs.select("doc_id", F.col("lang").alias("label")), per_language
    )
    rows = sample.select("label", sample_excerpt(_EXCERPT_CHARACTERS)).collect()
    examples = sorted(
        (lang, bytes(text).lower()) for lang, text in rows if _has_letter(text)
    )
    if not examples:
        return LanguageModel((), None)
    labels, texts = zip(*examples)
    languages, class_ids = np.unique(labels, return_inverse=True)
    return LanguageModel(
        tuple(languages.tolist()), train(texts, class_ids, filters, steps)
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))
