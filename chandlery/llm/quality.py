"""Compression-based text quality scoring.

Two zstandard dictionaries are trained, one on good texts and one on bad. A text's *advantage* is its compressed
size with the bad dictionary minus its size with the good one, per byte of text. Platt scaling (Platt 1999), fitted
on labelled texts held out from dictionary training, converts the advantage into the probability of being good.

A highly repetitive text benefits from neither dictionary, so its advantage is near 0 and uninformative. The model
therefore uses a second feature, *redundancy*: the logarithm of the text's compression ratio.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts
from chandlery.llm.sampling import sample_excerpt, sample_per_label
from chandlery.runtime import checkpointed

# Compress in chunks; otherwise back-references within a long text would soon outweigh the dictionary.
_CHUNK_SIZE = 1024
_COMPRESSION_LEVEL = 3
# Minimum sample count and sample size required by zstandard's dictionary trainer.
_LEAST_SAMPLES, _LEAST_SAMPLE_BYTES = 8, 16
_FEATURES_TYPE = pa.struct({"advantage": pa.float64(), "redundancy": pa.float64()})


@dataclass(frozen=True)
class QualityModel:
    """The ``good`` and ``bad`` dictionaries, and the logistic regression coefficients for advantage and redundancy."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good. No shuffle is required.

        Texts are never truncated. Null and empty texts are scored with an advantage and a redundancy
        of zero. Identical texts get identical scores.
        """
        return 1 / (1 + F.exp(-map_texts(text, self._log_odds, pa.float64())))

    def measures(self, text: Column | str) -> Column:
        """Return a struct with the text's ``advantage`` and ``redundancy`` features."""
        return map_texts(text, self._measures, _FEATURES_TYPE)

    def _log_odds(self, texts: list[bytes]) -> list[float]:
        advantage_coef, redundancy_coef = self.slopes
        return [
            advantage_coef * advantage + redundancy_coef * redundancy + self.intercept
            for advantage, redundancy in self._measures(texts)
        ]

    def _measures(self, texts: list[bytes]) -> list[tuple[float, float]]:
        compressors = _make_compressor(self.good), _make_compressor(self.bad)

        def compute_features(text: bytes) -> tuple[float, float]:
            chunks = [
                text[start : start + _CHUNK_SIZE]
                for start in range(0, len(text), _CHUNK_SIZE)
            ]
            good_size, bad_size = (
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            )
            return (bad_size - good_size) / len(text), math.log(
                len(text) / min(good_size, bad_size, len(text))
            )

        return [compute_features(text) if text else (0.0, 0.0) for text in texts]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 3000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``): 1 for good, 0 for bad. Other and null labels are ignored.

    At most ``max_per_label`` documents are sampled per label. Half of them train a dictionary on 1,024-character
    excerpts, and the full texts of the other half calibrate the score to the true class proportions. Without
    training data, every score is 0.5.
    """
    sample = checkpointed(
        sample_per_label(docs, labels.where(F.col("label").isin(0, 1)), max_per_label)
    )
    examples = (
        sample.where("place % 2 = 1")
        .select("place", "label", sample_excerpt(_CHUNK_SIZE))
        .collect()
    )
    bad_dict, good_dict = (
        _train_dictionary(
            [bytes(text) for _, label, text in sorted(examples) if label == target],
            dictionary_bytes,
        )
        for target in (0, 1)
    )
    model = QualityModel(good_dict, bad_dict)
    calibration_df = sample.where("place % 2 = 0").withColumn(
        "measures", model.measures("text")
    )
    points = np.array(
        sorted(calibration_df.select("measures.*", "label", "weight").collect()), float
    )
    *slopes, intercept = _calibrate(*points.reshape(-1, 4).T)
    return replace(model, slopes=tuple(slopes), intercept=intercept)


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    samples = [text.ljust(_LEAST_SAMPLE_BYTES) for text in texts if text]
    if not samples:
        return b""
    samples *= math.ceil(_LEAST_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _calibrate(
    advantages: np.ndarray,
    redundancies: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> list:
    """Fit two slopes and an intercept by weighted logistic regression. Label smoothing keeps them finite."""
    if not len(labels):
        return [0.0, 0.0, 0.0]
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = weights / weights.mean()
    scale = advantages.std() or 1.0
    features = np.stack(
        [advantages / scale, redundancies, np.ones(len(labels))], axis=1
    )
    coefs = np.zeros(3)
    ridge = 0.01
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + ridge * np.eye(3)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets)) + ridge * coefs
        )
        coefs -= step / max(np.abs(step).max(), 1)
    return (coefs / [scale, 1, 1]).tolist()
