"""A small NumPy convolutional network over fixed-length byte windows, based on Kim 2014 (arXiv:1408.5882).

The input is one-hot, so convolution reduces to looking up a weight row for each byte under the filter and summing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WINDOW = 128
_KERNEL_WIDTHS = (2, 3, 4)
_PADDING = b"\0"
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCnn:
    """A CNN: ``kernels`` of shape (width, 256, filters), max pooling, ReLU, then softmax (``weights``, ``bias``)."""

    kernels: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window. Small batches keep the activations in the CPU cache."""
        pooled = np.empty((len(windows), len(self.weights)), np.float32)
        for start in range(0, len(windows), _BATCH_SIZE):
            inputs = _to_position_major(windows[start : start + _BATCH_SIZE])
            pooled[start : start + _BATCH_SIZE] = np.hstack(
                [_convolve(k, inputs).max(axis=0) for k in self.kernels]
            )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each kernel, the weights and the bias."""
        inputs = _to_position_major(windows)
        sample_idx = np.arange(len(windows))
        feature_maps = [_convolve(kernel, inputs) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._softmax(features)
        logit_grads[sample_idx, labels] -= 1
        logit_grads /= len(windows)

        kernel_grads = []
        pooled_grads = np.hsplit(
            logit_grads @ self.weights.T * (features > 0), len(self.kernels)
        )
        for kernel, feature_map, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads
        ):
            kernel_grad = np.zeros_like(kernel)
            max_idx = feature_map.argmax(axis=0)
            for offset, grad in enumerate(kernel_grad):
                np.add.at(
                    grad,
                    (
                        inputs[max_idx + offset, sample_idx[:, None]],
                        np.arange(grad.shape[1]),
                    ),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features.astype(np.float64) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping windows covering each text (the last one padded) and each text's first window index."""
    counts = np.array([max(-(-len(text) // WINDOW), 1) for text in texts])
    padded = b"".join(
        text.ljust(count * WINDOW, _PADDING) for text, count in zip(texts, counts)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW),
        np.cumsum(counts) - counts,
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    num_filters: int,
    steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train a model with ``num_filters`` filters per width using Adam, on random windows from non-empty ``texts``."""
    rng = np.random.default_rng(seed)
    kernels = tuple(
        rng.normal(0, 0.1, (width, 256, num_filters)).astype(np.float32)
        for width in _KERNEL_WIDTHS
    )
    num_classes = labels.max() + 1
    model = ByteCnn(
        kernels,
        rng.normal(0, 0.1, (len(_KERNEL_WIDTHS) * num_filters, num_classes)),
        np.zeros(num_classes),
    )

    params = [*model.kernels, model.weights, model.bias]
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        sample_idx = rng.integers(len(texts), size=_BATCH_SIZE)
        # Truncate some windows so the model's confidence is also calibrated on texts of only a few words.
        lengths = np.minimum(rng.integers(4, 2 * WINDOW, size=_BATCH_SIZE), WINDOW)
        starts = rng.integers(
            np.maximum([len(texts[i]) for i in sample_idx] - lengths, 0) + 1
        )
        windows, _ = split_into_windows(
            [
                texts[i][start : start + n]
                for i, start, n in zip(sample_idx, starts, lengths)
            ]
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = model.gradients(windows, labels[sample_idx])
        for param, first_moment, second_moment, grad in zip(
            params, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _to_position_major(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T, np.intp)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve position-major ``inputs`` into a feature map of shape (position, window, filter)."""
    output_length = len(inputs) - len(kernel) + 1
    feature_map = kernel[0].take(inputs[:output_length], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            inputs[offset : offset + output_length], axis=0
        )
    return feature_map
