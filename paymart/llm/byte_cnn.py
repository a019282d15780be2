"""A small CNN classifier over byte windows, based on Kim (2014), with training and inference in NumPy.

Convolution filters of several widths are followed by global max pooling and a softmax layer.
The input is one-hot, so a filter is a lookup table with one weight per kernel offset and byte value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Pads a window past the end of its text. This byte never occurs in UTF-8.
_PADDING = 0xFF
_WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network architecture and for training with Adam."""

    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 32
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass
class ByteNetwork:
    """A byte-level CNN with one [offset, byte, filter] kernel per width, and the softmax layer's weights and biases."""

    window: int
    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each text delimited by `offsets`, as a length-weighted mean over its windows.

        Windows overlap just enough for the widest filter to cover every byte n-gram.
        """
        overlap = max(map(len, self.kernels)) - 1
        stride = self.window - overlap
        window_counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
        first_windows = np.cumsum(window_counts) - window_counts
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - first_windows[text_indices]) * stride
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, self.window)

        windows = _extract_windows(data, starts, lengths, self.window)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        probs = [
            self._softmax(
                np.hstack([fmap.max(axis=0) for fmap in self._responses(batch)])
            )
            for batch in batches
        ]
        totals = np.add.reduceat(
            np.vstack(probs) * np.maximum(lengths, 1)[:, None], first_windows
        )
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in `parameters`."""
        feature_maps = list(self._responses(windows))
        pooled = np.hstack([fmap.max(axis=0) for fmap in feature_maps])
        logit_grads = self._softmax(pooled)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)

        kernel_grads = []
        pooled_grads = np.hsplit(
            np.einsum("wc,fc->wf", logit_grads, self.weights) * (pooled > 0),
            len(self.kernels),
        )
        for kernel, fmap, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads, strict=True
        ):
            # Max pooling propagates the gradient only to each filter's argmax position.
            max_positions = fmap.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for offset in range(len(kernel)):
                byte_values = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    kernel_grad[offset],
                    (byte_values, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [
            *kernel_grads,
            np.einsum("wf,wc->fc", np.maximum(pooled, 0), logit_grads),
            logit_grads.sum(axis=0),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameter arrays."""
        return [*self.kernels, self.weights, self.biases]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a [position, window, filter] feature map for each kernel width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        for kernel in self.kernels:
            n_positions = len(by_position) - len(kernel) + 1
            fmap = kernel[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                fmap += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            yield fmap

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds a window's sums the same way regardless of batch size.
        logits = (
            np.einsum("wf,fc->wc", np.maximum(pooled, 0), self.weights) + self.biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    texts_by_class: Sequence[Sequence[bytes]], config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network on class-balanced random windows. About half are cropped so that it learns short texts."""
    rng = np.random.default_rng(config.seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    kernels = [init_weights(width, 256, config.filters) for width in config.widths]
    weights = init_weights(len(kernels) * config.filters, len(texts_by_class))
    network = ByteNetwork(
        config.window, kernels, weights, np.zeros(len(texts_by_class), np.float32)
    )

    texts = [text for texts in texts_by_class for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    class_offsets = np.cumsum([0, *map(len, texts_by_class)])
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    for step in range(1, config.steps + 1):
        labels = rng.integers(len(texts_by_class), size=config.batch_size)
        text_indices = rng.integers(class_offsets[labels], class_offsets[labels + 1])
        crop_lengths = (
            config.window ** rng.uniform(0.4, 1.6, config.batch_size)
        ).astype(int)
        lengths = np.minimum(
            np.minimum(crop_lengths, config.window),
            offsets[text_indices + 1] - offsets[text_indices],
        )
        starts = rng.integers(
            offsets[text_indices], offsets[text_indices + 1] - lengths + 1
        )
        grads = network.gradients(
            _extract_windows(data, starts, lengths, config.window), labels
        )

        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network.parameters, grads, moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    all_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, window_size)), window_size
    )
    return np.where(
        np.arange(window_size) < lengths[:, None],
        all_windows[starts],
        np.uint8(_PADDING),
    )
