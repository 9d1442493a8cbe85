"""A small byte-level CNN classifier: embedding, convolutions of several widths, max pooling and softmax."""

from collections.abc import Sequence

import numpy as np

from ringledger.llm.learning import Adam

# Padding byte for short windows. It never occurs in valid UTF-8.
PADDING = 0xFF

_BATCH_WINDOWS = 64


class ByteCnn:
    """Classifier for byte windows, passed as a matrix with one window per row."""

    def __init__(
        self,
        classes: int,
        widths: Sequence[int],
        filters: int,
        dimensions: int,
        seed: int,
    ):
        self._random = np.random.default_rng(seed)
        self.widths = tuple(widths)
        self.embedding = self._normal(dimensions, 256, spread=1)
        self.kernels = [
            self._normal(filters, w * dimensions, spread=(w * dimensions) ** -0.5)
            for w in widths
        ]
        self.filter_bias = np.zeros(filters * len(widths), np.float32)
        self.output = self._normal(filters * len(widths), classes, spread=0.01)
        self.output_bias = np.zeros(classes, np.float32)

    def _normal(self, *shape: int, spread: float) -> np.ndarray:
        return self._random.normal(0, spread, shape).astype(np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            *self.kernels,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def state(self) -> dict:
        """Serialize the network's shape and parameters as plain lists and numbers."""
        shape = {
            "classes": len(self.output_bias),
            "widths": list(self.widths),
            "filters": len(self.kernels[0]),
            "dimensions": len(self.embedding),
        }
        return {
            "shape": shape,
            "parameters": [param.tolist() for param in self.parameters],
        }

    @classmethod
    def from_state(cls, state: dict) -> "ByteCnn":
        """Restore a network from the output of :meth:`state`."""
        network = cls(**state["shape"], seed=0)
        for param, saved_values in zip(
            network.parameters, state["parameters"], strict=True
        ):
            param[...] = saved_values
        return network

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the widest filter's embedded input patches and a (filter, position, window) feature map per width."""
        batch_size = len(windows)
        num_positions = windows.shape[1] - max(self.widths) + 1
        embedded = self.embedding.take(windows.T.ravel(), axis=1)
        patches = np.concatenate(
            [
                embedded[:, i * batch_size : (i + num_positions) * batch_size]
                for i in range(max(self.widths))
            ]
        )
        return patches, [
            (kernel @ patches[: kernel.shape[1]]).reshape(-1, num_positions, batch_size)
            for kernel in self.kernels
        ]

    def _classify(
        self, feature_maps: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled features and class probabilities for each window."""
        features = np.maximum(
            np.concatenate([fmap.max(axis=1) for fmap in feature_maps]).T
            + self.filter_bias,
            0,
        )
        # Unlike a matrix product, this sum gives identical results regardless of batch size.
        logits = (features[:, :, None] * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities, one row per window."""
        result = np.empty((len(windows), len(self.output_bias)))
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            result[batch] = self._classify(self._convolve(windows[batch])[1])[1]
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the :attr:`parameters`."""
        batch_size = len(windows)
        patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps)
        grad_logits[np.arange(batch_size), labels] -= 1
        grad_logits /= batch_size
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)

        grad_embedding = np.zeros(self.embedding.shape)
        grad_kernels = []
        grads_by_width = np.split(grad_pooled.T, len(self.widths))
        for width, kernel, fmap, grad_max in zip(
            self.widths, self.kernels, feature_maps, grads_by_width
        ):
            # Max pooling backpropagates only through each filter's argmax position.
            max_positions = fmap.argmax(axis=1)
            grad_kernels.append(
                np.einsum(
                    "fw,pfw->fp",
                    grad_max,
                    patches[
                        : kernel.shape[1],
                        max_positions * batch_size + np.arange(batch_size),
                    ],
                )
            )
            input_bytes = windows[
                np.arange(batch_size)[:, None],
                max_positions[:, :, None] + np.arange(width),
            ].ravel()
            grad_inputs = (grad_max[:, :, None] * kernel[:, None, :]).reshape(
                len(input_bytes), -1
            )
            grad_embedding += [
                np.bincount(input_bytes, grad_dim, 256) for grad_dim in grad_inputs.T
            ]
        return [
            grad_embedding,
            *grad_kernels,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on labelled windows. About half of each batch is truncated and padded to mimic a text's last window."""
        optimiser = Adam(self.parameters)
        window_length = windows.shape[1]
        for step in range(steps):
            batch_indices = self._random.integers(len(windows), size=_BATCH_WINDOWS)
            cutoffs = self._random.integers(
                2 * max(self.widths), 2 * window_length + 1, size=(_BATCH_WINDOWS, 1)
            )
            batch = np.where(
                np.arange(window_length) < cutoffs,
                windows[batch_indices],
                np.uint8(PADDING),
            )
            optimiser.step(
                self.gradients(batch, labels[batch_indices]),
                learning_rate * (1 - step / steps),
            )
