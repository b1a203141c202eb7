"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks that cover all of it. Each chunk's bytes are embedded, convolved
and max-pooled, then passed through a hidden layer to produce a chunk logit. The logit of the text is the
mean of its chunk logits. The model is language-agnostic and needs no tokenizer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotcast.llm.arrays import expand_ranges, steps
from lotcast.llm.texts import Texts

CHUNK_BYTES, CHUNK_STRIDE = 72, 64
EMBEDDING = 8
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN = 16
# Padding token ID for texts shorter than one chunk.
PADDING = 256
# Chunks per convolution batch, small enough for the activations to fit in the CPU cache.
_CONV_BATCH_SIZE = 24
_CHUNK_BATCH_SIZE = 1024
_TEXTS_PER_CLASS, _CHUNKS_PER_TEXT = 16, 8
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.01


class Chunks:
    """Fixed-size chunks of a batch of texts, addressed by text index and starting byte offset within the text."""

    def __init__(self, texts: Texts):
        self.offsets = texts.offsets
        self.lengths = texts.lengths
        self.last_starts = np.maximum(self.lengths - CHUNK_BYTES, 0)
        self.windows = sliding_window_view(
            np.pad(texts.data, (0, CHUNK_BYTES)), CHUNK_BYTES
        )

    def covering(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and start offsets of overlapping chunks that cover every text.

        The last chunk is aligned to the end of its text. An empty text produces one chunk.
        """
        text_indices, chunk_indices = expand_ranges(
            -(-self.last_starts // CHUNK_STRIDE) + 1
        )
        return text_indices, np.minimum(
            chunk_indices * CHUNK_STRIDE, self.last_starts[text_indices]
        )

    def symbols(self, text_indices: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sliding windows of padded token IDs, with shape (positions, chunks, filter width)."""
        valid_mask = np.arange(CHUNK_BYTES) < self.lengths[text_indices, None]
        token_ids = np.where(
            valid_mask,
            self.windows[self.offsets[text_indices] + starts],
            np.intp(PADDING),
        )
        return sliding_window_view(token_ids.T, FILTER_WIDTH, axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """Network weights: a few thousand parameters, regardless of the training set."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def drawn(rng: np.random.Generator) -> ByteNetwork:
        def init_weights(fan_in, *output_dims):
            return (
                rng.standard_normal((fan_in, *output_dims)) / np.sqrt(fan_in)
            ).astype(np.float32)

        # Bytes unseen in training keep small embeddings, so they have little effect on predictions.
        embedding = rng.normal(0, 0.1, (PADDING + 1, EMBEDDING)).astype(np.float32)
        filters = init_weights(FILTER_WIDTH * EMBEDDING, FILTERS)
        hidden = init_weights(FILTERS, HIDDEN)
        return ByteNetwork(
            embedding,
            filters,
            hidden,
            np.zeros(HIDDEN, "f"),
            init_weights(HIDDEN),
            np.zeros(1, "f"),
        )

    def _convolve(self, token_ids: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(token_ids, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*token_ids.shape[:2], FILTERS)

    def _activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks = Chunks(texts)
        text_indices, starts = chunks.covering()
        chunk_logits = np.empty(len(text_indices))
        for batch in steps(len(text_indices), _CHUNK_BATCH_SIZE):
            token_ids = chunks.symbols(text_indices[batch], starts[batch])
            pooled = [
                self._convolve(token_ids[:, conv_batch]).max(axis=0)
                for conv_batch in steps(token_ids.shape[1], _CONV_BATCH_SIZE)
            ]
            chunk_logits[batch] = self._activate(np.concatenate(pooled)) @ self.output
        return _sigmoid(
            np.bincount(text_indices, chunk_logits) / np.bincount(text_indices)
            + self.output_bias
        )

    def gradients(self, token_ids: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradients of the mean log loss.

        Every text must have the same number of chunks, stored consecutively in ``token_ids``.
        """
        feature_maps = self._convolve(token_ids)
        max_positions = feature_maps.argmax(axis=0)
        chunks_per_text = token_ids.shape[1] // len(labels)
        pooled = np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
        hidden = self._activate(pooled)
        logits = (hidden @ self.output).reshape(len(labels), chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = ((_sigmoid(logits) - labels) / len(labels)).astype(hidden.dtype)
        grad_chunk_logits = np.repeat(grad_logits / chunks_per_text, chunks_per_text)
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling passes gradients only to the argmax window. Accumulate them by filter offset, token and filter.
        max_token_ids = token_ids[max_positions, np.arange(len(max_positions))[:, None]]
        flat_indices = (
            np.arange(FILTER_WIDTH) * (PADDING + 1) + max_token_ids
        ) * FILTERS + np.arange(FILTERS)[:, None]
        grad_sums = np.bincount(
            flat_indices.ravel(),
            np.repeat(grad_pooled, FILTER_WIDTH),
            FILTER_WIDTH * (PADDING + 1) * FILTERS,
        )
        grad_sums = grad_sums.reshape(FILTER_WIDTH, PADDING + 1, FILTERS).astype(
            hidden.dtype
        )
        return ByteNetwork(
            (
                grad_sums
                @ self.filters.reshape(FILTER_WIDTH, EMBEDDING, FILTERS).transpose(
                    0, 2, 1
                )
            ).sum(axis=0),
            (self.embedding.T @ grad_sums).reshape(self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_chunk_logits,
            grad_logits.sum(keepdims=True),
        )


def train_network(
    texts: Texts, labels: np.ndarray, num_steps: int, seed: int
) -> ByteNetwork:
    """Train on 0/1 labels with Adam, using class-balanced batches of randomly sampled chunks.

    After training, the output bias is adjusted to restore the class prior. With no negative examples every
    text scores 1, and with only negative examples every text scores 0.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.drawn(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return network._replace(
            output_bias=np.array([-np.inf if len(class_indices[0]) else np.inf])
        )

    chunks = Chunks(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_CLASS) for indices in class_indices]
        )
        text_indices = np.repeat(batch, _CHUNKS_PER_TEXT)
        token_ids = chunks.symbols(
            text_indices, rng.integers(chunks.last_starts[text_indices] + 1)
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / num_steps)
        for weights, grad, m, v in zip(
            network,
            network.gradients(token_ids, labels[batch]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network._replace(
        output_bias=network.output_bias
        + np.log(len(class_indices[1]) / len(class_indices[0]))
    )
