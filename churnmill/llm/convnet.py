"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths and max pooling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from churnmill.llm import words as W
from churnmill.llm.batches import lengths_to_offsets, slice_batches

# Embedding index for padding and out-of-vocabulary hashes. Its vector is always zero.
UNKNOWN = 0
# Cap on a hash's term frequency per text when estimating its association with a label.
MAX_MENTIONS = 8
# Z-score of the Wilson interval. Tens of thousands of hashes are scored, so some deviate this far by chance alone.
STANDARD_ERRORS = 5.0


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters for `ConvNet`.

    A word's embedding is the sum of the embeddings of its hash and its prefix hashes, one per length in `stem_bytes`.
    The vocabulary holds up to `max_embeddings` of the most frequent hashes found in at least `min_documents` training
    texts. Pooling keeps the top `pooled` distinct activations of each filter.

    Training runs for `steps` batches, capped at `max_epochs` epochs to avoid overfitting small datasets.
    """

    dimensions: int = 8
    stem_bytes: tuple[int, ...] = (5, 7)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    pooled: int = 3
    min_documents: int = 2
    max_embeddings: int = 1 << 18
    steps: int = 600
    max_epochs: int = 20
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


class ConvNet:
    """Text classifier that scores the top activations of each filter across the whole text (k-max pooling).

    Text length therefore does not dilute a match, and several matches outweigh one word that only resembles an insult.
    """

    def __init__(
        self, hashes: np.ndarray, log_odds: np.ndarray, settings: NetworkSettings
    ) -> None:
        """Initialise the first embedding dimension to each hash's `log_odds`, and the filters to respond to it."""
        rng = np.random.default_rng(settings.seed)
        self._settings = settings
        self._hashes = pd.Index(hashes)
        self._embeddings = np.zeros((len(hashes) + 1, settings.dimensions), np.float32)
        self._embeddings[1:, 0] = log_odds

        # Filters have shape (offset, filter, dimension). Offsets beyond a filter's width are masked to zero.
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._in_width = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        filters = rng.normal(0, 0.1, (widths.max(), len(widths), settings.dimensions))
        filters[:, :, 0] += 1 / widths
        self._filters = (filters * self._in_width).astype(np.float32)
        self._filter_biases = np.full(len(widths), -1, np.float32)
        self._weights = np.full(
            (settings.pooled, len(widths)),
            1 / (settings.pooled * len(widths)),
            np.float32,
        )
        self._bias = np.full(1, -1, np.float32)

    @classmethod
    def fit(
        cls, texts: pa.ChunkedArray, labels: np.ndarray, settings: NetworkSettings
    ) -> "ConvNet":
        """Train a model with cross-entropy loss. With no training data, every text gets the same score, below 0.5."""
        batches = list(slice_batches(pa.table({"text": texts}).to_batches()))
        hashes, positive_counts, total_counts = _count_mentions(
            batches, labels, settings
        )
        network = cls(
            hashes, _log_odds_lower_bound(positive_counts, total_counts), settings
        )
        examples = []
        for batch in batches:
            indices, offsets = network._embedding_rows(batch["text"])
            examples += np.split(indices, offsets[1:-1], axis=1)
        if examples:
            network._train(examples, labels)
        return network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        indices, offsets = self._embedding_rows(texts)
        return self._classify(
            self._pool(self._convolve(self._embed(indices)), offsets)[0]
        )[1]

    def _embedding_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's embedding indices and each text's offset. Padding stops filters from spanning texts."""
        words = W.split_normalised_words(texts)
        padding = len(self._filters) - 1
        offsets = lengths_to_offsets(words.counts + 2 * padding + 1)
        indices = np.full(
            (1 + len(self._settings.stem_bytes), offsets[-1]), UNKNOWN, np.int32
        )
        positions = np.repeat(
            offsets[:-1] + padding, words.counts
        ) + W.positions_in_runs(words.counts)
        for feature_indices, hashes in zip(
            indices, _extract_hash_features(words, self._settings)
        ):
            feature_indices[positions] = self._hashes.get_indexer(hashes) + 1
        return indices, offsets

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(
            self._embeddings.take(feature_indices, axis=0)
            for feature_indices in indices
        )

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation for the window starting at each position."""
        activations = self._filters[0] @ embedded.T
        for offset in range(1, len(self._filters)):
            activations[:, :-offset] += self._filters[offset] @ embedded[offset:].T
        return activations

    def _pool(
        self, activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k distinct activations and their positions, both with shape (text, rank, filter).

        Modifies `activations` in place: selected values are set to zero, the same value that padding produces.
        """
        text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        top_values = np.zeros((len(offsets) - 1, *self._weights.shape), np.float32)
        top_positions = np.zeros(top_values.shape, np.int64)
        for rank in range(len(self._weights)):
            maxima = np.maximum.reduceat(activations, offsets[:-1], axis=1)
            is_max = activations == np.repeat(
                np.where(maxima > 0, maxima, np.nan), np.diff(offsets), axis=1
            )
            filters, positions = np.divmod(np.flatnonzero(is_max), len(text_indices))
            (
                top_values[:, rank],
                top_positions[text_indices[positions], rank, filters],
            ) = (maxima.T, positions)
            activations[filters, positions] = 0
        return top_values, top_positions

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self._filter_biases, 0)
        logits = (
            np.einsum("bkf,kf->b", hidden.astype(np.float64), self._weights)
            + self._bias
        )
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)

    def _train(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Train the dense parameters with Adam. Embeddings use plain SGD to avoid overfitting to rare words."""
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        parameters = [self._filters, self._filter_biases, self._weights, self._bias]
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        batch_size = min(settings.batch_size, len(examples))
        steps = min(settings.steps, settings.max_epochs * len(examples) // batch_size)
        order = np.resize(rng.permutation(len(examples)), (steps, batch_size))
        for step, batch_indices in enumerate(order, start=1):
            gradients = self._backpropagate(
                [examples[i] for i in batch_indices], labels[batch_indices]
            )
            learning_rate = settings.learning_rate * min(
                1, 2 * (1 - (step - 1) / steps)
            )
            for parameter, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                parameter -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )

    def _backpropagate(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Update the embeddings and return the dense parameters' gradients. Only pooled windows contribute."""
        indices = np.concatenate(examples, axis=1)
        embedded = self._embed(indices)
        pooled, positions = self._pool(
            self._convolve(embedded),
            lengths_to_offsets([example.shape[1] for example in examples]),
        )
        hidden, probabilities = self._classify(pooled)

        grad_logits = ((probabilities - labels) / len(labels)).astype(np.float32)
        grad_pooled = grad_logits[:, None, None] * self._weights * (hidden > 0)
        windows = np.minimum(
            np.add.outer(np.arange(len(self._filters)), positions), len(embedded) - 1
        )
        grad_filters = (
            np.einsum("bkf,obkfd->ofd", grad_pooled, embedded[windows]) * self._in_width
        )
        grad_embeddings = np.einsum("bkf,ofd->obkfd", grad_pooled, self._filters)
        for feature_indices in indices:
            np.subtract.at(
                self._embeddings,
                feature_indices[windows],
                self._settings.embedding_rate * grad_embeddings,
            )
        self._embeddings[UNKNOWN] = 0
        grad_weights = np.einsum("b,bkf->kf", grad_logits, hidden)
        return [
            grad_filters,
            grad_pooled.sum(axis=(0, 1)),
            grad_weights,
            grad_logits.sum(keepdims=True),
        ]


def _extract_hash_features(
    words: W.Words, settings: NetworkSettings
) -> list[np.ndarray]:
    return [
        words.hashes,
        *(words.beginnings(size) + np.uint64(size) for size in settings.stem_bytes),
    ]


def _count_mentions(
    batches: Sequence[pa.RecordBatch], labels: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary hashes with their occurrence counts in positive texts and in all texts."""
    totals = pd.DataFrame(
        {"texts": 0, "all": 0, "positives": 0}, np.zeros(0, np.uint64), dtype=np.int32
    )
    start = 0
    for batch in batches:
        words = W.split_normalised_words(batch["text"])
        features_by_text = np.split(
            np.stack(_extract_hash_features(words, settings), axis=1),
            words.offsets[1:-1],
        )
        hashes, counts = zip(
            *(np.unique(features, return_counts=True) for features in features_by_text)
        )
        capped_counts = np.minimum(np.concatenate(counts), MAX_MENTIONS)
        is_positive = np.repeat(
            labels[start : start + len(batch)] > 0,
            [len(text_hashes) for text_hashes in hashes],
        )
        batch_counts = {
            "texts": 1,
            "all": capped_counts,
            "positives": capped_counts * is_positive,
        }
        combined = pd.concat(
            [totals, pd.DataFrame(batch_counts, np.concatenate(hashes), dtype=np.int32)]
        )
        totals = combined.groupby(level=0, sort=False).sum()
        start = start + len(batch)
    vocabulary = totals[totals["texts"] >= settings.min_documents].nlargest(
        settings.max_embeddings, "texts"
    )
    return (
        vocabulary.index.to_numpy(),
        vocabulary["positives"].to_numpy(),
        vocabulary["all"].to_numpy(),
    )


def _log_odds_lower_bound(
    positive_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on how much each hash raises the log-odds of label 1.

    Compares the Wilson lower bound with the base rate, the fraction of all occurrences that are in positive texts.
    A word that appears in a few positive texts by chance therefore scores close to zero.
    """
    z = STANDARD_ERRORS
    positive_rate = positive_counts / total_counts
    margin = z * np.sqrt(
        positive_rate * (1 - positive_rate) / total_counts + (z / total_counts / 2) ** 2
    )
    lower_bound = (positive_rate + z**2 / total_counts / 2 - margin) / (
        1 + z**2 / total_counts
    )
    base_rate = (positive_counts.sum() + 1) / (total_counts.sum() + 2)
    lower_bound = np.maximum(lower_bound, base_rate)
    return np.log(lower_bound / (1 - lower_bound)) - np.log(base_rate / (1 - base_rate))
