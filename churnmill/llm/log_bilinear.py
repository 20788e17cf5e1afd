"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed to give a predicted
embedding. A symbol's score is the dot product of its embedding with that prediction, plus a bias.
"""

from dataclasses import dataclass

import numpy as np

# End-of-sequence symbol, also used to pad the context before a text's first word.
END_SYMBOL = 0


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    The symbols are the `shortlist` most frequent tokens, plus `classes` suffix classes for all other words.

    At position t-2, only the first `far_symbols` symbols are distinguished. This keeps the number of contexts small
    enough to precompute each softmax denominator, so scores are exactly normalised at one dot product per token.

    Training partitions all documents into shards of about `shard_tokens` tokens, grouped into `averagings` phases.
    """

    shortlist: int = 2_048
    classes: int = 2_048
    far_symbols: int = 32
    dimensions: int = 16
    noise_samples: int = 16
    batch_size: int = 2_048
    learning_rate: float = 0.1
    shard_tokens: int = 1 << 20
    averagings: int = 3
    seed: int = 0


class LogBilinear:
    """A log-bilinear model with a two-symbol context.

    `parameters` holds one row per symbol (embedding, then bias), followed by the position matrices.
    """

    # The examples of a batch share their noise samples in groups of this size.
    GROUP = 64

    def __init__(
        self, parameters: np.ndarray, unigram: np.ndarray, settings: ModelSettings
    ) -> None:
        self.parameters = parameters.astype(np.float32)
        self.unigram = unigram
        self.settings = settings

    @classmethod
    def untrained(cls, unigram: np.ndarray, settings: ModelSettings) -> "LogBilinear":
        """Initialise a model that approximates the given unigram distribution in every context."""
        dim = settings.dimensions
        rng = np.random.default_rng(settings.seed)
        symbol_params = np.column_stack(
            [rng.normal(0, 0.1, (len(unigram), dim)), np.log(unigram)]
        )
        position_weights = np.tile(0.5 * np.eye(dim, dim + 1), (2, 1))
        return cls(np.vstack([symbol_params, position_weights]), unigram, settings)

    @property
    def n_contexts(self) -> int:
        return len(self.unigram) * self._far_values

    def contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's context id. The input must be complete texts, each ending with `END_SYMBOL`."""
        padded = np.concatenate([[END_SYMBOL, END_SYMBOL], symbols])
        near = padded[1:-1]
        far = np.minimum(padded[:-2], self._far_values - 1)
        return near * self._far_values + np.where(near == END_SYMBOL, END_SYMBOL, far)

    def log_scores(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the unnormalised natural log probability of each symbol given its context."""
        embeddings, biases, _ = self._parts()
        return (
            np.einsum(
                "td,td->t", self._predict(contexts), embeddings.take(symbols, axis=0)
            )
            + biases[symbols]
        )

    def log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of all symbol scores for each context."""
        embeddings, biases, _ = self._parts()
        predictions = self._predict(contexts)
        log_sums = []
        for start in range(0, len(contexts), self.GROUP):
            scores = predictions[start : start + self.GROUP] @ embeddings.T + biases
            max_scores = scores.max(axis=1, keepdims=True)
            log_sums.append(
                max_scores[:, 0] + np.log(np.exp(scores - max_scores).sum(axis=1))
            )
        return np.concatenate(log_sums)

    def train(self, symbols: np.ndarray, rng: np.random.Generator) -> None:
        """Run one Adagrad epoch over complete texts, in place. The learning rate decays over the final third."""
        squared_grad_sum = np.ones_like(self.parameters)
        unigram_cdf = np.cumsum(self.unigram)[:-1]
        contexts = self.contexts(symbols)
        order = rng.permutation(len(symbols))
        for start in range(0, len(order), self.settings.batch_size):
            batch = order[start : start + self.settings.batch_size]
            groups = np.resize(batch, (-(-len(batch) // self.GROUP), self.GROUP))
            noise = unigram_cdf.searchsorted(
                rng.random((len(groups), self.settings.noise_samples))
            )
            gradient = self.gradient(contexts[groups], symbols[groups], noise)
            squared_grad_sum += gradient**2
            learning_rate = self.settings.learning_rate * min(
                1, 3 * (1 - start / len(order))
            )
            self.parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the noise-contrastive log-likelihood. Each argument has one row per group."""
        embeddings, biases, position_weights = self._parts()
        dim = self.settings.dimensions
        near, far = np.divmod(contexts, self._far_values)
        far_mask = (far < self._far_values - 1)[..., None]
        inputs = np.concatenate(
            [embeddings.take(near, axis=0), embeddings.take(far, axis=0) * far_mask],
            axis=2,
        )
        predictions = inputs @ position_weights
        target_embeddings = embeddings.take(symbols, axis=0)
        noise_embeddings = embeddings.take(noise, axis=0)

        logit_offsets = biases - np.log(
            self.settings.noise_samples * self.unigram, dtype=np.float32
        )
        target_errors = _sigmoid(
            -np.einsum("gtd,gtd->gt", predictions, target_embeddings)
            - logit_offsets[symbols]
        )
        noise_errors = _sigmoid(
            predictions @ noise_embeddings.mT + logit_offsets[noise][:, None, :]
        )
        prediction_grad = (
            target_errors[..., None] * target_embeddings
            - noise_errors @ noise_embeddings
        )

        embedding_grad = np.zeros(embeddings.size)
        for rows, values in (
            (symbols, target_errors[..., None] * predictions),
            (noise, -(noise_errors.mT @ predictions)),
            (near, prediction_grad @ position_weights[:dim].T),
            (far, prediction_grad @ position_weights[dim:].T * far_mask),
        ):
            flat_indices = rows[..., None] * dim + np.arange(dim)
            embedding_grad += np.bincount(
                flat_indices.ravel(), values.ravel(), embeddings.size
            )

        gradient = np.zeros_like(self.parameters)
        n_symbols = len(biases)
        gradient[:n_symbols, :-1] = embedding_grad.reshape(embeddings.shape)
        gradient[:n_symbols, -1] = np.bincount(
            symbols.ravel(), target_errors.ravel(), n_symbols
        )
        gradient[:n_symbols, -1] -= np.bincount(
            noise.ravel(), noise_errors.sum(axis=1).ravel(), n_symbols
        )
        gradient[n_symbols:, :-1] = inputs.reshape(
            -1, 2 * dim
        ).T @ prediction_grad.reshape(-1, dim)
        return gradient

    @property
    def _far_values(self) -> int:
        """The number of symbols distinguished at position t-2, plus a catch-all that adds nothing to the prediction."""
        return min(self.settings.far_symbols, len(self.unigram) - 1) + 1

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbol_params, position_weights = np.split(self.parameters, [len(self.unigram)])
        return (
            np.ascontiguousarray(symbol_params[:, :-1]),
            symbol_params[:, -1],
            np.ascontiguousarray(position_weights[:, :-1]),
        )

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        embeddings, _, position_weights = self._parts()
        near_matrix, far_matrix = np.split(position_weights, 2)
        far_projections = embeddings[: self._far_values] @ far_matrix
        far_projections[-1] = 0
        near, far = np.divmod(contexts, self._far_values)
        return (embeddings @ near_matrix).take(near, axis=0) + far_projections.take(
            far, axis=0
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
