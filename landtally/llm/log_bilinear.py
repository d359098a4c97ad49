"""A log-bilinear trigram model over a fixed set of units, trained with noise-contrastive estimation (NCE).

The embeddings of the two preceding units are multiplied by position-specific matrices and summed to form a predicted
vector. A unit's score is the dot product of that vector with its target embedding, plus a bias. See Mnih and Teh, "A
fast and simple algorithm for training neural probabilistic language models" (2012). Scores are relative to the unigram
distribution, which is also the noise distribution, so an untrained model reduces to the unigram model.
"""

from functools import cached_property

import numpy as np

NOISE_SAMPLES = 8
# Number of consecutive trigrams that share noise samples, so the noise can be scored with a matrix multiplication.
_EXAMPLES_PER_NOISE_SET = 32
LEARNING_RATE = 0.1
_MATMUL_CHUNK_ROWS = 8192


def _sum_by_unit(units: np.ndarray, rows: np.ndarray, num_units: int) -> np.ndarray:
    return np.stack(
        [
            np.bincount(units, column, num_units)
            for column in np.ascontiguousarray(rows.T, float)
        ],
        axis=1,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class LogBilinear:
    """A trigram model whose ``parameters`` are one flat array, so replicas can be averaged element-wise."""

    def __init__(
        self, unigram: np.ndarray, width: int, parameters: np.ndarray | None = None
    ):
        self.unigram, self.width = unigram, width
        if parameters is None:
            embeddings = np.random.default_rng(0).normal(
                0, 0.05, 2 * len(unigram) * width
            )
            parameters = np.concatenate(
                [
                    embeddings,
                    np.tile(np.eye(width), (2, 1)).ravel(),
                    np.zeros(len(unigram)),
                ]
            )
        self.parameters = parameters.astype(np.float32)

    def _parts(self) -> list[np.ndarray]:
        """Return views of the context embeddings, target embeddings, two stacked position matrices and biases."""
        table_size = len(self.unigram) * self.width
        *matrices, biases = np.split(
            self.parameters, np.cumsum([table_size, table_size, 2 * self.width**2])
        )
        return [*(matrix.reshape(-1, self.width) for matrix in matrices), biases]

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood. ``noise`` has one row of samples per group of ``trigrams``."""
        contexts, targets, positions, biases = self._parts()
        num_units = len(self.unigram)
        labels = trigrams[:, 2]
        log_num_samples = np.float32(np.log(noise.shape[1]))
        history = contexts.take(trigrams[:, :2], axis=0).reshape(len(trigrams), -1)
        predicted = history @ positions
        label_vectors = targets.take(labels, axis=0)
        noise_vectors = targets[noise]
        grouped = predicted.reshape(len(noise), -1, self.width)

        grad_positive = sigmoid(
            log_num_samples
            - np.einsum("ij,ij->i", predicted, label_vectors)
            - biases[labels]
        )
        grad_negative = -sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1)
            + biases[noise][:, None]
            - log_num_samples
        )
        grad_predicted = grad_positive[:, None] * label_vectors + (
            grad_negative @ noise_vectors
        ).reshape(-1, self.width)
        grad_noise_vectors = (grad_negative.transpose(0, 2, 1) @ grouped).reshape(
            -1, self.width
        )
        scored_units = np.append(labels, noise)
        grads = [
            _sum_by_unit(
                trigrams[:, :2].ravel(),
                (grad_predicted @ positions.T).reshape(-1, self.width),
                num_units,
            ),
            _sum_by_unit(
                scored_units,
                np.concatenate(
                    [grad_positive[:, None] * predicted, grad_noise_vectors]
                ),
                num_units,
            ),
            history.T @ grad_predicted,
            np.bincount(
                scored_units,
                np.append(grad_positive, grad_negative.sum(axis=1)),
                num_units,
            ),
        ]
        return np.concatenate([grad.ravel() for grad in grads], dtype=np.float32)

    @cached_property
    def _log_normalisers(self) -> np.ndarray:
        """The log of the softmax denominator for every pair of context units.

        The exponentiated score factorises by position, so one matrix multiplication computes all the denominators.
        """
        contexts, targets, positions, biases = self._parts()
        first_scores, second_scores = (
            contexts @ matrix @ targets.T for matrix in np.split(positions, 2)
        )
        second_scores += biases + np.log(self.unigram, dtype=np.float32)
        max_scores = [
            scores.max(axis=1, keepdims=True)
            for scores in (first_scores, second_scores)
        ]
        for scores, row_max in zip((first_scores, second_scores), max_scores):
            np.exp(np.subtract(scores, row_max, out=scores), out=scores)
        return np.log(first_scores @ second_scores.T) + max_scores[0] + max_scores[1].T

    def predicted(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the vector predicted from the first two units of each trigram."""
        contexts, _, positions, _ = self._parts()
        return (
            contexts.take(trigrams[:, :2], axis=0).reshape(-1, 2 * self.width)
            @ positions
        )

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the exactly normalised natural log-probability of the last unit of each trigram."""
        _, targets, _, biases = self._parts()
        chunks = np.array_split(trigrams, len(trigrams) // _MATMUL_CHUNK_ROWS + 1)
        dot_products = [
            np.einsum(
                "ij,ij->i", self.predicted(chunk), targets.take(chunk[:, 2], axis=0)
            )
            for chunk in chunks
        ]
        scores = (
            np.concatenate(dot_products)
            + (biases + np.log(self.unigram))[trigrams[:, 2]]
        )
        return scores - self._log_normalisers[trigrams[:, 0], trigrams[:, 1]]


class Trainer:
    """Trains a model replica with AdaGrad on a single task's trigrams."""

    def __init__(self, start: LogBilinear, seed: int):
        self.model = LogBilinear(start.unigram, start.width, start.parameters)
        self.trigrams_seen = 0
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(self.model.parameters)

    def learn(self, trigrams: np.ndarray) -> None:
        """Train for one pass over the shuffled ``trigrams``, repeating a few to pad the last group."""
        num_groups = -(-len(trigrams) // _EXAMPLES_PER_NOISE_SET)
        order = np.resize(
            self._random.permutation(len(trigrams)),
            (num_groups, _EXAMPLES_PER_NOISE_SET),
        )
        noise = self._random.choice(
            len(self.model.unigram), (num_groups, NOISE_SAMPLES), p=self.model.unigram
        )
        groups_per_step = int(np.clip(num_groups // 16, 8, 256))
        for offset in range(0, num_groups, groups_per_step):
            minibatch = slice(offset, offset + groups_per_step)
            gradient = self.model.gradient(
                trigrams.take(order[minibatch].ravel(), axis=0), noise[minibatch]
            )
            self._squares += gradient * gradient
            self.model.parameters += LEARNING_RATE * gradient / np.sqrt(self._squares)
        self.trigrams_seen += len(trigrams)
