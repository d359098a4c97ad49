"""The within-group softmax: the second factor of a class-factored log-bilinear model (Botha and Blunsom, 2014).

Each **member** (token) of a group has its own embedding. Its score is the dot product of that embedding with the vector
predicted from the context, relative to its prior: its share of the group's counts. Groups are small, so the softmax is
exact and its cost is independent of vocabulary size. Member id n belongs to group n // ``GROUP_SIZE``.
"""

from typing import NamedTuple

import numpy as np

from landtally.batches.ragged import start_offsets, expand_ranges
from landtally.llm.hashing import run_starts, count_values
from landtally.llm.log_bilinear import NOISE_SAMPLES, LEARNING_RATE, sigmoid

GROUP_SIZE = 32

_ROWS_PER_TILE = 16


class MemberSoftmax(NamedTuple):
    """Per-group member priors (``shares``, 0 for unused slots) and embeddings (``vectors``, one column per member)."""

    shares: np.ndarray
    vectors: np.ndarray

    def _tiles(
        self, member_ids: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack the predicted vectors into zero-padded tiles, each belonging to a single group.

        Return the tiles, the group of each tile, and each prediction's row index in the flattened tiles.
        """
        groups, group_counts = count_values(member_ids // GROUP_SIZE)
        tile_counts = -(-group_counts // _ROWS_PER_TILE)
        rows = np.empty_like(member_ids)
        rows[np.argsort(member_ids, kind="stable")] = expand_ranges(
            start_offsets(tile_counts) * _ROWS_PER_TILE, group_counts
        )[1]
        tiles = np.zeros(
            (tile_counts.sum(), _ROWS_PER_TILE, predicted.shape[1]), np.float32
        )
        tiles.reshape(-1, predicted.shape[1])[rows] = predicted
        return tiles, np.repeat(groups, tile_counts), rows

    def log_gains(self, member_ids: np.ndarray, predicted: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each member's normalised within-group probability to its prior."""
        tiles, groups, rows = self._tiles(member_ids, predicted)
        scores = (tiles @ self.vectors[groups]).reshape(-1, GROUP_SIZE)[rows]
        scores -= scores.max(axis=1, keepdims=True)
        normalisers = np.einsum(
            "ij,ij->i", np.exp(scores), self.shares[member_ids // GROUP_SIZE]
        )
        return scores[np.arange(len(member_ids)), member_ids % GROUP_SIZE] - np.log(
            normalisers
        )

    def gradient(
        self, member_ids: np.ndarray, predicted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct groups of ``member_ids`` and each group's noise-contrastive estimation gradient.

        The priors are the noise distribution. Groups are small enough to compute the expectation without sampling.
        """
        tiles, groups, rows = self._tiles(member_ids, predicted)
        positive_probs = sigmoid(
            tiles @ self.vectors[groups] - np.float32(np.log(NOISE_SAMPLES))
        )
        grad_scores = positive_probs * (-NOISE_SAMPLES * self.shares[groups, None])
        label_idx = (rows, member_ids % GROUP_SIZE)
        grad_scores.reshape(-1, GROUP_SIZE)[label_idx] += (
            1 - positive_probs.reshape(-1, GROUP_SIZE)[label_idx]
        )
        tile_grads = tiles.transpose(0, 2, 1) @ grad_scores
        group_starts = run_starts(groups)
        group_grads = tile_grads[group_starts]
        tile_counts = np.diff(group_starts, append=len(groups))
        for offset in range(1, tile_counts.max(initial=0)):
            group_grads[tile_counts > offset] += tile_grads[
                group_starts[tile_counts > offset] + offset
            ]
        return groups[group_starts], group_grads

    def learn(
        self, member_ids: np.ndarray, predicted: np.ndarray, squared_grads: np.ndarray
    ) -> None:
        """Apply one AdaGrad step in place. ``squared_grads`` accumulates each member's squared gradients."""
        groups, gradient = self.gradient(member_ids, predicted)
        squared_grads[groups] += (
            np.einsum("gdm,gdm->gm", gradient, gradient) / gradient.shape[1]
        )
        gradient *= LEARNING_RATE / np.sqrt(squared_grads[groups, None])
        self.vectors[groups] += gradient
