"""Helpers for converting embeddings to matrices and computing their cosine similarity to centroids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from landtally.batches.ragged import list_lengths, start_offsets, expand_ranges
from landtally.llm.frames import Batches

# Maximum number of elements in the result of one matrix product.
MAX_PRODUCT_ELEMENTS = 1 << 20


def embeddings_to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector and ``dim`` columns.

    Shorter vectors are zero-padded; longer ones are folded by summing components modulo ``dim``. Each vector is scaled
    by a power of two, which is exact and prevents overflow or underflow when squaring.
    """
    lengths = list_lengths(embeddings)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    row_idx, col_idx = expand_ranges(np.zeros_like(lengths), lengths)
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), start_offsets(lengths)))[1][
            row_idx
        ],
    )
    return np.bincount(
        row_idx * dim + col_idx % dim, values, len(lengths) * dim
    ).reshape(-1, dim)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    ).astype(np.float32)


def iter_centroid_similarities(
    batches: Batches, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their unit vectors and their cosine similarities to all centroids."""
    chunk_size = max(16, MAX_PRODUCT_ELEMENTS // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = l2_normalize(
                embeddings_to_matrix(chunk["embedding"], centroids.shape[1])
            )
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def nearest_cells(similarities: np.ndarray, num_probes: int) -> np.ndarray:
    """Return the column indices of the ``num_probes`` highest similarities in each row, in no particular order."""
    return np.argpartition(-similarities, min(num_probes, similarities.shape[1]) - 1)[
        :, :num_probes
    ]


def required_probes(vector_pairs: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return, per pair of unit vectors and cell, the number of probes needed to assign both vectors to that cell."""
    return 1 + np.argsort(np.argsort(-vector_pairs @ centroids.T)).max(axis=1)


def probes_for_recall(probe_counts: np.ndarray, recall: float) -> int:
    """Return the minimum number of probes that achieves the target ``recall`` on the sampled pairs."""
    return (
        int(np.quantile(probe_counts, recall, method="higher"))
        if len(probe_counts)
        else 1
    )
