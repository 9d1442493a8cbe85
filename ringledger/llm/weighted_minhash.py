"""Weighted Jaccard similarity: MinHash signatures for single sets, and exact intersections for a bounded batch."""

import numpy as np

from ringledger.llm.tasks import expand_runs
from ringledger.llm.words import STRIDE, mix64

_ELEMENT_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048


def _uniform(random_bits: np.ndarray) -> np.ndarray:
    return (random_bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)


def sample_consistently(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature using improved consistent weighted sampling (Ioffe, 2010).

    Weights must be positive. Two signatures match at each position with probability equal to the sets'
    weighted Jaccard similarity. Random variates come from hashing the element, so they are the same in every task.
    """
    seeds = np.arange(1, num_samples + 1, dtype=np.uint64)[:, None] * STRIDE
    sample_idx = np.arange(num_samples)
    min_ranks = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        bits = mix64(seeds + elements[batch])
        bits16 = bits.view(np.uint16)
        # Following the paper's notation: r and c are Gamma(2, 1) variates, and beta is uniform.
        r = -np.log(_uniform(bits16[:, 0::4]) * _uniform(bits16[:, 1::4]))
        c = -np.log(_uniform(bits16[:, 2::4]) * _uniform(bits16[:, 3::4]))
        beta = _uniform((bits * STRIDE).view(np.uint16)[:, 3::4])
        levels = np.floor(log_weights[batch] / r + beta)
        ranks = np.log(c) - r * (levels - beta + 1)
        min_idx = ranks.argmin(axis=1)
        candidates = (
            elements[batch][min_idx]
            + levels[sample_idx, min_idx].astype(np.int64).view(np.uint64) * STRIDE
        )
        signature = np.where(
            ranks[sample_idx, min_idx] < min_ranks, candidates, signature
        )
        min_ranks = np.minimum(min_ranks, ranks[sample_idx, min_idx])
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each equal-sized LSH band of a signature to a signed 64-bit key. Different bands share no keys."""
    position_hashes = mix64(
        mix64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return position_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def intersection_weights(
    shingles: np.ndarray, counts: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the weighted intersection size of every pair of distinct sets.

    Each shared shingle contributes the smaller of its two counts times its rarity weight. Giving every
    occurrence of a shingle its own column turns this into a matrix product.
    """
    num_sets = len(offsets) - 1
    entry_idx, occurrence_idx = expand_runs(counts)
    elements = shingles[entry_idx] + occurrence_idx.view(np.uint64) * STRIDE
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    entry_idx = entry_idx[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    rows = np.searchsorted(offsets, entry_idx, "right") - 1
    sqrt_weights = np.sqrt(weights[entry_idx])

    intersections = np.zeros((num_sets, num_sets))
    num_cols = columns.max(initial=-1) + 1
    for start in range(0, num_cols, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros(
            (num_sets, min(_COLUMN_BATCH_SIZE, num_cols - start)), np.float32
        )
        matrix[rows[batch], columns[batch] - start] = sqrt_weights[batch]
        intersections += matrix @ matrix.T
    return intersections
