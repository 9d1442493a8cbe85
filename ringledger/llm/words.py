"""Vectorized 64-bit hashing of words and word shingles over a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm.tasks import expand_runs, flatten, counts_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

_SEPARATOR_BEYOND_ASCII = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order: each word's hash, 8-byte prefix and length, and the count per text."""

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, defined as runs of letters and digits in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATOR_BEYOND_ASCII, " "
    )
    # Pad with spaces to terminate each text's last word and keep 8-byte reads from within it in bounds.
    padded = pc.binary_join_element_wise(
        normalized, pa.scalar("", texts.type), pa.scalar(" " * 8, texts.type)
    )
    content, offsets = flatten(padded)
    in_word = (content - ord("a") < 26) | (content - ord("0") < 10) | (content >= 128)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunk_counts = (lengths + 7) >> 3
    word_idx, chunk_idx = expand_runs(chunk_counts)
    uint64_windows = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    chunks = (
        uint64_windows[starts[word_idx] + 8 * chunk_idx]
        & PREFIX_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
    )
    chunk_offsets = counts_to_offsets(chunk_counts)[:-1]
    hashes = np.add.reduceat(
        mix64(chunks + chunk_idx.view(np.uint64) * STRIDE), chunk_offsets
    )
    return Words(
        hashes,
        chunks[chunk_offsets],
        lengths,
        np.diff(np.searchsorted(starts, offsets)),
    )


def count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes and counts of each text's distinct word shingles, and the per-text offsets.

    A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    # Zero-pad between texts so that a short text's shingle does not extend into the next text.
    padded_hashes = np.insert(
        words.hashes, np.repeat(np.cumsum(words.counts), shingle_size), 0
    )
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= STRIDE
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_idx, shingle_idx = expand_runs(counts)
    shingles = mix64(
        rolling_hashes[
            counts_to_offsets(words.counts + shingle_size)[text_idx] + shingle_idx
        ]
    )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    run_starts = np.flatnonzero((shingle_idx == 0) | (shingles != np.roll(shingles, 1)))
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )
