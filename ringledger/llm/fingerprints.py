"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

Each k-mer (a run of k code points) is tagged with its occurrence index, so repeats count. For each of
several random permutations, the lowest-ranked k-mers are selected, sorted by text position and hashed
together. Two texts match on a hash only if they share those k-mers *and* have them in the same order,
so unlike plain MinHash it is sensitive to moved or repeated passages.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, substring

from ringledger.llm.tasks import map_texts
from ringledger.llm.words import STRIDE, mix64

_HASH_BYTES = 2
_UNICODE_CODE_POINTS = 0x110000
_RANK_BATCH_SIZE = 2**17
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with ``hashes`` permutations, each selecting ``selected`` k-mers of ``kmer_length`` code points."""

    kmer_length: int = 8
    selected: int = 2
    hashes: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.kmer_length, self.selected, self.hashes) < 1:
            raise ValueError(
                "The k-mer length and the numbers of selected k-mers and of hashes must be positive"
            )

    @cached_property
    def _orders(self) -> np.ndarray:
        """A column vector of odd multipliers, each defining a permutation of the 32-bit integers."""
        return (
            mix64(
                (np.arange(1, self.hashes + 1, dtype=np.uint64) * STRIDE)
                ^ np.uint64(self.seed)
            ).astype("u4")[:, None]
            | 1
        )

    def _kmers(self, text: str) -> np.ndarray:
        """Hash a text's k-mers. Both ends are padded so that even an empty text has enough k-mers to select."""
        num_kmers = len(text) + max(self.kmer_length - 1, self.selected)
        code_points = np.full(
            num_kmers + self.kmer_length - 1, _UNICODE_CODE_POINTS, np.uint64
        )
        code_points[self.kmer_length - 1 :][: len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        rolling_hashes = code_points[:num_kmers].copy()
        for shift in range(1, self.kmer_length):
            rolling_hashes *= STRIDE
            rolling_hashes += code_points[shift : shift + num_kmers]
        return mix64(rolling_hashes)

    def sign(self, text: str) -> bytes:
        """Compute the fingerprint of a single text."""
        kmers = self._kmers(text)
        positions = np.arange(len(kmers), dtype=np.uint64)
        # A single sort groups equal k-mers in text order, which gives their occurrence indices.
        sorted_kmers = np.sort((kmers & ~_LOW_HALF) | positions)
        kmer_ids = sorted_kmers >> _HALF
        run_starts = positions.copy()
        run_starts[1:] *= kmer_ids[1:] != kmer_ids[:-1]
        occurrence_hashes = mix64(
            (kmer_ids << _HALF) | (positions - np.maximum.accumulate(run_starts))
        ).astype("u4")

        min_indices = np.empty((self.hashes, self.selected), np.int64)
        batch_size = max(1, _RANK_BATCH_SIZE // len(kmers))
        for start in range(0, self.hashes, batch_size):
            ranks = self._orders[start : start + batch_size] * occurrence_hashes
            for i in range(self.selected):
                min_indices[start : start + batch_size, i] = argmins = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), argmins] = 2**32 - 1

        tuple_hashes = np.zeros(self.hashes, np.uint64)
        for selected_kmers in kmers[np.sort(sorted_kmers[min_indices] & _LOW_HALF)].T:
            tuple_hashes = tuple_hashes * STRIDE + selected_kmers
        return mix64(tuple_hashes).astype(f">u{_HASH_BYTES}").tobytes()

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute a deterministic fingerprint of each full text, two bytes per hash. Nulls are treated as empty."""
        return map_texts(
            lambda texts: pa.array(map(self.sign, texts.to_pylist()), pa.binary()),
            "binary",
            text,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching hashes, or 0 if either is null."""

        def hashes_match(offset: Column) -> Column:
            return substring(left, offset, _HASH_BYTES) == substring(
                right, offset, _HASH_BYTES
            )

        return (
            size(
                F.filter(
                    lit(list(range(1, _HASH_BYTES * self.hashes, _HASH_BYTES))),
                    hashes_match,
                )
            )
            / self.hashes
        )


def add_fingerprints(
    documents: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle."""
    return documents.withColumn("fingerprint", hasher.fingerprint())
