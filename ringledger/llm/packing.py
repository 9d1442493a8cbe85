"""Pack document pieces into sequences using best-fit bin packing followed by a swap-based local search.

Pieces are hash-partitioned into *shards* of a few thousand, so each shard has the corpus's length distribution
regardless of source. Each shard is packed with best-fit decreasing. Its underfull bins then swap pieces
(one for one or two for one) or transfer them whenever that increases the sum of squared bin loads. This
objective shifts load from emptier bins to fuller ones until some bins are empty.
"""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from ringledger.llm.columns import unique_column_name
from ringledger.llm.tasks import ship_library
from ringledger.operators.skew import get_shuffle_partitions
from ringledger.session import materialize

SHARD_PIECES = 8192

_SHARDS_PER_TASK = 64


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin index of each piece under best-fit decreasing."""
    bins = np.empty(len(lengths), np.int64)
    gaps = []
    num_bins = 0
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        gap_idx = bisect_left(gaps, (length, 0))
        gap, bin_id = gaps.pop(gap_idx) if gap_idx < len(gaps) else (capacity, num_bins)
        bins[piece], num_bins = bin_id, max(num_bins, bin_id + 1)
        if gap > length:
            insort(gaps, (gap - length, bin_id))
    return bins


class SwapSearch:
    """Local search that improves a packing by swapping pieces between underfull bins."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self._lengths = lengths
        self._bins = bins.copy()
        self._capacity = capacity
        self._fills = np.bincount(bins, lengths).astype(np.int64)

    def run(self) -> np.ndarray:
        """Return each piece's bin once no swap improves the packing or the bin count reaches its lower bound."""
        min_bins = max(
            -(-self._lengths.sum() // self._capacity),
            np.count_nonzero(2 * self._lengths > self._capacity),
        )
        has_changed = True
        while has_changed and np.count_nonzero(self._fills) > min_bins:
            has_changed = False
            candidates = np.flatnonzero(self._fills[self._bins] < self._capacity)
            for bin_id in np.argsort(self._fills, kind="stable").tolist():
                while 0 < self._fills[bin_id] < self._capacity and self._exchange(
                    bin_id, candidates
                ):
                    has_changed = True
        return self._bins

    def _offers(self, pieces: np.ndarray) -> dict[int, list[int]]:
        """Map each total length achievable with zero, one or two of the pieces to one such subset."""
        by_length = {}
        for piece, length in zip(pieces.tolist(), self._lengths[pieces].tolist()):
            by_length.setdefault(length, []).append(piece)
        subsets = {
            a + b: [by_length[a][0], by_length[b][0]]
            for a, b in combinations(by_length, 2)
        }
        subsets |= {
            2 * length: group[:2]
            for length, group in by_length.items()
            if len(group) > 1
        }
        return (
            subsets
            | {length: group[:1] for length, group in by_length.items()}
            | {0: []}
        )

    def _exchange(self, bin_id: int, candidates: np.ndarray) -> bool:
        """Apply the best swap of up to two of a bin's pieces for up to one of another's. Return False if none helps."""
        candidate_bins = self._bins[candidates]
        subsets = self._offers(candidates[candidate_bins == bin_id])
        others = candidates[candidate_bins != bin_id]
        if not len(others):
            return False
        sizes = np.array(sorted(subsets))
        load = self._fills[bin_id]
        # Evaluate each other piece twice: as the incoming piece of a swap, and for a one-way transfer to its bin.
        incoming = np.append(self._lengths[others], np.zeros_like(others))
        other_loads = np.tile(self._fills[self._bins[others]], 2)
        lower = incoming - (self._capacity - load)
        upper = incoming + (self._capacity - other_loads)
        # The gain is convex in the outgoing length, so only the smallest or largest feasible subset can be optimal.
        outgoing = sizes.take(
            [np.searchsorted(sizes, lower), np.searchsorted(sizes, upper, "right") - 1],
            mode="clip",
        )
        load_delta = incoming - outgoing
        gains = (
            load_delta
            * (load - other_loads + load_delta)
            * ((outgoing >= lower) & (outgoing <= upper))
        )
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] <= 0:
            return False
        piece = others[best_idx[1] % len(others)]
        other_bin = self._bins[piece]
        self._bins[subsets[outgoing[best_idx]]] = other_bin
        if best_idx[1] < len(others):
            self._bins[piece] = bin_id
        self._fills[[bin_id, other_bin]] += load_delta[best_idx], -load_delta[best_idx]
        return True


def _pack_shard(shard_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, sorting it first so the result does not depend on shuffle fetch order."""
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].to_numpy().astype(np.int64)
    bins = SwapSearch(lengths, best_fit(lengths, capacity), capacity).run()
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = prefix_sums - prefix_sums[np.searchsorted(bins, bins)]
    return (
        pieces.take(order)
        .append_column("sequence_id", [(shard_id << 32) + bins])
        .append_column("offset", [offsets])
    )


def pack(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, contiguous from 0.

    Existing columns with those names are replaced; all others are preserved. Every row is placed exactly once,
    even with a null or duplicate id. Ties in length are broken by id. Empty input yields an empty result.

    Raises:
        ValueError: a length is null, less than 1 or greater than the capacity.
    """
    ship_library(pieces.sparkSession)
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    total_count, valid_count = pieces.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_shards = max(1, -(-total_count // shard_pieces))
    shard_col = unique_column_name(pieces, "shard")
    template_df = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(None).cast("long"))
    )
    return (
        pieces.withColumn(
            shard_col, pmod(xxhash64("doc_id", "piece", "length"), lit(num_shards))
        )
        # Shards are small but CPU-intensive, so Spark must not coalesce their partitions.
        .repartition(
            max(get_shuffle_partitions(pieces), num_shards // _SHARDS_PER_TASK),
            shard_col,
        )
        .groupBy(shard_col)
        .applyInArrow(
            lambda key, table: _pack_shard(
                key[0].as_py(), table.drop_columns(shard_col), capacity
            ),
            template_df.schema,
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    pieces = col("pieces")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    ids = aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
