"""Compute corpus-wide TF-IDF weights for word shingles and MinHash signatures for near-duplicate candidates.

Texts are hash-partitioned into *blocks* of a few megabytes. Each block computes local document frequencies
and sends them as packed messages (``parcels``) to the *shards* that own the corresponding hash ranges. A shard
therefore receives each shingle once per block, however many texts contain it. Shard responses (``answers``)
cover only shingles found in multiple texts, since most occur just once. The texts are shuffled once, and the
shuffle output is read twice.

The block and shard counts both grow with the corpus, so messages would eventually shrink to single shingles.
Large corpora therefore add an intermediate aggregation stage of *relays*. Each relay aggregates a wide hash
range for a subset of blocks, which bounds fan-in and fan-out by the square root of the block count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ringledger.llm.groups import repartition_by_size
from ringledger.llm.tasks import binary_rows, flatten, ship_library, iter_slices
from ringledger.llm.weighted_minhash import band_keys, sample_consistently
from ringledger.llm.words import count_shingles
from ringledger.operators.skew import get_shuffle_partitions

_BLOCKS_PER_TASK = 16
_COUNTS_SCHEMA = "sender long, shard long, shingles binary, holders binary"
_RESPONSE_SCHEMA = "sender long, shingles binary, holders binary"
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "length": pa.int64(),
        "weight": pa.float64(),
        "unique_share": pa.float64(),
        "shingles": pa.binary(),
        "counts": pa.binary(),
        "rarities": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum weighted Jaccard similarity for near-duplicates, as defined in ``near_dedup``.
        bands, band_samples: LSH band count and samples per band. With 25 bands of 5, the false negative rate is
            1 in 20,000 for pairs whose sampled weights have similarity 0.8, and 1 in 100 at 0.7.
        block_bytes: approximate bytes of text a task counts at once.
        direct_blocks: maximum block count before relays are used. Affects only the plan, never the result.
        tile_texts, tile_shingles: approximate number of texts and shingles on each side of a task's comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_samples: int = 5
    block_bytes: int = 8 * 2**20
    direct_blocks: int = 16_384
    tile_texts: int = 512
    tile_shingles: int = 400_000

    @property
    def least_similarity(self) -> float:
        """The threshold minus a tolerance for single-precision rounding error."""
        return self.threshold - 1e-6


def _iter_shingle_batches(
    block: pa.Table, settings: NearDedupSettings
) -> Iterator[tuple]:
    """For each slice of a block, yield its document ids followed by the result of :func:`count_shingles`."""
    for batch in block.to_batches():
        for rows in iter_slices(batch["text"]):
            yield batch["doc_id"][rows].to_pylist(), *count_shingles(
                batch["text"][rows], settings.shingle_words
            )


def _partition_shingles(
    sender: pa.Scalar, shingles: np.ndarray, doc_freqs: np.ndarray, num_shards: int
) -> pa.Table:
    """Partition sorted shingles and their document frequencies into ``num_shards`` equal hash ranges."""
    shard_ids, starts = np.unique(
        ((shingles >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32),
        return_index=True,
    )
    offsets = np.append(starts, len(shingles))
    # Sorted hashes share their high bytes, so transposing them into byte planes improves shuffle compression.
    planes = shingles.view(np.uint8).reshape(-1, 8)
    columns = {
        "sender": pa.repeat(sender, len(shard_ids)),
        "shard": shard_ids.astype(np.int64),
        "shingles": pa.array(
            [planes[start:end].T.tobytes() for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        ),
        "holders": binary_rows(doc_freqs.astype("u4"), offsets),
    }
    return pa.table(columns)


def _decode_shingles(parcels: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1)
        for packed in parcels["shingles"]
    ]
    return (
        np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(np.uint64).ravel()
    )


def _build_frequency_responses(
    parcels: pa.Table, shingles: np.ndarray, doc_freqs: np.ndarray
) -> pa.Table:
    """For each sender, return its shingles that occur in multiple texts, with their global document frequencies."""
    shared_idx = np.flatnonzero(doc_freqs > 1)
    offsets = np.searchsorted(shared_idx, flatten(parcels["holders"], "u4")[1])
    columns = {
        "sender": parcels["sender"],
        "shingles": binary_rows(shingles[shared_idx], offsets),
        "holders": binary_rows(doc_freqs[shared_idx], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_frequency_lookup(answers: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping shingles to document frequencies, defaulting to 1 for those not in ``answers``."""
    if not answers.num_rows:
        return lambda shingles: np.ones(len(shingles), np.int64)
    keys, doc_freqs = (
        flatten(answers["shingles"], "u8")[0],
        flatten(answers["holders"], "i8")[0],
    )
    order = np.argsort(keys)
    keys, doc_freqs = keys[order], doc_freqs[order]

    def get_doc_freqs(shingles: np.ndarray) -> np.ndarray:
        positions = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        return np.where(keys[positions] == shingles, doc_freqs[positions], 1)

    return get_doc_freqs


def _count_block_frequencies(
    block: pa.Table, num_shards: int, settings: NearDedupSettings
) -> pa.Table:
    block_shingles = np.concatenate(
        [shingles for _, shingles, _, _ in _iter_shingle_batches(block, settings)]
    )
    return _partition_shingles(
        block["block"][0], *np.unique(block_shingles, return_counts=True), num_shards
    )


def _sum_shard_frequencies(parcels: pa.Table) -> pa.Table:
    shingles = _decode_shingles(parcels)
    _, inverse = np.unique(shingles, return_inverse=True)
    return _build_frequency_responses(
        parcels,
        shingles,
        np.bincount(inverse, flatten(parcels["holders"], "u4")[0]).astype("i8")[
            inverse
        ],
    )


def _merge_relay_counts(parcels: pa.Table, num_shards: int) -> pa.Table:
    shingles, inverse = np.unique(_decode_shingles(parcels), return_inverse=True)
    return _partition_shingles(
        parcels["relay"][0],
        shingles,
        np.bincount(inverse, flatten(parcels["holders"], "u4")[0]),
        num_shards,
    )


def _relay_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    shingles = _decode_shingles(parcels)
    return _build_frequency_responses(
        parcels, shingles, _build_frequency_lookup(answers)(shingles)
    )


def _common_shingles(
    blocks: GroupedData, num_blocks: int, settings: NearDedupSettings
) -> DataFrame:
    """Return each block's shared shingles and document frequencies (see :func:`_build_frequency_responses`)."""
    num_tasks = num_blocks // _BLOCKS_PER_TASK

    def count_by_block(num_shards: int) -> DataFrame:
        return blocks.applyInArrow(
            lambda block: _count_block_frequencies(block, num_shards, settings),
            _COUNTS_SCHEMA,
        )

    def sum_by_shard(parcels: DataFrame) -> DataFrame:
        return (
            repartition_by_size(parcels, num_tasks, "shard")
            .groupBy("shard")
            .applyInArrow(_sum_shard_frequencies, _RESPONSE_SCHEMA)
        )

    if num_blocks <= settings.direct_blocks:
        return sum_by_shard(count_by_block(num_blocks))
    fan_out = math.ceil(math.sqrt(num_blocks))
    relay_id = col("sender") - col("sender") % fan_out + col("shard")
    relays = repartition_by_size(
        count_by_block(fan_out).withColumn("relay", relay_id), num_tasks, "relay"
    ).groupBy("relay")
    merged_df = relays.applyInArrow(
        lambda parcels: _merge_relay_counts(parcels, fan_out**2), _COUNTS_SCHEMA
    )
    return relays.cogroup(sum_by_shard(merged_df).groupBy("sender")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _compute_block_signatures(
    block: pa.Table, responses: pa.Table, num_docs: int, settings: NearDedupSettings
) -> pa.Table:
    """Compute the :func:`compute_signatures` rows for one block from its document frequency responses."""
    if not responses.num_rows:
        return _SIGNATURE_SCHEMA.empty_table()
    get_doc_freqs = _build_frequency_lookup(responses)
    signatures = []
    for ids, shingles, counts, offsets in _iter_shingle_batches(block, settings):
        doc_freqs = get_doc_freqs(shingles)
        is_shared, idf = doc_freqs > 1, (
            1 + np.log((1 + num_docs) / (1 + doc_freqs))
        ).astype("f4")
        weights, text_idx = counts * idf, np.repeat(
            np.arange(len(ids)), np.diff(offsets)
        )
        total_weights, lengths, shared_weights, shared_counts = (
            np.bincount(text_idx, values, len(ids))
            for values in (weights, counts, weights * is_shared, counts * is_shared)
        )
        shared_ratios = np.maximum(
            shared_weights / np.maximum(total_weights, 1),
            shared_counts / np.maximum(lengths, 1),
        )
        for row in np.flatnonzero(shared_ratios > settings.least_similarity):
            indices = np.arange(offsets[row], offsets[row + 1])
            shared_idx = indices[is_shared[indices]]
            unique_idx = indices[~is_shared[indices]]
            weights[indices] = counts[indices] * np.minimum(
                idf[indices], total_weights[row] / lengths[row]
            )
            # Unique shingles occur in no other text, so they can be collapsed into one with their combined weight.
            weights[unique_idx[:1]] = weights[unique_idx].sum()
            input_idx = np.append(shared_idx, unique_idx[:1])
            samples = sample_consistently(
                shingles[input_idx],
                weights[input_idx],
                settings.bands * settings.band_samples,
            )
            values = (
                *(
                    ids[row],
                    int(shared_counts[row]),
                    int(lengths[row]),
                    total_weights[row],
                    1 - shared_ratios[row],
                ),
                *(
                    shingles[shared_idx].tobytes(),
                    counts[shared_idx].astype("i4").tobytes(),
                    idf[shared_idx].tobytes(),
                ),
                band_keys(samples, settings.bands),
            )
            signatures.append(dict(zip(_SIGNATURE_SCHEMA.names, values)))
    return pa.Table.from_pylist(signatures, _SIGNATURE_SCHEMA)


def compute_signatures(
    texts: DataFrame, num_docs: int, corpus_bytes: int, settings: NearDedupSettings
) -> DataFrame:
    """Compute the weighted shingles and LSH ``buckets`` of each near-duplicate candidate.

    A shingle's weight is its term frequency times its IDF, 1 + ln((1 + num_docs) / (1 + document frequency)).
    For MinHash sampling, IDF is capped at the text's mean IDF. Otherwise, the edits in a text with many
    near-duplicates would dominate its weight and keep it out of their buckets.

    A text's similarity to any other is bounded by the fraction of its ``weight`` or ``length`` (whichever
    fraction is larger) shared with the rest of the corpus, so pruning texts below the threshold loses no
    pairs. Rows are deduplicated by id, keeping the text with the smallest hash.
    """
    ship_library(texts.sparkSession)
    num_blocks = max(
        get_shuffle_partitions(texts), -(-corpus_bytes // settings.block_bytes)
    )
    row_number = F.row_number().over(
        Window.partitionBy("block", "doc_id").orderBy(xxhash64("text"))
    )
    keyed_df = texts.select(
        pmod(xxhash64("doc_id"), lit(num_blocks)).alias("block"), "doc_id", "text"
    )
    blocks = (
        repartition_by_size(keyed_df, num_blocks // _BLOCKS_PER_TASK, "block")
        .withColumn("version", row_number)
        .where(col("version") == 1)
        .groupBy("block")
    )
    return blocks.cogroup(
        _common_shingles(blocks, num_blocks, settings).groupBy("sender")
    ).applyInArrow(
        lambda block, answers: _compute_block_signatures(
            block, answers, num_docs, settings
        ),
        from_arrow_schema(_SIGNATURE_SCHEMA),
    )
