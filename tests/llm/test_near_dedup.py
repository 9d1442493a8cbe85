import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex

from ringledger.llm import queries
from ringledger.llm.shingle_weights import NearDedupSettings, compute_signatures
from ringledger.llm.weighted_minhash import sample_consistently, intersection_weights
from ringledger.llm.words import count_shingles, mix64
from tests.comparing import rows
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    generate_words,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(input_rows):
    """Map each doc_id to its cluster, using the weighted Jaccard similarity of all text pairs that share a shingle."""
    shingle_counts = {text or "": shingles(text or "") for _, text in input_rows}
    inverted_index = defaultdict(list)
    for text, counts in shingle_counts.items():
        for shingle in counts:
            inverted_index[shingle].append(text)
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + len(texts)))
        for shingle, texts in inverted_index.items()
    }
    total_weights = {
        text: sum(count * idf[shingle] for shingle, count in counts.items())
        for text, counts in shingle_counts.items()
    }
    shared_weights = Counter()
    shared_counts = Counter()
    for shingle, texts in inverted_index.items():
        for left, right in combinations(texts, 2):
            shared_weights[left, right] += (
                min(shingle_counts[left][shingle], shingle_counts[right][shingle])
                * idf[shingle]
            )
            shared_counts[left, right] += min(
                shingle_counts[left][shingle], shingle_counts[right][shingle]
            )
    clusters = {
        text or "": doc_id
        for doc_id, text in sorted(input_rows, key=lambda row: -row[0])
    }
    for (left, right), shared_weight in shared_weights.items():
        diff_count = (
            shingle_counts[left].total()
            + shingle_counts[right].total()
            - 2 * shared_counts[left, right]
        )
        diff_weight = min(
            total_weights[left] + total_weights[right] - 2 * shared_weight,
            shared_weight * (diff_count / shared_counts[left, right]),
        )
        if shared_weight >= 4 * diff_weight:
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                text: min_id if cluster_id == max_id else cluster_id
                for text, cluster_id in clusters.items()
            }
    return {doc_id: clusters[text or ""] for doc_id, text in input_rows}


def apply_random_edits(words, seed, num_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for i, word in zip(
        rng.sample(range(len(edited_words)), num_edits),
        generate_words(-seed, num_edits),
    ):
        edited_words[i] = word
    return edited_words


def test_shingle_counts_match_reference_implementation():
    texts = [
        "",
        "...",
        "One",
        "Ab, CD—ef “gh”",
        "a b a b a b a b a b",
        "Ärger " * 3 + "x" * 300 + " 12_3 日本 é",
        "a b c d e",
    ]
    hashes, counts, offsets = count_shingles(
        pa.array(["skipped", *texts, "AB cd ef gh!"])[1:], 5
    )
    assert [
        sorted(counts[start:end]) for start, end in zip(offsets, offsets[1:-1])
    ] == [sorted(shingles(text).values()) for text in texts]
    assert hashes[offsets[3]] == hashes[-1] and len(set(hashes)) == len(hashes) - 1
    assert len(count_shingles(pa.array(["", "?"]), 5)[0]) == 0


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size):
    elements = mix64(np.arange(size, dtype=np.uint64))
    rng = np.random.default_rng(size)
    left_weights = rng.uniform(0.2, 9, size)
    right_weights = rng.uniform(0.2, 9, size)
    collision_rate = np.mean(
        sample_consistently(elements, left_weights, 4000)
        == sample_consistently(elements, right_weights, 4000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum(),
        abs=0.025,
    )


def test_intersection_weights_use_minimum_count():
    hashes = np.array([1, 2, 1, 2, 3, 4], np.uint64)
    counts = np.array([3, 1, 2, 4, 1, 1])
    shared_weights = intersection_weights(
        hashes, counts, np.array([4, 9, 4, 9, 1, 1], np.float32), np.array([0, 2, 5, 6])
    )
    assert (shared_weights[0, 1], shared_weights[0, 2], shared_weights[1, 2]) == (
        2 * 4 + 9,
        0,
        0,
    )


@pytest.mark.parametrize("copies", [0, 60])
def test_two_stage_plan_preserves_signatures_and_partitions_scale_with_corpus_size(
    spark, copies
):
    near_duplicates = [
        " ".join(apply_random_edits(generate_words(1, 200), seed, seed % 4))
        for seed in range(1, copies + 1)
    ]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    *near_duplicates,
                    "",
                    *(generate_text(seed, 40) for seed in range(100, 200)),
                ]
            )
        ),
    )
    direct_df, two_stage_df = (
        compute_signatures(
            docs_df,
            copies + 101,
            110_000,
            NearDedupSettings(block_bytes=1000, direct_blocks=max_direct_blocks),
        )
        for max_direct_blocks in (110, 109)
    )
    assert (
        get_physical_plan(direct_df).count("FlatMapCoGroups"),
        get_physical_plan(two_stage_df).count("FlatMapCoGroups"),
    ) == (1, 2)
    assert set(
        regex.findall(
            r"hashpartitioning\(\w+#\d+L, (\d+)\)", get_physical_plan(two_stage_df)
        )
    ) == {"6"}
    signatures = sorted(direct_df.collect())
    assert len(signatures) == copies and sorted(two_stage_df.collect()) == signatures
