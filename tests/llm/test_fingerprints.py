import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringledger.llm.fingerprints import OrderMinHash, add_fingerprints
from tests.llm.samples import make_documents_df, generate_text

HIGH_PRECISION_MINHASH = OrderMinHash(hashes=3000)
REPETITIVE_TEXTS = [
    "abcabcabc xyz" * 3,
    "xyz abcabcabc" * 3,
    "abcabcabc xyz",
    "abcabcabc xyz" * 3 + "!",
]


def likeness(left, right, minhash=HIGH_PRECISION_MINHASH):
    return np.mean(
        np.frombuffer(minhash.sign(left), "u2")
        == np.frombuffer(minhash.sign(right), "u2")
    )


def brute_force_similarity(left, right, kmer_length, trials=3000):
    """Estimate Order MinHash similarity from its definition, using random permutations of occurrence-indexed k-mers."""

    def iter_indexed_kmers(text):
        padded = "\0" * (kmer_length - 1) + text + "\0" * (kmer_length - 1)
        occurrences = Counter()
        for kmer in (
            padded[i : i + kmer_length] for i in range(len(padded) - kmer_length + 1)
        ):
            occurrences[kmer] += 1
            yield kmer, occurrences[kmer]

    rng = random.Random(0)
    kmer_lists = [list(iter_indexed_kmers(left)), list(iter_indexed_kmers(right))]
    num_matches = 0
    for _ in range(trials):
        rank = {element: rng.random() for element in kmer_lists[0] + kmer_lists[1]}
        left_sketch, right_sketch = (
            [
                kmer
                for kmer, _ in sorted(sorted(kmers, key=rank.get)[:2], key=kmers.index)
            ]
            for kmers in kmer_lists
        )
        num_matches += left_sketch == right_sketch
    return num_matches / trials


@pytest.mark.parametrize(("one", "other"), list(combinations(REPETITIVE_TEXTS, 2)))
def test_similarity_matches_brute_force(one, other):
    similarity = likeness(one, other, OrderMinHash(kmer_length=3, hashes=3000))
    assert similarity == pytest.approx(brute_force_similarity(one, other, 3), abs=0.045)


def test_similarity_decreases_with_edits_and_reordered_passages():
    first = generate_text(0, 200)
    second = generate_text(1, 200)
    text = first + second
    similarities = [
        likeness(
            text,
            "".join(
                "#" if i % edit_interval == 0 else char for i, char in enumerate(text)
            ),
        )
        for edit_interval in (400, 80, 20)
    ]
    assert (
        1
        > similarities[0]
        > similarities[1]
        > similarities[2]
        > likeness(text, generate_text(2, 400))
    )
    assert likeness(text, second + first) == pytest.approx(0.5, abs=0.06)


def test_add_fingerprints_handles_edge_cases_and_overwrites_existing_column(spark):
    long_prefix = generate_text(0, 100_000)
    minhash = OrderMinHash()
    texts = [
        None,
        "",
        "a",
        "\U0001f600",
        "a",
        long_prefix + generate_text(1, 100_000),
        long_prefix + generate_text(2, 100_000),
    ]
    input_df = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", lit("mine")
    )
    similarity_to_last = minhash.likeness(
        col("fingerprint"), lit(minhash.sign(texts[-1]))
    )
    fingerprints, similarities = zip(
        *add_fingerprints(input_df).select("fingerprint", similarity_to_last).collect()
    )
    assert (
        list(fingerprints) == [minhash.sign(text or "") for text in texts]
        and len(set(fingerprints)) == 5
    )
    assert (
        similarities[:5] == (0,) * 5
        and 0 < similarities[5] < 0.4
        and similarities[6] == 1
    )
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
