import gc
import os
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from ringledger.llm import packing, queries, tokens
from tests.llm.samples import make_documents_df, generate_text, read_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    ".",
    ",",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "日",
    "7",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file):
    return tokens.Encoder(Tokenizer.from_file(tokenizer_file).to_str(), memo_bytes=2000)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_reference_tokenizer(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = tokens.Encoder(tokenizer.to_str()).encode(pa.array(["Hello,  World."]))
    assert (
        ids.tolist() == tokenizer.encode("Hello,  World.", add_special_tokens=False).ids
    )


def test_encoding_does_not_copy_large_cache(tokenizer_file, plain_ids):
    encoder = tokens.Encoder(Tokenizer.from_file(tokenizer_file).to_str())
    pool = pa.default_memory_pool()
    texts = [generate_text(seed, 30_000) for seed in range(8)]
    baseline_bytes = pool.bytes_allocated()
    for text in texts:
        encoder.encode(pa.array([text]))
    cache_bytes = pool.bytes_allocated() - baseline_bytes
    total_bytes_before = pool.total_bytes_allocated()
    partly_cached_text = " ".join(
        [*(text[-200:] for text in reversed(texts)), generate_text(8, 30)]
    )
    assert encoder.encode(pa.array([partly_cached_text]))[0].tolist() == plain_ids(
        partly_cached_text
    )
    assert pool.total_bytes_allocated() - total_bytes_before < cache_bytes / 2


def test_workers_release_encoder_before_running_other_tasks(spark, tokenizer_file):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch(
                {"held": [sum(type(obj) is tokens.Encoder for obj in gc.get_objects())]}
            )

    docs_df = spark.range(0, 16, 1, 16).select(
        col("id").alias("doc_id"), lit("Some words.").alias("text")
    )
    assert (
        len(tokens.tokenize_documents(docs_df, tokenizer_file, 64, 0).collect()) == 16
    )
    assert [
        row.held for row in docs_df.mapInArrow(count_encoders, "held long").collect()
    ] == [0] * 16


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = packing.best_fit(lengths, 10)
    assert len(set(initial_bins)) == 3
    assert len(set(packing.SwapSearch(lengths, initial_bins, 10).run())) == 2


@pytest.mark.parametrize("seed", range(8))
def test_swap_search_stops_only_at_lower_bound_or_local_optimum(seed):
    lengths = np.random.default_rng(seed).integers(22, 49, 50)
    bins = packing.SwapSearch(lengths, np.arange(50), 100).run()
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 100
    for target_bin, source_bin in (
        permutations(bin_contents, 2)
        if len(bin_contents) > -(-lengths.sum() // 100)
        else ()
    ):
        for load_delta in {
            incoming - sum(outgoing)
            for size in range(3)
            for outgoing in combinations(target_bin, size)
            for incoming in [0, *source_bin]
        }:
            new_loads = sum(target_bin) + load_delta, sum(source_bin) - load_delta
            assert (
                max(new_loads) > 100
                or new_loads[0] ** 2 + new_loads[1] ** 2
                <= sum(target_bin) ** 2 + sum(source_bin) ** 2
            )


def test_sample_corpus_packing_is_lossless_and_near_optimal(
    spark, small_dataset, plain_ids
):
    expected = []
    for row in read_rows(small_dataset, "documents"):
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        chunk_ends = sorted(range(len(ids), 0, -2048))
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    packed_chunks = sorted(
        queries.packed_documents(spark, small_dataset).collect(),
        key=lambda chunk: chunk.offset,
    )
    assert sorted(chunk[:5] for chunk in packed_chunks) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for chunk in packed_chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths.values()) // 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer_file, plain_ids
):
    input_rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
        (6, generate_text(0, 20_000)),
    ]
    chunks_df = tokens.tokenize_documents(
        make_documents_df(spark, input_rows).withColumn("length", lit("mine")),
        tokenizer_file,
        64,
        0,
    )
    packed_df = packing.pack(
        chunks_df.withColumns({"shard": lit("mine"), "offset": lit("mine")}),
        64,
        shard_pieces=300,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.piece):
        assert chunk.shard == "mine" and (chunk.piece == 0 or chunk.doc_id in (4, 6))
        actual[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    for doc_id, text in input_rows:
        expected[doc_id] += [*plain_ids(text), 0]
    assert actual == expected and max(map(len, sequences.values())) == 64


def test_pack_handles_empty_input_and_rejects_oversized_chunk(spark, tokenizer_file):
    assert (
        packing.pack(
            tokens.tokenize_documents(
                make_documents_df(spark, []), tokenizer_file, 64, 0
            ),
            64,
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        packing.pack(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)
