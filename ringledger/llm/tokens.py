"""Tokenize documents with a Hugging Face tokenizer file and split the token ids by maximum sequence length."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from ringledger.llm.columns import to_valid_text
from ringledger.llm.tasks import (
    binary_rows,
    expand_runs,
    flatten,
    counts_to_offsets,
    release_freed_memory,
    ship_library,
    iter_slices,
)

_SLICE_BYTES = 4 * 2**20
_CACHE_BYTES = 48 * 2**20
_CACHE_CHUNK_BYTES = 2**20
_BYTES_PER_CALL = 2**16


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer, whose tokens never cross a :func:`_word_starts` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.single_word or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


def _word_starts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    A boundary is a text offset, a space or newline after a visible character, or a period or comma after a letter.
    """
    before_previous = content[:-2]
    previous = content[1:-1]
    current = content[2:]
    after_visible = (previous - ord("!") < 94) | (before_previous - 0xC3 < 29)
    after_letter = (previous | 32) - ord("a") < 26
    is_start = np.zeros(len(content) + 1, bool)
    is_start[2:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_start[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _append_chunked(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Append to a chunked array. Existing chunks are not copied, except the last one if it is still small."""
    chunks = values.chunks
    if chunks and chunks[-1].nbytes < _CACHE_CHUNK_BYTES:
        new_values = pa.concat_arrays([chunks.pop(), new_values])
    return pa.chunked_array([*chunks, new_values])


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str, memo_bytes: int = _CACHE_BYTES):
        self._definition = tokenizer_json
        self._memo_bytes = memo_bytes
        self._words = self._ids = pa.chunked_array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_word(self) -> bool:
        return _splits_at_words(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return flatten(self._ask(texts), "<u4")
        content, offsets = flatten(texts)
        starts = _word_starts(content, offsets)
        words = pc.dictionary_encode(binary_rows(content, starts))
        ids, word_offsets = flatten(
            self._recall(words.dictionary).take(words.indices), "<u4"
        )
        return ids, word_offsets[np.searchsorted(starts, offsets)]

    def _ask(self, texts: pa.Array) -> pa.Array:
        """Run the tokenizer in batches and return each text's token ids as bytes."""
        encoded_batches = [pa.array([], pa.binary())]
        for row_slice in iter_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
            encoded_batches.append(
                binary_rows(
                    ids, counts_to_offsets(np.fromiter(map(len, encodings), np.int64))
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses.

        A full cache evicts its newer half, because frequent words tend to be cached first.
        """
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        word_indices = pc.index_in(self._words, words)
        cached_ids = self._ids.filter(word_indices.is_valid())
        positions = np.full(len(words), -1)
        positions[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        new_words = words.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(new_words))
        new_ids = self._ask(new_words.cast(pa.string()))
        self._words, self._ids = _append_chunked(
            self._words, new_words
        ), _append_chunked(self._ids, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // max_length)
    doc_idx, piece_idx = expand_runs(piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    lengths = np.minimum(ends, max_length)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
    }
    return pa.record_batch(
        {
            **columns,
            "length": lengths,
            "ids": binary_rows(ids, counts_to_offsets(lengths)),
        }
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Each output row has ``doc_id``, the zero-based ``piece`` index, the token offset ``start``, the ``length``,
    and the ``ids`` as little-endian uint32. Only documents over ``max_length`` are split, and every piece
    but the first is full length. A null or empty text yields only the EOS token. Rows with a null or
    duplicate id are kept, and other columns are ignored.

    Runs without a shuffle. Executors do not need a copy of the tokenizer file.
    """
    ship_library(documents.sparkSession)
    # Workers reuse a broadcast, and therefore the word cache, across tasks and release it when they move to other work.
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        return _split_into_pieces(
            batch["doc_id"],
            np.insert(ids, offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
            max_length,
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core. Tokenizer parallelism would add a thread per core
        # to every task, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        release_freed_memory()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                yield tokenize_batch(batch[row_slice])
                release_freed_memory()

    texts = documents.select(col("doc_id").cast("long"), to_valid_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
