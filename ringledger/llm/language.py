"""Language identification with a byte-level convolutional network.

The network is trained on one window per document from a bounded sample. Inference runs on every window
of every text, batched within the scan, so it needs no shuffle. The predicted language is the one with the
highest mean probability across a text's windows, weighted by each window's letter count.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substr,
)

from ringledger.functions.draws import random_long
from ringledger.llm.byte_cnn import PADDING, ByteCnn
from ringledger.llm.columns import unique_column_name, to_valid_text
from ringledger.llm.learning import balanced_sample
from ringledger.llm.tasks import expand_runs, flatten, map_texts, counts_to_offsets

UNDETERMINED = "und"
WINDOW_BYTES = 128


def _split_windows(texts: pa.Array, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more padded byte windows. Return the windows and each text's first window index."""
    content, offsets = flatten(texts)
    stride = WINDOW_BYTES - overlap
    window_counts = np.maximum(-(-np.diff(offsets) // stride), 1)
    text_idx, window_idx = expand_runs(window_counts)
    starts = offsets[text_idx] + window_idx * stride
    windows = sliding_window_view(np.pad(content, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ]
    windows[np.arange(WINDOW_BYTES) >= (offsets[text_idx + 1] - starts)[:, None]] = (
        PADDING
    )
    return windows, counts_to_offsets(window_counts)[:-1]


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: Sequence[str]
    network: ByteCnn

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            windows, offsets = _split_windows(
                texts, overlap=max(self.network.widths) - 1
            )
            letter_counts = (
                ((windows | 32) - ord("a") < 26)
                | ((windows >= 128) & (windows != PADDING))
            ).sum(axis=1)
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            votes = np.add.reduceat(
                self.network.probabilities(windows) * letter_counts[:, None], offsets
            )[has_letter]
            labels[has_letter], scores[has_letter] = votes.argmax(axis=1), votes.max(
                axis=1
            ) / votes.sum(axis=1)
        language_codes = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [language_codes, pa.array(scores)], ["lang_pred", "score"]
        )

    def prediction(self, text: Column | str = "text") -> Column:
        """Return a column expression that applies :meth:`predict` to ``text``."""
        return map_texts(self.predict, "lang_pred string, score double", text)

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be applied to later batches without retraining."""
        return json.dumps(
            {"languages": list(self.languages), "network": self.network.state()}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "LanguageModel":
        """Load a model serialized by :meth:`to_json`. Its predictions are identical to the original's."""
        state = json.loads(json_str)
        return cls(state["languages"], ByteCnn.from_state(state["network"]))


def train_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 20_000,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    dimensions: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents, balanced across languages.

    Only one window per document is collected to the driver, regardless of text length. Rows with no language
    or no letters are ignored; if none remain, the model has no languages. The default model size suits a
    handful of languages; for dozens, increase ``filters`` (per kernel width) and ``steps``.
    """
    text = to_valid_text()
    start = pmod(
        random_long(seed, "excerpt", "doc_id"),
        greatest(length(text) - WINDOW_BYTES, lit(0)) + 1,
    )
    excerpt = substr(text, start.cast("int") + 1, lit(WINDOW_BYTES))
    excerpts_df = documents.select(
        "doc_id", col("lang").cast("string"), excerpt.alias("text")
    )
    sample = balanced_sample(excerpts_df, "lang", max_examples, seed).toArrow()
    sample = sample.filter(_has_letter(sample["text"])).sort_by(
        [("lang", "ascending"), ("text", "ascending")]
    )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteCnn(len(languages), widths, filters, dimensions, seed)
    if len(languages) > 1:
        windows, offsets = _split_windows(sample["text"].combine_chunks(), overlap=0)
        network.fit(windows[offsets], labels, steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` column and its probability, ``score``.

    Predictions depend only on the full ``text``. Texts that are null or contain no letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties are broken by choosing the language that
    sorts first.
    """
    prediction = model.prediction()
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_predicted_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``.

    Columns are unchanged, except that a null ``lang`` is filled with the prediction.
    """
    prediction_col = unique_column_name(documents, "prediction")
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    allowed_languages = [
        code
        for code in (model.languages if wanted is None else wanted)
        if code != UNDETERMINED
    ]
    # Wrap the prediction in a generator so Spark does not run inference once for the filter and again for the column.
    predicted_df = documents.withColumn(
        prediction_col, explode(array(model.prediction()))
    )
    filtered_df = predicted_df.filter(
        language.isin(allowed_languages) & (score >= min_score)
    )
    return filtered_df.withColumn("lang", coalesce("lang", language)).drop(
        prediction_col
    )
