"""Score toxicity with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the text's terms and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
weight earlier ones by their performance on unseen texts rather than on their own training data.

Terms are words and their byte prefixes, which act as language-independent stems. Spark draws a bounded
sample of distinct texts, selects the discriminative terms and vectorizes each example. Only those sparse
vectors are collected to the driver for fitting. Scoring runs in the scan stage, without a shuffle.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    sha2,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from ringledger.llm.columns import to_valid_text
from ringledger.llm.learning import Adam, balanced_sample
from ringledger.llm.tasks import map_texts, counts_to_offsets
from ringledger.llm.words import PREFIX_MASKS, mix64, split_words
from ringledger.session import materialize

# Keywords used to assign categories to a text that is already labelled toxic.
SEED_WORDS = {
    "insult": ("idiot", "moron", "stupid", "fool", "clown", "loser"),
    "dehumanizing": ("scum", "trash", "vermin", "filth", "parasite"),
    "contempt": ("pathetic", "worthless", "disgusting", "useless"),
}

_STEM_BYTES = range(4, 9)
_ROW_BITS = np.uint64(24)
_PREFILTER_MASK = np.uint64(2**20 - 1)
_FITTING_STEPS = 150


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and 40-bit hash of every word or stem occurrence, and the word count per text."""
    words = split_words(texts)
    word_rows = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    rows, terms = [word_rows], [words.hashes]
    for stem_length in _STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= stem_length)
        rows.append(word_rows[long_enough])
        terms.append(mix64(~(words.heads[long_enough] & PREFIX_MASKS[stem_length])))
    return np.concatenate(rows), np.concatenate(terms) >> _ROW_BITS, words.counts


def _count_terms(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs, sorted by row, and their counts."""
    term_bits = np.uint64(64) - _ROW_BITS
    pairs, counts = np.unique((rows << term_bits) | terms, return_counts=True)
    return (
        (pairs >> term_bits).astype(np.int64),
        ((pairs << _ROW_BITS) >> _ROW_BITS).astype(np.int64),
        counts,
    )


def _group_by_row(num_rows: int, rows: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), values
    )


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    rows, terms, _ = _count_terms(*_extract_terms(texts)[:2])
    return _group_by_row(len(texts), rows, pa.array(terms))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def beside(self, column: np.ndarray) -> "Features":
        """Return a copy of the matrix with ``column`` appended."""
        num_rows, num_cols = self.shape
        rows = np.append(self.rows, np.arange(num_rows))
        columns = np.append(self.columns, np.full(num_rows, num_cols))
        return Features(
            (num_rows, num_cols + 1), rows, columns, np.append(self.values, column)
        )

    def probabilities(self, model: np.ndarray) -> np.ndarray:
        """Apply a logistic model, given as one coefficient per column followed by the intercept."""
        return _logistic(
            np.bincount(self.rows, self.values * model[self.columns], self.shape[0])
            + model[-1]
        )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted term hashes used as model features."""

    terms: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        return (
            np.bincount(
                (self.terms & _PREFILTER_MASK).astype(np.int64),
                minlength=int(_PREFILTER_MASK) + 1,
            )
            > 0
        )

    def features(self, texts: pa.Array) -> Features:
        """Return term frequencies per 100 words, capped at 2, so an isolated word has little weight in a long text."""
        rows, terms, word_counts = _extract_terms(texts)
        candidates = np.flatnonzero(
            self._sieve[(terms & _PREFILTER_MASK).view(np.int64)]
        )
        matches = candidates[np.isin(terms[candidates], self.terms)]
        rows, columns, counts = _count_terms(
            rows[matches], np.searchsorted(self.terms, terms[matches]).astype(np.uint64)
        )
        return Features(
            (len(texts), len(self.terms)),
            rows,
            columns,
            np.minimum(100 * counts / word_counts[rows], 2),
        )

    def entries(self, texts: pa.Array) -> pa.ListArray:
        """Return :meth:`features` as a list of (``column``, ``value``) structs per text."""
        features = self.features(texts)
        return _group_by_row(
            len(texts),
            features.rows,
            pa.StructArray.from_arrays(
                [features.columns, features.values], ["column", "value"]
            ),
        )


def _make_sparse_matvec(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> Callable:
    """Build a sparse matrix-vector product function that reuses its per-entry buffer across calls."""
    order = np.argsort(rows, kind="stable")
    columns, values, products = columns[order], values[order], np.empty(len(order))
    counts = np.bincount(rows)
    nonempty_rows = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[nonempty_rows]

    def multiply(vector: np.ndarray) -> np.ndarray:
        np.multiply(
            vector.take(columns, out=products, mode="clip"), values, out=products
        )
        return np.bincount(nonempty_rows, np.add.reduceat(products, starts), num_rows)

    return multiply


def _fit_logistic(
    features: Features, targets: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on the rows in ``train_mask``, with balanced class weights.

    Every feature indicates toxicity, so coefficients are constrained to be non-negative.
    """
    weights = (
        train_mask
        * train_mask.sum()
        / 2
        / np.maximum(np.bincount(targets, train_mask, 2), 1)[targets]
    )
    model = np.append(np.zeros(features.shape[1]), -1.0)
    optimiser = Adam([model])
    entry_mask = (weights > 0)[features.rows]
    rows = features.rows[entry_mask]
    columns = features.columns[entry_mask]
    values = features.values[entry_mask]
    matvec = _make_sparse_matvec(rows, columns, values, features.shape[0])
    transposed_matvec = _make_sparse_matvec(columns, rows, values, features.shape[1])
    for step in range(_FITTING_STEPS):
        errors = weights * (_logistic(matvec(model) + model[-1]) - targets)
        optimiser.step(
            [np.append(transposed_matvec(errors) + penalty, errors.sum())],
            1 - step / _FITTING_STEPS,
        )
        np.maximum(model[:-1], 0, out=model[:-1])
    return model


def fit_chain(
    features: Features, labels: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Fit one model per row of ``labels`` (0, 1 or NaN for unknown).

    Return the models and the out-of-fold probabilities used as features by later models.
    """
    models, oof_features = [], []
    for category_labels in labels:
        has_label = ~np.isnan(category_labels)
        targets = (category_labels == 1).astype(int)
        models.append(_fit_logistic(features, targets, has_label, penalty))
        if len(models) < len(labels):
            oof_probabilities = np.zeros(len(targets))
            for fold in np.unique(fold_ids):
                fold_model = _fit_logistic(
                    features, targets, has_label * (fold_ids != fold), penalty
                )
                oof_probabilities[fold_ids == fold] = features.probabilities(
                    fold_model
                )[fold_ids == fold]
            oof_features.append(oof_probabilities)
            features = features.beside(oof_probabilities)
    return models, oof_features


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain with one model per category, in prediction order."""

    categories: Sequence[str]
    vocabulary: Vocabulary
    models: Sequence[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's predicted probabilities, in category order."""
        features = self.vocabulary.features(texts)
        scores = []
        for model in self.models:
            scores.append(features.probabilities(model))
            features = features.beside(scores[-1])
        return _group_by_row(
            len(texts),
            np.repeat(np.arange(len(texts)), len(scores)),
            pa.array(np.column_stack(scores).ravel()),
        )

    def to_json(self) -> str:
        """Serialize the chain to JSON, so later batches can be scored without retraining."""
        terms = self.vocabulary.terms.tolist()
        models = [model.tolist() for model in self.models]
        return json.dumps(
            {"categories": list(self.categories), "terms": terms, "models": models}
        )

    @classmethod
    def from_json(cls, text: str) -> "ClassifierChain":
        """Deserialize a chain written by :meth:`to_json`. Its predictions are identical to the original's."""
        payload = json.loads(text)
        vocabulary = Vocabulary(np.array(payload["terms"], np.uint64))
        return cls(
            tuple(payload["categories"]),
            vocabulary,
            [np.array(model) for model in payload["models"]],
        )


def _select_discriminative_terms(
    examples: DataFrame, label_cols: Sequence[str]
) -> Vocabulary:
    """Select terms that are several times more frequent in some label's positives than in its negatives.

    The threshold applies to a lower confidence bound on the log ratio of document frequencies.
    """
    count_exprs = [
        count_if(col(name) == value).alias(f"{name}_{value}")
        for name in label_cols
        for value in (0, 1)
    ]
    totals = examples.agg(*count_exprs).first()
    example_terms = examples.select(
        *label_cols, explode(map_texts(_distinct_terms, "array<long>")).alias("term")
    )
    has_min_support = greatest(*(f"{name}_1" for name in label_cols), lit(0)) >= 2
    term_counts = materialize(
        example_terms.groupBy("term").agg(*count_exprs).filter(has_min_support)
    )
    terms = set()
    for name in label_cols:
        negatives = col(f"{name}_0") + 0.5
        positives = col(f"{name}_1") + 0.5
        log_ratio = log(positives / (totals[f"{name}_1"] + 1)) - log(
            negatives / (totals[f"{name}_0"] + 1)
        )
        lower_bound = log_ratio - sqrt(1 / positives + 1 / negatives)
        selected_terms = term_counts.filter((positives > 2) & (lower_bound > 1)).select(
            "term"
        )
        terms.update(selected_terms.toArrow()["term"].to_pylist())
    return Vocabulary(np.array(sorted(terms), np.uint64))


def _most_common(name: str) -> Column:
    return expr(f"mode() WITHIN GROUP (ORDER BY `{name.replace('`', '``')}` DESC)")


def label_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return the ``text`` and labels of at most ``max_examples`` distinct texts, balanced on the ``toxic`` label.

    Texts are deduplicated before sampling. Each example takes the minimum ``doc_id`` of its duplicates and
    the mode of each label, with ties going to the greater value. Labels that are null or match no document
    are ignored. If several documents share an id, only one of their texts is used.
    """
    labels = labels.drop("text").filter(col("toxic").isNotNull())
    texts = documents.select("doc_id", to_valid_text().alias("text"))
    digest = unhex(sha2("text", 256))
    # Deduplicate and sample on digests so that only the sampled texts are shuffled.
    digests = texts.groupBy("doc_id").agg(F.max(digest).alias("text"))
    label_modes = [
        _most_common(name).alias(name) for name in labels.drop("doc_id").columns
    ]
    deduplicated = materialize(
        digests.join(labels, "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), *label_modes)
    )
    sample = broadcast(
        materialize(balanced_sample(deduplicated, "toxic", max_examples, seed))
    )
    sampled_texts = texts.join(
        sample.select("doc_id", col("text").alias("digest")), "doc_id"
    )
    examples = sampled_texts.groupBy("doc_id").agg(
        F.max(when(digest == col("digest"), col("text"))).alias("text")
    )
    return examples.join(sample.drop("text"), "doc_id")


def with_seeded_categories(
    examples: DataFrame, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Derive category labels from the ``toxic`` label and seed words, replacing any columns with the same names.

    A non-toxic text is negative for every category. A toxic text is positive for the categories whose
    seed words it contains; if it contains no seed word at all, its category labels are null.
    """
    is_toxic = col("toxic").cast("boolean")
    seed_matches = {
        name: to_valid_text().rlike(rf"(?i)\b(?:{'|'.join(words)})s?\b")
        for name, words in seed_words.items()
    }
    has_any_seed = reduce(or_, seed_matches.values())
    return examples.withColumns(
        {
            name: when(~is_toxic, False).when(is_toxic & has_any_seed, has_seed)
            for name, has_seed in seed_matches.items()
        }
    )


def train_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    penalty: float = 0.2,
) -> ClassifierChain:
    """Train a chain on the ``categories`` label columns of a sample from :func:`label_examples`.

    A null label excludes its row from that category only. Duplicate texts share a fold. The L1
    ``penalty`` drives the coefficients of spurious terms to 0. Probabilities assume a 50% class prior
    for each category. A category with no positive examples scores below 0.5 for every text.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    numeric_labels = [
        col(name).cast("boolean").cast("double").alias(label)
        for name, label in zip(categories, label_cols)
    ]
    sample = materialize(
        examples.select("text", xxhash64("text").alias("text_hash"), *numeric_labels)
    )
    vocabulary = _select_discriminative_terms(sample, label_cols)

    entries = map_texts(
        vocabulary.entries, "array<struct<column: long, value: double>>"
    )
    table = (
        sample.withColumn("text", entries)
        .toArrow()
        .sort_by([(name, "ascending") for name in ("text_hash", *label_cols)])
    )
    vectors = table["text"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    features = Features(
        (len(table), len(vocabulary.terms)),
        pc.list_parent_indices(vectors).to_numpy(),
        columns,
        values,
    )
    targets = np.array([table[name].to_numpy() for name in label_cols])
    models, _ = fit_chain(
        features, targets, table["text_hash"].to_numpy() % folds, penalty
    )
    return ClassifierChain(tuple(categories), vocabulary, models)


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` per category and ``is_toxic``, true when the last score is at least ``threshold``.

    Existing columns with these names are replaced. Each row is scored independently on its full text;
    a null or empty text scores the same as a text with no vocabulary terms.
    """
    scores = map_texts(chain.predict, "array<double>")
    columns = {f"{name}_score": scores[i] for i, name in enumerate(chain.categories)}
    return documents.withColumns(
        {**columns, "is_toxic": scores[len(chain.categories) - 1] >= threshold}
    )
