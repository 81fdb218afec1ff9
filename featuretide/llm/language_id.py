"""Language identification using sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of the hashed 1-, 2- and 3-grams of its words. Weights
are trained with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al., "Ad
click prediction: a view from the trenches", 2013), which leaves most of them exactly zero.
Temperature scaling, fitted on a holdout set, converts the logits to calibrated probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from featuretide.llm.batches import (
    Batches,
    map_batches,
    make_struct_array,
    rebatch_by_text_size,
    make_text_udf,
    to_python_list,
)
from featuretide.llm.corpus import deterministic_uniform, text_or_empty
from featuretide.llm.words import character_table, code_points
from featuretide.operators.joins import lookup_join

UNDETERMINED = "und"

_FEATURE_BITS = 18
FEATURES = 1 << _FEATURE_BITS
# Small enough that sorting a batch's n-grams fits in the CPU cache.
_BATCH_BYTES = 128 << 10
_CALIBRATION_SHARE = 5

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: learning rate ``alpha / (beta + sqrt(sum(grad**2)))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, vectors: list[SparseRow], labels: np.ndarray, num_classes: int
    ) -> np.ndarray:
        """Train and return a weight matrix with one row per feature and one column per class."""
        z_accum, sqrt_n_accum = np.zeros((2, FEATURES, num_classes), np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(vectors, labels):
                z = z_accum.take(features, axis=0)
                sqrt_n = sqrt_n_accum.take(features, axis=0)
                weights = self._weights(z, sqrt_n)
                errors = _softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                sqrt_n_accum[features] = new_sqrt_n = np.sqrt(
                    sqrt_n * sqrt_n + gradient * gradient
                )
                z_accum[features] = (
                    z + gradient - (new_sqrt_n - sqrt_n) / self.alpha * weights
                )
        return self._weights(z_accum, sqrt_n_accum)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with sparse weights.

    ``rows`` maps each feature to its row in ``weights``. Zero-weight features share a zero row.
    """

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        indptr, features, values = _compute_tfidf_vectors(texts, self.idf)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(np.diff(indptr))
        if self.languages and len(nonempty_rows):
            contributions = (
                self.weights.take(self.rows[features], axis=0) * values[:, None]
            )
            logits = np.add.reduceat(
                contributions, indptr[nonempty_rows], dtype=np.float64
            )
            probabilities = _softmax(logits / self.temperature)
            predictions[nonempty_rows] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[nonempty_rows] = probabilities.max(axis=1)
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_model(
    docs: DataFrame, *, max_examples: int = 6_000, optimiser: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train on documents that have a ``doc_id``, a ``lang`` and at least one letter in their text.

    Document frequencies are computed over all such documents. The weights and temperature are
    fitted on a hash-based sample of at most ``max_examples``, balanced across languages so that
    rare ones are represented. Raise the limit as needed to get a few hundred examples per language.
    """
    labelled_docs = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    idf = _compute_idf(labelled_docs)
    sample = _sample_vectors(labelled_docs, idf, max_examples)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    vectors = list(zip(sample["features"].to_numpy(), sample["values"].to_numpy()))

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True
    train_vectors = [vectors[row] for row in np.flatnonzero(~is_holdout)]
    weights = optimiser.fit(train_vectors, labels[~is_holdout], len(languages))
    logits = [
        vectors[row][1] @ weights[vectors[row][0]] for row in np.flatnonzero(is_holdout)
    ]
    temperature = fit_temperature(np.array(logits, np.float64), labels[is_holdout])

    is_nonzero = weights.any(axis=1)
    feature_to_row = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    compact_weights = np.vstack(
        [np.zeros((1, len(languages)), np.float32), weights[is_nonzero]]
    )
    return LanguageModel(
        languages.tolist(), idf, feature_to_row, compact_weights, temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability as ``score`` for each input row.

    Predictions use only the text. Texts that are null or contain no letters get ``und`` with score
    0, as do all texts if the model had no training data. Ties go to the language that sorts first.
    Duplicate rows and rows with null ids are scored like any other row.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
        _BATCH_BYTES,
    )
    return docs.select("doc_id", predict_udf(text_or_empty()).alias("guess")).select(
        "doc_id", "guess.*"
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Label smoothing with one pseudo-count stops a perfectly classified sample from driving the
    temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 50, 161), key=log_loss))


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    def count_document_frequencies(batches: Batches) -> Iterator[list]:
        # The extra entry after the last feature holds the total document count.
        counts = np.zeros(FEATURES + 1, np.int64)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            np.add.at(counts, _count_ngrams(batch["text"])[1], 1)
            counts[FEATURES] += len(batch)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        labelled_docs.select("text"),
        count_document_frequencies,
        "feature long, documents long",
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES]))).astype(
        np.float32
    )


def _sample_vectors(
    labelled_docs: DataFrame, idf: np.ndarray, max_examples: int
) -> pa.Table:
    """Return a stratified sample's ``lang``, ``features`` and ``values``, reproducibly shuffled."""
    keyed_docs = labelled_docs.withColumn("key", xxhash64("doc_id", "lang", "text"))
    keys = keyed_docs.select("lang", "key").distinct()
    # Each language has about n examples with a rank below n.
    rank = deterministic_uniform("key") * col("count")
    sampled_keys = (
        lookup_join(keys, keys.groupBy("lang").count(), ["lang"])
        .filter(rank < 2 * max_examples)
        .orderBy(rank, "key")
        .limit(max_examples)
        .select("key")
    )
    examples = keyed_docs.join(broadcast(sampled_keys), "key").dropDuplicates(["key"])
    broadcast_idf = labelled_docs.sparkSession.sparkContext.broadcast(idf)

    def vectorise(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            indptr, *flat_arrays = _compute_tfidf_vectors(
                batch["text"], broadcast_idf.value
            )
            list_arrays = (
                pa.ListArray.from_arrays(indptr, array) for array in flat_arrays
            )
            yield [batch["key"], batch["lang"], *list_arrays]

    schema = "key long, lang string, features array<int>, values array<float>"
    return map_batches(examples, vectorise, schema).toArrow().sort_by("key")


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies in CSR format: row offsets, feature indices and counts."""
    padded = [f" {text} " for text in to_python_list(pc.utf8_lower(texts))]
    points = code_points("".join(padded))
    is_letter = character_table(str.isalpha).take(points)
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    row_prefix_per_char = np.repeat(row_prefixes[:-1], [len(text) for text in padded])

    # Non-letters are word boundaries: an n-gram may start or end with one but cannot cross it.
    symbols = points * is_letter + 1
    hashes = np.zeros(len(points) + 1, np.uint32)
    keys = []
    for offset, within_word in enumerate(
        [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
    ):
        hashes = ((hashes ^ hashes >> 15)[:-1] + symbols[offset:]) * np.uint32(
            0x9E3779B1
        )
        keys.append(
            (row_prefix_per_char[: len(hashes)] | hashes >> 32 - _FEATURE_BITS)[
                within_word
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        unique_keys.searchsorted(row_prefixes),
        (unique_keys & FEATURES - 1).astype(np.intp),
        counts,
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors with sublinear term frequencies, in CSR format."""
    indptr, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    row_sizes = np.diff(indptr)
    norms = np.sqrt(np.add.reduceat(values * values, indptr[:-1][row_sizes > 0]))
    return indptr, features, values / np.repeat(norms, row_sizes[row_sizes > 0])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
