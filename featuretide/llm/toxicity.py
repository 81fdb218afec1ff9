"""Toxicity scoring of deobfuscated text.

Each text first goes through :mod:`featuretide.llm.deobfuscation`. The score is a noisy-or over the
resulting words and word stems: each term has an independent probability of making a text toxic, and
a text is clean if none does. An insult is therefore not diluted by a long surrounding text. An L1
penalty concentrates weight on the few terms that explain the labels, not on co-occurring words.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    substring,
)

from featuretide.llm.batches import (
    Batches,
    map_batches,
    rebatch_by_text_size,
    make_text_udf,
)
from featuretide.llm.corpus import materialised, deterministic_uniform, text_or_empty
from featuretide.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_text,
)
from featuretide.llm.words import find_letter_runs
from featuretide.operators.rows import global_aggregate

logger = logging.getLogger(__name__)

THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
# Baseline weight added to every text, accounting for toxicity that no term explains.
_LEAK = 0.01
# Caps a single term's score at 0.78, so insults that usually co-occur each get a weight.
_MAX_WEIGHT = 1.5
# Penalty multiplier for stems, which also match words not seen in training.
_STEM_PENALTY = 5
# A stem is a candidate only if at least this many distinct words in toxic examples start with it.
_STEM_WORDS = 3
_SWEEPS = 10


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The selected terms and their weights. Whole words end in a space; stems do not."""

    restorer: Deobfuscator
    terms: pa.Array
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, term_ids, _ = _find_term_occurrences(
            self.restorer.restore_all(texts), self.terms
        )
        return pa.array(
            -np.expm1(-_LEAK - np.bincount(rows, self.weights[term_ids], len(texts)))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_terms: int = 5_000,
    min_evidence: float = 8.0,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a character model on all texts and term weights on ``labels`` (``doc_id``, ``toxic``).

    The weights are fitted on at most ``max_examples`` labelled ids, sampled by hash. Candidates are
    the ``max_terms`` terms most associated with toxic texts, among those whose log-likelihood ratio
    against the base rate is at least ``min_evidence``. Null labels and labels without a document
    are ignored, and an id with conflicting labels is toxic. Without enough examples of both
    classes, a warning is logged and the model classifies every text as clean.
    """
    char_model = fit_character_model(docs)
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(deterministic_uniform("doc_id"), "doc_id")
        .limit(max_examples)
    )
    # The examples are spread across the corpus, so materialise them to scan and deobfuscate once.
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .hint("rebalance")
    )
    examples = materialised(labelled.withColumn("text", deobfuscate_text(char_model)))
    candidates = _select_candidate_terms(examples, max_terms, min_evidence)
    terms = candidates["term"].combine_chunks()

    def extract_terms(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches):
            rows, term_ids, _ = _find_term_occurrences(batch["text"], terms)
            yield [batch["doc_id"].take(rows), term_ids]

    doc_terms = map_batches(
        examples.filter("toxic"), extract_terms, "doc_id long, term long"
    )
    doc_terms = (
        doc_terms.distinct()
        .toArrow()
        .sort_by([("term", "ascending"), ("doc_id", "ascending")])
    )
    _, rows = np.unique(doc_terms["doc_id"].to_numpy(), return_inverse=True)
    postings = np.split(
        rows, np.searchsorted(doc_terms["term"].to_numpy(), np.arange(1, len(terms)))
    )
    penalties = penalty * np.where(pc.ends_with(terms, " "), 1, _STEM_PENALTY)
    weights = _fit_weights(
        postings[: len(terms)], candidates["clean"].to_numpy() + penalties
    )
    is_active = weights > 0
    if not is_active.any():
        logger.warning(
            "The labels single out no term, so every text will count as clean."
        )
    return ToxicityModel(
        Deobfuscator(char_model), terms.filter(pa.array(is_active)), weights[is_active]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its text.

    Null and empty texts get the minimum score, about 0.01. Duplicate rows and null ids are scored.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(lambda texts: broadcast_model.value.score(texts), "double")(
        text_or_empty()
    )


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (text index, term index) pairs and ``terms``, by default all terms found."""
    words = find_letter_runs(texts)
    encoded = words.to_arrow().dictionary_encode()
    whole_words = pc.binary_join_element_wise(
        encoded.dictionary.cast(pa.string()), "", " "
    )
    stems = [
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in _STEM_LENGTHS
    ]
    forms = pa.concat_arrays([whole_words, *stems])
    terms = forms.unique() if terms is None else terms
    term_lookup = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(whole_words))
    )

    word_ids = encoded.indices.to_numpy()
    has_term = (term_lookup >= 0).any(axis=0)[word_ids]
    term_ids = term_lookup[:, word_ids[has_term]]
    pairs = np.sort((words.owners()[has_term] << 32 | term_ids)[term_ids >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF, terms


def _select_candidate_terms(
    examples: DataFrame, max_terms: int, min_evidence: float
) -> pa.Table:
    """Return terms found in multiple toxic examples, best first, with their ``clean`` counts."""

    def count_terms(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, 2 << 20):
            rows, term_ids, terms = _find_term_occurrences(batch["text"])
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            yield [
                terms,
                *(
                    np.bincount(term_ids[mask], None, len(terms))
                    for mask in (toxic, ~toxic)
                ),
            ]

    toxic, clean = col("toxic"), col("clean")
    counts = materialised(
        map_batches(examples, count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    base_rate = global_aggregate(
        counts, (F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)
    )
    evidence = sum(
        observed * log(greatest(observed, lit(1)) / (toxic + clean) / expected_rate)
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_word = col("term").endswith(" ")
    stems = array(*(substring("term", 1, length) for length in _STEM_LENGTHS))
    toxic_stems = counts.filter(is_word & (toxic > clean)).select(
        explode(stems).alias("term")
    )
    return (
        counts.filter((toxic > greatest(clean, lit(1))) & (evidence >= min_evidence))
        .join(toxic_stems.groupBy("term").count(), "term", "left")
        .filter(is_word | (col("count") >= _STEM_WORDS))
        .orderBy(desc(toxic / (clean + 1)), F.length("term"), "term")
        .limit(max_terms)
        .toArrow()
    )


def _fit_weights(postings: list[np.ndarray], costs: np.ndarray) -> np.ndarray:
    """Maximise the concave penalised log-likelihood by coordinate ascent.

    ``postings`` lists the toxic examples that contain each term. A clean example only adds its
    terms' weights to the loss, so clean examples and the penalty reduce to a linear cost per term.
    """
    weights = np.zeros(len(postings))
    weight_sums = np.full(
        max((rows.max(initial=0) for rows in postings), default=0) + 1, _LEAK
    )
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for term, rows in enumerate(postings):
            other_weights = weight_sums[rows] - weights[term]
            weights[term] = min(
                _solve_weight(np.exp(-other_weights), costs[term]), _MAX_WEIGHT
            )
            weight_sums[rows] = other_weights + weights[term]
        if np.allclose(weights, prev_weights, atol=0.01):
            break
    return weights


def _solve_weight(clean_probs: np.ndarray, cost: float) -> float:
    """Find the weight whose marginal gain on toxic examples equals ``cost``, by Newton's method."""
    inhibition_prob = 1.0
    for _ in range(50):
        odds = clean_probs / (1 - inhibition_prob * clean_probs)
        gradient = inhibition_prob * odds.sum() - cost
        if gradient < 1e-6:
            break
        inhibition_prob -= gradient / (odds / (1 - inhibition_prob * clean_probs)).sum()
    return -math.log(inhibition_prob)
