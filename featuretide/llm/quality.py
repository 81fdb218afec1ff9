"""Quality filtering with two heuristic rules followed by outlier detection on text statistics.

Distributions vary by language and source, so each (language, source) group gets a robust estimate
of its location and covariance (:mod:`featuretide.llm.robust`). A document is rejected if its
feature vector of transformed statistics is too far from its group's centre.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from featuretide.llm.batches import make_struct_array, make_text_udf, to_python_list
from featuretide.llm.corpus import materialised, text_or_empty
from featuretide.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from featuretide.llm.words import (
    ByteSpans,
    to_byte_buffers,
    character_table,
    code_points,
    hash_ngrams,
    range_sums,
    split_words,
    is_utf8_start_byte,
)
from featuretide.operators.joins import lookup_join
from featuretide.operators.rows import global_aggregate

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Minimum scale for each feature. Most clean texts have no symbols or duplicate lines, so without
# a floor a single occurrence would give an infinite distance.
_MIN_SCALES = (0.05, 0.05, 0.05, 0.2, 0.15)


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the following counts per row (all 0 for null text).

    * ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their code points;
    * ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and uppercase characters;
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    counts = make_text_udf(_count, f"struct<{fields}>")(text_or_empty()).alias("counts")
    return docs.select("doc_id", *extra_cols, counts).select(
        "doc_id", *extra_cols, "counts.*"
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.999,
    min_group_size: int = 50,
) -> DataFrame:
    """Return :func:`compute_text_statistics`, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts) or more than ``max_repeat_percent`` of its words are repeated. The remaining texts are
    used to fit the estimates, and are kept if their Mahalanobis ``distance`` is within the
    ``confidence`` ellipsoid. Document length is not used as a feature.

    A (``lang``, ``source``) group with fewer than ``min_group_size`` texts falls back to the
    language estimate, then to the corpus estimate. If neither exists, its texts are kept with a
    null distance. A null language or source forms its own group. Duplicate rows and rows with a
    null id are treated like any other row.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats = materialised(compute_text_statistics(docs, "lang", "source")).withColumns(
        {
            "base_failed": (col("n_words") < min_words) | too_repetitive,
            "vector": _feature_vector(),
        }
    )
    corpus_key = _group_key()
    lang_key = _group_key("lang")
    source_key = _group_key("lang", "source")
    eligible = stats.filter(~col("base_failed"))
    estimates = fit_mcd(
        eligible.select(
            explode(array(corpus_key, lang_key, source_key)).alias("group"), "vector"
        ),
        _MIN_SCALES,
        min_rows=min_group_size,
    )

    # Apply estimates from the coarsest group to the finest, keeping the most specific available.
    overall = global_aggregate(
        estimates.filter(col("group") == corpus_key), first(struct("*"))
    )
    distance_sq = squared_distance(len(_MIN_SCALES))
    with_estimate = stats.withColumn("overall", overall).select("*", "overall.*")
    stats = with_estimate.select(*stats.columns, distance_sq.alias("squared"))
    for group_key in (lang_key, source_key):
        joined = lookup_join(
            stats.withColumn("group", group_key), estimates, ["group"], "left"
        )
        stats = joined.withColumn("squared", coalesce(distance_sq, "squared")).select(
            stats.columns
        )

    base_passed = ~col("base_failed")
    threshold = chi_square_quantile(confidence, len(_MIN_SCALES))
    return stats.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (base_passed & coalesce(col("squared") <= threshold, lit(True))).alias("kept"),
        when(base_passed, sqrt("squared")).alias("distance"),
    )


def _group_key(*columns: str) -> Column:
    """Hash the given columns into a group key that distinguishes null from any string."""
    return xxhash64(
        lit(len(columns)), *(struct(isnull(name), name) for name in columns)
    )


def _feature_vector() -> Column:
    """Build a vector of log mean word length and four variance-stabilised (arcsine) proportions."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    proportions = [
        ratio("n_symbols", "word_chars"),
        ratio("n_capitals", "word_chars"),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_repeat_words", "n_words"),
    ]
    log_word_length = log(greatest(ratio("word_chars", "n_words"), lit(1.0)))
    return array(
        log_word_length, *(asin(sqrt(proportion)) for proportion in proportions)
    )


def _count(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_byte_buffers(texts)
    continuation_counts = np.flatnonzero(~is_utf8_start_byte(data)).searchsorted(
        offsets
    )
    is_upper = character_table(str.isupper).take(code_points(str(data, "utf-8")))
    raw_texts = to_python_list(texts.cast(pa.large_binary()))
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    ]
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=range_sums(words.sizes, words.bounds) - np.diff(continuation_counts),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        n_dup_lines=np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=range_sums(_repeated_trigram_mask(words), words.bounds),
        n_lines=np.array([len(lines) for lines in lines_per_text]),
        n_capitals=range_sums(is_upper, offsets - continuation_counts),
    )


def _repeated_trigram_mask(words: ByteSpans) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= 3)
    trigram_hashes = hash_ngrams(words.hashes(), 3) + words.owners().astype(np.uint64)
    codes = pa.array(trigram_hashes[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    mask = np.zeros(len(words.starts), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask
