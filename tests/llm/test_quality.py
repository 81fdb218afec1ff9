"""Text statistics are exact, and outliers are detected within each source or language group."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featuretide.llm.corpus import read_table
from featuretide.llm.quality import evaluate_quality, compute_text_statistics
from featuretide.llm.queries import quality_verdicts
from featuretide.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    collect_dicts,
    split_words,
)
from tests.support.results import multiset, rows_of


def brute_force(text):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols, capitals = sum(c in "#*$%&|<>" for c in text), sum(map(str.isupper, text))
    duplicates = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicates,
        len(repeated),
        len(lines),
        capitals,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "É",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "#<",
        "\U0001f600 ",
        "x" * 40,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert rows_of(compute_text_statistics(documents(spark, rows))) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    vectors = [*inliers, *inliers, *rng.normal([9, -9], 0.1, (1000, 2))]
    df = spark.createDataFrame(
        pa.table({"group": [0] * 3000 + [1] * 4000, "vector": vectors})
    )
    clean, contaminated = sorted(
        collect_dicts(fit_mcd(df, [1e-6, 1e-6])), key=lambda row: row["group"]
    )
    whitening = np.reshape(clean["whitening"], (2, 2))
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, atol=0.12
    )
    np.testing.assert_allclose(contaminated["centre"], inliers.mean(axis=0), atol=1e-6)


def test_outliers_are_detected_per_source_with_language_fallback(spark):
    def make_text(seed, separator):
        return separator.join(generate_words(seed, 150))

    rows = [
        *((doc_id, make_text(doc_id, " "), "aa", None) for doc_id in range(300)),
        *(
            (doc_id, make_text(doc_id, "## "), "aa", "tables")
            for doc_id in range(300, 360)
        ),
        (400, make_text(400, "## "), "aa", None),
        (401, make_text(401, " "), "aa", "tables"),
        (402, make_text(402, "## "), "aa", "rare"),
        (403, make_text(403, " "), "aa", "rare"),
        (404, make_text(404, " ").upper(), None, "rare"),
        (405, "again and again " * 40, "aa", None),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert rows_of(rejected_df, "doc_id", "base_failed") == multiset(
        (400, False), (401, False), (402, False), (404, False), (405, True)
    )


def test_identical_rows_are_kept_without_nested_loop_join(spark, capsys):
    quality_df = evaluate_quality(
        documents(spark, [(1, " ".join(generate_words(1, 50)))] * 60)
    )
    assert rows_of(quality_df, "kept") == multiset(*[(True,)] * 60)
    quality_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_edge_case_rows(odd_docs, no_docs):
    assert rows_of(
        evaluate_quality(odd_docs), "doc_id", "base_failed", "kept", "distance"
    ) == multiset(
        *((doc_id, doc_id != 4, doc_id == 4, None) for doc_id, _ in EDGE_CASE_ROWS)
    )
    assert evaluate_quality(no_docs).isEmpty()


def test_quality_filter_agrees_with_unseen_labels(spark, corpus):
    joined_df = quality_verdicts(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = rows_of(joined_df.filter("NOT base_failed"), "quality", "kept")
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
