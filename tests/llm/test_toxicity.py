"""Tests for deobfuscation and toxicity scoring of deobfuscated text. All texts are synthetic."""

import itertools
import random

import pytest

from featuretide.llm.corpus import read_table
from featuretide.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    build_lattice,
    deobfuscate_documents,
)
from featuretide.llm.queries import toxicity_scores
from featuretide.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support.results import multiset, rows_of

POLITE = (
    "you are a good friend and i will see the little book soon hello thanks".split()
)
RUDE = ["idiot", "stupid", "worthless", "loser"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    toxic_flags = [doc_id % 5 == 0 for doc_id in range(400)]
    texts = [
        " ".join(rng.choices(POLITE, k=20) + rng.sample(RUDE, 2 * is_toxic))
        for is_toxic in toxic_flags
    ]
    labels = [*enumerate(map(int, toxic_flags)), (1, None), (None, 1), (999, 1), (0, 1)]
    docs_df = documents(spark, enumerate(texts))
    return docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def characters(examples):
    return fit_character_model(examples[0])


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_ngrams_are_counted_within_words(spark):
    char_model = fit_character_model(
        documents(spark, [(1, "Abc, abd"), (2, "abc 中é"), (3, None)])
    )
    expected = {
        " abc ": 2,
        " ab": 3,
        "b": 3,
        "d ": 1,
        "c a": 0,
        "中é ": 1,
        " ": 4,
        "x": 0,
    }
    assert {ngram: char_model.count(ngram) for ngram in expected} == expected


@pytest.mark.parametrize(
    ("seen", "meant"),
    [
        ("you 1d10t!", "you idiot!"),
        ("$tup!d lo$3r", "stupid loser"),
        ("1ittle 1diot", "little idiot"),
        ("stuuuupid, worthlessssss", "stupid, worthless"),
        ("gooooood worthle$$", "good worthless"),
        ("iiddiioott", "idiot"),
        ("are a l o s e r", "are a loser"),
        ("s.t.u.p.1.d st*pid $ t u p i d", "stupid stupid stupid"),
    ],
)
def test_restores_obfuscated_words(characters, seen, meant):
    assert Deobfuscator(characters).restore(seen) == meant


@pytest.mark.parametrize(
    "text", ["hello!!! see you.", "call 555-0100, $30", "1 2 3", "a | i", ""]
)
def test_plain_text_is_unchanged(characters, text):
    assert Deobfuscator(characters).restore(text) == text


@pytest.mark.parametrize("seen", ["1d10t", "l o 5 e r", "600d", "s33", "!1ttl3!"])
def test_viterbi_finds_minimum_cost_path(characters, seen):
    def path_cost(path):
        text = "".join(
            c if c.isalpha() else " " for candidate, _ in path for c in candidate
        )
        return sum(channel_cost for _, channel_cost in path) + sum(
            characters.cost(word[max(0, i - 4) : i], word[i])
            for word in (f" {word} " for word in text.split())
            for i in range(1, len(word))
        )

    best_path = min(itertools.product(*build_lattice(seen)), key=path_cost)
    assert Deobfuscator(characters).restore(seen) == "".join(
        candidate for candidate, _ in best_path
    )


def test_obfuscation_does_not_change_toxicity_score(spark, model):
    texts = [
        "you idiot",
        "YOU 1D10T",
        "you i d i o t",
        f"{LONG_TEXT} idiooot",
        "you are g00d",
    ]
    scores = dict(
        rows_of(score_toxicity(documents(spark, enumerate(texts)), model)).keys()
    )
    assert (
        scores[0] == scores[1] == scores[2] == scores[3] >= THRESHOLD > 0.05 > scores[4]
    )


def test_edge_case_rows_get_minimum_score(odd_docs, model, characters):
    scores_df = score_toxicity(odd_docs, model).selectExpr("doc_id", "round(score, 2)")
    assert rows_of(scores_df) == multiset(
        *((doc_id, 0.01) for doc_id, _ in EDGE_CASE_ROWS)
    )
    deobfuscated_df = deobfuscate_documents(odd_docs.filter("doc_id < 4"), characters)
    assert rows_of(deobfuscated_df) == multiset((1, ""), (2, ""), (3, " \t\n"))


def test_empty_training_set_predicts_non_toxic(examples, no_docs, caplog):
    docs_df, labels_df = examples
    untrained_model = fit_toxicity_model(no_docs, labels_df)
    assert "every text will count as clean" in caplog.text
    assert score_toxicity(docs_df, untrained_model).filter("score > 0.02").isEmpty()
    assert score_toxicity(no_docs, untrained_model).isEmpty()


def test_fitting_scans_corpus_only_twice(spark, examples):
    (docs_df, labels_df), rows_read = examples, spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit_toxicity_model(docs_df.mapInArrow(count_rows, docs_df.schema), labels_df)
    assert rows_read.value == 2 * docs_df.count()


def test_held_out_accuracy(spark, corpus):
    scored_df = toxicity_scores(spark, corpus).join(
        read_table(spark, corpus, "labels"), "doc_id"
    )
    confusion_matrix = rows_of(scored_df.filter("held_out"), "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
