"""Language identification trains on text alone, with sparse weights and calibrated scores."""

import numpy as np
import pytest

from featuretide.llm.corpus import read_table
from featuretide.llm.language_id import (
    FtrlConfig,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from featuretide.llm.queries import language_predictions
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_words, collect_dicts
from tests.support.results import multiset, rows_of

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu".split(),
    "bb": "ko la mu ni".split(),
    "cc": "да не то мы".split(),
}


def generate_text(lang, seed, num_words=30):
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def lopsided(spark):
    langs = ["aa"] * 600 + ["bb"] * 30 + ["cc"] * 6
    rows = [
        (doc_id, generate_text(lang, doc_id), lang) for doc_id, lang in enumerate(langs)
    ]
    invalid_rows = [
        (700, "text without a label", None),
        (701, None, "xx"),
        (702, "123", "xx"),
    ]
    return documents(spark, [*rows, *rows[:5], *invalid_rows])


@pytest.fixture(scope="module")
def model(lopsided):
    return fit_language_model(lopsided, max_examples=60)


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    rows = enumerate(generate_text(lang, "unseen").upper() for lang in SYLLABLES)
    predictions_df = identify_languages(documents(spark, rows), model)
    assert model.languages == list(SYLLABLES)
    assert rows_of(predictions_df, "doc_id", "lang_pred") == multiset(
        *enumerate(SYLLABLES)
    )


def test_model_is_independent_of_partitioning(lopsided, model):
    repartitioned_model = fit_language_model(lopsided.repartition(5), max_examples=60)
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_stronger_l1_penalty_increases_sparsity(lopsided, model):
    sparser_model = fit_language_model(
        lopsided, max_examples=60, optimiser=FtrlConfig(l1=0.3)
    )
    assert 0 < np.count_nonzero(sparser_model.weights) < np.count_nonzero(model.weights)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (4000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_edge_case_rows(spark, model):
    predictions = collect_dicts(
        identify_languages(documents(spark, [*EDGE_CASE_ROWS, (0, "12 ?!")]), model)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for prediction in predictions:
        if prediction["doc_id"] in (0, 1, 2, 3):
            assert (prediction["lang_pred"], prediction["score"]) == ("und", 0)
        else:
            assert prediction["lang_pred"] in SYLLABLES and 0 < prediction["score"] <= 1


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs, model):
    predictions_df = identify_languages(odd_docs, fit_language_model(no_docs))
    assert set(rows_of(predictions_df, "lang_pred", "score")) == {("und", 0)}
    assert identify_languages(no_docs, model).isEmpty()


def test_held_out_accuracy(spark, corpus):
    predictions_df = language_predictions(spark, corpus).filter("held_out")
    joined_df = predictions_df.join(read_table(spark, corpus, "documents"), "doc_id")
    accuracy, confidence = joined_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.03)
