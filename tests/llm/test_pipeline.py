"""End-to-end pipeline tests covering stage outputs, edge-case inputs and executor loss."""

import pytest

import corpus_pipeline
from featuretide.llm import corpus as corpus_module
from featuretide.llm.corpus import read_table
from tests.llm.support import documents, generate_words, collect_dicts
from tests.llm.test_packing import assert_packed
from tests.support.results import multiset, rows_of

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def run(spark, base_dir, docs_df, labels=()):
    """Run the pipeline and return the output tables keyed by stage name."""
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{base_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/stages")
    tables = {
        name: read_table(spark, f"{base_dir}/stages", name) for name in STAGE_NAMES
    }
    assert all(tables[name].dtypes == docs_df.dtypes for name in STAGE_NAMES[:-1])
    return tables


def test_each_stage_drops_expected_rows_despite_executor_loss(
    spark, tmp_path, monkeypatch, lose_executors
):
    checkpointed = corpus_module.checkpointed

    def checkpoint_and_lose_executors(df):
        checkpointed_df = checkpointed(df)
        lose_executors()
        return checkpointed_df

    monkeypatch.setattr(corpus_module, "checkpointed", checkpoint_and_lose_executors)
    words = {doc_id: generate_words(doc_id, 200) for doc_id in range(100)}
    # The insult is synthetic test data.
    toxic_ids = set(range(0, 100, 8))
    for doc_id in toxic_ids:
        words[doc_id].append("blockhead")
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in words]
    words |= {
        100: [*generate_words(100, 200), "bl0ckh3ad"],
        101: words[1],
        102: [*words[2][:99], "changed", *words[2][100:]],
        103: [*generate_words(103, 80), *words[3][20:80]],
        104: words[4][:60],
        105: words[8][:60],
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    tables = run(spark, tmp_path, documents(spark, texts.items()), labels)

    remaining_ids = set(texts)
    for name, dropped_ids in zip(STAGE_NAMES, [toxic_ids | {100}, {101}, {102}, {104}]):
        remaining_ids -= dropped_ids
        assert rows_of(tables[name], "doc_id") == multiset(*zip(remaining_ids)), name
    texts[103] = " ".join(generate_words(103, 80))
    assert rows_of(tables["substring_dedup"], "doc_id", "text", "n_chars") == multiset(
        *((doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids)
    )
    assert_packed(
        collect_dicts(tables["packing"]),
        [(doc_id, texts[doc_id]) for doc_id in remaining_ids],
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path, odd_docs):
    tables = run(spark, tmp_path, odd_docs)
    expected = rows_of(
        odd_docs.filter("doc_id IS NULL OR doc_id IN (3, 4, 5, 7)").distinct()
    )
    assert rows_of(tables["toxicity"]) == rows_of(odd_docs)
    assert all(rows_of(tables[name]) == expected for name in STAGE_NAMES[1:-1])
    assert_packed(collect_dicts(tables["packing"]), [row[:2] for row in expected])


def test_empty_corpus_stays_empty_and_output_is_not_overwritten(
    spark, tmp_path, no_docs
):
    assert all(table.isEmpty() for table in run(spark, tmp_path, no_docs).values())
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    def resume(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/stages", resume=True
        )

    documents(spark, enumerate("abcd")).write.parquet(f"{tmp_path}/documents.parquet")
    first = make_stage("first", "doc_id > 0")
    second = make_stage("second", "doc_id < 3")
    with pytest.raises(Exception, match="broke off"):
        resume(
            first, make_stage("second", "assert_true(doc_id < 3, 'broke off') IS NULL")
        )
    assert rows_of(resume(first, second), "doc_id") == multiset((1,), (2,))
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(FileExistsError):
        resume(first, make_stage("between", "doc_id > 1"), second)
