"""Sort-based deduplication finds the exact duplicate groups for any range boundaries."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from featuretide.llm import exact_dedup
from featuretide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import LONG_TEXT, documents, split_words
from tests.support.results import multiset, rows_of


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return Counter(
        (
            doc_id,
            canonical_id,
            len(group),
            doc_id == canonical_id,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, canonical_id in [min(group)]
        for _, doc_id in group
    )


def make_skewed_rows():
    """Build rows where a third are duplicates of one text and a third share a long prefix."""
    rng = random.Random(1)
    generators = (
        lambda: "one hot text" + " " * rng.randint(0, 3),
        lambda: f"a long beginning that many texts share {rng.randint(0, 150)}",
        lambda: "".join(
            rng.choices("ab é\n\x0b\x00\xa0\U0001f600", k=rng.randint(0, 4))
        ),
    )
    return [(doc_id - 100, generators[doc_id % 3]()) for doc_id in range(900)]


@pytest.mark.parametrize("ranges", [1, 2, 23])
def test_duplicate_groups_match_brute_force(spark, ranges):
    rows = make_skewed_rows()
    assert rows_of(
        find_exact_duplicates(documents(spark, rows), ranges=ranges)
    ) == brute_force(rows)


def test_hot_key_is_split_across_ranges_in_one_shuffle_without_udfs(
    spark, monkeypatch, capsys
):
    sorted_runs = []
    monkeypatch.setattr(
        exact_dedup, "materialised", lambda df: sorted_runs.append(df) or df
    )
    find_exact_duplicates(documents(spark, make_skewed_rows()), ranges=12)
    sorted_runs[0].explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1 and "Python" not in plan and "InArrow" not in plan
    )
    assert max(rows_of(sorted_runs[0], "range").values()) < 120


def test_edge_case_rows(odd_docs):
    assert rows_of(find_exact_duplicates(odd_docs).drop("text_sha256")) == multiset(
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 2, True),
        (7, 7, 2, False),
        (None, None, 1, True),
    )


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    rows = [(1, "a"), (2, "a"), (2, LONG_TEXT), (None, "a"), (None, "b"), (None, "b")]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows))
    assert rows_of(deduplicated_df, "doc_id", "text") == multiset(
        (1, "a"), (2, LONG_TEXT), (None, "b")
    )


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
