"""Substring deduplication against reference blocks removes exactly the words in repeated windows."""

import random
from collections import Counter

import pytest

from featuretide.llm.substring_dedup import ReferenceBlock, remove_repeated_passages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    collect_dicts,
    split_words,
)
from tests.support.results import multiset, rows_of


def brute_force(rows, width):
    def sliding_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        for window in sliding_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(words))
            if first_doc_ids[window] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), *(
            w for i, w in enumerate(words) if i not in removed
        )


def make_overlapping_texts(width):
    """Yield rows whose texts mix overlapping passages, periodic runs and random words."""
    rng = random.Random(width)
    source = generate_words(1, 6 * width)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(source))
            size = rng.randint(1, 2 * width + 1)
            random_words = generate_words(rng.random(), size)
            periodic = ["é", "b"][: rng.randint(1, 2)] * size
            words += rng.choice(
                [source[start : start + size], source[:size], random_words, periodic]
            )
        yield rng.randint(-50, 300), "".join(
            w + rng.choice([" ", "\n", " \t"]) for w in words
        )


@pytest.mark.parametrize(("width", "block"), [(50, 1000), (50, 3), (7, 5), (1, 20)])
def test_removal_matches_brute_force(spark, width, block):
    rows = list(make_overlapping_texts(width))
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), min_words=width, block_stretches=block
    )
    assert Counter(brute_force(rows, width)) == Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], *split_words(row["text"]))
        for row in collect_dicts(deduplicated_df)
    )


def test_finds_window_spanning_factor_boundary():
    block = ReferenceBlock(3)
    list(block.parse(1, b"a b c d"))
    list(block.parse(2, b"c d e"))
    assert list(block.parse(3, b"a b c d e f")) == [
        (0, 4, None),
        (2, 5, None),
        (3, 6, b"d e f"),
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b c z\n"), (3, "é a b c\n"), (None, "a b c")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert {
        row["doc_id"]: (row["text"], row["spans"])
        for row in collect_dicts(deduplicated_df)
    } == {
        1: ("a b c", []),
        2: (" x\ty\n\nz\n", [[2, 5]]),
        3: ("é", [[1, 4]]),
        None: ("a b c", []),
    }


def test_edge_case_rows(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [*EDGE_CASE_ROWS, *[(9, f"new {LONG_TEXT}")] * 2])
    )
    assert rows_of(deduplicated_df, "doc_id", "text", "n_removed") == multiset(
        *((*row, 0) for row in EDGE_CASE_ROWS), *[(9, "new", 120_000)] * 2
    )


def test_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
