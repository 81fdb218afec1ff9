"""Near-duplicate classes match those from brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from featuretide.llm import near_dedup
from featuretide.llm.alignment import has_common_subsequence
from featuretide.llm.components import connected_components
from featuretide.llm.near_dedup import OrderMinHash, find_near_duplicates
from featuretide.llm.queries import near_duplicate_classes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    split_words,
)
from tests.support.results import multiset, rows_of


def lcs_length(left, right):
    lengths = np.zeros(len(right) + 1, int)
    for element in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == element))
        )
    return lengths[-1]


def brute_force(texts, are_candidates=lambda left, right: True):
    kmers = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        starts = range(max(1, len(words) - 4))
        kmers[doc_id] = np.array(
            [hash(tuple(words[start : start + 5])) for start in starts]
        )
    kmer_counts = {
        doc_id: Counter(doc_kmers.tolist()) for doc_id, doc_kmers in kmers.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        sizes = len(kmers[left]), len(kmers[right])
        if 5 * min(sizes) < 4 * max(sizes) or kmer_counts[left].keys().isdisjoint(
            kmer_counts[right]
        ):
            continue
        if 3 * (kmer_counts[left] & kmer_counts[right]).total() < sum(sizes):
            continue
        if roots[left] != roots[right] and are_candidates(left, right):
            if 9 * lcs_length(kmers[left], kmers[right]) >= 4 * sum(sizes):
                low, high = sorted((roots[left], roots[right]))
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return multiset(*((doc_id, root, doc_id == root) for doc_id, root in roots.items()))


def make_near_duplicates():
    """Build lightly edited variants of three base texts, many near the similarity threshold."""
    rng = random.Random(2)
    texts = [generate_words(seed, size) for seed, size in enumerate((60, 120, 200))]
    for _ in range(110):
        words = list(rng.choice(texts[:3] * 15 + texts))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng.random(), rng.randint(0, 1)
            )
        texts.append(words)
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


def test_banded_alignment_is_exact():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        left, right = (rng.integers(0, 4, rng.integers(0, 30)) for _ in range(2))
        length = int(lcs_length(left, right))
        assert has_common_subsequence(
            left, right, length
        ) and not has_common_subsequence(left, right, length + 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash()
    kmers = np.random.default_rng(1).integers(0, 2**63, 200, np.uint64)

    def match_rate(other):
        return (minhash.sketches(kmers) == minhash.sketches(other)).all(axis=1).mean()

    assert match_rate(kmers[2:]) > 0.85
    assert match_rate(kmers[::-1]) == 0
    assert match_rate(np.tile(kmers, 3)) < 0.25


@pytest.mark.parametrize("block_weight", [1 << 17, 1500])
def test_classes_match_brute_force(spark, block_weight):
    texts = make_near_duplicates()
    minhash = OrderMinHash(block_weight=block_weight)
    assert rows_of(
        find_near_duplicates(documents(spark, texts.items()), minhash)
    ) == brute_force(texts)


def test_corpus_classes_match_brute_force(spark, corpus, corpus_texts):
    assert rows_of(near_duplicate_classes(spark, corpus)) == brute_force(corpus_texts)


def test_splitting_bucket_into_blocks_preserves_candidate_pairs(spark):
    texts = make_near_duplicates()
    minhash = OrderMinHash(sketch_kmers=1, band_sketches=1, bands=1, block_weight=1000)
    buckets = minhash.describe(pa.array(texts.values())).field("buckets").to_pylist()
    expected = brute_force(texts, lambda left, right: buckets[left] == buckets[right])
    assert (
        rows_of(find_near_duplicates(documents(spark, texts.items()), minhash))
        == expected
    )


@pytest.fixture
def seats_taken(monkeypatch):
    """Record the number of texts shuffled in each verification pass."""
    counts = []
    verified_links = near_dedup._verified_links

    def count_and_verify(assignments_df, *args):
        counts.append(assignments_df.count())
        return verified_links(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", count_and_verify)
    return counts


@pytest.mark.parametrize("own_words", [30, 120])
def test_shared_passage_does_not_cause_pair_explosion(spark, seats_taken, own_words):
    words = {
        doc_id: generate_words("quoted", 200) + generate_words(doc_id, own_words)
        for doc_id in range(150)
    }
    words |= {1000 + doc_id: [*words[doc_id], "more"] for doc_id in range(3)}
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    minhash = OrderMinHash(sketch_kmers=1, band_sketches=1, bands=1, block_weight=2500)
    assert rows_of(
        find_near_duplicates(documents(spark, texts.items()), minhash)
    ) == brute_force(texts)
    assert len(seats_taken) == 2 and sum(seats_taken) < 2 * len(texts)


def test_pairs_at_threshold_are_found_across_blocks(spark):
    # 80 of 100 k-mers match in the even pairs, and 80 of 101 in the odd ones.
    words = {
        doc_id: generate_words("quoted", 64) + generate_words(doc_id, 20)
        for doc_id in range(30)
    }
    words |= {
        100 + n: words[n] + generate_words(100 + n, 20 + n % 2) for n in range(30)
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    minhash = OrderMinHash(sketch_kmers=1, band_sketches=1, bands=1, block_weight=700)
    signatures = minhash.describe(pa.array(texts.values()))
    buckets = dict(zip(texts, signatures.field("buckets").to_pylist()))
    expected = brute_force(texts, lambda left, right: buckets[left] == buckets[right])
    assert sum(not is_kept for _, _, is_kept in expected) >= 8
    assert (
        rows_of(find_near_duplicates(documents(spark, texts.items()), minhash))
        == expected
    )


def test_text_with_swapped_halves_is_not_a_near_duplicate(spark):
    words = generate_words(1, 400)
    texts = map(" ".join, [words, words[200:] + words[:200], words[10:] + words[:10]])
    classes_df = find_near_duplicates(documents(spark, enumerate(texts)))
    assert rows_of(classes_df, "doc_id", "class_id") == multiset((0, 0), (1, 1), (2, 0))


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (900, 900),
    ]
    assert rows_of(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == multiset(
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 140), 500]),
    )


def test_edge_case_rows(spark):
    classes_df = find_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, (9, f"new {LONG_TEXT}")])
    )
    assert rows_of(classes_df) == multiset(
        *((doc_id, 1, doc_id == 1) for doc_id in (1, 2, 3)),
        *((4, 4, True), (9, 4, False), (5, 5, True), (6, 5, False)),
        *((7, 7, True), (7, 7, True), (None, None, True)),
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
