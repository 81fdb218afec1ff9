"""Sequence packing preserves all tokens, leaves no gaps and follows the sum-of-squares rule."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from featuretide.llm.bpe import ID_TYPE
from featuretide.llm.packing import Piece, SumOfSquaresPacker
from featuretide.llm.pretokens import tokenizer_path
from featuretide.llm.queries import (
    TRAINING_TOKENIZER,
    packed_sequences,
    training_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_dicts


def make_document(doc_id, size):
    return Piece(doc_id, size, 0, np.arange(size))


def assert_packed(pieces, rows):
    """Validate pieces against the reference token IDs and return the sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for doc_id, text in rows
    }
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in token_ids.items()}
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        ids, span = token_ids[piece["doc_id"]], slice(
            piece["start"], piece["start"] + piece["length"]
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(ids[span]),
            len(ids),
        )
        assert (
            piece["length"] > 0
            and piece["offset"] == sequence_lengths[piece["sequence_id"]]
        )
        coverage[piece["doc_id"]][span] += 1
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for doc_id, num_copies in Counter(doc_id for doc_id, _ in rows).items():
        assert (coverage[doc_id] == num_copies).all()
    assert max(sequence_lengths.values()) <= 4096
    return list(sequence_lengths.values())


def test_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(1), 20
    packer = SumOfSquaresPacker(capacity, max_open=10_000)

    def placement_cost(level, size):
        levels = packer.levels.copy()
        levels[level] -= 1
        levels[level + size] += 1
        return (levels[1:capacity] ** 2).sum()

    for doc_id in range(2000):
        size = rng.randint(1, capacity)
        open_levels = [
            level
            for level in range(capacity - size + 1)
            if level == 0 or packer.levels[level]
        ]
        expected_level = min(
            open_levels, key=lambda level: (placement_cost(level, size), -level)
        )
        assert packer.best_level(size) == expected_level
        packer.place(make_document(doc_id, size))


@pytest.mark.parametrize("sizes", [[7] * 100, [1, 10, 11, 35, 9, 4] * 20, [3], []])
def test_fills_all_but_last_window_and_respects_max_open(sizes):
    packer = SumOfSquaresPacker(10, max_open=5)
    windows = []
    for window in packer.pack(
        make_document(*id_and_size) for id_and_size in enumerate(sizes)
    ):
        assert packer.levels.sum() <= 5
        windows.append(
            [(piece.doc_id, int(token)) for piece in window for token in piece.ids]
        )
        assert all(piece.start == piece.ids[0] for piece in window)
    assert all(len(window) == 10 for window in windows[:-1])
    assert sorted(sum(windows, [])) == [
        (n, i) for n, size in enumerate(sizes) for i in range(size)
    ]


def test_corpus_padding_is_under_one_percent(spark, corpus, corpus_texts):
    lengths = assert_packed(
        collect_dicts(packed_sequences(spark, corpus)), corpus_texts.items()
    )
    assert sum(lengths) > 0.99 * 4096 * len(lengths)


def test_edge_case_rows_are_packed(odd_docs, no_docs):
    assert_packed(collect_dicts(training_pieces(odd_docs)), EDGE_CASE_ROWS)
    assert training_pieces(no_docs).isEmpty()
