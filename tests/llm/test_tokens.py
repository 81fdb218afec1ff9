"""Token counts, token IDs and decoded texts match the tokenizers library."""

import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featuretide.llm.batches import BoundedCache
from featuretide.llm.bpe import ID_TYPE, Codec, decode_documents, encode_documents
from featuretide.llm.pretokens import read_tokenizer, tokenizer_path
from featuretide.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    bpe_round_trip,
    token_counts,
)
from featuretide.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.results import rows_of

FRAGMENTS = [
    *"abestdmrvlA'''   \n\t\r\x0b\x00\x1c\x85.,!1²٣éßİΣ中\U0001f600",
    *map(
        chr,
        (0xA0, 0x301, 0x30C, 0x1100, 0x1161, 0x2019, 0x2028, 0x212B, 0x3000, 0xFEFF),
    ),
    *(
        "'ll",
        "'re",
        "'S",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def make_edge_case_texts(count):
    """Generate deliberately garbled synthetic texts that exercise every pre-tokenizer rule."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]
    codepoints = [
        *range(0x500),
        *range(0x2000, 0x2070),
        *rng.sample(range(0xE000, 0x32000), count),
    ]
    codepoint_texts = [
        "".join(f"a{chr(codepoint)}1 " for codepoint in codepoints[start::200])
        for start in range(200)
    ]
    return [
        *texts,
        *codepoint_texts,
        *map(chr, range(0x300)),
        "a" * 3001,
        "ab" * 999,
        "!" * 700,
        " " * 99,
    ]


def serialize_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


def tokenize_with_library(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return encodings, [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in encodings
    ]


def test_codec_matches_library_on_edge_case_texts(path):
    texts = make_edge_case_texts(5000)
    codec = Codec(read_tokenizer(path))
    encodings, decoded = tokenize_with_library(path, texts)
    encoded = codec.encode(pa.array(texts))
    for text, actual, expected_ids in zip(texts, encoded.to_pylist(), encodings):
        assert actual == serialize_ids(expected_ids), ascii(text[:80])
    assert codec.decode(encoded).to_pylist() == decoded


@pytest.mark.parametrize("table_entries", [0, 50, 100_000])
def test_counts_are_independent_of_lookup_table_size(spark, path, table_entries):
    texts = make_edge_case_texts(300)
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), path, table_entries=table_entries
    )
    expected = zip(texts, tokenize_with_library(path, texts)[0])
    assert rows_of(counts_df) == Counter(
        (doc_id, len(text.encode()), len(ids))
        for doc_id, (text, ids) in enumerate(expected)
    )


def test_edge_case_rows_are_counted_and_round_trip(odd_docs):
    path = tokenizer_path(COUNTING_TOKENIZER)
    encodings, _ = tokenize_with_library(path, [text for _, text in EDGE_CASE_ROWS])
    expected_counts = Counter(
        (row[0], len(ids)) for row, ids in zip(EDGE_CASE_ROWS, encodings)
    )
    encoded_df = encode_documents(odd_docs, path)
    assert (
        rows_of(count_tokens(odd_docs, path), "doc_id", "n_tokens") == expected_counts
    )
    assert rows_of(encoded_df, "doc_id", "n_tokens") == expected_counts
    assert rows_of(decode_documents(encoded_df, path)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_has_no_tokens(no_docs, path):
    assert count_tokens(no_docs, path).isEmpty()
    assert decode_documents(encode_documents(no_docs, path), path).isEmpty()


def test_null_text_has_no_tokens(spark, path):
    docs_df = documents(spark, [(1, None)])
    assert rows_of(count_tokens(docs_df, path)) == Counter([(1, 0, 0)])
    assert rows_of(encode_documents(docs_df, path, decode=True)) == Counter(
        [(1, 0, b"", "")]
    )


def test_corpus_token_counts_match_library(spark, corpus, corpus_texts):
    encodings, _ = tokenize_with_library(
        tokenizer_path(COUNTING_TOKENIZER), corpus_texts.values()
    )
    assert rows_of(token_counts(spark, corpus)) == Counter(
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(corpus_texts.items(), encodings)
    )


def test_corpus_round_trip_matches_library(spark, corpus, corpus_texts):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    expected = tokenize_with_library(
        tokenizer_path(TRAINING_TOKENIZER), corpus_texts.values()
    )
    assert rows_of(bpe_round_trip(spark, corpus)) == Counter(
        (doc_id, len(ids), digest(serialize_ids(ids)), digest(decoded.encode()))
        for doc_id, ids, decoded in zip(corpus_texts, *expected)
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_path(COUNTING_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        read_tokenizer(tmp_path / "other.json")


def test_full_cache_retains_earliest_keys():
    cache = BoundedCache(str, 10)
    assert [cache[key] for key in range(100)] == list(map(str, range(100)))
    assert len(cache) <= 10 and 0 in cache


def test_cache_does_not_store_long_keys():
    cache = BoundedCache(str.upper, 10, len)
    assert (cache["a"], cache["b" * 99]) == ("A", "B" * 99) and list(cache) == ["a"]
