"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of that pair's text. Each prefix of a pre-token therefore has a unique last token: the suffix token
that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the
tokens that are suffixes of each prefix, and the stored last tokens act as back-pointers for
recovering the result. Running time is linear in the input length, even for very long pre-tokens.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(token_ids, ID_TYPE)`` reads without a copy. No shuffle is required.
"""

import json
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from featuretide.llm.batches import (
    Batches,
    BoundedCache,
    iter_chunk_slices,
    held_by_worker,
    map_batches,
    rebatch_by_text_size,
    to_python_list,
)
from featuretide.llm.corpus import text_or_empty
from featuretide.llm.pretokens import BYTE_TO_CODE_POINT, PreTokenizer, read_tokenizer
from featuretide.llm.words import from_byte_buffers, to_byte_buffers

ID_TYPE = np.dtype("<u4")

# Encode a few megabytes at a time, since each distinct pre-token is looked up once per batch.
BATCH_BYTES = 2 << 20

# Together, these caches use about 100 MB per worker when full.
_PRETOKEN_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 300_000

_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
}


def encode_documents(
    docs: DataFrame, tokenizer_file: str, *, decode: bool = False
) -> DataFrame:
    """Encode each text, returning ``doc_id``, ``n_tokens``, ``token_ids`` and optional ``decoded``.

    No special tokens are added, but special token strings in the text are mapped to their ids.
    Each input row yields one output row, including duplicates and null ids. Null text has no tokens.
    """
    spec_json = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def encode_batches(batches: Batches) -> Iterator[list]:
        codec = held_by_worker(Codec, spec_json.value)
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            ids = codec.encode(batch["text"])
            columns = [
                batch["doc_id"],
                pc.divide(pc.binary_length(ids), ID_TYPE.itemsize),
                ids,
            ]
            yield [*columns, codec.decode(ids)] if decode else columns

    schema = "doc_id long, n_tokens long, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return map_batches(docs.select("doc_id", text_or_empty()), encode_batches, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` to ``doc_id``, ``text``, keeping special tokens. Null becomes ``""``."""
    spec_json = encoded.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        codec = held_by_worker(Codec, spec_json.value)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["token_ids"]):
                yield [batch["doc_id"][chunk], codec.decode(batch["token_ids"][chunk])]

    return map_batches(
        encoded.select("doc_id", "token_ids"),
        decode_batches,
        "doc_id long, text string",
    )


class PrefixEncoder:
    """Encodes individual pre-tokens using a BPE model's merge rules."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        # A symbol is a byte, offset by 256 if it ends a word and the model marks word endings.
        self._end_shift = 256 if word_suffix else 0
        symbols = {}
        for byte, code_point in BYTE_TO_CODE_POINT.items():
            symbols[vocabulary[chr(code_point)]] = chr(byte)
            symbols[vocabulary[chr(code_point) + (word_suffix or "")]] = chr(
                byte + self._end_shift
            )

        self._ranks: dict[int, int] = {}
        self._origins = {token: (-1, token, token) for token in symbols}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # Skip unreachable merges, which an earlier merge always preempts.
            if (
                left in symbols
                and right in symbols
                and self._stay_apart(left << 32 | right)
            ):
                self._origins[token] = (rank, left, right)
                self._ranks[left << 32 | right] = rank
                symbols[token] = symbols[left] + symbols[right]

        self._suffixes = ahocorasick.Automaton()
        for token, pattern in symbols.items():
            self._suffixes.add_word(pattern, (token, len(pattern)))
        self._suffixes.make_automaton()
        self._compatible = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)

    def encode(self, pretoken: bytes) -> list[int]:
        """Return the token ids of a non-empty pre-token."""
        symbols = pretoken[:-1].decode("latin-1") + chr(pretoken[-1] + self._end_shift)
        compatible = self._compatible
        last_tokens: list = [None] * len(symbols)
        for end, match in self._suffixes.iter(symbols):
            if last_tokens[end] is None:
                token, length = match
                if (
                    length > end
                    or compatible[last_tokens[end - length][0] << 32 | token]
                ):
                    last_tokens[end] = match

        ids, end = [], len(symbols) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, pair: int) -> bool:
        """Return whether BPE builds two adjacent tokens without merging across their boundary.

        Their merges are undone from latest to earliest. At each step, the two tokens at the
        boundary must not have a merge rule that takes priority over the one just undone.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        rank_limit = float("inf")
        while self._ranks.get(left << 32 | right, rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class Codec:
    """Encodes and decodes batches of texts, caching the token ids of pre-tokens."""

    def __init__(self, spec_json: str) -> None:
        spec = json.loads(spec_json)
        self._pretokenizer = PreTokenizer(spec)
        self._encoder = PrefixEncoder(spec["model"])
        self._packed_ids = BoundedCache(
            self._encode_pretoken, _PRETOKEN_CACHE_SIZE, len
        )
        self._decoder = spec["decoder"] and spec["decoder"]["type"]
        tokens = {
            token: self._shown(text) for text, token in spec["model"]["vocab"].items()
        }
        tokens |= {
            token: text for text, token in self._pretokenizer.special_ids.items()
        }
        self._tokens = pa.array(
            [tokens.get(token, b"") for token in range(max(tokens) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        pretokens = self._pretokenizer.split(texts)
        dict_array = pretokens.to_arrow().dictionary_encode()
        packed = list(
            map(self._packed_ids.__getitem__, to_python_list(dict_array.dictionary))
        )
        ids, offsets = to_byte_buffers(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return from_byte_buffers(ids, offsets[pretokens.bounds])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed ids to text. If the tokenizer has no decoder, join tokens with spaces."""
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"Decoders of the type {self._decoder} are not supported.")
        ids, offsets = to_byte_buffers(packed)
        tokens = self._tokens.take(ids.view(ID_TYPE))
        rows = pa.LargeListArray.from_arrays(offsets // ID_TYPE.itemsize, tokens)
        joined = pc.binary_join(
            rows, pa.scalar(b"" if self._decoder else b" ", pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in to_python_list(joined)],
            pa.string(),
        )

    def _shown(self, token: str) -> bytes:
        return (
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            if self._decoder
            else token.encode()
        )

    def _encode_pretoken(self, pretoken: bytes) -> bytes:
        special_id = self._pretokenizer.special_ids.get(pretoken)
        ids = self._encoder.encode(pretoken) if special_id is None else [special_id]
        return struct.pack(f"<{len(ids)}I", *ids)
