"""Map-side token counting with a two-tier lookup of token counts per pre-token.

A text's token count is the sum over its pre-tokens. The first tier is a broadcast hash table of
token counts for frequent pre-tokens. Misses go to a per-worker cache backed by the tokenizer.
Pre-tokens are never shuffled. The table compares full keys, so the counts are always exact; its
contents only affect performance.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from featuretide.llm.batches import (
    Batches,
    BoundedCache,
    held_by_worker,
    map_batches,
    rebatch_by_text_size,
    make_text_udf,
    to_python_list,
)
from featuretide.llm.corpus import text_or_empty
from featuretide.llm.pretokens import BYTE_TO_CODE_POINT, PreTokenizer, read_tokenizer
from featuretide.llm.words import ByteSpans, to_byte_buffers, mix64, range_sums

_KEY_BYTES = 15
_PRETOKEN_CACHE_SIZE = 600_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    table_entries: int = 100_000,
    sample_bytes: int = 8 << 20,
) -> DataFrame:
    """Count the tokens in each text, returning ``doc_id``, ``n_bytes`` and ``n_tokens``.

    No special tokens are added, and one that appears in a text counts as a single token. Returns
    one row per input row, including duplicate rows and null ids. A null text has 0 bytes and tokens.

    The broadcast table holds the ``table_entries`` most frequent pre-tokens in a sample of about
    ``sample_bytes`` of text, and uses at most 140 bytes per entry.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", text_or_empty())
    tokenizer_json = sc.broadcast(read_tokenizer(tokenizer_file))
    frequent_pretokens = _find_frequent_pretokens(
        texts, tokenizer_json, table_entries, sample_bytes
    )
    token_counts = _CachedTokenCounter(tokenizer_json.value).lengths(frequent_pretokens)
    table = sc.broadcast(TokenCountTable(frequent_pretokens, token_counts))

    def count_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            held_by_worker(_CachedTokenCounter, tokenizer_json.value).count(
                batch, table.value
            )
        )

    return texts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        make_text_udf(count_batch, "long")("text").alias("n_tokens"),
    )


class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens of up to 15 bytes to their token counts."""

    def __init__(self, pretokens: pa.Array, token_counts: np.ndarray) -> None:
        capacity = 1 << (4 * len(pretokens)).bit_length()
        self._heads, self._tails = np.zeros((2, capacity), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)

        data, offsets = to_byte_buffers(pretokens)
        spans = ByteSpans(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        heads, tails, slots = self._keys(spans)
        pending = np.arange(len(pretokens))
        while len(pending):
            insertable = pending[self._lengths[slots[pending]] == 0]
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            inserted = insertable[first_indices]
            self._heads[target_slots], self._tails[target_slots] = (
                heads[inserted],
                tails[inserted],
            )
            self._lengths[target_slots] = token_counts[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity

    def look_up(self, pretokens: ByteSpans) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        heads, tails, slots = self._keys(pretokens)
        token_counts = np.zeros(len(slots), np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            stored_counts = self._lengths[slots]
            is_match = (self._heads[slots] == heads) & (self._tails[slots] == tails)
            token_counts[pending] = stored_counts * is_match
            collisions = np.flatnonzero(~is_match & (stored_counts > 0))
            pending = pending[collisions]
            heads = heads[collisions]
            tails = tails[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return token_counts

    def _keys(self, pretokens: ByteSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key as two integers packing 15 bytes and the size, plus its initial slot."""
        sizes = np.minimum(pretokens.sizes, _KEY_BYTES + 1).astype(np.uint64)
        heads = pretokens.eight_bytes(0)
        tails = pretokens.eight_bytes(8) << 8 | sizes
        slots = mix64(heads ^ mix64(tails)) & np.uint64(len(self._lengths) - 1)
        return heads, tails, slots.view(np.int64)


class _CachedTokenCounter:
    """The second lookup tier: a cache backed by the tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.pretokenizer = PreTokenizer(json.loads(tokenizer_json))
        self._model = Tokenizer.from_str(tokenizer_json).model
        self._cache = BoundedCache(self._encoded_length, _PRETOKEN_CACHE_SIZE, len)

    def count(self, texts: pa.Array, table: TokenCountTable) -> np.ndarray:
        pretokens = self.pretokenizer.split(texts)
        token_counts = table.look_up(pretokens)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self.lengths(pretokens.to_arrow(misses))
        return range_sums(token_counts, pretokens.bounds)

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self._cache.__getitem__, to_python_list(pretokens)), np.int64
        )

    def _encoded_length(self, pretoken: bytes) -> int:
        if pretoken in self.pretokenizer.special_ids:
            return 1
        return len(
            self._model.tokenize(
                pretoken.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
        )


def _find_frequent_pretokens(
    texts: DataFrame, tokenizer_json: Broadcast, max_entries: int, sample_bytes: int
) -> pa.Array:
    """Find the most frequent pre-tokens in a sample by summing partial counts on the driver."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    raw_sample = texts.select("text").sample(
        min(1.0, sample_bytes / total_bytes), seed=0
    )
    sample = raw_sample.filter(octet_length("text") <= sample_bytes)

    def count_pretokens(batches: Batches) -> Iterator[list]:
        pretokenizer = held_by_worker(
            _CachedTokenCounter, tokenizer_json.value
        ).pretokenizer
        for batch in rebatch_by_text_size(batches):
            pretokens = pretokenizer.split(batch["text"])
            yield pretokens.to_arrow(
                pretokens.sizes <= _KEY_BYTES
            ).value_counts().flatten()

    partial_counts = map_batches(
        sample, count_pretokens, "pretoken binary, uses long"
    ).toArrow()
    totals = partial_counts.group_by("pretoken").aggregate([("uses", "sum")])
    return totals.sort_by([("uses_sum", "descending")])["pretoken"][
        :max_entries
    ].combine_chunks()
