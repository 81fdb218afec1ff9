"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are parsed greedily against reference blocks of earlier text, and every match (LZ factor)
of at least ``min_words`` words is a duplicate span. Blocks are keyed by content, so each segment of
text is only compared with the one block that can contain such a match:

1. The anchor of a window of ``min_words`` words is its minimum n-gram hash (its minimizer). Equal
   windows have equal anchors. Consecutive windows with the same anchor form a segment, or stretch.
2. Segments with the same anchor, ordered by ``doc_id``, form a block. Anchors that occur in only
   one document are skipped, so unique text is not copied into any block.
3. Each segment is parsed against the segments already indexed in its block, comparing actual words.
4. Oversized blocks are split into sub-blocks. Unmatched windows (literals) are then looked up in
   the other sub-blocks by a 128-bit digest, so no duplicate is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from featuretide.llm.batches import (
    map_rows,
    make_struct_array,
    make_text_udf,
    to_python_list,
)
from featuretide.llm.corpus import materialised
from featuretide.llm.words import hash_ngrams, split_words
from featuretide.operators.joins import lookup_join

MIN_WORDS = 50
SEGMENTS_PER_BLOCK = 1000

# The text hash distinguishes rows that share an id.
_ROW_KEY = ["doc_id", "text_key"]
_REMOVAL_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long, spans: array<array<long>>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    block_stretches: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed`` and the removed ``spans`` as half-open ranges of word positions. Words are split
    on ASCII whitespace and compared verbatim, always against the original input. The remaining text
    keeps its spacing.

    Repeats within a document are kept, and rows that share an id are not deduplicated against each
    other. A row with a null id is neither modified nor used as a reference. A null text stays null
    and has no words. ``block_stretches`` bounds memory per block and does not affect the results.
    """
    return _with_passages_removed(docs, min_words, block_stretches).select(
        "doc_id", "cut.*"
    )


def drop_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    block_stretches: int = SEGMENTS_PER_BLOCK,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop documents that lose all their words."""
    deduplicated = _with_passages_removed(docs, min_words, block_stretches)
    fully_removed = (col("cut.n_words") > 0) & (
        col("cut.n_removed") == col("cut.n_words")
    )
    # Use a generator because a filter would make Spark evaluate the removal UDF twice.
    retained = when(
        ~fully_removed, array(col("rest").withField("text", col("cut.text")))
    )
    return deduplicated.select(inline(retained))


def _with_passages_removed(
    docs: DataFrame, min_words: int, block_stretches: int
) -> DataFrame:
    if min_words < 1 or block_stretches < 1:
        raise ValueError("min_words and block_stretches must be positive.")
    passthrough = struct("*").withField("text", lit("")).alias("rest")
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), "text", passthrough
    )
    texts = keyed_docs.filter(col("doc_id").isNotNull()).drop("rest")
    segments = _find_shared_segments(texts, min_words, block_stretches)
    matches = _find_repeated_spans(texts.join(segments, _ROW_KEY), min_words)
    spans = matches.groupBy(*_ROW_KEY).agg(
        collect_set(array("start", "stop")).alias("spans")
    )
    removal = make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(
        "text", flatten(sort_array("spans"))
    )
    return keyed_docs.join(spans, _ROW_KEY, "left").select(
        "doc_id", "rest", removal.alias("cut")
    )


def _find_shared_segments(
    texts: DataFrame, min_words: int, block_stretches: int
) -> DataFrame:
    """Return a flat array per document of the segments whose anchor occurs in another document."""
    segment_udf = make_text_udf(
        partial(find_stretches, min_words=min_words), "array<array<long>>"
    )
    segmented = materialised(
        texts.select(*_ROW_KEY, segment_udf("text").alias("stretches"))
    )
    fields = (
        col("found")[i].alias(name)
        for i, name in enumerate(["anchor", "start", "stop"])
    )
    segments = segmented.select(*_ROW_KEY, explode("stretches").alias("found")).select(
        *_ROW_KEY, *fields
    )
    blocks = (
        segments.groupBy("anchor")
        .agg(
            ceil(count("*") / block_stretches).alias("parts"), _has_multiple_documents()
        )
        .filter("shared")
        .drop("shared")
    )
    shared = lookup_join(segments, blocks, ["anchor"])
    salt = pmod(xxhash64("doc_id", "start", "anchor"), "parts")
    assignment = array(xxhash64("anchor", salt), "parts", "start", "stop")
    return materialised(
        shared.groupBy(*_ROW_KEY).agg(flatten(collect_set(assignment)).alias("seats"))
    )


def _find_repeated_spans(segmented_docs: DataFrame, min_words: int) -> DataFrame:
    """Find word ranges (``start``, ``stop``) that occur in an earlier document. They may overlap."""
    segments = map_rows(
        segmented_docs.select(*_ROW_KEY, col("text").cast("binary"), "seats"),
        _replicate_segments,
        "block long, is_split boolean, doc_id long, text_key long, start long, words binary",
    )
    parsed = materialised(
        map_rows(
            segments.repartition("block").sortWithinPartitions("block", "doc_id"),
            partial(_parse_blocks, min_words=min_words),
            "doc_id long, text_key long, start long, stop long, literal binary",
        )
    )
    literals = parsed.filter(col("literal").isNotNull())
    earliest = (
        literals.groupBy("literal")
        .agg(F.min("doc_id").alias("earliest"), _has_multiple_documents())
        .filter("shared")
    )
    cross_block = lookup_join(literals, earliest, ["literal"]).filter(
        col("earliest") < col("doc_id")
    )
    columns = [*_ROW_KEY, "start", "stop"]
    return (
        parsed.filter(col("literal").isNull())
        .select(columns)
        .union(cross_block.select(columns))
    )


def _has_multiple_documents() -> Column:
    return (F.min("doc_id") < F.max("doc_id")).alias("shared")


def find_stretches(texts: pa.Array, min_words: int) -> pa.Array:
    """Split each text into ``[anchor, start, stop]`` segments that cover each window once."""
    words = split_words(texts)
    ngram_size = max(1, min_words // 4)
    ngrams_per_window = min_words - ngram_size + 1
    anchors = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step

    windows = np.flatnonzero(words.remaining() >= min_words)
    anchors = anchors[windows]
    text_indices = words.owners()[windows]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    # Cap the segment length, which a recurring anchor would otherwise leave unbounded.
    run_offsets = windows - np.maximum.accumulate(np.where(is_run_start, windows, 0))
    first_indices = np.flatnonzero(run_offsets % ngrams_per_window == 0)
    starts = windows[first_indices] - words.bounds[text_indices[first_indices]]
    stops = starts + np.diff(first_indices, append=len(windows)) + min_words - 1
    triples = np.column_stack([anchors[first_indices], starts, stops]).ravel()
    segments = pa.ListArray.from_arrays(np.arange(0, len(triples) + 1, 3), triples)
    return pa.ListArray.from_arrays(
        np.searchsorted(windows[first_indices], words.bounds), segments
    )


class ReferenceBlock:
    """Text segments in ``doc_id`` order, with an index of each window's first occurrence."""

    def __init__(self, min_words: int) -> None:
        self._min_words = min_words
        self._index: dict[bytes, tuple[int, list[bytes], int]] = {}

    def parse(
        self, doc_id: int, text: bytes
    ) -> Iterator[tuple[int, int, bytes | None]]:
        """Match single-space-separated words against earlier documents and add them to the index.

        Yields ``(start, stop, None)`` for a match of at least ``min_words`` words and
        ``(start, stop, window)`` for an unmatched window.
        """
        width, words = self._min_words, text.split(b" ")
        prefix_lengths = [0, *accumulate(map(len, words))]
        start = 0
        while (stop := start + width) <= len(words):
            window = text[
                prefix_lengths[start] + start : prefix_lengths[stop] + stop - 1
            ]
            ref_doc_id, ref_words, ref_stop = self._index.setdefault(
                window, (doc_id, words, stop)
            )
            if ref_doc_id == doc_id:
                yield start, stop, window
            else:
                for word, ref_word in zip(words[stop:], ref_words[ref_stop:]):
                    if word != ref_word:
                        break
                    stop += 1
                yield start, stop, None
            # Windows that straddle the end of a match may match another reference, so check them.
            start = stop - width + 1


def _replicate_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
    for doc_id, text_key, text, assignments in rows:
        words = text.split()
        for block_id, n_parts, start, stop in assignments.reshape(-1, 4).tolist():
            yield block_id, n_parts > 1, doc_id, text_key, start, b" ".join(
                words[start:stop]
            )


def _parse_blocks(stretches: Iterable[tuple], min_words: int) -> Iterator[tuple]:
    for _, block_rows in groupby(stretches, itemgetter(0)):
        block = ReferenceBlock(min_words)
        for _, is_split, doc_id, text_key, offset, words in block_rows:
            for start, stop, literal in block.parse(doc_id, words):
                if literal is None or is_split:
                    digest = literal and xxhash.xxh3_128_digest(literal)
                    yield doc_id, text_key, offset + start, offset + stop, digest


def _remove_spans(texts: pa.Array, factors: pa.Array) -> pa.Array:
    """Merge each text's sorted matches into spans and remove them with their trailing whitespace."""
    words = split_words(texts)
    output_texts = to_python_list(texts.cast(pa.large_binary()))
    spans: list[list] = [[] for _ in output_texts]
    offsets = [0, *accumulate(len(text or b"") for text in output_texts)]
    for row in np.flatnonzero(factors.is_valid()):
        starts, stops = factors[row].values.to_numpy().reshape(-1, 2).T
        stops = np.maximum.accumulate(stops)
        has_gap = starts[1:] > stops[:-1]
        merged = np.column_stack(
            [starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]]
        )
        spans[row], text = merged.tolist(), output_texts[row]

        word_offsets = (
            words.starts[words.bounds[row] : words.bounds[row + 1]] - offsets[row]
        )
        edges = [0, *np.append(word_offsets, len(text))[merged.ravel()], len(text)]
        text = b"".join(
            text[start:stop] for start, stop in zip(edges[::2], edges[1::2])
        )
        output_texts[row] = text.rstrip() if stops[-1] == len(word_offsets) else text
    return make_struct_array(
        text=pa.array(output_texts, pa.string()),
        n_words=np.diff(words.bounds),
        n_removed=pa.array(
            [sum(stop - start for start, stop in row) for row in spans], pa.int64()
        ),
        spans=pa.array(spans, pa.list_(pa.list_(pa.int64()))),
    )
