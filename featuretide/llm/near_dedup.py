"""Near-duplicate clustering with Order MinHash LSH and banded alignment to verify candidates.

Each text is represented as a sequence of k-mers (five-word shingles). Two texts with ``a`` and
``b`` k-mers, of which an alignment matches ``m``, have similarity ``m / (a + b - m)``. This equals
their Jaccard similarity if the shared passages are in the same order, and is lower otherwise.

A sketch labels each k-mer with its occurrence number, selects those with the smallest hashes and
keeps them in text order (Marçais et al., "Locality-sensitive hashing for the edit distance",
2019). Texts that match on a band of sketches share a bucket and are compared within one task,
which emits only the edges that merge clusters. Candidate pairs are never materialised as rows.

Buckets too large for one task are split into blocks. Each block is first clustered on its own,
which takes linear time and merges large groups of near duplicates. A bucket can also be large
because unrelated texts quote the same passage, so a text outside the bucket's dominant cluster is
pruned, also in linear time, if it shares too few k-mers with all other clusters combined. The
remaining ones are compared with every block in the bucket, two blocks per task, so no viable
candidate is missed. A tile is one such unit of comparison: a single block or a pair of blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from featuretide.llm.alignment import has_common_subsequence
from featuretide.llm.batches import map_rows, make_struct_array, make_text_udf
from featuretide.llm.components import connected_components
from featuretide.llm.corpus import materialised, text_or_empty
from featuretide.llm.words import hash_ngrams, mix64, split_words
from featuretide.operators.joins import broadcast_if_small, lookup_join

# Fixed overhead added to each document's k-mer count, which also caps the documents per block.
_DOCUMENT_WEIGHT = 256
_HASHES_AT_ONCE = 1 << 20
# A few overlapping blocks are enough to merge a large group; its other buckets rarely add edges.
_FIRST_BLOCKS = 3
# Floating-point tolerance, so that pairs exactly at the threshold are not lost to rounding.
_SLACK = 1e-7


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH candidate generation for near-duplicate detection.

    With the defaults, long texts at the threshold share a band with a probability of
    ``1 - (1 - 0.8 ** 6) ** 24``, or 0.9993; at 0.85 it is 0.99999. ``block_weight`` is the
    approximate number of words per block and does not affect results.
    """

    threshold: float = 0.8
    kmer_words: int = 5
    sketch_kmers: int = 3
    band_sketches: int = 2
    bands: int = 24
    block_weight: int = 1 << 17

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's hashed k-mers. A text with fewer than k words yields one k-mer."""
        words = split_words(texts)
        hashes, k = words.hashes(), self.kmer_words
        ngram_hashes = hash_ngrams(hashes, k)
        return [
            (
                ngram_hashes[start : stop - k + 1]
                if stop - start >= k
                else hash_ngrams(np.append(hashes[start:stop], np.uint64(1)), k)[:1]
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def labelled_kmers(self, texts: pa.Array) -> pa.Array:
        """Return each text's k-mers, with repeats distinguished by occurrence number."""
        return pa.array(
            [
                _label_kmer_occurrences(kmers).view(np.int64)
                for kmers in self.kmers(texts)
            ]
        )

    def matches_needed(self, size, other_size):
        """Return the minimum matches required for the given k-mer counts (arrays or columns)."""
        return (size + other_size) * (self.threshold / (1 + self.threshold)) - _SLACK

    def sketches(self, kmers: np.ndarray) -> np.ndarray:
        """Return, per hash function, the k-mer occurrences with the lowest hashes in text order."""
        labelled = (_label_kmer_occurrences(kmers) >> 32).astype(np.uint32)
        positions = np.empty((len(self._multipliers), self.sketch_kmers), np.intp)
        step = max(1, _HASHES_AT_ONCE // len(kmers))
        for start in range(0, len(positions), step):
            hashes = self._multipliers[start : start + step, None] * labelled
            hash_indices = np.arange(len(hashes))
            for rank in range(self.sketch_kmers):
                min_positions = positions[start : start + step, rank] = hashes.argmin(
                    axis=1
                )
                hashes[hash_indices, min_positions] = 0xFFFFFFFF
        positions.sort(axis=1)
        return kmers[positions]

    def describe(self, texts: pa.Array) -> pa.Array:
        """Compute the k-mer ``digest``, ``weight`` and LSH ``buckets`` of each text."""
        sequences = self.kmers(texts)
        sketches = np.stack([self.sketches(kmers).ravel() for kmers in sequences])
        salted = mix64(sketches + np.arange(sketches.shape[1], dtype=np.uint64))
        buckets = (
            salted.reshape(len(sequences) * self.bands, -1).sum(axis=1).view(np.int64)
        )
        return make_struct_array(
            digest=pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary()),
            weight=pa.array(
                [len(kmers) + _DOCUMENT_WEIGHT for kmers in sequences], pa.int64()
            ),
            buckets=pa.ListArray.from_arrays(
                np.arange(0, len(buckets) + 1, self.bands), buckets
            ),
        )

    def unite(self, labels: Iterable[int], texts: Iterable[str]) -> np.ndarray:
        """Cluster texts that align or share a label, and assign each its cluster's minimum label.

        The number of shared k-mers is an upper bound on alignment matches. It is computed for each
        text against all earlier texts in one vectorised step, which leaves few pairs to align.
        """
        sequences = self.kmers(pa.array(texts, pa.large_string()))
        sizes = np.array([len(kmers) for kmers in sequences])
        offsets = np.append(0, np.cumsum(sizes))
        _, codes = np.unique(
            np.concatenate(list(map(_label_kmer_occurrences, sequences))),
            return_inverse=True,
        )
        roots = np.array(labels)
        for i in range(1, len(roots)):
            if (roots[:i] == roots[i]).all():
                continue
            has_kmer = np.zeros(len(codes), bool)
            has_kmer[codes[offsets[i] : offsets[i + 1]]] = True
            n_shared = np.add.reduceat(
                has_kmer[codes[: offsets[i]]], offsets[:i], dtype=np.int32
            )
            min_matches = np.ceil(self.matches_needed(sizes[i], sizes[:i])).astype(int)
            for j in np.flatnonzero(n_shared >= min_matches).tolist():
                if roots[j] != roots[i] and has_common_subsequence(
                    sequences[i], sequences[j], int(min_matches[j])
                ):
                    low, high = sorted((roots[i], roots[j]))
                    roots[roots == high] = low
        return roots

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.bands * self.band_sketches + 1, dtype=np.uint64)
        return mix64(seeds).astype(np.uint32) | 1


def find_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its minimum
    ``doc_id``, and that document is kept. Words are split on ASCII whitespace and compared without
    normalisation. Null, empty and blank texts form one cluster. Rows with the same id are treated
    as one document and get the same result. Rows with a null id are never compared, have a null
    ``class_id`` and are kept.
    """
    clusters = _classes(docs, method).withColumnRenamed("node", "doc_id")
    return lookup_join(docs.select("doc_id"), clusters, ["doc_id"], "left").select(
        "doc_id",
        coalesce("root", "doc_id").alias("class_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = _classes(docs, method).select("node")
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "left_anti"
    )


def _classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Map each document (``node``) to its cluster's minimum id (``root``), omitting the roots."""
    texts = docs.select("doc_id", text_or_empty()).filter(col("doc_id").isNotNull())
    sketch_udf = make_text_udf(
        method.describe, "struct<digest: binary, weight: long, buckets: array<long>>"
    )
    sketches = materialised(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    unique_docs = materialised(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("original"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("weight", "buckets")),
        )
    )
    duplicate_digests = unique_docs.filter(col("copies") > 1).select(
        "digest", "original"
    )
    exact_edges = lookup_join(sketches, duplicate_digests, ["digest"]).select(
        "doc_id", "original"
    )

    members = _find_candidate_buckets(unique_docs, method)
    assignments = materialised(_assign_intra_block_tiles(members))
    clusters = connected_components(
        _verified_links(assignments, texts, method).union(exact_edges)
    )

    oversized = members.filter(col("blocks") > 1)
    if oversized.isEmpty():
        return clusters
    unresolved = materialised(_find_multi_class_buckets(oversized, clusters))
    if unresolved.isEmpty():
        return clusters
    texts = materialised(_get_member_texts(unresolved, texts))
    assignments = materialised(
        _assign_cross_block_tiles(
            _prune_unmatchable_members(unresolved, texts, method), method
        )
    )
    edges = materialised(
        _verified_links(assignments, texts.select("doc_id", "text"), method)
    )
    return clusters if edges.isEmpty() else connected_components(clusters.union(edges))


def _find_candidate_buckets(unique_docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the members of multi-document buckets, deduplicating buckets with the same members."""
    members = unique_docs.select(
        col("original").alias("doc_id"),
        "digest",
        "weight",
        explode("buckets").alias("bucket"),
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.sum("weight").alias("total"),
            bit_xor(xxhash64("digest")).alias("membership"),
        )
        .filter(col("size") > 1)
        .groupBy("membership", "total")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", ceil(col("total") / method.block_weight).alias("blocks"))
    )
    return materialised(lookup_join(members.drop("digest"), buckets, ["bucket"]))


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign single-block tiles for all unsplit buckets and each document's largest split ones."""
    largest_first = Window.partitionBy("doc_id").orderBy(desc("blocks"), "bucket")
    tile = xxhash64("bucket", _block_id(col("blocks")))
    return (
        members.withColumn("rank", row_number().over(largest_first))
        .filter((col("blocks") == 1) | (col("rank") <= _FIRST_BLOCKS))
        .select("doc_id", tile.alias("tile"), col("doc_id").alias("label"))
    )


def _find_multi_class_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with the cluster id as ``label``.

    ``inside`` flags members of the dominant cluster, the one with the highest total weight.
    ``shortest`` is the minimum k-mer count in the bucket.
    """
    labelled = lookup_join(
        members, clusters.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled = labelled.select(
        "bucket", "doc_id", "weight", coalesce("root", "doc_id").alias("label")
    )
    buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("total"), F.min("weight").alias("lightest"))
        .groupBy("bucket")
        .agg(
            F.max(struct("total", "label"))["label"].alias("main"),
            (F.min("lightest") - _DOCUMENT_WEIGHT).alias("shortest"),
            count("*").alias("classes"),
        )
        .filter(col("classes") > 1)
    )
    in_dominant = (col("label") == col("main")).alias("inside")
    return lookup_join(labelled, buckets, ["bucket"]).select(
        *labelled.columns, "shortest", in_dominant
    )


def _get_member_texts(unresolved: DataFrame, texts: DataFrame) -> DataFrame:
    """Return labelled member texts; ``outsider`` flags those non-dominant in any bucket."""
    members = unresolved.groupBy("doc_id", "label").agg(
        (~bool_and("inside")).alias("outsider")
    )
    return texts.join(broadcast_if_small(members, members.count()), "doc_id")


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Drop members of non-dominant clusters that cannot align with any text in another cluster.

    Such an alignment can only match k-mers that occur in multiple clusters. The other text's length
    is bounded below by both the bucket's shortest text and the similarity threshold.
    """
    with_kmers = texts.withColumn(
        "kmers", make_text_udf(method.labelled_kmers, "array<long>")("text")
    )
    # The arrays are never empty, and a plain explode would evaluate the UDF again to check that.
    kmers = with_kmers.withColumn("size", F.size("kmers")).withColumn(
        "kmer", explode_outer("kmers")
    )
    spans_clusters = (F.min("label") < F.max("label")).alias("in_several")
    shared_kmers = (
        kmers.groupBy("kmer").agg(spans_clusters).filter("in_several").select("kmer")
    )
    # For rows with the same id, use the most permissive bound.
    match_bounds = (
        lookup_join(kmers.filter("outsider"), shared_kmers, ["kmer"], "left_semi")
        .groupBy("doc_id")
        .agg(count("*").alias("matches"), F.min("size").alias("size"))
    )
    min_other_size = greatest("shortest", floor(col("size") * method.threshold))
    may_align = col("matches") >= method.matches_needed(col("size"), min_other_size)
    with_bounds = members.join(match_bounds, "doc_id", "left")
    return materialised(
        with_bounds.filter(col("inside") | may_align).select(members.columns)
    )


def _assign_cross_block_tiles(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign tiles that pair each non-dominant block with every other block in its bucket."""
    in_dominant = col("inside")
    n_other = col("outer")
    n_dominant = col("inner")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / method.block_weight)

    block_counts = (
        members.groupBy("bucket")
        .agg(
            count_blocks(~in_dominant).alias("outer"),
            count_blocks(in_dominant).alias("inner"),
        )
        .filter(n_other > 0)
    )
    # Number the non-dominant blocks first, followed by the dominant cluster's blocks.
    block_id = when(in_dominant, n_other + _block_id(n_dominant)).otherwise(
        _block_id(n_other)
    )
    paired_ids = sequence(
        lit(0), when(in_dominant, n_other).otherwise(n_other + n_dominant) - 1
    )
    tile = xxhash64("bucket", least("own", "partner"), greatest("own", "partner"))
    return (
        lookup_join(members, block_counts, ["bucket"])
        .select("*", block_id.alias("own"), explode(paired_ids).alias("partner"))
        .filter(col("own") != col("partner"))
        .select("doc_id", tile.alias("tile"), "label")
    )


def _block_id(n_blocks: Column) -> Column:
    """Hash a document to a block, salting by bucket so blocks of different buckets overlap."""
    return pmod(xxhash64("doc_id", "bucket"), n_blocks)


def _verified_links(
    seats: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Partition texts by their tiles in ``seats`` and emit edges between aligned texts' labels."""

    def verify_tiles(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, itemgetter(0)):
            _, labels, tile_texts = zip(*dict.fromkeys(members))
            roots = method.unite(labels, tile_texts).tolist()
            yield from {
                (label, root) for label, root in zip(labels, roots) if label != root
            }

    joined = texts.join(broadcast_if_small(seats, seats.count()), "doc_id")
    tiles = (
        joined.select("tile", "label", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_rows(tiles, verify_tiles, "node long, root long")


def _label_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make repeated k-mers distinct by mixing the occurrence number into each hash."""
    ordered = np.sort(kmers)
    if (ordered[1:] != ordered[:-1]).all():
        return kmers
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[np.argsort(kmers, stable=True)] = np.arange(
        len(kmers)
    ) - ordered.searchsorted(ordered)
    return kmers ^ mix64(occurrence)
