"""Vectorised word splitting and hashing for text batches, without a Python object per word."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a batch of texts. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of spans from each span (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def to_arrow(
        self, selection: np.ndarray | slice = slice(None)
    ) -> pa.LargeBinaryArray:
        """Return the selected spans (all by default) as an Arrow binary array."""
        edges = np.append(
            np.column_stack([self.starts[selection], self.ends[selection]]),
            len(self.data),
        )
        return from_byte_buffers(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    def eight_bytes(
        self, offset: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Read a uint64 at ``offset`` (at most 24) in each span, zero-padded past the span's end."""
        n_bytes = np.clip(self.sizes[selection] - offset, 0, 8)
        return (
            self._unaligned[self.starts[selection] + offset] & _LOW_BYTE_MASKS[n_bytes]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        hashes = mix64(
            self.eight_bytes(0) + self.sizes.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in (8, 16, 24):
            hashes[pending] = mix64(hashes[pending] ^ self.eight_bytes(offset, pending))
            pending = pending[self.sizes[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    @cached_property
    def _unaligned(self) -> np.ndarray:
        padded = np.append(self.data, np.zeros(32, np.uint8))
        return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets: each text's start, then the final end."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def classify_bytes(
    data: np.ndarray, classify: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each UTF-8 byte with the result of ``classify`` for its code point."""
    classes = classify(code_points(str(data, "utf-8")))
    if len(classes) == len(data):
        return classes
    return classes.take(np.cumsum(is_utf8_start_byte(data), dtype=np.int32) - 1)


@cache
def character_table(test: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table of a predicate such as ``str.isalpha`` over all code points."""
    return np.fromiter(map(test, map(chr, range(sys.maxunicode + 1))), bool)


def split_words(texts: pa.Array) -> ByteSpans:
    """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and CR."""
    data, offsets = to_byte_buffers(texts)
    return _runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def find_letter_runs(texts: pa.Array) -> ByteSpans:
    """Return the spans of consecutive letters."""
    data, offsets = to_byte_buffers(texts)
    return _runs(data, offsets, classify_bytes(data, character_table(str.isalpha).take))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` hashes at each position, truncated at the end of the array."""
    ngrams = hashes.copy()
    for offset in range(1, min(size, len(hashes))):
        ngrams[:-offset] *= _HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def range_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive bounds. An empty range sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def _runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> ByteSpans:
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return ByteSpans(data, starts, ends, np.searchsorted(starts, offsets))
