"""Load tokenizer files and split texts into the pre-tokens that BPE encodes independently.

Two byte-level BPE configurations from the ``tokenizers`` library are supported: one keeps a leading
space on each word, and the other lowercases, drops whitespace and adds an end-of-word suffix.
Both split on character class boundaries, which this module vectorises over whole batches.
"""

import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers, pre_tokenizers

from featuretide.llm.batches import to_python_list
from featuretide.llm.words import (
    ByteSpans,
    to_byte_buffers,
    classify_bytes,
    is_utf8_start_byte,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CODE_POINT = {byte: byte for byte in _PRINTABLE} | dict(
    zip(_UNPRINTABLE, range(256, 512))
)

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Expected normaliser and pre-tokenizer steps for the two supported configurations.
_LEADING_SPACE_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_UNKNOWN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# Latin letters and common punctuation are already NFC and lowercase alike in all Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff\u2010-\u2027]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON, raising ``ValueError`` for unsupported configurations."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    steps = _steps(spec["normalizer"]) + _steps(spec["pre_tokenizer"])
    expected_steps = (
        _WORD_END_STEPS if model.get("end_of_word_suffix") else _LEADING_SPACE_STEPS
    )
    unsupported_flags = ("normalized", "single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or len(steps) != len(expected_steps)
        or any(step != step | expected for step, expected in zip(steps, expected_steps))
    ):
        raise ValueError(
            f"{path} is not one of the supported kinds of byte-level BPE tokenizer."
        )
    return tokenizer_json


class PreTokenizer:
    """Normalises and splits texts as the tokenizer does. Special tokens are never split."""

    def __init__(self, spec: dict) -> None:
        added_tokens = spec["added_tokens"]
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(
            map(bytes.decode, self.special_ids), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks_word_ends = bool(spec["model"].get("end_of_word_suffix"))
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._classes = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> ByteSpans:
        """Split texts into pre-tokens. The input must not contain nulls."""
        segments = []
        special_indices = []
        text_bounds = [0]
        for text in to_python_list(texts):
            parts = self._special.split(text)
            if self._marks_word_ends:
                parts[::2] = map(self._normalise, parts[::2])
            special_indices.extend(
                range(len(segments) + 1, len(segments) + len(parts), 2)
            )
            segments.extend(parts)
            text_bounds.append(len(segments))

        data, offsets = to_byte_buffers(pa.array(segments, pa.large_string()))
        classes = classify_bytes(data, self._classify)
        split_mask = self._cuts(data, classes, offsets)
        for index in special_indices:
            split_mask[offsets[index] + 1 : offsets[index + 1]] = False
            classes[offsets[index]] = _OTHER
        boundaries = np.flatnonzero(split_mask)
        starts, ends = boundaries[:-1], boundaries[1:]
        if self._marks_word_ends:
            non_space = np.flatnonzero(classes[starts] != _SPACE)
            starts, ends = starts[non_space], ends[non_space]
        return ByteSpans(
            data, starts, ends, np.searchsorted(starts, offsets[text_bounds])
        )

    def _normalise(self, text: str) -> str:
        if text.isascii() or not _NON_LATIN_PATTERN.search(text):
            return text.lower()
        return self._normalizer.normalize_str(text)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, using ``tokenizers`` on cache misses to match its Unicode version."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        uncached = np.unique(code_points[classes == _UNKNOWN])
        self._classes[uncached] = _OTHER
        for char_class, pattern in _CLASS_PATTERNS.items():
            matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
            matches = matcher.pre_tokenize_str("".join(map(chr, uncached)))
            self._classes[[ord(char) for match, _ in matches for char in match]] = (
                char_class
            )
        return self._classes.take(code_points)

    def _cuts(
        self, data: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, plus a trailing True sentinel."""
        is_segment_start = np.zeros(len(data) + 1, bool)
        is_segment_start[offsets] = True
        split_mask = is_segment_start.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        if self._marks_word_ends:
            split_mask[:-1] |= (classes == _NUMBER) & is_utf8_start_byte(data)
        else:
            _split_last_whitespace(
                split_mask, is_segment_start, data, classes == _SPACE
            )
        _join_contractions(split_mask, is_segment_start, data)
        return split_mask


def _split_last_whitespace(
    split_mask: np.ndarray,
    is_segment_start: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach it to the word if a space."""
    positions = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_segment_start[1:-1])
    split_mask[positions + 1] = data[positions] != 0x20
    while not (is_char_start := is_utf8_start_byte(data[positions])).all():
        positions -= ~is_char_start
    split_mask[positions] = True


def _join_contractions(
    split_mask: np.ndarray, is_segment_start: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_segment_start[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        split_mask[positions + 1] = False
        split_mask[positions + 1 + len(suffix)] = True


def _steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]
