"""Noisy-channel decoding of words obfuscated by leetspeak, spacing and repetition.

Each candidate span is converted to a lattice that lists, for every run of identical characters, the
possible decodings and their channel costs. The Viterbi algorithm finds the lowest-cost path under
those costs and a character language model fitted on the corpus. Text with no sign of obfuscation
has only one path and is skipped. Costs are negative natural log probabilities.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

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
from featuretide.llm.words import character_table, code_points, find_letter_runs

NGRAM_ORDER = 5

# Maps digits and symbols to the letters they commonly replace.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between the letters of a spelled-out word.
SEPARATORS = " .-_*"

_SUBSTITUTION_COST = 2.0
_REPETITION_COST = 2.0
_SEPARATION_COST = 1.0
# A literal digit or symbol is rare inside a word but more common between spaces.
_STRAY_SYMBOL_COST = 7.0
_LONE_SYMBOL_COST = 3.0

_BACK_OFF = 0.2
_UNSEEN_PROBABILITY = 1e-3
_SYMBOL_BITS = 12
_BOUNDARY = " "
_CACHE_SIZE = 200_000
# Real words need fewer states than this. Long noise like "1*1*1*" would have hundreds per step.
_BEAM_WIDTH = 48

_LEET_PATTERN = f"[{re.escape(''.join(LEET))}]"
_WORD_CHAR_PATTERN = rf"(?:[^\W_]|{_LEET_PATTERN})"
_SPELLED_OUT_PATTERN = (
    rf"\b\w(?:[{re.escape(SEPARATORS)}]{_WORD_CHAR_PATTERN}(?![^\W_])){{2,}}"
)
_SPELLED_FROM_SYMBOL_PATTERN = (
    rf"(?<!\S.)(?:[{re.escape(SEPARATORS)}]{_WORD_CHAR_PATTERN}(?![^\W_])){{2,}}"
)
_OBFUSCATION_PATTERN = re.compile(
    rf"{_SPELLED_OUT_PATTERN}|{_LEET_PATTERN}(?:{_SPELLED_FROM_SYMBOL_PATTERN}|{_WORD_CHAR_PATTERN}*+)|(\w)\1(?:\1|(\w)\2){_WORD_CHAR_PATTERN}*+"
)


class CharacterModel:
    """Interpolated character 5-gram model over letters and word boundaries.

    Each n-gram is packed into an integer with its first character in the highest bits. Sorting
    makes n-grams with a common prefix adjacent, so cumulative counts also cover shorter n-grams.
    """

    def __init__(self, ngrams: np.ndarray, cumulative_counts: np.ndarray) -> None:
        self._grams = memoryview(ngrams)
        self._totals = memoryview(cumulative_counts)
        self._probabilities = BoundedCache(self._probability, _CACHE_SIZE)

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise the n-grams and their cumulative counts."""
        return self._grams.tobytes(), self._totals.tobytes()

    def cost(self, context: str, character: str) -> float:
        """Return the cost of a letter or end-of-word space given up to four context characters."""
        return -math.log(self._probabilities[context + character])

    def count(self, ngram: str) -> int:
        """Count occurrences of an n-gram of up to five characters in space-padded words."""
        packed = 0
        for code_point in map(ord, ngram):
            packed = packed << _SYMBOL_BITS | _encode_code_points(code_point)
        padding_bits = _SYMBOL_BITS * (NGRAM_ORDER - len(ngram))
        start = bisect_left(self._grams, packed << padding_bits)
        stop = bisect_left(self._grams, packed + 1 << padding_bits, start)
        return self._totals[stop] - self._totals[start]

    def _probability(self, ngram: str) -> float:
        """Return the probability of an n-gram's last character given the preceding ones."""
        backoff_prob = (
            self._probabilities[ngram[1:]] if len(ngram) > 1 else _UNSEEN_PROBABILITY
        )
        context_count = self.count(ngram[:-1])
        return (
            _BACK_OFF * backoff_prob
            + (1 - _BACK_OFF) * self.count(ngram) / context_count
            if context_count
            else backoff_prob
        )


def fit_character_model(docs: DataFrame, *, max_grams: int = 500_000) -> CharacterModel:
    """Fit a model on the corpus's most frequent character n-grams, using 16 bytes per n-gram."""

    def count_partition_ngrams(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, 2 << 20):
            yield _count_ngrams(batch["text"])

    counts = (
        map_batches(
            docs.select(text_or_empty()), count_partition_ngrams, "gram long, uses long"
        )
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "gram")
        .limit(max_grams)
        .toArrow()
        .sort_by("gram")
    )
    return CharacterModel(
        counts["gram"].to_numpy(), np.append(0, np.cumsum(counts["uses"]))
    )


def deobfuscate_documents(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` (lowercase, never null) for each row."""
    return docs.select("doc_id", deobfuscate_text(model).alias("text"))


def deobfuscate_text(model: CharacterModel) -> Column:
    """Return the deobfuscated ``text`` column, as in :func:`deobfuscate_documents`."""
    broadcast_deobfuscator = SparkSession.active().sparkContext.broadcast(
        Deobfuscator(model)
    )
    return make_text_udf(
        lambda texts: broadcast_deobfuscator.value.restore_all(texts), "string"
    )(text_or_empty())


class Deobfuscator:
    """Decodes text using a character model. Copies on the same worker share their caches."""

    def __init__(self, model: CharacterModel) -> None:
        self._model = model
        self._steps = BoundedCache(
            self._step, _CACHE_SIZE, lambda transition: len(transition[1])
        )
        self._decoded = BoundedCache(
            self._decode, _CACHE_SIZE, lambda observation: len(observation[1])
        )

    def __reduce__(self) -> tuple:
        return held_by_worker, (_load_deobfuscator, *self._model.to_bytes())

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated form of a lowercase text."""
        parts, last_end = [], 0
        for position in _find_candidate_starts(text):
            if position >= last_end and (
                match := _OBFUSCATION_PATTERN.match(text, position)
            ):
                observation = (
                    text[max(0, position - NGRAM_ORDER + 1) : position],
                    match[0],
                )
                parts += text[last_end:position], self._decoded[observation]
                last_end = match.end()
        return "".join(parts) + text[last_end:]

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate an array of non-null texts."""
        return pa.array(
            map(self.restore, to_python_list(pc.utf8_lower(texts))), pa.string()
        )

    def _decode(self, observation: tuple[str, str]) -> str:
        """Run Viterbi decoding on a span. Each state is a suffix of the word decoded so far."""
        prefix, span = observation
        _, context = self._steps[_BOUNDARY, prefix]
        if context == _BOUNDARY and not any(map(str.isalpha, span)):
            return span

        paths: dict[str, tuple[float, tuple | None]] = {context: (0.0, None)}
        for arcs in build_lattice(span):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for state, (path_cost, backpointer) in paths.items():
                for segment, channel_cost in arcs:
                    model_cost, next_state = self._steps[state, segment]
                    total_cost = path_cost + channel_cost + model_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (segment, backpointer)
            paths = next_paths
            if len(paths) > _BEAM_WIDTH:
                paths = dict(
                    sorted(paths.items(), key=lambda path: path[1][0])[:_BEAM_WIDTH]
                )

        best_state = min(
            paths, key=lambda state: paths[state][0] + self._steps[state, _BOUNDARY][0]
        )
        segments, backpointer = [], paths[best_state][1]
        while backpointer:
            segment, backpointer = backpointer
            segments.append(segment)
        return "".join(reversed(segments))

    def _step(self, transition: tuple[str, str]) -> tuple[float, str]:
        """Return the model cost and next state for a ``(state, segment)`` transition."""
        (state, segment), cost = transition, 0.0
        for character in segment:
            if character.isalpha():
                cost += self._model.cost(state, character)
                state = (state + character)[1 - NGRAM_ORDER :]
            elif state != _BOUNDARY:
                cost += self._model.cost(state, _BOUNDARY)
                state = _BOUNDARY
        return cost, state


def _load_deobfuscator(*arrays: bytes) -> Deobfuscator:
    return Deobfuscator(
        CharacterModel(*(np.frombuffer(array, np.int64) for array in arrays))
    )


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and channel costs for each run of identical characters."""
    word_end = len(
        span.rstrip("".join(symbol for symbol in LEET if not symbol.isdigit()))
    )
    padded = f" {span} "
    has_spaces = " " in span
    position = 0
    for character, run in groupby(span):
        run_length = sum(1 for _ in run)
        arcs = []
        if character.isalpha():
            letters, substitution_cost = character, 0.0
        else:
            letters = LEET.get(character, "")
            substitution_cost = _SUBSTITUTION_COST
            is_standalone = (
                has_spaces
                and padded[position] == padded[position + run_length + 1] == " "
            )
            is_punctuation = character in " .-_" or position >= word_end
            literal_cost = _LONE_SYMBOL_COST if is_standalone else _STRAY_SYMBOL_COST
            arcs.append(
                (character * run_length, 0.0 if is_punctuation else literal_cost)
            )
            if character in SEPARATORS:
                arcs.append(("", _SEPARATION_COST))
        for letter in letters:
            for repeats in range(1, min(run_length, 2 if substitution_cost else 3) + 1):
                arcs.append(
                    (
                        letter * repeats,
                        substitution_cost + _REPETITION_COST * (repeats < run_length),
                    )
                )
        position += run_length
        yield arcs


def _find_candidate_starts(text: str) -> list[int]:
    """Return a superset of the start offsets of obfuscated spans, as a fast prefilter."""
    points = code_points(f"\n{text}\n\0\n")
    length = len(text)
    first, second, third, fourth = (
        points[offset : offset + length] for offset in range(1, 5)
    )
    is_separator = character_table(_is_separator).take(points)
    is_spelled_out = (
        is_separator[2:-2]
        & is_separator[4:]
        & ~character_table(str.isalnum).take(points[:length])
    )
    is_repeated = (first == second) & ((third == first) | (third == fourth))
    return np.flatnonzero(
        character_table(_is_leet).take(first) | is_spelled_out | is_repeated
    ).tolist()


def _is_separator(character: str) -> bool:
    return character in SEPARATORS


def _is_leet(character: str) -> bool:
    return character in LEET


def _encode_code_points(points):
    """Encode one or more code points in 12 bits each. Values from 2048 up share the upper half."""
    half_range = 1 << _SYMBOL_BITS - 1
    return points % half_range + (points >= half_range) * half_range


def _count_ngrams(texts: pa.Array) -> list[pa.Array]:
    """Return the packed n-grams that start in a word or at its leading space, and their counts."""
    words, word_counts = (
        find_letter_runs(pc.utf8_lower(texts)).to_arrow().value_counts().flatten()
    )
    joined_words = (
        b" ".join([b"", *to_python_list(words), b""]).decode() + "\0" * NGRAM_ORDER
    )
    symbols = _encode_code_points(code_points(joined_words).astype(np.int64))
    num_ngrams = len(symbols) - NGRAM_ORDER - 1
    ngrams = symbols[:num_ngrams].copy()
    within_word = np.ones(num_ngrams, bool)
    for offset in range(1, NGRAM_ORDER):
        next_symbols = symbols[offset : offset + num_ngrams]
        ngrams = ngrams << _SYMBOL_BITS | next_symbols * within_word
        within_word &= next_symbols != ord(_BOUNDARY)
    weights = word_counts.to_numpy()[
        np.cumsum(symbols[:num_ngrams] == ord(_BOUNDARY)) - 1
    ]
    table = pa.table({"gram": ngrams, "uses": weights})
    totals = table.group_by("gram", use_threads=False).aggregate([("uses", "sum")])
    return [totals[name].combine_chunks() for name in ("gram", "uses_sum")]
