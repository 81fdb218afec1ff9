"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

A histogram tracks the number of open windows (bins) at each fill level. Each document is placed at
the level that minimises the sum of squared counts, which keeps a range of gap sizes available for
later documents (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006).

Each task packs its own partition as it reads it, so token ids are never shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from featuretide.llm.batches import (
    Batches,
    rows_to_columns,
    held_by_worker,
    map_batches,
    rebatch_by_text_size,
    to_python_list,
)
from featuretide.llm.bpe import BATCH_BYTES, ID_TYPE, Codec
from featuretide.llm.corpus import text_or_empty
from featuretide.llm.pretokens import read_tokenizer

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` and pack them into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its binary
    ``token_ids``.

    Long documents fill whole sequences first, and the remainder is bin-packed as a single piece.
    At the end of a partition, or once ``max_open`` windows are open, the emptiest windows are split
    to fill the others. Every sequence is therefore full, except the last one in each partition.

    A null or empty text yields only ``end_id``. Duplicate rows and rows with a null id are each
    packed. The output is deterministic for the same input partitions.
    """
    if capacity < 1 or max_open < 2:
        raise ValueError("capacity must be positive and max_open at least 2.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenise_batches(batches: Batches) -> Iterator[Piece]:
        codec = held_by_worker(Codec, tokenizer_broadcast.value)
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            encoded = to_python_list(codec.encode(batch["text"]))
            for doc_id, token_bytes in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.frombuffer(token_bytes + end_token_bytes, ID_TYPE)
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Batches) -> Iterator[Iterable]:
        windows = SumOfSquaresPacker(capacity, max_open).pack(tokenise_batches(batches))
        return rows_to_columns(
            _iter_piece_rows(windows, TaskContext.get().partitionId() << 32)
        )

    return map_batches(
        docs.select("doc_id", text_or_empty()), pack_partition, _PIECES_SCHEMA
    )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        """Return a slice, copied so that an open window does not keep the full array in memory."""
        return self._replace(start=self.start + start, ids=self.ids[start:stop].copy())


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that keeps at most ``max_open`` windows open at a time."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self.levels = np.zeros(capacity + 1, np.int32)
        self._capacity = capacity
        self._max_open = max_open
        self._windows: dict[int, list[Window]] = defaultdict(list)
        self._open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Yield windows as they fill up, followed by the final partial window, if any."""
        for document in documents:
            for start in range(0, len(document.ids), self._capacity):
                yield from self.place(document.part(start, start + self._capacity))
            if self._open >= self._max_open:
                yield from self._top_up()
        yield from self._top_up()
        yield from (window for _, window in self._take_all())

    def best_level(self, size: int) -> int:
        """Return the fill level at which adding ``size`` tokens minimises the sum of squares.

        Level 0 opens a new window. Empty and full windows are excluded from the sum, and ties go
        to the highest level.
        """
        source_counts = self.levels[: self._capacity - size + 1]
        cost_delta = 2 * (self.levels[size:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Window]:
        """Add a piece to a window at the best fill level, and return the window if it is full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        return self._put(level + len(piece.ids), window)

    def _top_up(self) -> Iterator[Window]:
        """Move tokens from the emptiest windows to the fullest until at most one remains open."""
        windows = deque(self._take_all())
        pending: Window = []
        while windows or pending:
            level, window = windows.pop() if windows else (0, [])
            while level < self._capacity and (pending or windows):
                pending = pending or windows.popleft()[1]
                piece = pending.pop()
                free_space = self._capacity - level
                if len(piece.ids) > free_space:
                    pending.append(piece.part(free_space))
                window.append(piece.part(0, free_space))
                level += len(window[-1].ids)
            yield from self._put(level, window)

    def _put(self, level: int, window: Window) -> list[Window]:
        if level == self._capacity:
            return [window]
        self._windows[level].append(window)
        self.levels[level] += 1
        self._open += 1
        return []

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _take_all(self) -> list[tuple[int, Window]]:
        sorted_levels = np.repeat(np.arange(len(self.levels)), self.levels).tolist()
        return [(level, self._take(level)) for level in sorted_levels]


def _iter_piece_rows(
    windows: Iterable[Window], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
