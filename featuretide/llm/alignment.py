"""Banded alignment of two sequences using insertions and deletions."""

import numpy as np


def has_common_subsequence(first: np.ndarray, second: np.ndarray, min_len: int) -> bool:
    """Return whether a common subsequence of at least ``min_len`` exists. The check is exact."""
    first, second = first[np.isin(first, second)], second[np.isin(second, first)]
    # Trim the common prefix and suffix, which are always part of an optimal alignment.
    for _ in range(2):
        shorter_len = min(len(first), len(second))
        n_common = int(
            np.append(first[:shorter_len] != second[:shorter_len], True).argmax()
        )
        first = first[n_common:][::-1]
        second = second[n_common:][::-1]
        min_len = min_len - n_common
    if min_len <= 0:
        return True
    if min_len > min(len(first), len(second)):
        return False
    return _banded_lcs_length(first.tolist(), second.tolist(), min_len) >= min_len


def _banded_lcs_length(rows: list[int], columns: list[int], min_len: int) -> int:
    """Return the LCS length within the diagonals an alignment with ``min_len`` matches can use.

    Each row of the band is an integer bit vector, where a zero marks a column at which the LCS
    length increases (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    lower_width = len(rows) - min_len
    upper_width = len(columns) - min_len
    width = lower_width + upper_width + 1
    # Bitmasks of the columns where each element occurs, in blocks as wide as the band.
    blocks: list[dict[int, int]] = [{}, {}]

    def build_block(block_index: int) -> dict[int, int]:
        masks: dict[int, int] = {}
        start = block_index * width - lower_width
        for column in range(max(start, 0), min(start + width, len(columns))):
            masks[columns[column]] = masks.get(columns[column], 0) | 1 << column - start
        return masks

    band = full_mask = (1 << width) - 1
    prefix_matches = 0
    for row, element in enumerate(rows):
        block_index, shift = divmod(row, width)
        if shift == 0:
            blocks = [
                blocks[1] if block_index else build_block(0),
                build_block(block_index + 1),
            ]
        match_mask = (
            blocks[0].get(element, 0) >> shift
            | blocks[1].get(element, 0) << width - shift
        )
        matched_bits = band & match_mask
        band = ((band + matched_bits) | (band - matched_bits)) & full_mask
        prefix_matches += 1 - (band & 1)
        band = band >> 1 | 1 << width - 1
    return prefix_matches + width - band.bit_count()
