"""Find maximal repeats in a small batch of texts using an enhanced suffix array.

Suffixes with a common prefix form an LCP interval of the suffix array. These intervals nest into a
tree, which is traversed bottom-up in a single stack-based pass (Abouelhoda, Kurtz and Ohlebusch,
2004). An interval's prefix cannot be extended to the right. It is a *maximal repeat* if it also
cannot be extended to the left, because its occurrences are preceded by different bytes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tollbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    compute_window_hashes,
)
from tollbook.llm.texts import Texts

# Sentinel for a set of suffixes with no common preceding byte (left-diverse).
_DIVERSE = -1


def compute_byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes."""
    return compute_window_hashes(mix64(np.arange(256)).take(data), width)


def _find_candidate_suffixes(
    texts: Texts, has_duplicates: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and preceding byte of each suffix that may begin a maximal repeat.

    Suffixes with the same first `min_length` bytes form a subtree. A subtree with a single leaf, or
    whose leaves all have the same preceding byte, contains no maximal repeat and is pruned.
    """
    counts = np.maximum(np.diff(texts.offsets) - min_length + 1, 0)
    starts = expand_ranges(texts.offsets[:-1], counts)
    ends = np.repeat(texts.offsets[1:], counts)
    prev_bytes = texts.data[starts - 1].astype(np.int16)
    prev_bytes[lengths_to_offsets(counts)[:-1][counts > 0]] = _DIVERSE
    leaf_counts = np.repeat(1 + has_duplicates, counts)
    subtree_ids, unique_hashes = pd.factorize(
        compute_byte_window_hashes(texts.data, min_length)[starts]
    )
    reference_bytes = np.zeros(len(unique_hashes), np.int16)
    reference_bytes[subtree_ids] = prev_bytes
    is_diverse = (prev_bytes != reference_bytes[subtree_ids]) | (prev_bytes == _DIVERSE)
    is_candidate = (np.bincount(subtree_ids, is_diverse) > 0) & (
        np.bincount(subtree_ids, leaf_counts) > 1
    )
    indices = np.repeat(np.arange(len(starts)), leaf_counts * is_candidate[subtree_ids])
    return starts[indices], ends[indices], prev_bytes[indices]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_left_diverse_intervals(
    lcp_array: Sequence[int], prev_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, start rank, end rank) for each left-diverse interval, in post-order.

    `lcp_array` holds the longest common prefix length, in bytes, of each suffix and the next.
    """
    stack = [(0, 0, _DIVERSE)]
    for rank, (depth, prev_byte) in enumerate(zip(lcp_array, prev_bytes)):
        start_rank = rank
        while stack and stack[-1][0] >= depth:
            length, start_rank, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else _DIVERSE
            if length > depth and prev_byte == _DIVERSE:
                yield length, start_rank, rank + 1
        stack.append((depth, start_rank, prev_byte))


def find_maximal_repeats(
    texts: Texts, has_duplicates: np.ndarray, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and all start offsets of each maximal repeat of at least `min_length` bytes.

    Repeats never cross text boundaries. A text flagged in `has_duplicates` counts twice, and its
    start offsets are listed twice.
    """
    starts, ends, prev_bytes = _find_candidate_suffixes(
        texts, has_duplicates, min_length
    )
    content = texts.data.tobytes()
    suffixes = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        _common_prefix_length(suffixes[i], suffixes[j]) for i, j in pairwise(order)
    ]
    suffix_array = starts[order]
    for length, start_rank, end_rank in _iter_left_diverse_intervals(
        [*lcp_array, 0], prev_bytes[order].tolist()
    ):
        if length >= min_length:
            yield length, suffix_array[start_rank:end_rank]
