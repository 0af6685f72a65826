"""Build a lattice of all vocabulary piece matches in a text using a suffix array."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tollbook.llm.arrays import (
    doubling_steps,
    offsets_to_sequence_ids,
    expand_ranges,
    find_run_offsets,
)

_MAX_UNICODE_CHAR = "\U0010ffff"


class Edges(NamedTuple):
    """Lattice edges: piece IDs with their start (inclusive) and end (exclusive) character offsets."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Edges":
        """Return the edges selected by a boolean mask, index array or slice."""
        return Edges(*(column[indexer] for column in self))


def _build_suffix_array(code_points: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return suffix offsets sorted by the first `prefix_length` characters, via prefix doubling."""
    ranks = code_points.astype(np.int64)
    order = np.argsort(ranks)
    for step in doubling_steps(prefix_length):
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        order = np.argsort(keys)
        # Reserve rank zero for prefixes that equal the zero padding after the text.
        ranks[order] = offsets_to_sequence_ids(find_run_offsets(keys[order])) + (
            keys[order[0]] > 0
        )
    return order


class PieceMatcher:
    """Finds all occurrences of all vocabulary pieces with two binary searches per piece."""

    def __init__(self, pieces: Sequence[str], ids: Sequence[int]):
        self._depth = max(map(len, pieces))
        self._lowest, self._ids = map(np.array, zip(*sorted(zip(pieces, ids))))
        self._lengths = np.array([len(piece) for piece in sorted(pieces)])
        padded = [
            piece.ljust(self._depth, _MAX_UNICODE_CHAR) for piece in sorted(pieces)
        ]
        self._highest = np.array(padded)

    def edges(self, code_points: np.ndarray, offsets: np.ndarray) -> Edges:
        """Return the matches in concatenated texts, excluding those that cross a text boundary."""
        suffix_array = _build_suffix_array(code_points, self._depth)
        padded = np.pad(code_points, (0, self._depth))
        prefixes = np.ndarray(
            len(code_points), f"<U{self._depth}", padded, strides=padded.strides
        )
        lower_bounds = np.searchsorted(prefixes, self._lowest, "left", suffix_array)
        counts = (
            np.searchsorted(prefixes, self._highest, "right", suffix_array)
            - lower_bounds
        )
        starts = suffix_array[expand_ranges(lower_bounds, counts)]
        matches = Edges(
            starts, starts + self._lengths.repeat(counts), self._ids.repeat(counts)
        )
        return matches.select(
            matches.ends <= offsets[offsets_to_sequence_ids(offsets)[starts] + 1]
        )
