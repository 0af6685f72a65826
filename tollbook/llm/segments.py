"""Split texts into overlapping segments so that identical substrings reach the same partition.

A *window* is a substring of the minimum repeat length. Its *anchor* is the minimum hash of its
shorter substrings, so it depends only on the window's bytes (winnowing; Schleimer, Wilkerson and
Aiken, 2003). A *segment* is a run of consecutive windows with the same anchor. Every window belongs
to exactly one segment, and identical windows belong to segments with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tollbook.llm.arrays import doubling_steps, expand_ranges, find_run_offsets
from tollbook.llm.suffix_array import compute_byte_window_hashes
from tollbook.llm.texts import Texts

_WINDOW_BATCH_SIZE = 1 << 20


class Segments(NamedTuple):
    """Segments identified by text index and byte offset within the batch.

    If `looped` is false, the anchor occurs once in the segment, so it has no duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    looped: np.ndarray


def _reduce_sliding_windows(
    reduce_fn: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    for step in doubling_steps(width):
        values = reduce_fn(values[:-step], values[step:])
    return values


def split_segments(
    texts: Texts, window_bytes: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Segment all texts using anchors of `anchor_bytes`. Segments are shorter than two windows."""
    hashes_per_window = window_bytes - anchor_bytes + 1
    stops = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    for base in range(0, len(texts.data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        data = texts.data[base : base + _WINDOW_BATCH_SIZE + window_bytes - 1]
        hashes = compute_byte_window_hashes(data, anchor_bytes)
        anchors = _reduce_sliding_windows(np.minimum, hashes, hashes_per_window)
        minimizers = hashes[
            hashes
            == _reduce_sliding_windows(
                np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
            )
        ]
        repeated_minimizers = minimizers[1:][minimizers[1:] == minimizers[:-1]]

        text_bounds = np.clip(np.r_[texts.offsets, stops] - base, 0, len(anchors))
        run_offsets = np.union1d(find_run_offsets(anchors), text_bounds) + base
        text_ids = np.searchsorted(texts.offsets, run_offsets[:-1], "right") - 1
        # Drop windows that cross a text boundary, and split runs that are too long.
        segment_counts = np.where(
            run_offsets[:-1] < stops[text_ids],
            -(-np.diff(run_offsets) // hashes_per_window),
            0,
        )
        run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = run_offsets[run_ids] + hashes_per_window * expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        lengths = (
            np.minimum(run_offsets[run_ids + 1] - starts, hashes_per_window)
            + window_bytes
            - 1
        )
        segment_anchors = anchors[starts - base]
        yield Segments(
            text_ids[run_ids],
            starts,
            lengths,
            segment_anchors,
            np.isin(segment_anchors, repeated_minimizers),
        )
