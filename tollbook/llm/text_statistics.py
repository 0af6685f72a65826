"""Character, word and line counts for quality filtering, computed over batches of full texts."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from tollbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    sum_by_sequence,
    compute_window_hashes,
)
from tollbook.llm.texts import Texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\v\f\r",
    "newlines": b"\n",
    "symbols": SYMBOLS.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "non_ascii": range(0xC0, 0x100),
    "continuation_bytes": range(0x80, 0xC0),
    "other_marks": b"",
}


def _compute_byte_counts(texts: Texts) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES) - 1, np.int32)
    for class_id, members in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(members)] = class_id
    bin_ids = (
        offsets_to_sequence_ids(texts.offsets) * len(_CHARACTER_CLASSES)
        + byte_to_class[texts.data]
    )
    counts = np.bincount(bin_ids, minlength=texts.size * len(_CHARACTER_CLASSES))
    return dict(zip(_CHARACTER_CLASSES, counts.reshape(texts.size, -1).T))


def _mark_repeated_windows(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in windows that occur more than once. `hashes` must be salted per text."""
    window_hashes = compute_window_hashes(hashes, REPEAT_WINDOW)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[: len(window_hashes)] = pd.Index(window_hashes).duplicated(keep=False)
    is_repeated[: len(window_hashes)] &= (
        text_ids[: len(window_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    prefix_sums = lengths_to_offsets(is_repeated)
    return (
        prefix_sums[1:]
        > prefix_sums[np.maximum(np.arange(len(hashes)) + 1 - REPEAT_WINDOW, 0)]
    )


def _compute_word_counts(texts: Texts) -> dict[str, np.ndarray]:
    words, offsets = texts.words()
    text_ids = offsets_to_sequence_ids(offsets)
    lengths = np.diff(words.offsets)
    hashes = words.hashes() + mix64(np.arange(texts.size))[text_ids]
    equals_previous = np.zeros(words.size, bool)
    equals_previous[1:] = hashes[1:] == hashes[:-1]
    return {
        "words": np.diff(offsets),
        "short_words": sum_by_sequence(lengths <= 3, offsets),
        "long_words": sum_by_sequence(lengths >= 24, offsets),
        "distinct_words": sum_by_sequence(~pd.Index(hashes).duplicated(), offsets),
        "stutters": sum_by_sequence(equals_previous, offsets),
        "repeat_words": sum_by_sequence(
            _mark_repeated_windows(hashes, text_ids), offsets
        ),
    }


def _compute_line_counts(texts: Texts) -> dict[str, np.ndarray]:
    counts = np.zeros((2, texts.size), np.int64)
    for index, text in enumerate(texts.to_arrow().to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, index] = len(lines), len(lines) - len(set(lines))
    return {"lines": counts[0], "duplicate_lines": counts[1]}


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Return character class, word and line counts for each text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `stutters` counts words
    equal to the previous word, `repeat_words` counts words in an 8-gram that occurs more than once
    in the text, and `duplicate_lines` counts lines equal to an earlier line.
    """
    texts = Texts.of(column)
    counts = (
        _compute_byte_counts(texts)
        | _compute_word_counts(texts)
        | _compute_line_counts(texts)
    )
    counts["characters"] = np.diff(texts.offsets) - counts.pop("continuation_bytes")
    counts["word_characters"] = (
        counts["characters"] - counts["spaces"] - counts["newlines"]
    )
    return counts
