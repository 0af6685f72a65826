"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each page is split into a sequence of text blocks. Each block is encoded as a feature vector of its
tag path and hashed words, and a bidirectional LSTM classifies it as main text or boilerplate using
the whole page as context.
"""

from collections.abc import Iterable, Sequence
from itertools import batched, chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length

from tollbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    sum_by_sequence,
)
from tollbook.llm.html_blocks import CUE_WORDS, PATH_BIT, Block, split_blocks
from tollbook.llm.html_layouts import generate_synthetic_pages
from tollbook.llm.labelled import sample_by_hash
from tollbook.llm.recurrent import Weights, probabilities, train
from tollbook.llm.texts import Texts, map_texts, sanitize_text

_WORD_BUCKETS = 128
_EPOCHS = 8
_MAX_EXAMPLE_BYTES = 100_000
_MAX_EXAMPLE_BLOCKS = 150

_CONTENT = PATH_BIT["cue:content"]
_HEADER = PATH_BIT["cue:header"]
_BOILERPLATE_MASK = (
    sum(PATH_BIT[f"cue:{cue}"] for cue in CUE_WORDS) - _CONTENT - _HEADER
)
_BOILERPLATE_MASK |= PATH_BIT["aside"]


def _compute_word_features(texts: pa.Array) -> np.ndarray:
    words, offsets = Texts.of(pc.utf8_lower(texts)).words()
    flat_indices = offsets_to_sequence_ids(offsets) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).astype(
        np.float32
    )
    return (
        counts.reshape(-1, _WORD_BUCKETS) / np.diff(offsets).astype(np.float32)[:, None]
    )


def _unpack_path_bits(masks: np.ndarray) -> np.ndarray:
    mask_bytes = masks.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(mask_bytes, axis=1, count=len(PATH_BIT), bitorder="little")


def _clear_wrapper_cues(paths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Clear a page's form or sidebar cue if it covers the whole page or the article title."""
    is_title = (paths & PATH_BIT["h1"] > 0) & (paths & _CONTENT > 0)
    for cue_mask in PATH_BIT["cue:form"] | PATH_BIT["form"], PATH_BIT["cue:sidebar"]:
        has_cue = paths & cue_mask > 0
        is_wrapper = (sum_by_sequence(~has_cue, offsets) == 0) | (
            sum_by_sequence(has_cue & is_title, offsets) > 0
        )
        paths = np.where(
            is_wrapper[offsets_to_sequence_ids(offsets)], paths & ~cue_mask, paths
        )
    return paths


def _extract_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per block, and the row offsets of each page."""
    blocks = list(chain.from_iterable(pages))
    offsets = lengths_to_offsets(list(map(len, pages)))
    texts = pa.array([block.text for block in blocks], pa.string())
    paths = _clear_wrapper_cues(
        np.array([block.path for block in blocks], np.int64), offsets
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    page_ids = offsets_to_sequence_ids(offsets)
    parents = np.array([block.parent for block in blocks], np.int64)
    sibling_groups = pd.factorize(parents * len(pages) + page_ids)[0]
    link_densities = np.array([block.link_share for block in blocks])
    content_lengths = np.bincount(
        sibling_groups,
        lengths * (1 - link_densities) * (paths & _BOILERPLATE_MASK == 0),
    )[sibling_groups]
    max_content_lengths = np.ones(len(pages))
    np.maximum.at(max_content_lengths, page_ids, content_lengths)

    def is_outside(container_bit: int) -> np.ndarray:
        is_inside = paths & (container_bit | _BOILERPLATE_MASK) == container_bit
        return (sum_by_sequence(is_inside, offsets) > 0)[page_ids] & ~is_inside

    structural_features = [
        np.ones(len(blocks)),
        paths & _BOILERPLATE_MASK > 0,
        np.log(np.minimum(lengths, 1_000)) / 3 - 1,
        link_densities,
        [block.text[-1] in ".!?" for block in blocks],
        ["©" in block.text for block in blocks],
        is_outside(_CONTENT),
        is_outside(PATH_BIT["article"]),
        np.bincount(sibling_groups, paths & PATH_BIT["h1"] > 0)[sibling_groups] > 0,
        np.diff(sibling_groups, prepend=-1) == 0,
        np.diff(sibling_groups, append=-1) == 0,
        content_lengths / max_content_lengths[page_ids],
    ]
    tags = np.array([PATH_BIT[block.tag] for block in blocks])
    feature_groups = (
        np.column_stack(structural_features),
        _unpack_path_bits(paths),
        _unpack_path_bits(tags),
        _compute_word_features(texts),
    )
    return np.concatenate(feature_groups, axis=1, dtype=np.float32), offsets


def sample_self_labelled_pages(
    pages: DataFrame, max_pages: int = 200
) -> list[tuple[str, str]]:
    """Sample up to `max_pages` (html, main text) examples from pages with an `article` tag.

    Pages of up to 100 KB are sampled by hash. A block is labelled as main text if it is inside an
    article and outside any element marked as boilerplate.
    """
    html = col("html")
    article_pages = pages.where(
        (octet_length(html) <= _MAX_EXAMPLE_BYTES) & html.contains("<article")
    )
    examples = []
    for page, _ in sample_by_hash(
        article_pages.select(sanitize_text("html")), "html", max_pages
    ).collect():
        blocks = split_blocks(page)
        article_bit = PATH_BIT["article"]
        main_lines = [
            block.text
            for block in blocks
            if block.path & (article_bit | _BOILERPLATE_MASK) == article_bit
        ]
        if main_lines and len(blocks) <= _MAX_EXAMPLE_BLOCKS:
            examples.append((page, "\n".join(main_lines)))
    return examples


def fit_block_labeller(
    examples: Iterable[tuple[str, str]] = (), num_synthetic_pages: int = 1_500
) -> Weights:
    """Train the labeller on (html, main text) `examples` plus synthetic pages of varied layouts."""
    sequences = []
    for batch in batched(
        chain(examples, generate_synthetic_pages(num_synthetic_pages)), 100
    ):
        pages = [split_blocks(html) for html, _ in batch]
        features, offsets = _extract_block_features(pages)
        for blocks, page_features, (_, main_text) in zip(
            pages, np.split(features, offsets[1:-1]), batch
        ):
            main_lines = set(main_text.split("\n"))
            if blocks:
                sequences.append(
                    (
                        page_features,
                        np.float32([block.text in main_lines for block in blocks]),
                    )
                )
    return train(sequences, _EPOCHS)


def extract_main_text(
    pages: DataFrame,
    labeller: Weights,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return `passthrough_cols`, the main `text` extracted from `html`, and `n_chars` per page.

    The text contains the page's main blocks in order, one per line, with character references
    decoded and whitespace collapsed. Every block is processed, regardless of page length or nesting
    depth. A null or empty page yields an empty string. Null and duplicate keys pass through as is.
    """

    def extract_batch(html: pa.Array) -> list[list[str]]:
        page_blocks = [split_blocks(page) for page in html.to_pylist()]
        features, offsets = _extract_block_features(page_blocks)
        predictions = np.split(
            probabilities(labeller, features, offsets) >= 0.5, offsets[1:-1]
        )
        main_blocks = map(compress, page_blocks, predictions)
        return [["\n".join(block.text for block in blocks) for blocks in main_blocks]]

    extracted = map_texts(pages, extract_batch, "text string", passthrough_cols, "html")
    return extracted.withColumn("n_chars", length("text").cast("long"))
