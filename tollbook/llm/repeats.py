"""Find and remove long duplicate substrings in a corpus.

The corpus's suffix array is built in shards. Texts are split into segments (see `segments`), which
are partitioned by anchor. Each shard's interval tree yields the maximal repeats of its segments and
all their occurrences (see `suffix_array`). Three optimizations limit shard count and size:

- Segments are first compared by hash, without their bytes. An anchor with one segment has no
  repeat, and an anchor whose segments are all identical has that segment as its only repeat.
- Identical segments are deduplicated before their text is fetched.
- A skewed anchor that still has too many segments is searched recursively with longer anchors. The
  longest anchor is the full window, which leaves one distinct segment per anchor.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    left,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tollbook.functions.values import bisect
from tollbook.llm.arrays import find_run_offsets
from tollbook.llm.segments import split_segments
from tollbook.llm.staging import staged
from tollbook.llm.suffix_array import find_maximal_repeats
from tollbook.llm.texts import Texts, split_batches_by_size, get_fields_ddl, map_batches
from tollbook.operators.relational import skew_join, union_all, with_column_once
from tollbook.scratch import materialize, materialize_measured

MIN_BYTES, PASSAGE_WORDS = 400, 50
_MAX_ANCHOR_SEGMENTS = 512

_Repeats = Iterable[tuple[int, np.ndarray]]


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    hashes = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds)
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _iter_occurrences(shard: Texts, repeats: _Repeats) -> Iterator[tuple]:
    """Yield the start offsets, lengths and group ids of each repeat's occurrences."""
    for length, starts in repeats:
        starts = np.unique(starts)
        group_id = _compute_fingerprints(shard.data, starts[:1], length)
        yield starts, np.full(len(starts), length), np.repeat(group_id, len(starts))


def _iter_covered_runs(shard: Texts, repeats: _Repeats) -> Iterator[tuple]:
    """Merge overlapping occurrences, but not adjacent ones, which may be in different segments."""
    max_lengths = np.zeros(len(shard.data), np.int64)
    for length, starts in repeats:
        max_lengths[starts] = np.maximum(max_lengths[starts], length)
    starts = np.flatnonzero(max_lengths)
    if len(starts):
        ends = np.maximum.accumulate(starts + max_lengths[starts])
        is_boundary = np.r_[True, starts[1:] >= ends[:-1], True]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        yield starts, ends - starts, np.zeros_like(starts)


def _build_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_size(batches):
            batch_texts = Texts.of(batch["text"])
            for segments in split_segments(batch_texts, window_bytes, anchor_bytes):
                yield (
                    *batch.select(["source", "copied"]).take(segments.texts).columns,
                    segments.starts - batch_texts.offsets[segments.texts],
                    segments.lengths,
                    segments.anchors.view(np.int64),
                    _compute_fingerprints(
                        batch_texts.data, segments.starts, segments.lengths
                    ),
                    segments.looped,
                )

    fields = "start int, length int, anchor long, variant long, looped boolean"
    return map_batches(
        texts, segment_batches, f"{get_fields_ddl(texts, 'source', 'copied')}, {fields}"
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches, without splitting any anchor."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches):
        batch = pa.concat_batches([*pending, batch])
        last_anchor_start = find_run_offsets(batch["anchor"].to_numpy())[-2]
        pending = [batch.slice(last_anchor_start)]
        if last_anchor_start:
            yield batch.slice(0, last_anchor_start)
    yield from pending


def _scan(segments: DataFrame, window_bytes: int, merge: bool) -> DataFrame:
    iter_spans = _iter_covered_runs if merge else _iter_occurrences

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _rebatch_by_anchor(batches):
            shard = Texts.of(batch["text"])
            has_duplicates = batch["copied"].to_numpy(zero_copy_only=False)
            for starts, lengths, groups in iter_spans(
                shard, find_maximal_repeats(shard, has_duplicates, window_bytes)
            ):
                segment_ids = np.searchsorted(shard.offsets, starts, "right") - 1
                keys = batch.select(["anchor", "variant"]).take(segment_ids).columns
                yield *keys, starts - shard.offsets[segment_ids], lengths, groups

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    fields = "anchor long, variant long, start int, length int, group long"
    return map_batches(partitioned, scan, fields)


def _fetch_segment_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Deduplicate segments and add their `text` and distinct segment count per anchor (`crowd`)."""
    distinct_segments = segments.groupBy("anchor", "variant").agg(
        F.min(struct("source", "start", "length")).alias("place"),
        expr("count(*) > 1 OR bool_or(copied) AS copied"),
    )
    anchor_counts = distinct_segments.groupBy("anchor").agg(count("*").alias("crowd"))
    segment_struct = struct(
        "anchor", "variant", "copied", "crowd", "place.start", "place.length"
    )
    by_source = skew_join(distinct_segments, anchor_counts, ["anchor"]).groupBy(
        "place.source"
    )
    extract_expr = """inline(transform(wanted, one -> struct(
        one.anchor, one.variant, one.copied, one.crowd, substr(text, one.start + 1, one.length)
    ))) AS (anchor, variant, copied, crowd, text)"""
    segment_lists = by_source.agg(collect_list(segment_struct).alias("wanted"))
    return texts.join(segment_lists, "source").selectExpr(extract_expr)


def _with_run_ids(df: DataFrame, *keys: str) -> DataFrame:
    """Assign a shared `run` id to overlapping or adjacent ranges with the same `keys`."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "length")
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.max(col("start") + col("length")).over(preceding_rows)
    flagged = df.withColumn("apart", col("start") > prev_max_end)
    return flagged.withColumn("run", count_if("apart").over(window_spec))


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    runs = _with_run_ids(occurrences, "source").groupBy("source", "run")
    bounds = runs.agg(F.min("start").alias("start"), expr("max(start + length) AS end"))
    return bounds.selectExpr("source", "start", "end - start AS length", "0L AS group")


def _find_occurrences(
    texts: DataFrame,
    window_bytes: int,
    anchor_sizes: Sequence[int],
    max_crowd: int,
    merge: bool,
) -> DataFrame:
    """Find repeats in (`source`, `copied`, `text`) rows, as (`source`, `start`, `length`, `group`).

    With `merge`, return only the maximal runs that the repeats cover. `group` is then a placeholder.
    """
    segments = materialize(_build_segments(texts, window_bytes, anchor_sizes[0]))
    anchor_stats = segments.groupBy("anchor").agg(
        expr("count(*) > 1 OR bool_or(copied OR looped) AS repeated"),
        expr("min(variant) != max(variant) OR bool_or(looped) AS varied"),
    )
    # Materialize separately so these shuffle files are freed before the join writes its own.
    repeated_anchors = materialize(anchor_stats.filter("repeated"))
    segments = materialize(skew_join(segments, repeated_anchors, ["anchor"]))
    segment_texts, peak_count = materialize_measured(
        _fetch_segment_texts(texts, segments.filter("varied")), F.max("crowd")
    )

    if len(anchor_sizes) > 1 and (peak_count or 0) > max_crowd:
        skewed_segments = segment_texts.filter(col("crowd") > max_crowd)
        skewed_texts = skewed_segments.selectExpr(
            "struct(anchor, variant) AS source", "copied", "text"
        )
        skewed_matches = _find_occurrences(
            skewed_texts, window_bytes, anchor_sizes[1:], max_crowd, merge
        )
        matches = _scan(
            segment_texts.filter(col("crowd") <= max_crowd), window_bytes, merge
        )
        matches = matches.unionByName(
            skewed_matches.select("source.*", "start", "length", "group")
        )
    else:
        matches = _scan(segment_texts, window_bytes, merge)

    segment_offsets = segments.filter("varied").selectExpr(
        "anchor", "variant", "source", "start AS base"
    )
    inner_matches = skew_join(segment_offsets, matches, ["anchor", "variant"])
    full_matches = segments.filter("NOT varied").selectExpr(
        "source", "start", "length", "variant AS group"
    )
    occurrences = full_matches.union(
        inner_matches.selectExpr("source", "base + start", "length", "group")
    )
    return _merge_occurrences(occurrences) if merge else occurrences


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _build_source_key() -> Column:
    """Build a join key that distinguishes texts even when ids are null or duplicated."""
    return struct("doc_id", xxhash64(_text_as_binary()).alias("text_hash")).alias(
        "source"
    )


def _search_repeats(
    docs: DataFrame, window_bytes: int, max_crowd: int, merge: bool
) -> DataFrame:
    texts = docs.select(
        _build_source_key(), lit(False).alias("copied"), _text_as_binary().alias("text")
    )
    anchor_sizes = sorted(
        {-(-window_bytes // 4), window_bytes - window_bytes // 8, window_bytes}
    )
    eligible_texts = texts.filter(F.length("text") >= window_bytes)
    return _find_occurrences(
        eligible_texts, window_bytes, anchor_sizes, max_crowd, merge
    )


def _merge_chained_groups(occurrences: DataFrame) -> DataFrame:
    """Merge groups that overlap or are adjacent at every occurrence."""
    first_occurrences = occurrences.groupBy("group").agg(
        F.min(struct("source", "start", "length")).alias("first")
    )
    # Overlapping groups can merge if their occurrences have the same offsets relative to the first.
    layout_hash = bit_xor(xxhash64("source", col("start") - col("first.start"))).alias(
        "layout"
    )
    groups = skew_join(occurrences, first_occurrences, ["group"]).groupBy(
        "group", "first"
    )
    chains = _with_run_ids(
        groups.agg(layout_hash).select("*", "first.*"), "layout", "source"
    )
    merged_groups = chains.groupBy("layout", "source", "run").agg(
        F.min(struct("start", "group"))["group"].alias("group"),
        expr("max(start + length) - min(start) AS length"),
    )
    return skew_join(
        occurrences.drop("length"), merged_groups.select("group", "length"), ["group"]
    )


def _count_common_prefix_bytes(hex_expr: str, limit: int) -> Column:
    """Return the common prefix length in bytes, up to `limit`, of a group's hex-encoded values."""
    min_value = F.min(expr(hex_expr))
    max_value = F.max(expr(hex_expr))

    def has_common_prefix(byte_count: Column) -> Column:
        is_equal = left(min_value, 2 * byte_count) == left(max_value, 2 * byte_count)
        return is_equal & (F.length(min_value) >= 2 * byte_count)

    return bisect(sequence(lit(1), lit(limit)), limit, has_common_prefix)


def _extend_repeats(docs: DataFrame, occurrences: DataFrame, step: int) -> DataFrame:
    """Extend each group left and right, across segment boundaries, until its occurrences differ."""
    texts = docs.select(_build_source_key(), _text_as_binary().alias("text"))
    completed = []
    while True:
        lookback = f"least(start, {step})"
        left_context = f"reverse(hex(substr(text, start - {lookback} + 1, {lookback})))"
        right_context = f"hex(substr(text, start + length + 1, {step}))"
        extensions = (
            texts.join(occurrences, "source")
            .groupBy("group")
            .agg(
                _count_common_prefix_bytes(left_context, step).alias("left"),
                _count_common_prefix_bytes(right_context, step).alias("right"),
            )
        )
        extended = skew_join(occurrences, extensions, ["group"]).selectExpr(
            "group",
            "source",
            "start - left AS start",
            "length + left + right AS length",
            f"{step} IN (left, right) AS open",
        )
        extended, open_count = materialize_measured(extended, count_if("open"))
        completed.append(extended.filter("NOT open"))
        if not open_count:
            return union_all(completed)
        occurrences = extended.filter("open").drop("open")
        step = 2 * step


@staged
def repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_crowd: int = _MAX_ANCHOR_SEGMENTS
) -> DataFrame:
    """Return maximal repeat occurrences as (`group_id`, `length`, `occurrences`, `doc_id`, `start`).

    Lengths and offsets are in UTF-8 bytes. Together the groups cover everything `remove_repeats`
    removes. A maximal repeat is omitted if each of its segments is more frequent than the repeat.
    """
    occurrences = materialize(
        _search_repeats(docs, min_bytes, max_crowd, merge=False).distinct()
    )
    occurrences = _extend_repeats(
        docs, materialize(_merge_chained_groups(occurrences)), min_bytes
    )
    # Deduplicate groups that extended into the same repeat from either side of a more frequent passage.
    groups = occurrences.groupBy("group").agg(
        xxhash64(F.min(struct("source", "start", "length"))).alias("group_id"),
        count("*").alias("occurrences"),
    )
    deduplicated = skew_join(occurrences, groups, ["group"]).drop("group").distinct()
    return deduplicated.select(
        "group_id", "length", "occurrences", "source.doc_id", "start"
    )


@staged
def _repeated_spans(docs: DataFrame, min_bytes: int, max_crowd: int) -> DataFrame:
    span = expr("struct(start, start + length AS end)")
    by_source = _search_repeats(docs, min_bytes, max_crowd, merge=True).groupBy(
        "source"
    )
    return by_source.agg(array_sort(collect_list(span)).alias("spans"))


def _with_spans(docs: DataFrame, max_crowd: int, **window_sizes: int) -> DataFrame:
    """Return each input `row` as a struct, its binary `content`, and its spans per window size."""
    df = docs.select(_build_source_key(), struct("*").alias("row"))
    for name, window_bytes in window_sizes.items():
        spans = _repeated_spans(docs, window_bytes, max_crowd).withColumnRenamed(
            "spans", name
        )
        df = df.join(spans, "source", "left")
    span_exprs = (f"coalesce({name}, array()) AS {name}" for name in window_sizes)
    return df.selectExpr(
        "row", "binary(coalesce(row.text, '')) AS content", *span_exprs
    )


def _slice_content(start: Column, end: Column) -> Column:
    return substr("content", start + 1, end - start).cast("string")


def _concat_outside_spans(spans: Column) -> Column:
    """Concatenate the bytes of `content` outside the spans into a string, without validating UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length("content"))
    return array_join(zip_with(starts, ends, _slice_content), "")


def _filter_passage_spans(
    spans_col: str, max_words: int, byte_threshold: int
) -> Column:
    """Keep spans with more than `max_words` words or at least `byte_threshold` bytes."""

    def is_passage(span: Column) -> Column:
        text = make_valid_utf8(_slice_content(span["start"], span["end"]))
        is_long = span["end"] - span["start"] >= byte_threshold
        return is_long | (regexp_count(text, lit(r"\S+")) > max_words)

    return F.filter(spans_col, is_passage)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_crowd: int = _MAX_ANCHOR_SEGMENTS,
    max_words: int | None = None,
) -> DataFrame:
    """Remove repeats and return `doc_id`, `n_bytes`, the removed `spans` and `kept` bytes per row.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs elsewhere, in the
    same text or another. All occurrences are removed, including the first. Spans are maximal runs.

    A repeat of many short words can be shorter than `min_bytes`. If `max_words` is set, a second
    search adds `passages`: repeated spans with more than `max_words` words or at least `min_bytes`.
    These cover every such repeat as well as the removed spans, and do not affect `kept`.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate rows
    count as repeats of each other, and rows with a null id are processed normally. Empty input
    returns no rows.
    """
    window_sizes = {"spans": min_bytes}
    passage_cols = []
    if max_words is not None:
        # A passage of more than `max_words` words has at least 2 * max_words + 1 bytes.
        window_sizes["shorter"] = min(2 * max_words + 1, min_bytes)
        passage_cols.append(
            _filter_passage_spans("shorter", max_words, min_bytes).alias("passages")
        )
    return _with_spans(docs.select("doc_id", "text"), max_crowd, **window_sizes).select(
        "row.doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        _concat_outside_spans(col("spans")).cast("binary").alias("kept"),
        *passage_cols,
    )


def strip_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES // 2, max_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Remove repeated passages from the `text` column of `docs`, leaving other columns unchanged.

    A span found by `remove_repeats` is removed if it has more than `max_words` words or at least
    twice `min_bytes`. Characters only partially covered by a span are preserved. A row is dropped
    if the removal leaves only whitespace, and null text stays null.
    """

    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return substr("content", pos + 1, lit(1)).between(
                lit(b"\x80"), lit(b"\xbf")
            )

        candidates = [offset + direction * distance for distance in range(4)]
        return coalesce(
            *(when(~is_continuation_byte(pos), pos) for pos in candidates), offset
        )

    def trim_span(span: Column) -> Column:
        start = align_to_char_boundary(span["start"], 1)
        end = align_to_char_boundary(span["end"], -1)
        return struct(start.alias("start"), end.alias("end"))

    docs_with_spans = _with_spans(docs, _MAX_ANCHOR_SEGMENTS, spans=min_bytes)
    passages = _filter_passage_spans("spans", max_words, 2 * min_bytes)
    docs_with_passages = with_column_once(
        docs_with_spans, "cuts", transform(passages, trim_span)
    )
    is_unchanged = size("cuts") == 0
    text = when(is_unchanged, col("row.text")).otherwise(
        _concat_outside_spans(col("cuts"))
    )
    stripped = with_column_once(docs_with_passages, "text", text).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return stripped.withColumn("row", col("row").withField("text", col("text"))).select(
        "row.*"
    )
