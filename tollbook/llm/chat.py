"""Deduplicate conversation snapshots in a chat log and format the result as training text.

A service that logs every request stores the same conversation many times, each a few turns longer.
Every turn gets a rolling hash of the conversation so far. A conversation whose final hash occurs
before the end of another is a prefix of it and is removed with an anti-join.

Turns are grouped into *parts* of consecutive turn numbers so that no task has to hold an
arbitrarily long conversation. A typical conversation fits in one part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tollbook.llm.linking import hash_content
from tollbook.llm.staging import staged
from tollbook.llm.texts import sanitize_text
from tollbook.operators.ordered import with_running_aggregate
from tollbook.operators.relational import skew_join
from tollbook.scratch import materialize

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_ROLE = "unknown"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1_024


def _prepare_turns(log: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    part = coalesce(call_function("div", "turn", lit(part_turns)), lit(0))
    turns = log.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, sanitize_text()
    )
    return turns.withColumn("part", greatest(part, lit(0)))


def _hash_turn(role: Column, text: Column) -> Column:
    return hash_content(concat(length(role), lit(" "), role, text)).alias("digest")


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's position (`place`) and the running sum of 94-bit turn hashes (`prefix`)."""
    window = {"keys": ["conv_id"], "order": ["turn", "digest"], "slices": col("part")}
    numbered = materialize(
        with_running_aggregate(turns, "place", F.sum, lit(1), **window)
    )
    high = xxhash64("place", "digest")
    low = F.hash("digest", "place")
    turn_hash = high.cast("decimal(19, 0)") * (1 << 30) + pmod(low, lit(1 << 30))
    return with_running_aggregate(
        numbered, "prefix", F.sum, turn_hash, **window
    ).select("conv_id", "place", "prefix")


@staged
def maximal_conversations(
    log: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return `conv_id` and `n_turns` for conversations that are not a prefix of a longer one.

    Turns are compared by role and text, ignoring turn numbers. Identical conversations are
    deduplicated to the one with the smallest ID, and `n_copies` holds their total count.
    """
    turns = _prepare_turns(log, part_turns).select(
        "*", _hash_turn(col("role"), col("text"))
    )
    digests = materialize(turns.drop("role", "text").distinct())
    prefixes = materialize(_with_prefix_hashes(digests))
    last_turn_aggs = F.max("place").alias("n_turns"), max_by("prefix", "place").alias(
        "prefix"
    )
    final_turns = materialize(prefixes.groupBy("conv_id").agg(*last_turn_aggs))
    non_final = skew_join(prefixes, final_turns.drop("prefix"), ["conv_id"]).filter(
        "place < n_turns"
    )
    deduplicated = final_turns.groupBy("prefix", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    maximal = deduplicated.join(
        non_final.select("prefix").distinct(), "prefix", "left_anti"
    )
    return maximal.select("conv_id", "n_turns", "n_copies")


def _sanitize_turn_markers(text: Column) -> Column:
    """Escape ChatML delimiters in `text` so that a message cannot inject another speaker's turn."""
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _render_turn(one: Column) -> Column:
    """Render a turn as a struct of two leading sort keys, `head`, `body` and a `trained` flag."""
    return struct(
        one["turn"].alias("turn"),
        _hash_turn(one["role"], one["text"]),
        concat(lit(TURN_START), _sanitize_turn_markers(one["role"]), lit("\n")).alias(
            "head"
        ),
        concat(_sanitize_turn_markers(one["text"]), lit(TURN_END)).alias("body"),
        (one["role"] == TRAINED_ROLE).alias("trained"),
    )


def _compute_trained_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn["trained"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(turns, struct(lit(0).alias("length"), empty_spans), add_turn)[
        "spans"
    ]


def format_conversations(log: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Render the `maximal_conversations` of (`conv_id`, `turn`, `role`, `text`) rows as ChatML.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`, the character
    ranges of assistant replies including their end markers. Conversations are split into one row
    per `part_turns` turn numbers; concatenate `text` in `part` order to reassemble them.

    Duplicate rows count once. Null turn numbers sort first, and ties are broken by turn hash. Null
    roles become `unknown` and null text becomes an empty string. Rows with a null `conv_id` are
    dropped. An empty log returns no rows.
    """
    turns = _prepare_turns(log, part_turns)
    keys = ["conv_id", "part"]
    maximal = maximal_conversations(log, part_turns)
    maximal_parts = skew_join(turns.select(*keys).distinct(), maximal, ["conv_id"])
    # The join keys match the grouping keys, so the text is shuffled only once.
    parts = turns.groupBy(*keys).agg(
        collect_set(struct("turn", "role", "text")).alias("said")
    )
    sorted_turns = sort_array(transform("said", _render_turn))
    lines = transform("turns", lambda one: concat(one["head"], one["body"], lit("\n")))
    return (
        parts.join(maximal_parts, keys)
        .withColumn("turns", sorted_turns)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            array_join(lines, "").alias("text"),
            _compute_trained_spans(col("turns")).alias("trained_spans"),
        )
    )
