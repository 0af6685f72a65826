"""Exact set overlap and similarity joins that avoid an all-pairs comparison.

Input is a table of distinct (`set`, `member`) rows. Both joins use prefix filtering (Chaudhuri,
Ganti and Kaushik, 2006): with members ordered by ascending frequency, two sets with enough overlap
must share a member in their prefixes. The most frequent members therefore never generate candidate
pairs; they are only used to verify the candidates generated by rarer members.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from tollbook.operators.ordered import with_running_aggregate
from tollbook.operators.relational import skew_join, top_n_per_key
from tollbook.scratch import materialize

PAIR_COLUMNS = ("set_a", "set_b")
TILE_SIZE = 512
_BUCKETS_PER_FREQUENCY = 64


def _add_side_suffix(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("set", *columns)}
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Join `left` and `right` on `join_key`, suffixing their other columns with `_a` and `_b`.

    Hot keys are split into tiles that are joined in separate tasks.
    """
    value_columns = [name for name in right.columns if name not in ("set", join_key)]
    num_splits = ceil(count("*") / tile_size)
    hot_keys = (
        left.groupBy(join_key)
        .agg(num_splits.alias("rows"))
        .join(right.groupBy(join_key).agg(num_splits.alias("columns")), join_key)
        .filter(greatest("rows", "columns") > 1)
    )

    def assign_tiles(
        entries: DataFrame, side: str, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        sized = skew_join(entries, hot_keys, [join_key], "left").fillna(
            1, [hash_axis, replica_axis]
        )
        tiled = sized.withColumn(hash_axis, pmod(xxhash64("set"), hash_axis))
        tiled = tiled.withColumn(
            replica_axis, explode(expr(f"sequence(0L, {replica_axis} - 1)"))
        )
        return _add_side_suffix(tiled, side, *value_columns)

    axes = ["rows", "columns"]
    joined = assign_tiles(left, "a", *axes).join(
        assign_tiles(right, "b", *reversed(axes)), [join_key, *axes]
    )
    return joined.drop(*axes)


def _tiled_self_join(entries: DataFrame, join_key: str) -> DataFrame:
    return tiled_join(entries, entries, join_key).filter("set_a < set_b")


def _with_frequency(memberships: DataFrame) -> DataFrame:
    """Add the number of sets containing each member, dropping members found in only one set."""
    frequencies = memberships.groupBy("member").agg(count("*").alias("frequency"))
    return skew_join(memberships, frequencies.filter(col("frequency") > 1), ["member"])


class SetOverlaps:
    """Find pairs of sets that share at least `min_overlap` members, where `min_overlap` > 1.

    Each set's `min_overlap - 1` most frequent members form its *tail*, and the rest its *prefix*.
    A qualifying pair shares a member in its prefixes. Any remaining shared members are in
    whichever of the two tails starts earlier.
    """

    def __init__(self, memberships: DataFrame, min_overlap: int):
        if min_overlap < 2:
            raise ValueError("The minimum overlap must be 2 or more.")
        rank = struct("frequency", "member")
        self._minimum = min_overlap
        self._entries = materialize(_with_frequency(memberships))
        self._tails = materialize(
            top_n_per_key(self._entries, ["set"], [rank.desc()], min_overlap - 1)
            .groupBy("set")
            .agg(collect_list("member").alias("tail"), F.min(rank).alias("start"))
        )
        prefixes = skew_join(self._entries, self._tails, ["set"]).filter(
            rank < col("start")
        )
        self._in_heads = _tiled_self_join(prefixes.select("set", "member"), "member")

    def _in_tails(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's shared members that the prefix join does not cover."""
        for side in "ab":
            pairs = skew_join(
                pairs,
                _add_side_suffix(self._tails, side, "tail", "start"),
                [f"set_{side}"],
            )
        probes = pairs.selectExpr(
            *PAIR_COLUMNS,
            "if(start_a <= start_b, set_b, set_a) AS set",
            "explode(if(start_a <= start_b, tail_a, tail_b)) AS member",
        )
        return skew_join(probes, self._entries, ["set", "member"], "left_semi").drop(
            "set"
        )

    def pairs(self) -> DataFrame:
        """Return each qualifying pair with its number of `shared` members."""
        prefix_counts = materialize(self._in_heads.groupBy(*PAIR_COLUMNS).count())
        tail_counts = self._in_tails(prefix_counts).select(
            *PAIR_COLUMNS, lit(1).alias("count")
        )
        return (
            prefix_counts.unionByName(tail_counts)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("count").alias("shared"))
            .filter(col("shared") >= self._minimum)
        )

    def shared_members(self, pairs: DataFrame) -> DataFrame:
        """Return one row per shared `member` for each of the given qualifying `pairs`."""
        prefix_matches = skew_join(self._in_heads, pairs, PAIR_COLUMNS, "left_semi")
        return prefix_matches.unionByName(self._in_tails(pairs))


def group_identical_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets of at least `min_size` members, returning each set with its `size`.

    `model` is the group's representative (its smallest set ID), and `copies` is the number of sets
    in the group. Sets are treated as identical if their 128-bit fingerprints match.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "member")).alias(f"half_{seed}") for seed in (0, 1)
    )
    fingerprints = materialize(
        memberships.groupBy("set")
        .agg(count("*").alias("size"), struct(*hashes).alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    keys = ["size", "fingerprint"]
    groups = fingerprints.groupBy(*keys).agg(
        F.min("set").alias("model"), count("*").alias("copies")
    )
    return skew_join(fingerprints, groups, keys).drop("fingerprint")


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: str, total_size: str = "size_a + size_b"
) -> Column:
    """Check whether sets with the given overlap and total size meet the Jaccard `threshold`."""
    union_size = expr(total_size) - expr(overlap)
    return expr(overlap) * threshold.denominator >= union_size * threshold.numerator


def find_similar_representatives(
    memberships: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find pairs of `group_identical_sets` representatives that meet the Jaccard `threshold`."""
    sizes = groups.filter(col("set") == col("model")).select("set", "size")
    entries = materialize(_with_frequency(skew_join(memberships, sizes, ["set"])))
    bucket_offset = floor(log2("frequency") * 2) * _BUCKETS_PER_FREQUENCY
    # Counting from the most frequent members bounds the overlap of a pair that first matches here.
    with_remaining = with_running_aggregate(
        entries,
        "remaining",
        F.sum,
        lit(1),
        keys=["set"],
        order=["member"],
        slices=bucket_offset + pmod(xxhash64("member"), lit(_BUCKETS_PER_FREQUENCY)),
        descending=True,
    )
    # The larger set's prefix must allow for a match consisting only of its remaining members. The
    # smaller set needs enough members left to match a set of its own size, so its prefix is shorter.
    long_prefixes = with_remaining.filter(
        _meets_jaccard_threshold(threshold, "remaining", "size + remaining")
    )
    long_prefixes = materialize(
        long_prefixes.select("set", "member", "size", "remaining")
    )
    short_prefixes = long_prefixes.filter(
        _meets_jaccard_threshold(threshold, "remaining", "2 * size")
    )
    candidates = (
        tiled_join(short_prefixes, long_prefixes, "member")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(_meets_jaccard_threshold(threshold, "least(remaining_a, remaining_b)"))
        .select(*PAIR_COLUMNS, "size_a", "size_b")
        .distinct()
    )
    members = entries.select("set", "member")
    probes = skew_join(candidates, _add_side_suffix(members, "a"), ["set_a"])
    matches = skew_join(
        probes, _add_side_suffix(members, "b"), ["set_b", "member"], "left_semi"
    )
    return (
        matches.groupBy(*PAIR_COLUMNS, "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(_meets_jaccard_threshold(threshold, "shared"))
        .selectExpr(
            *PAIR_COLUMNS, "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
    )


def find_similar_sets(
    memberships: DataFrame, min_size: int, threshold: Fraction
) -> DataFrame:
    """Find pairs of sets with at least `min_size` members that meet the Jaccard `threshold`.

    Identical sets are deduplicated first, so each distinct set is searched only once.
    """
    groups = materialize(group_identical_sets(memberships, min_size))
    similar = find_similar_representatives(memberships, groups, threshold)
    for side in "ab":
        copies = groups.selectExpr(f"model AS set_{side}", f"set AS copy_{side}")
        similar = skew_join(similar, copies, [f"set_{side}"])
    partial_matches = similar.selectExpr(
        "least(copy_a, copy_b) AS set_a",
        "greatest(copy_a, copy_b) AS set_b",
        "shared",
        "similarity",
    )
    duplicates = groups.filter(col("copies") > 1).select("set", "model", "size")
    exact_matches = _tiled_self_join(duplicates, "model")
    return partial_matches.unionByName(
        exact_matches.selectExpr(*PAIR_COLUMNS, "size_a AS shared", "1D AS similarity")
    )
