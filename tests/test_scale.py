"""Test the operators that mitigate data skew and the physical plans they produce."""

import random
from fractions import Fraction
from itertools import accumulate, combinations, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, spark_partition_id

from tests.builders import frame
from tests.checks import assert_same_rows
from tollbook.operators import relational
from tollbook.operators.ordered import (
    quantile_buckets,
    values_at_ranks,
    with_running_aggregate,
)
from tollbook.operators.overlap import SetOverlaps, tiled_join, find_similar_sets
from tollbook.operators.relational import (
    first_per_key,
    find_hot_keys,
    prefilter,
    salted_join,
    skew_join,
    top_n_per_key,
)
from tollbook.plans.archive import archive_ledger
from tollbook.scratch import materialize, scratch_scope, get_scratch_dir
from tollbook.sources.tables import Tables


def get_physical_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster(spark):
    """Return a session that plans queries on small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def skewed(cluster):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return cluster.range(240_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_salted_join_distributes_hot_key_without_dropping_rows(cluster, skewed):
    lookup = cluster.range(4000).selectExpr("id AS key", "id + 1 AS value")
    hot_keys = find_hot_keys(skewed, ["key"])
    joined = salted_join(skewed, lookup, ["key"], "left", hot=hot_keys, identity=["id"])
    partitions = (
        joined.groupBy(spark_partition_id()).agg(count("*"), F.sum("value")).collect()
    )
    sizes = [row[1] for row in partitions]
    sums = [row[2] for row in partitions]
    assert len(hot_keys) == 1 and max(sizes) < 240_000 / 5 and sum(sizes) == 240_000
    assert sum(sums) == skewed.join(lookup, "key").agg(F.sum("value")).first()[0]


def test_skew_join_splits_hot_key_against_aggregated_lookup(cluster, skewed):
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_physical_plan(joined.agg(F.sum("id"), F.sum("count")))


@pytest.mark.parametrize("bound, broadcasts", [(3, True), (2, False)])
def test_prefilter_broadcasts_keys_only_up_to_threshold(
    cluster, monkeypatch, bound, broadcasts
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", bound)
    actual = prefilter(cluster.range(100), cluster.range(98, 101), ["id"])
    assert ("Broadcast" in get_physical_plan(actual)) == broadcasts
    assert_same_rows(actual.collect(), [(98,), (99,)])


def test_first_and_top_n_per_key_reduce_groups_before_shuffle(skewed):
    assert "partial_min_by" in get_physical_plan(first_per_key(skewed, ["key"], "id"))
    plan_lines = get_physical_plan(
        top_n_per_key(skewed, ["key"], ["id"], 2)
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_pricing_runs_in_jvm_with_predicate_pushdown_and_column_pruning(
    cluster, sample_data
):
    tables = Tables(cluster, sample_data)
    plan = get_physical_plan(
        archive_ledger(tables.collects, tables.offers, tables.settings())
    )
    assert "In(collect_module" in plan
    for unwanted in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "content_uri",
        "collect_module_data",
    ):
        assert unwanted not in plan


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sum_accumulates_across_buckets(spark, descending, inclusive):
    rng = random.Random(1)
    points = rng.sample(range(-(10**6), 10**6), 300)
    rows = [(rng.choice("aab"), point, rng.randrange(9)) for point in points] + [
        ("c", 0, 1)
    ]
    df = frame(spark, rows, "key string, point bigint, value bigint")
    expected = []
    for key in "abc":
        group = sorted((row for row in rows if row[0] == key), reverse=descending)
        sums = [None, *accumulate(row[2] for row in group)]
        expected += [(*row, total) for row, total in zip(group, sums[inclusive:])]
    actual = with_running_aggregate(
        df,
        "total",
        F.sum,
        "value",
        keys=["key"],
        order=["point"],
        slices=quantile_buckets(df, col("point")),
        descending=descending,
        inclusive=inclusive,
    )
    assert_same_rows(actual.collect(), expected)


def test_values_at_ranks_counts_duplicates_and_returns_null_out_of_range(spark):
    counts = [("a", -5, 2), ("a", 7, 1), ("a", 10**9, 3)]
    histogram = frame(spark, counts, "key string, value bigint, count bigint")
    ranks = {f"rank_{rank}": lit(rank) for rank in range(8)}
    actual = values_at_ranks(
        histogram, frame(spark, ["a", "b"], "key string"), ["key"], ranks
    )
    assert_same_rows(
        actual.collect(),
        [("a", None, -5, -5, 7, *[10**9] * 3, None), ("b", *[None] * 8)],
    )


def test_tiled_join_emits_each_matching_pair_once(spark):
    df = frame(spark, [(n, n // 20) for n in range(23)], "set int, place int")
    joined = tiled_join(df.filter("set >= 13"), df, "place", tile_size=3)
    expected = [*product(range(13, 20), range(20)), *product(range(20, 23), repeat=2)]
    assert_same_rows(joined.drop("place").collect(), expected)


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    """Joining on members shared by every set would require five billion comparisons."""
    memberships = spark.range(100_000).selectExpr(
        "id AS set",
        "explode(array(-1, -2, greatest(id, 1), id + 1000000, id + 2000000)) AS member",
    )
    assert SetOverlaps(memberships, 3).pairs().collect() == [(0, 1, 3)]
    assert find_similar_sets(memberships, 5, Fraction(3, 7)).collect() == [
        (0, 1, 3, 3 / 7)
    ]
    high_overlap_df = memberships.withColumn("member", least("member", lit(2_000_000)))
    assert find_similar_sets(high_overlap_df, 5, Fraction(3, 5)).collect() == [
        (0, 1, 4, 4 / 6)
    ]


def test_similar_sets_match_brute_force_jaccard(spark):
    rng, sets = random.Random(4), {}
    for set_id in range(150):
        sets[set_id] = {
            int(rng.paretovariate(0.7)) % 14 for _ in range(rng.randrange(3, 25))
        }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 4], 2
        )
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.6
    ]
    actual = find_similar_sets(
        frame(spark, rows, "set int, member int"), 4, Fraction(3, 5)
    )
    assert_same_rows(actual.collect(), expected)


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not inner_path.exists() and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
