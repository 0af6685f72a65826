"""Recommend creators to buyers using item-based collaborative filtering.

A buyer's *favourite* is their most informative creator: one they buy from often, and who is neither
very popular nor very rare. Each of the buyer's other creators counts as a co-occurrence with the
favourite. A creator's score for a buyer is its affinity to their favourite plus a small popularity
term. Every purchase contributes, and model size is at most linear in the number of purchases.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tollbook.functions.dates import to_epoch_seconds
from tollbook.operators.ordered import quantile_buckets, with_running_aggregate
from tollbook.operators.relational import skew_join, top_n_per_key, union_all
from tollbook.operators.sales import with_buyer
from tollbook.parallel import run_concurrently
from tollbook.scratch import materialize, materialize_measured
from tollbook.sources.tables import Tables

TRAINING_END = date(2023, 9, 1)

# Tuned on hit rate for July and August 2023, training only on data before each month.
_SHRINKAGE = 10
_POPULARITY_WEIGHT = 0.1


def _find_favourites(histories: DataFrame, creators: DataFrame) -> DataFrame:
    """Return each buyer's `favourite` creator and distinct creator count (`breadth`)."""
    idf = log(histories.select("buyer").distinct().count() / col("buyers"))
    relevance = col("count") * idf * col("buyers") / (col("buyers") + _SHRINKAGE)
    favourite = F.max(struct(relevance, "candidate"))["candidate"].alias("favourite")
    per_buyer = skew_join(histories, creators, ["candidate"]).groupBy("buyer")
    return per_buyer.agg(favourite, count("*").alias("breadth"))


def _compute_affinity(histories: DataFrame, favourites: DataFrame) -> DataFrame:
    """Compute each candidate's smoothed share of a favourite's co-occurrences as `closeness`."""
    symmetric_pairs = (
        "stack(2, favourite, candidate, candidate, favourite) AS (favourite, candidate)"
    )
    cooccurrences = (
        skew_join(histories, favourites, ["buyer"])
        .filter("candidate != favourite")
        .selectExpr(symmetric_pairs)
        .groupBy("favourite", "candidate")
        .count()
    )
    totals = cooccurrences.groupBy("favourite").agg(F.sum("count").alias("total"))
    share = col("count") / (col("total") + _SHRINKAGE)
    return skew_join(cooccurrences, totals, ["favourite"]).withColumn(
        "closeness", share
    )


def _rank_candidates(
    candidates: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Return the candidates with their `score` and descending `rank` within each key."""
    # A tiny deterministic jitter breaks ties, so the many equal scores can be ranked in parallel.
    jitter = 1 + pmod(xxhash64("candidate"), lit(2**20)) / 2**45
    scored = materialize(
        candidates.select(*keys, "candidate", (score * jitter).alias("score"))
    )
    order_kwargs = {
        "order": ["score", "candidate"],
        "slices": quantile_buckets(scored, col("score")),
    }
    return with_running_aggregate(
        scored, "rank", F.sum, lit(1), keys=keys, descending=True, **order_kwargs
    )


def recommend_creators(
    ledger: DataFrame, end: date = TRAINING_END, places: int = 10
) -> DataFrame:
    """Return the top `places` unseen creators for each buyer with a purchase before `end`.

    These are always among the top `breadth + places` of the favourite's neighbours or of the most
    popular creators, so the results are exact without a cross join of buyers and creators.
    """
    training_df = with_buyer(ledger.filter(col("block_time") < to_epoch_seconds(end)))
    histories, num_pairs = materialize_measured(
        training_df.groupBy("buyer", col("root_pro_id").alias("candidate")).count()
    )
    creators = materialize(
        histories.groupBy("candidate").agg(count("*").alias("buyers"))
    )
    favourites = materialize(_find_favourites(histories, creators))
    popularity = _POPULARITY_WEIGHT * col("buyers") / max(num_pairs, 1)
    affinities = skew_join(
        _compute_affinity(histories, favourites), creators, ["candidate"]
    )
    neighbours, popularity_ranking = run_concurrently(
        ledger.sparkSession,
        lambda: _rank_candidates(
            affinities, ["favourite"], col("closeness") + popularity
        ),
        lambda: _rank_candidates(creators, [], popularity),
    )
    # Generate ranks in blocks of 1,000 to bound row size regardless of a buyer's `breadth`.
    max_rank = col("breadth") + places
    blocks = favourites.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(1_000)))
    )
    ranks = explode(sequence("first", least(col("first") + 999, max_rank)))
    rank_lookups = blocks.repartition("buyer", "first").select(
        "buyer", "favourite", ranks.alias("rank")
    )
    candidate_sources = [
        skew_join(rank_lookups, neighbours, ["favourite", "rank"]),
        skew_join(rank_lookups, popularity_ranking, ["rank"]),
        histories.withColumnRenamed("count", "known"),
    ]
    candidates = (
        union_all(candidate_sources)
        .groupBy("buyer", "candidate")
        .agg(F.max("score").alias("score"), count("known").alias("known"))
        .filter(col("known") == 0)
    )
    return top_n_per_key(
        candidates, ["buyer"], [desc("score"), "candidate"], places
    ).selectExpr("buyer AS collector", "place", "candidate AS root_pro_id", "score")


def creator_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend new creators to each buyer based on purchase history."""
    return recommend_creators(Tables(spark, data_dir).ledger)
