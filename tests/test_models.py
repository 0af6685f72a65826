"""Test the accuracy of models on held-out data and of approximate aggregates."""

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests import ahead
from tests.builders import address, frame, sale
from tests.checks import assert_same_rows, connect_duckdb
from tollbook.definitions import build_definition_query
from tollbook.functions.dates import DAY, WEEK, to_epoch_seconds
from tollbook.models import collectors, forecast, publications, recommend
from tollbook.plans import fraud
from tollbook.schemas import COLLECTS, LEDGER
from tollbook.sources.tables import Tables

parametrize_job = partial(ahead.runs, on=["large_data", "sample_data", "odd_data"])


def rows_to_pandas(rows: list) -> pd.DataFrame:
    return pd.DataFrame([row.asDict() for row in rows])


@pytest.fixture
def sales(data_dir) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .execute(build_definition_query("stored_sales"))
        .df(date_as_object=True)
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@parametrize_job("creator_recommendations")
def test_recommendations_exclude_seen_creators_and_beat_popularity_baseline(
    result, sales
):
    is_train = sales.block_time < to_epoch_seconds(recommend.TRAINING_END)
    train_history, full_history = (
        part.groupby("buyer").root_pro_id.agg(set) for part in (sales[is_train], sales)
    )
    buyer_counts = Counter(
        creator for creators in train_history for creator in creators
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda creator: (-buyer_counts[creator], creator)
    )
    recommendations = rows_to_pandas(result).sort_values("place")
    recommendations = dict(list(recommendations.groupby("collector")))
    hits = 0
    baseline_hits = 0
    for buyer, seen in train_history.items():
        baseline = [creator for creator in popularity_ranking if creator not in seen][
            :10
        ]
        if baseline:
            recommended = recommendations.pop(buyer)
            assert list(recommended.place) == list(range(1, len(baseline) + 1))
            assert len(set(recommended.root_pro_id) & set(buyer_counts) - seen) == len(
                baseline
            )
            assert recommended.score.is_monotonic_decreasing
            hits += bool(full_history[buyer] & set(recommended.root_pro_id))
            baseline_hits += bool(full_history[buyer] & set(baseline))
    assert not recommendations
    assert len(train_history) < 500 or hits > 1.2 * baseline_hits


def test_top_k_recommendations_are_prefix_of_full_ranking(spark):
    purchases = {
        (buyer, buyer * step % 37)
        for buyer in range(1, 30)
        for step in range(buyer % 7 + 1)
    }
    purchases |= {(99, creator) for creator in range(5, 1_100)}
    rows = [
        sale(str(pair), collector=address(pair[0]), root_pro_id=pair[1])
        for pair in purchases
    ]
    ledger = frame(spark, rows, LEDGER).withColumn("block_time", lit(0))
    full_ranking = recommend.recommend_creators(ledger, places=1_100).collect()
    assert len(full_ranking) == 30 * 1_100 - len(purchases)
    top_k = recommend.recommend_creators(ledger, places=3).collect()
    assert_same_rows(top_k, [row for row in full_ranking if row.place <= 3])


@parametrize_job("collector_segments", on=["large_data", "sample_data"])
def test_segments_have_low_within_cluster_variance(result):
    segments = rows_to_pandas(result)
    log_features = np.log(
        [1 + segments.idle_days, segments.purchases, segments.creators]
    )
    features = pd.DataFrame([*log_features, segments.mirror_share.to_numpy()]).T
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    distances = np.array(
        [((features - mean) ** 2).sum(axis=1) for _, mean in centroids.iterrows()]
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=0) == segments.segment).mean() >= 0.95
    assert (
        distances[segments.segment, segments.index].sum()
        <= (features**2).sum().sum() / 2
    )


@parametrize_job("collector_segments", on=["odd_data"])
def test_segment_features_match_reference_query(result, odd_data):
    expected = connect_duckdb(odd_data).execute(
        "SELECT lower(collector), ((SELECT max(block_time) FROM stored_ledger) - max(block_time)) "
        "// 86400, count(*), count(DISTINCT root_pro_id), avg(recipient_type) "
        "FROM stored_ledger WHERE collector IS NOT NULL GROUP BY 1"
    )
    assert_same_rows((row[:-1] for row in result), expected.fetchall())


def test_identical_buyers_share_segment_and_anonymous_sales_advance_reference_time(
    spark,
):
    rows = [sale(f"0x{n}", collector=address(n), block_time=0) for n in range(3)]
    ledger = frame(
        spark, [*rows, sale("0xf", collector=None, block_time=9 * DAY)], LEDGER
    )
    segments = collectors.segment_collectors(ledger).collect()
    assert [(row.idle_days, row.segment) for row in segments] == [(9, 0)] * 3


@parametrize_job("collector_churn_model")
def test_churn_model_beats_constant_baseline(result, sales):
    age = to_epoch_seconds(collectors.CHURN_CUTOFF) - sales.block_time
    history = age[age > 0].groupby(sales.buyer).agg(["size", "min"])
    retained = set(sales.buyer[(age <= 0) & (age > -30 * DAY)])
    preds = rows_to_pandas(result)
    assert_same_rows(
        preds.drop(columns="probability").itertuples(index=False),
        [
            (buyer, n, idle // DAY, buyer not in retained)
            for buyer, n, idle in history.itertuples()
        ],
    )
    assert preds.probability.between(0, 1).all()
    if min(preds.churned.sum(), (~preds.churned).sum()) >= 100:
        recency_auc = compute_roc_auc(preds.idle_days, preds.churned)
        assert compute_roc_auc(preds.probability, preds.churned) >= recency_auc - 0.02
        assert ((preds.probability - preds.churned) ** 2).mean() < preds.churned.var(
            ddof=0
        )


@parametrize_job("publication_sale_model")
def test_sale_model_predicts_sales_of_new_publications(result, data_dir):
    start, end = (
        to_epoch_seconds(day) for day in (publications.FIRST_DAY, publications.LAST_DAY)
    )
    expected = connect_duckdb(data_dir).execute(
        "SELECT root_profile_id, root_pub_id, "
        f"count(*) FILTER (block_time >= published AND block_time < published + {WEEK}) > 0 "
        f"FROM ({build_definition_query('snapshot_offers')}) LEFT JOIN collects "
        f"USING (root_profile_id, root_pub_id) WHERE published BETWEEN {start} AND {end + DAY - 1} "
        "GROUP BY 1, 2"
    )
    preds = rows_to_pandas(result)
    assert_same_rows(
        preds.drop(columns="probability").itertuples(index=False), expected.fetchall()
    )
    assert preds.probability.between(0, 1).all()
    assert len(preds) < 500 or compute_roc_auc(preds.probability, preds.sold) >= 0.7


@parametrize_job("daily_sales_forecast")
def test_forecast_beats_trailing_mean_baseline(result, sales):
    offset = sales.block_time // DAY - to_epoch_seconds(forecast.FORECAST_START) // DAY
    preds = rows_to_pandas(result)
    actual = Counter(zip(sales.currency, sales.day))
    assert preds.groupby("currency").day.nunique().to_dict() == dict.fromkeys(
        sales.currency[offset < 0], 28
    )
    assert list(preds.actual) == [actual[key] for key in zip(preds.currency, preds.day)]
    assert preds.forecast.between(0, len(sales)).all()
    baseline = preds.currency.map(Counter(sales.currency[offset.between(-28, -1)])) / 28
    error, naive_error = (
        (pred - preds.actual).abs().sum() for pred in (preds.forecast, baseline)
    )
    assert preds.actual.sum() < 5_000 or error < naive_error


@pytest.mark.parametrize("history_days", [5, 200])
def test_first_training_day_affects_forecast(spark, history_days):
    def run_forecast(first_day_sales: int) -> list[float]:
        ages = [*range(1, history_days), *[history_days] * first_day_sales]
        end = to_epoch_seconds(forecast.FORECAST_START)
        rows = [
            sale(f"0x{index}", block_time=end - age * DAY)
            for index, age in enumerate(ages)
        ]
        forecast_df = forecast.forecast_sales(frame(spark, rows, LEDGER))
        return [row.forecast for row in forecast_df.orderBy("day").collect()]

    assert run_forecast(1) == pytest.approx([1] * 28) != run_forecast(9)


@pytest.mark.parametrize(
    "model, cutoff, hindsight",
    [
        (recommend.recommend_creators, recommend.TRAINING_END, ()),
        (collectors.predict_churn, collectors.CHURN_CUTOFF, ("churned",)),
        (forecast.forecast_sales, forecast.FORECAST_START, ("actual",)),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, sample_data, model, cutoff, hindsight
):
    ledger = Tables(spark, sample_data).ledger
    train_df = ledger.where(col("block_time") < to_epoch_seconds(cutoff))
    assert_same_rows(
        *(model(df).drop(*hindsight).collect() for df in (ledger, train_df))
    )


def test_future_collects_do_not_leak_into_sale_model(spark, sample_data):
    tables = Tables(spark, sample_data)
    cutoff = to_epoch_seconds(publications.FIRST_DAY) + 10 * DAY
    settings = tables.settings()
    past_offers = tables.offers.where(col("published") <= cutoff)
    past_collects = tables.collects.where(col("block_time") < cutoff)
    asof_df = publications.predict_sales(past_offers, past_collects, settings).drop(
        "sold"
    )
    full_df = publications.predict_sales(tables.offers, tables.collects, settings).drop(
        "sold"
    )
    assert_same_rows(
        asof_df.collect(),
        full_df.join(asof_df, ["profile_id", "pub_id"], "semi").collect(),
    )


@parametrize_job("distinct_buyers_approx")
def test_approx_distinct_buyers_are_within_five_percent(result, data_dir):
    exact = connect_duckdb(data_dir).execute(
        "SELECT ['creator_month', 'creator', 'month', 'all'][grouping(root_pro_id, month) + 1], "
        f"root_pro_id, month, count(*), count(DISTINCT buyer) FROM ({build_definition_query('stored_sales')}) "
        "WHERE buyer IS NOT NULL GROUP BY CUBE (root_pro_id, month)"
    )
    buyer_counts = {row[:4]: row[4] for row in exact.fetchall()}
    assert_same_rows((row[:4] for row in result), buyer_counts)
    assert all(
        row.buyers == pytest.approx(buyer_counts[row[:4]], rel=0.05) for row in result
    )


@parametrize_job("price_quantiles_approx")
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(result, sales):
    prices_by_group = dict(list(sales.groupby(["currency", "month"]).amount))
    for row in result:
        prices = prices_by_group.pop((row.currency, row.month))
        assert (row.sales, row.lowest, row.highest) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for q, price in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range((prices < price).sum() + 1, (prices <= price).sum() + 1)
            assert (
                min(abs(rank - q * len(prices)) for rank in ranks)
                <= 0.01 * len(prices) + 1
            )
    assert not prices_by_group


def test_synthetic_bots_score_above_all_normal_buyers(spark):
    def make_sales(
        buyer: int, roots: range, interval: int = WEEK, author: int = 1
    ) -> list[dict]:
        parties = {"collector": address(buyer), "origin_addr": address(author)}
        return [
            sale(
                f"0x{buyer}:{root}",
                root_pub_id=root,
                block_time=step * interval,
                **parties,
            )
            for step, root in enumerate(roots)
        ]

    rows = [
        row
        for buyer in range(100, 110)
        for row in make_sales(buyer, range(0, 1000, buyer))
    ]
    rows += make_sales(10, range(2000, 2020), interval=2) + make_sales(
        11, range(2100, 2110), author=11
    )
    rows += make_sales(12, range(2200, 2210), author=13)
    rows += make_sales(13, range(2300, 2310), author=12)
    rows += make_sales(14, range(2400, 2410)) + make_sales(15, range(2400, 2411))
    for buyer, author in [(16, 17), (17, 18), (18, 16)]:
        rows += make_sales(buyer, range(buyer * 1000, buyer * 1000 + 10), author=author)
    ledger = frame(spark, [*rows, sale("0x0", collector=None)], LEDGER)
    scores = fraud.score_bots(frame(spark, [], COLLECTS), ledger).collect()
    assert {row.wallet for row in scores if row.score > 0.5} == set(
        map(address, range(10, 19))
    )
    assert [row.score for row in scores if row.score <= 0.5] == [0] * 10


def test_ring_score_depends_on_isolation_not_size(spark):
    def make_weekly_sales(buyer: int, author: int) -> list[dict]:
        parties = {"collector": address(buyer), "origin_addr": address(author)}
        return [
            sale(f"0x{buyer}:{week}", block_time=week * WEEK, **parties)
            for week in range(9)
        ]

    sizes = {100: 20, 200: 21, 300: 20}
    edges = [
        (base + n, base + (n + 1) % size)
        for base, size in sizes.items()
        for n in range(size)
    ]
    edges += [(400 + n, 300 + n % 20) for n in range(60)]
    ledger = frame(
        spark, [row for edge in edges for row in make_weekly_sales(*edge)], LEDGER
    )
    scores = dict(
        row[:2]
        for row in fraud.score_bots(frame(spark, [], COLLECTS), ledger).collect()
    )
    assert (
        scores[address(100)] == scores[address(200)] > 0.5 > 0.1 > scores[address(300)]
    )
