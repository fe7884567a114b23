"""Tests for prediction row coverage, holdout performance against baselines, and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    fetch_sql_rows,
    values,
    write_parquet_tables,
)
from tillhouse.predictions import queries
from tillhouse.predictions.queries import LAST_HALF_YEAR_START, LAST_QUARTER_START

# Each backtest query returns the model's output columns, with the prediction replaced by a baseline prediction.
REPEAT_PURCHASES_SQL = """
    SELECT user_id, count(*) FILTER (created_at < '2025-10-01') AS prior_orders,
           bool_or(created_at >= '2025-10-01' AND created_at < '2025-12-30'),
           epoch(max(created_at) FILTER (created_at < '2025-10-01'))
    FROM shop_orders WHERE user_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
    GROUP BY user_id HAVING prior_orders > 0 ORDER BY user_id"""
RETURNS_SQL = """
    SELECT i.id, status = 'Returned' AS was_returned,
           ifnull(avg(was_returned::INT) FILTER (created_at < '2025-07-01') OVER (PARTITION BY category), 0)
    FROM order_items i LEFT JOIN products p ON p.id = product_id WHERE status IN ('Complete', 'Returned')
    QUALIFY created_at >= '2025-07-01' ORDER BY i.id"""
DELIVERIES_SQL = """
    SELECT id, (epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9 AS hours,
           median(hours) FILTER (delivered_at < '2025-07-01') OVER ()
    FROM order_items WHERE delivered_at > created_at QUALIFY created_at >= '2025-07-01' ORDER BY id"""
DEMAND_SQL = """
    SELECT category, DATE '2025-10-01' + ahead::INT AS day, count(*) FILTER (created_at::DATE = day),
           count(*) FILTER (created_at::DATE = DATE '2025-09-24' + ahead::INT % 7)
    FROM order_items JOIN products p ON p.id = product_id, range(28) days(ahead)
    WHERE category IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
    GROUP BY category, ahead HAVING min(created_at) < '2025-10-01' ORDER BY category, ahead"""
PURCHASES_SQL = """
    SELECT DISTINCT user_id, product_id, created_at < '2025-10-01' AS is_history
    FROM order_items JOIN products p ON p.id = product_id
    WHERE user_id IS NOT NULL AND is_history IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'"""

BACKTESTS = {
    queries.repeat_purchase_model: (REPEAT_PURCHASES_SQL, 1.0),
    queries.return_risk_model: (RETURNS_SQL, 1.0),
    queries.delivery_time_model: (DELIVERIES_SQL, np.inf),
    queries.category_demand_forecast: (DEMAND_SQL, np.inf),
}


def backtest(spark, query, folder):
    """Validate a model's output rows and prediction range, and return the labels, predictions and baseline values."""
    sql, upper_bound = BACKTESTS[query]
    actual = values(query(spark, folder))
    expected = fetch_sql_rows(sql, folder)
    assert_same_rows(
        [row[:-1] for row in actual], [row[:-1] for row in expected], ordered=True
    )
    assert all(0 <= row[-1] < upper_bound for row in actual)
    return (
        np.array([row[index] for row in rows])
        for rows, index in ((actual, -2), (actual, -1), (expected, -1))
    )


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def count_recommendation_hits(spark, folder):
    """Validate each user's recommendations and count users with a hit for the model and the best-seller baseline."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for user, product, is_history in fetch_sql_rows(PURCHASES_SQL, folder):
        (train_purchases if is_history else holdout_purchases)[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for user, *entry in values(queries.product_recommendations(spark, folder)):
        recommendations[user].append(entry)

    assert set(recommendations) <= set(train_purchases)
    hits = baseline_hits = 0
    for user, purchased in train_purchases.items():
        baseline = set(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        ranks, products, scores = (
            [entry[index] for entry in recommendations[user]] for index in range(3)
        )
        assert ranks == list(range(1, len(baseline) + 1))
        assert len(
            {product for product in products if product in buyer_counts} - purchased
        ) == len(baseline)
        assert scores == sorted(scores, reverse=True)
        hits += not holdout_purchases[user].isdisjoint(products)
        baseline_hits += not holdout_purchases[user].isdisjoint(baseline)
    return hits, baseline_hits


@pytest.mark.parametrize(
    "query", [queries.repeat_purchase_model, queries.return_risk_model]
)
def test_classifiers_match_or_beat_baseline_auc_and_are_calibrated(spark, query):
    labels, predicted, baseline = backtest(spark, query, sample_data_dir("sf0.1"))
    assert (
        area_under_curve(labels, predicted) >= area_under_curve(labels, baseline) - 0.01
    )
    assert predicted.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_delivery_time_model_beats_median_baseline(spark):
    actual, predicted, median = backtest(
        spark, queries.delivery_time_model, sample_data_dir("sf0.1")
    )
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(median - actual).mean()


def test_forecast_beats_seasonal_naive_baseline(spark):
    actual, predicted, last_week = backtest(
        spark, queries.category_demand_forecast, sample_data_dir("sf0.1")
    )
    assert np.square(predicted - actual).mean() <= np.square(last_week - actual).mean()


def test_recommendations_match_or_beat_best_seller_baseline(spark):
    hits, baseline_hits = count_recommendation_hits(spark, sample_data_dir("sf0.1"))
    assert hits >= baseline_hits > 0


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_predictions_handle_edge_case_and_empty_data(spark, request, kind):
    folder = request.getfixturevalue(f"{kind}_folder")
    for query in BACKTESTS:
        backtest(spark, query, folder)
    count_recommendation_hits(spark, folder)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.repeat_purchase_model, ["ordered_again"]),
        (queries.category_demand_forecast, ["actual_units"]),
        (queries.product_recommendations, []),
    ],
)
def test_no_leakage_from_rows_at_or_after_cutoff(
    spark, odd_folder, tmp_path, query, outcome
):
    tables = generate_edge_case_tables()
    for name in ("shop_orders", "order_items", "shop_users"):
        tables[name] = [
            row
            for row in tables[name]
            if not row["created_at"] or row["created_at"] < LAST_QUARTER_START
        ]
    pre_cutoff_folder = write_parquet_tables(tmp_path, tables)
    assert_same_rows(
        query(spark, pre_cutoff_folder).drop(*outcome).collect(),
        query(spark, odd_folder).drop(*outcome).collect(),
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.return_risk_model, "was_returned"),
        (queries.delivery_time_model, "actual_hours"),
    ],
)
def test_no_target_leakage_from_scored_items(
    spark, odd_folder, tmp_path, query, outcome
):
    tables = generate_edge_case_tables()
    flipped_status = {"Complete": "Returned", "Returned": "Complete"}
    for item in tables["order_items"]:
        if item["created_at"] and item["created_at"] >= LAST_HALF_YEAR_START:
            item.update(
                status=flipped_status.get(item["status"]),
                updated_at=None,
                shipped_at=None,
                returned_at=None,
            )
            if item["delivered_at"] and item["delivered_at"] > item["created_at"]:
                item["delivered_at"] += timedelta(days=9)
    altered_folder = write_parquet_tables(tmp_path, tables)
    assert_same_rows(
        query(spark, altered_folder).drop(outcome).collect(),
        query(spark, odd_folder).drop(outcome).collect(),
    )
