"""Tests for the ML models: holdout accuracy, data leakage, and sparse or empty training data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.definitions import SqlDefinitions
from ordermill.learning import (
    baskets,
    categories,
    delivery,
    demand,
    queries,
    recommendations,
    segments,
    tariff,
)
from ordermill.learning.queries import FORECAST_START, TRAINING_CUTOFF
from ordermill.plans.orders import with_delivery_metrics
from ordermill.sources.parquet import ParquetTables
from ordermill.sources.schemas import DELIVERY, PURCHASE
from tests.samples import (
    CLEAN_TABLES,
    customer,
    create_source_df,
    create_source_dfs,
    line,
    order,
    product,
    collect_sorted_rows,
    table,
)
from tests.sql_comparison import assert_same_rows, run_sql


def test_late_risk_ranks_late_orders_higher_without_label_leakage(spark, data_dirs):
    tables = ParquetTables(spark, data_dirs["medium"])
    risks = collect_sorted_rows(delivery.score_late_risk(tables, TRAINING_CUTOFF))
    late_risks, on_time_risks = (
        np.array([risk for _, is_late, risk in risks if is_late == label])
        for label in (True, False)
    )
    assert all(0 <= risk <= 1 for *_, risk in risks)
    assert (late_risks[:, None] > on_time_risks).mean() > 0.75

    is_sampled = F.col("order_id").isin([order_id for order_id, *_ in risks[::10]])
    modified_df = tables["shop_orders"].withColumn(
        DELIVERY, F.when(is_sampled, "2030-01-01").otherwise(F.col(DELIVERY))
    )
    rescored_df = delivery.score_late_risk(
        {**tables, "shop_orders": modified_df}, TRAINING_CUTOFF
    )
    assert [risk for *_, risk in collect_sorted_rows(rescored_df)] == pytest.approx(
        [risk for *_, risk in risks], abs=1e-6
    )


def test_predicted_delivery_days_beat_training_median_baseline(spark, data_dirs):
    tables = ParquetTables(spark, data_dirs["medium"])
    orders_df = with_delivery_metrics(tables["shop_orders"]).dropna(
        subset="delivery_days"
    )
    is_training = F.col(PURCHASE).cast("date") < TRAINING_CUTOFF
    median = orders_df.where(is_training).agg(F.median("delivery_days")).first()[0]
    predictions_df = delivery.predict_delivery_days(tables, TRAINING_CUTOFF)
    actual, predicted = np.array(
        collect_sorted_rows(predictions_df, "delivery_days", "predicted_days")
    ).T
    assert len(actual) == orders_df.where(~is_training).count() and predicted.min() >= 0
    assert np.abs(actual - predicted).mean() < 0.75 * np.abs(actual - median).mean()


@pytest.mark.parametrize(
    "cutoff, scored",
    [(date(2020, 1, 1), 6), (date(2024, 1, 1), 1)],
    ids=["untrained", "barely"],
)
def test_delivery_models_score_orders_with_missing_features(
    spark, data_dirs, cutoff, scored
):
    edge_case_tables = ParquetTables(spark, data_dirs["awkward"])
    risks = collect_sorted_rows(delivery.score_late_risk(edge_case_tables, cutoff))
    predictions = collect_sorted_rows(
        delivery.predict_delivery_days(edge_case_tables, cutoff)
    )
    assert len(risks) == len(predictions) == scored
    assert all(0 <= risk <= 1 for *_, risk in risks) and all(
        0 <= days < 100 for *_, days in predictions
    )


def test_tariff_matches_least_squares_on_joined_lines(spark, data_dirs):
    tables = ParquetTables(spark, data_dirs["medium"])
    lines = tables["order_items"].distinct().toPandas()
    for name in ("shop_orders", "products", "sellers", "customers"):
        lines = lines.merge(tables[name].toPandas())
    numeric_values = lines[["product_weight_g", "price", "freight_value"]].astype(float)
    is_valid = (
        (numeric_values >= 0).all(axis=1)
        & lines["seller_state"].notna()
        & lines["customer_state"].notna()
    )
    weight_g, price, freight = numeric_values[is_valid].to_numpy().T
    features = np.c_[
        np.ones(len(price)),
        weight_g / 1000,
        price,
        (lines["seller_state"] != lines["customer_state"])[is_valid],
    ]
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(features, freight)
    assert [tuple(row) for row in tariff.fit_tariff(tables).collect()] == [
        (
            term,
            pytest.approx(coefficient),
            len(price),
            pytest.approx(np.sqrt(residual_sum_squares / len(price))),
        )
        for term, coefficient in zip(tariff.TERMS, coefficients)
    ]


def test_tariff_is_null_when_features_are_collinear(spark, data_dirs):
    tables = ParquetTables(spark, data_dirs["medium"])
    collinear_tables = {
        **tables,
        "sellers": tables["sellers"].withColumn("seller_state", F.lit("abroad")),
    }
    tariff_df = tariff.fit_tariff(collinear_tables)
    assert (
        collect_sorted_rows(tariff_df.where("item_lines > 1000"), "coefficient", "rmse")
        == [(None, None)] * 4
    )


def test_category_predictions_beat_majority_baseline_without_label_leakage(
    spark, data_dirs
):
    tables = ParquetTables(spark, data_dirs["medium"])
    predictions = collect_sorted_rows(categories.predict_categories(tables["products"]))
    label_counts = Counter(label for _, label, _ in predictions if label is not None)
    assert {predicted for *_, predicted in predictions} <= set(label_counts)
    assert (
        sum(label == predicted for _, label, predicted in predictions)
        > max(label_counts.values()) + 0.3 * label_counts.total()
    )

    product_id, _, predicted = predictions[0]
    modified_label = F.when(F.col("product_id") == product_id, "brand_new").otherwise(
        F.col(categories.CATEGORY_COLUMN)
    )
    rescored_df = categories.predict_categories(
        tables["products"].withColumn(categories.CATEGORY_COLUMN, modified_label)
    )
    assert collect_sorted_rows(rescored_df)[0] == (product_id, "brand_new", predicted)


def test_predicted_category_is_null_only_if_no_other_product_is_labelled(spark):
    unlabelled = [
        product(f"p{index}", None, weight)
        for index, weight in enumerate([None, "-1", "5"] * 10)
    ]
    predictions_df = categories.predict_categories(
        create_source_df(spark, "products", [product("only"), *unlabelled])
    )
    assert Counter(collect_sorted_rows(predictions_df.drop("product_id"))) == {
        ("toys", None): 1,
        (None, "toys"): 30,
    }


def test_category_prediction_handles_high_cardinality_labels(spark):
    size_exprs = (
        f"pow(5, floor(id / {2 * 10**axis}) % 10) AS {name}"
        for axis, name in enumerate(categories.PHYSICAL_FEATURES)
    )
    listing_exprs = (f"int(NULL) AS {name}" for name in categories.LISTING_FEATURES)
    id_and_label_exprs = (
        "string(id) AS product_id",
        f"string(id div 2) AS {categories.CATEGORY_COLUMN}",
    )
    paired_products_df = spark.range(20_000).selectExpr(
        *id_and_label_exprs, *size_exprs, *listing_exprs
    )
    predictions_df = categories.predict_categories(paired_products_df)
    assert (
        predictions_df.where(
            F.col(categories.CATEGORY_COLUMN) == F.col("predicted_category")
        ).count()
        == 20_000
    )


def test_forecast_beats_seasonal_naive_baseline_without_future_leakage(
    spark, data_dirs
):
    tables = ParquetTables(spark, data_dirs["medium"])
    daily_counts = {
        (category, day): line_count
        for category, day, line_count in demand.count_daily_lines(tables).collect()
    }
    forecast = collect_sorted_rows(demand.forecast_lines(tables, FORECAST_START))
    known_categories = sorted(
        {category for category, day in daily_counts if day < FORECAST_START}
    )
    horizon = [FORECAST_START + timedelta(offset) for offset in range(28)]
    assert [row[:3] for row in forecast] == [
        (name, day, daily_counts.get((name, day), 0))
        for name in known_categories
        for day in horizon
    ]

    def predict_seasonal_naive(category, day):
        return daily_counts.get(
            (category, FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)),
            0,
        )

    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in forecast)
    assert squared_error < 0.7 * sum(
        (actual - predict_seasonal_naive(category, day)) ** 2
        for category, day, actual, _ in forecast
    )

    training_tables = {
        **tables,
        "shop_orders": tables["shop_orders"].where(
            F.col(PURCHASE) < str(FORECAST_START)
        ),
    }
    training_only_forecast = collect_sorted_rows(
        demand.forecast_lines(training_tables, FORECAST_START)
    )
    assert [row[3] for row in training_only_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_forecast_from_single_day_repeats_that_day(spark):
    forecast_df = demand.forecast_lines(
        create_source_dfs(spark, CLEAN_TABLES), date(2023, 1, 2), days=7
    )
    assert (
        collect_sorted_rows(forecast_df, "forecast_lines") == [(pytest.approx(1),)] * 14
    )


def assert_five_tight_segments(segments_df):
    recency, frequency, spend, labels = np.array(
        collect_sorted_rows(segments_df.drop("customer_unique_id")), dtype=float
    ).T
    features = np.c_[recency, np.log(frequency), np.log1p(spend)]
    features = (features - features.mean(axis=0)) / features.std(axis=0).clip(min=1e-12)
    clusters = [features[labels == label] for label in range(1, 6)]
    assert all(map(len, clusters)) and sum(map(len, clusters)) == len(features)
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        < 0.3 * (features**2).sum()
    )


def test_segments_are_compact_and_buyer_features_match_sql_definition(spark, data_dirs):
    segments_df = queries.buyer_segments(spark, data_dirs["medium"])
    assert_same_rows(
        segments_df.drop("segment"),
        run_sql(SqlDefinitions()["buyer_activity"], data_dirs["medium"]),
    )
    assert_five_tight_segments(segments_df)


def test_outlier_buyers_do_not_cause_empty_segments(spark):
    prices = [f"{100 + cents / 100:.2f}" for cents in range(120)] + [
        "999999999999.00",
        "0.00",
    ]
    tables = {
        "customers": [customer(price, price) for price in prices],
        "shop_orders": [order(price, price) for price in prices],
        "order_items": [line(price, price=price) for price in prices],
    }
    assert_five_tight_segments(
        segments.segment_buyers(create_source_dfs(spark, tables))
    )


def test_itemset_min_support_threshold_is_inclusive(spark):
    transactions = [(["a", "b", "c"],)] * 5 + [(["a", "d"],)] * 4 + [(["d"],)]
    itemsets_df = baskets.find_frequent_itemsets(
        table(spark, "items array<string>", transactions)
    )
    assert collect_sorted_rows(itemsets_df) == [
        ("a|b", 2, 5, 0.5, pytest.approx(0.5 / 0.9 / 0.5)),
        ("a|b|c", 3, 5, 0.5, pytest.approx(0.5 / 0.9 / 0.5 / 0.5)),
        ("a|c", 2, 5, 0.5, pytest.approx(0.5 / 0.9 / 0.5)),
        ("b|c", 2, 5, 0.5, pytest.approx(2)),
    ]


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, data_dirs
):
    tables = ParquetTables(spark, data_dirs["medium"])
    purchases_df = recommendations.purchases(tables)
    buyer_products = defaultdict(list)
    for buyer, product_id in purchases_df.orderBy(
        F.hash(*purchases_df.columns)
    ).collect():
        buyer_products[buyer].append(product_id)
    held_out = {
        (buyer, buyer_products[buyer].pop())
        for buyer in sorted(buyer_products)[::3]
        if len(buyer_products[buyer]) > 1
    }
    training_pairs = [
        (buyer, product_id)
        for buyer, products in buyer_products.items()
        for product_id in products
    ]

    recommendations_df = recommendations.recommend(
        table(spark, "customer_unique_id string, product_id string", training_pairs)
    )
    recommended = set(
        collect_sorted_rows(recommendations_df, "customer_unique_id", "product_id")
    )
    assert len(recommended) == 10 * len(buyer_products) and recommended.isdisjoint(
        training_pairs
    )
    best_sellers = dict(
        Counter(product_id for _, product_id in training_pairs).most_common(10)
    )
    assert len(recommended & held_out) > 3 * sum(
        product_id in best_sellers for _, product_id in held_out
    )


def test_recommendations_match_brute_force_even_when_buyer_owns_all_best_sellers(spark):
    pairs = [
        (f"buyer{size}", f"p{index:02}")
        for size in (1, 2, 5, 9, 20, 28, 30)
        for index in range(size)
    ]
    purchases_df = table(spark, "customer_unique_id string, product_id string", pairs)
    members_by_group = defaultdict(set)
    for buyer, group in collect_sorted_rows(
        recommendations.assign_peer_groups(purchases_df),
        "customer_unique_id",
        "peer_group",
    ):
        members_by_group[group].add(buyer)

    def score(buyer, product_id):
        peer_groups = (peers for peers in members_by_group.values() if buyer in peers)
        prior = recommendations.PRIOR_MEMBERS
        return max(
            sum((peer, product_id) in pairs for peer in peers) / (len(peers) + prior)
            for peers in peer_groups
        )

    expected = []
    for buyer in sorted({buyer for buyer, _ in pairs}):
        candidate_scores = {
            product_id: score(buyer, product_id)
            for _, product_id in pairs
            if (buyer, product_id) not in pairs
        }
        top_candidates = sorted(
            candidate_scores.items(),
            key=lambda candidate: (-candidate[1], candidate[0]),
        )[:3]
        expected += [
            (buyer, rank, *candidate)
            for rank, candidate in enumerate(top_candidates, start=1)
        ]
    assert (
        collect_sorted_rows(recommendations.recommend(purchases_df, count=3))
        == expected
    )


@pytest.mark.parametrize(
    "query, awkward_rows, empty_rows",
    [
        (queries.buyer_segments, 5, 0),
        (queries.category_demand_forecast, 3 * 28, 0),
        (queries.category_imputation, 9, 0),
        (queries.freight_model, 4, 4),
    ],
)
def test_models_handle_small_and_empty_datasets(
    spark, data_dirs, query, awkward_rows, empty_rows
):
    assert len(query(spark, data_dirs["awkward"]).collect()) == awkward_rows
    assert len(query(spark, data_dirs["empty"]).collect()) == empty_rows
