"""Tests for the generic DataFrame operators against brute-force reference results."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.errors import MissingColumnsError, DuplicateKeyError
from ordermill.operators import joins, numbering, reshape, skew, versions
from ordermill.operators.components import connected_components
from ordermill.operators.histograms import compute_histograms
from ordermill.operators.quantiles import exact_quantiles
from ordermill.storage import Scratch
from tests import brute_force
from tests.samples import collect_sorted_rows, table


def test_lookup_null_matching_is_opt_in_and_distinguishes_empty_strings(spark):
    df = table(spark, "k string", [("a",), ("a",), ("",), (None,)])
    lookup_df = table(spark, "k string, v int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(joins.lookup(df, lookup_df, "k")) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    assert collect_sorted_rows(joins.lookup(df, lookup_df, "k", match_nulls=True)) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize("limit, kept", [(2, [("a", 1)]), (1, [("a", 1), ("b", 2)])])
def test_prefilter_applies_only_within_broadcast_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    stored_df = table(spark, "k string, v int", [("a", 1), ("b", 2)])
    batch_df = table(spark, "k string", [("a",), ("a",)])
    assert (
        collect_sorted_rows(joins.prefilter_for_join(stored_df, batch_df, "k")) == kept
    )


def test_validated_joins_reject_duplicate_keys_even_if_unmatched(spark):
    unique_df = table(spark, "k string, v int", [("a", 1)])
    duplicates_df = table(spark, "k string", [("a",), ("z",), ("z",)])
    assert collect_sorted_rows(
        joins.join_many_to_one(duplicates_df, unique_df, "k", "unique")
    ) == [("a", 1), ("z", None), ("z", None)]
    assert collect_sorted_rows(
        joins.join_one_to_one(duplicates_df.distinct(), unique_df, "k", "left", "right")
    ) == [("a", 1), ("z", None)]
    with pytest.raises(DuplicateKeyError, match="right repeats 1 .* of k.*'z'"):
        joins.join_many_to_one(unique_df, duplicates_df, "k", "right")
    with pytest.raises(DuplicateKeyError, match="left repeats"):
        joins.join_one_to_one(duplicates_df, unique_df, "k", "left", "right")


def test_conform_columns_reorders_drops_extras_and_reports_missing(spark):
    df = table(spark, "extra int, b int, `a.1` int", [(0, 2, 1)])
    assert collect_sorted_rows(reshape.conform_columns(df, ["a.1", "b"], "upload")) == [
        (1, 2)
    ]
    with pytest.raises(
        MissingColumnsError, match="upload lacks required columns: c, z"
    ):
        reshape.conform_columns(df, ["z", "b", "c"], "upload")


def test_first_and_last_per_key_return_entire_row_including_nulls(spark):
    df = table(
        spark,
        "k string, v string, seq int",
        [("a", "old", 1), ("a", None, 2), (None, "x", 3)],
    )
    assert collect_sorted_rows(versions.last_per_key(df, "k", ["seq"])) == [
        (None, "x", 3),
        ("a", None, 2),
    ]
    assert collect_sorted_rows(versions.first_per_key(df, "k", ["seq"])) == [
        (None, "x", 3),
        ("a", "old", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_dense_keys_follow_code_point_order_under_any_partitioning(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 100)
    ids = [f"customer-{i}" for i in range(2_500)] + ["", "Z", "￮", "\U0001f600"]
    df = table(spark, "id string", [(value,) for value in ids]).repartition(partitions)
    assert collect_sorted_rows(
        numbering.with_dense_key(df, "id", "key", after=2**33)
    ) == list(enumerate(sorted(ids), 2**33 + 1))


def test_equal_ids_share_a_key_and_null_gets_zero(spark):
    df = table(spark, "id string", [("c2",), ("c10",), ("c2",), (None,)])
    assert collect_sorted_rows(numbering.with_dense_key(df, "id", "key")) == [
        (0, None),
        (1, "c10"),
        (2, "c2"),
        (2, "c2"),
    ]


def test_positions_restart_in_every_group(spark):
    rows = [("large", i) for i in range(500)] + [("small", 7), (None, 1), (None, 2)]
    with Scratch(spark) as scratch:
        ranked_df = numbering.with_position_in_group(
            table(spark, "g string, v int", rows), "g", [-F.col("v")], scratch
        )
        expected_large_group = [("large", i, 500 - i) for i in range(500)]
        assert collect_sorted_rows(ranked_df) == [
            (None, 1, 2),
            (None, 2, 1),
            *expected_large_group,
            ("small", 7, 1),
        ]


@pytest.mark.parametrize("cell_width", [0.01, 7, 1e9])
def test_quantiles_match_numpy_for_any_cell_width(spark, cell_width):
    rng = random.Random(1)
    groups = {
        "wide": [rng.gauss(0, 50) for _ in range(1_000)],
        "tied": [5.0] * 300 + [rng.choice([-1.0, 9.0]) for _ in range(101)],
        "single": [3.5],
        None: [1.0, 2.0],
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}
    df = table(spark, "g string, x double", [*rows, ("no values", None)])
    result_df = exact_quantiles(df, "g", "x", probabilities, cell_width)
    assert {group: stats for group, *stats in result_df.collect()} == {
        group: pytest.approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-12
        )
        for group, values in groups.items()
    }


def test_histogram_edges_are_exact_and_last_bin_includes_maximum(spark):
    amounts_df = table(
        spark, "x decimal(14,2)", [(Decimal(cents) / 100,) for cents in range(10, 71)]
    )
    counts = collect_sorted_rows(
        compute_histograms(amounts_df, {"x": F.col("x")}, 60), "bin", "value_count"
    )
    assert counts == [(bin_number, 1) for bin_number in range(1, 60)] + [(60, 2)]


def test_histogram_widens_constant_range_and_skips_all_null_measure(spark):
    df = table(spark, "seconds bigint, nothing bigint", [(120, None)] * 3)
    result_df = compute_histograms(
        df, {"minutes": F.col("seconds"), "nothing": F.col("nothing")}, 2, unit=60
    )
    assert collect_sorted_rows(result_df) == [
        ("minutes", 1, 1.5, 2.0, 0, 0.0),
        ("minutes", 2, 2.0, 2.5, 3, 2.0),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *((node, node + 1) for node in range(200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_999, leaf) for leaf in range(2_000, 2_300)),
        *(
            (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400))
            for _ in range(250)
        ),
        (4_000, 4_000),
    ]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            table(spark, "a bigint, b bigint", [*edges, *edges[:9], (None, 7)]), scratch
        )
        roots = brute_force.component_roots(edges)
        assert collect_sorted_rows(components_df) == sorted(
            (node, root) for node, root in roots.items() if node != root
        )


def _make_chain_edges(length):
    return [(i, f"c{(i + 1) // 2}", f"u{i // 2}") for i in range(length)]


def _make_disjoint_chain_edges():
    return [
        (6 * chain + i, f"{a}.{chain}", f"{b}.{chain}")
        for chain in range(300)
        for i, a, b in _make_chain_edges(6)
    ]


def _make_skewed_random_edges():
    rng = random.Random(3)
    keys = [None, *(f"k{i}" for i in range(60))]
    return [
        (1_000 + offset, rng.choice(keys), rng.choice([*keys, *["hot"] * 20]))
        for offset in range(200)
    ]


@pytest.mark.parametrize(
    "how, match_nulls",
    [("left", False), ("left", True), ("inner", False), ("left_anti", True)],
)
def test_salted_lookup_matches_unsalted_lookup(spark, how, match_nulls):
    df = spark.range(9_000).selectExpr(
        "CASE WHEN id < 4000 THEN 1 WHEN id >= 8000 THEN id END AS k", "id % 2 AS v"
    )
    lookup_df = table(
        spark,
        "k int, name string",
        [(1, "hot"), (None, "null"), (8_500, "cold"), (7, "unused")],
    )
    assert skew.hot_key_conditions(df, "k")[0] is not None
    assert collect_sorted_rows(
        skew.salted_lookup(df, lookup_df, "k", how, match_nulls)
    ) == collect_sorted_rows(joins.lookup(df, lookup_df, "k", how, match_nulls))


def test_preceding_sum_on_skewed_data_matches_window_function(spark):
    df = spark.range(6_000).selectExpr(
        "if(id < 5000, NULL, id % 300) AS k", "id", "id % 7 AS weight"
    )
    window_sum = F.expr(
        "sum(weight) OVER (PARTITION BY k ORDER BY xxhash64(id)) - weight"
    )
    totals_df = skew.with_preceding_sum(df, "k", "id", F.col("weight"), "before")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.select("*", window_sum)
    )
