"""Tests for source mixing: word targets, min-cost flow optimality and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from ordermill.llm import mixing
from ordermill.llm.flow import TextPool, iter_cost_steps, allocate_words
from ordermill.llm.mixing import (
    assign_cyclic_weights,
    mix,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def total_cost(pools, flows):
    """Return the total flow cost, charging each word the number of passes at its cost step."""
    return sum(
        next(
            passes
            for passes in iter_cost_steps()
            if int(passes * pool.words) > word_idx
        )
        for pool, flow in zip(pools, flows)
        for word_idx in range(sum(flow.values()))
    )


def flow_totals_by_source(flows):
    return [sum(flow.get(source, 0) for flow in flows) for source in range(3)]


@pytest.mark.parametrize("seed", range(12))
def test_allocation_has_minimum_cost(seed):
    rng = random.Random(seed)
    patterns = [(0,), (0, 1), (1, 2), (2,)]
    pools = [
        TextPool(rng.randint(1, 4), {source: rng.randint(1, 4) for source in pattern})
        for pattern in patterns
    ]
    pool_allocations = (
        [
            dict(zip(limits, words))
            for words in product(*(range(limit + 1) for limit in limits.values()))
        ]
        for _, limits in pools
    )
    all_flows = list(product(*pool_allocations))
    quotas = flow_totals_by_source(rng.choice(all_flows))
    flows = allocate_words(pools, quotas)
    assert flow_totals_by_source(flows) == quotas and tuple(flows) in all_flows
    min_cost = min(
        total_cost(pools, candidate)
        for candidate in all_flows
        if flow_totals_by_source(candidate) == quotas
    )
    assert total_cost(pools, flows) == pytest.approx(min_cost)


def test_targets_are_capped_and_excess_is_redistributed():
    assert compute_source_targets([1, 10, 89, 0], [3, 2, 1, 1], 1.0, 3) == [
        3,
        30,
        67,
        0,
    ]
    assert compute_source_targets([10, 10], [1, 0], 5.0, 3) == [30, 0]


@pytest.mark.parametrize("network_pools", [1000, 8])
def test_plan_meets_source_targets_and_is_deterministic(spark, network_pools):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 40)) for _ in range(4000)),
    ]
    sources = ["hot"] * 12 + ["é", "Z", "a", "a", None]
    rows = [
        (doc_id, rng.choice(texts), "en", rng.choice(sources)) for doc_id in range(5000)
    ]
    rows += [
        (5000 + i, "very common text", "en", rng.choice(sources)) for i in range(3000)
    ]
    rows += [(-1, random_text(rng, 30_000), "en", "long"), (-2, None, "en", "blank")]
    docs = make_docs_df(spark, rows)
    weights = assign_cyclic_weights(docs)
    assert weights == {"Z": 1, "a": 2, "blank": 3, "hot": 1, "long": 2, "é": 3, None: 1}

    plan = plan_mix(docs, weights, network_pools=network_pools).collect()
    assert {row.doc_id: row.size for row in plan} == {
        row[0]: len(split_words(row[1])) for row in rows
    }
    assert {row.copies for row in plan} == {0, 1, 2, 3}
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    for group in by_source.values():
        assert (
            group[0].source_size
            == sum(row.size for row in group)
            >= group[0].target / 3
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - group[0].target)
            <= max(row.size for row in group) / 2 + 1
        )
    assert Counter(plan) == Counter(
        plan_mix(docs.repartition(7), weights, network_pools=network_pools).collect()
    )


@pytest.mark.parametrize(("seed", "sources"), [(0, 6), (1, 6), (2, 70)])
def test_partitioned_networks_match_single_network_cost(spark, seed, sources):
    rng = random.Random(seed)
    word_counts = {
        pattern: rng.randint(5, 200)
        for n in range(1, 5)
        for pattern in combinations(range(6), n)
    }
    word_counts[tuple(range(sources))] = 20
    sizes = [
        sum(size for pattern, size in word_counts.items() if source in pattern)
        for source in range(sources)
    ]
    targets = compute_source_targets(
        sizes, [1, 2, 8, 1, 4, 2] + [0.001] * (sources - 6), 1.0, 3
    )
    pools = [
        TextPool(size, dict.fromkeys(pattern, 3 * size))
        for pattern, size in word_counts.items()
    ]
    pools_df = spark.createDataFrame(
        [
            (i, size * len(limits), [(source, size) for source in limits], size)
            for i, (size, limits) in enumerate(pools)
        ],
        "pool bigint, words bigint, offers array<struct<source_no: int, words: bigint>>, size bigint",
    )

    flows = [Counter() for _ in pools]
    for arc in mixing._compute_flows(
        pools_df, sizes, targets, repeats=3, network_pools=8
    ).collect():
        flows[arc.pool][arc.source_no] = round((arc.copies + arc.chance) * arc.offered)
    quotas = list(map(round, targets))
    assert total_cost(pools, flows) == pytest.approx(
        total_cost(pools, allocate_words(pools, quotas)), rel=1e-9
    )
    assert [sum(flow[source] for flow in flows) for source in range(sources)] == quotas


def test_shared_texts_are_assigned_to_source_without_exclusive_texts(spark):
    rng = random.Random(6)
    shared, exclusive = ([random_text(rng, 10) for _ in range(200)] for _ in range(2))
    rows = [(text, "narrow") for text in shared] + [
        (text, "broad") for text in shared + exclusive
    ]
    docs = make_docs_df(
        spark,
        [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(rows)],
    )
    mixed_df = mix(docs, {"narrow": 1, "broad": 1}, share=2 / 3)
    assert collect_row_counts(mixed_df, "text", "source") == Counter(
        rows[:200] + rows[400:]
    )


@pytest.mark.parametrize("share", [0.5, 0.9, 1.5, 2.6])
def test_minimizes_target_error_with_skewed_document_sizes(spark, share):
    rng = random.Random(7)
    docs = make_docs_df(
        spark,
        enumerate([random_text(rng, 800), *(random_text(rng, 10) for _ in range(20))]),
    )
    plan = plan_mix(docs, {None: 1}, share).collect()
    target = 1000 * share
    min_error = min(
        abs(800 * n_long + 10 * n_short - target)
        for n_long in range(4)
        for n_short in range(61)
    )
    assert abs(sum(row.size * row.copies for row in plan) - target) == pytest.approx(
        min_error
    )
    assert {row.copies for row in plan} <= {0, 1, 2, 3}


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", "en", None),
        (None, "c", None, None),
        (2, None, None, None),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, (3, "a b", "en", "unweighted")]),
        "copies",
        "size",
        "identity",
        "copy",
    )
    mixed_df = mix(docs, {None: 1, "absent": 5}, share=2.0)
    assert collect_row_counts(mixed_df) == Counter(
        [(*row, "mine", "mine", "mine", "mine") for row in rows[:3]] * 2
    )


def test_empty_table(spark):
    docs = make_docs_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs)).collect() == []
