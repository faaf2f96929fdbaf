"""Mix overlapping sources to target weights using minimum-cost flow.

Sources overlap when they contain the same text, and sampling each independently would oversample those texts. Instead:

1. Spark groups the documents into pools by membership pattern, the set of sources that contain their text.
2. A flow over those pools fills every source's quota with minimal repetition. If there are many pools, they are
   partitioned into several networks, which each get a share of every quota and are solved in parallel. Words are
   then rebalanced across their pools until the flow is globally optimal.
3. Spark converts each flow into full passes over its documents, plus a seeded sample for the remainder.

Only one row per source is collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import cycle, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.flow import TextPool, allocate_words, compute_pool_cost
from ordermill.llm.frames import (
    PassthroughColumns,
    ddl_to_arrow_schema,
    build_arrow_table,
    digest,
    repeat_rows,
    create_local_dataframe,
)
from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup, join_with_row_index
from ordermill.storage import Scratch, materialize

Weights = Mapping[str | None, float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000
POOLS_PER_NETWORK = 20_000
# Up to this limit, Spark computes a group's top rows without shuffling the whole group to one task.
MAX_POOLS_PER_MOVE = 1000
# Pools with more sources are always rebalanced, which is cheaper than ranking them for every source pair.
MAX_PAIRED_SOURCES = 64
MIN_BIN_ROWS = 1024
# Relative deviation from a source's target allowed before short documents are repeated to close the gap.
TOLERANCE = 0.01
FLOW_SCHEMA = "pool bigint, source_no int, offered bigint, flow bigint"


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign ``weights`` round-robin to sources in code-point order, nulls last. Raises above ``MAX_SOURCES``."""
    sources = (
        docs.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; merge them into fewer before mixing"
        )
    return {row["source"]: weight for row, weight in zip(sources, cycle(weights))}


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    network_pools: int = POOLS_PER_NETWORK,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, capped at ``max_repeats``.

    ``share`` of the total word count is split across sources by weight (see ``compute_source_targets``), and each
    source ends up within half a document of its target. Returns, per input row, ``doc_id``, ``source``, ``size`` in
    words, ``source_size``, ``target`` and ``copies``. The result is deterministic regardless of partitioning. Each
    task solves a network of about ``network_pools`` pools; multiple networks are rebalanced until their cost matches
    that of a single network.

    A null source uses the weight of the key None, and a source without a weight is not sampled. A null or blank text
    has size 0 and no copies; texts are never truncated. Duplicate rows with the same id (which may be null), source
    and text all count, and their copies differ by at most one. Other columns are ignored; empty input returns no rows.
    """
    plan = materialize(
        _plan_distinct_rows(
            docs, weights, share, max_repeats, seed, network_pools
        ).drop("identity")
    )
    return repeat_rows(plan, "rows").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copies_per_row().alias("copies"),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` specifies, with its columns unchanged."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = _plan_distinct_rows(
        passthrough.docs, weights, share, max_repeats, seed, POOLS_PER_NETWORK
    )
    sampled_df = materialize(
        plan.filter(F.col("takes") > 0).select("identity", "rows", "takes")
    )
    keyed_df = passthrough.docs.withColumn(
        "identity", digest("doc_id", "source", F.hex(digest("text")))
    )
    indexed_df = join_with_row_index(
        keyed_df, sampled_df, "identity", "rows", passthrough.tie_order(), "copy"
    )
    return passthrough.restore(
        indexed_df.withColumn(
            "take", F.explode(F.array_repeat(F.lit(True), _copies_per_row()))
        )
    )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: int
) -> list[Fraction]:
    """Split ``share`` of all words by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[i] = min(
            remaining_words * exact_weights[i] / remaining_weight,
            Fraction(max_repeats * sizes[i]),
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def _copies_per_row() -> Column:
    """Split an identity's ``takes`` evenly across its ``rows`` and return the count for row index ``copy``."""
    return F.expr("int((takes + copy) DIV `rows`)")


def _plan_distinct_rows(
    docs: DataFrame,
    weights: Weights,
    share: float,
    repeats: int,
    seed: int,
    network_pools: int,
) -> DataFrame:
    """Build the mix plan with one row per ``identity``; ``takes`` is the total copies of its ``rows`` input rows."""
    if share < 0 or repeats < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "share and weights must not be negative, and max_repeats must be positive"
        )
    with Scratch(docs.sparkSession) as scratch:
        pooled_df = _assign_pools(docs, weights, scratch)
        sizes, row_counts = _aggregate_by_source(
            pooled_df, len(weights), F.sum("words"), F.count("*")
        )
        targets = compute_source_targets(sizes, list(weights.values()), share, repeats)

        flows = scratch.store(
            _compute_flows(
                _aggregate_pools(pooled_df, scratch),
                sizes,
                targets,
                repeats,
                network_pools,
            )
        )
        (full_pass_words,) = _aggregate_by_source(
            flows, len(weights), F.sum(F.col("copies") * F.col("offered"))
        )
        remainders = (
            round(target) - allocated
            for target, allocated in zip(targets, full_pass_words)
        )
        bin_counts = (
            math.ceil(min(math.sqrt(count), count / MIN_BIN_ROWS))
            for count in row_counts
        )
        sources = create_local_dataframe(
            docs.sparkSession,
            zip(
                range(len(weights)), sizes, map(float, targets), remainders, bin_counts
            ),
            "source_no int, source_size bigint, target double, remainder bigint, bins bigint",
        )
        allocated_df = materialize(
            salted_lookup(pooled_df, flows, ["pool", "source_no"]).drop(
                "content", "pool", "offered"
            )
        )
    base_plan = lookup(allocated_df, F.broadcast(sources), "source_no").fillna(
        {"copies": 0, "target": 0.0}
    )
    plan = _top_up_sources(
        base_plan.withColumn("takes", F.col("copies") * F.col("rows")), repeats, seed
    )
    return plan.select(
        "identity", "doc_id", "source", "size", "source_size", "target", "rows", "takes"
    )


def _aggregate_by_source(
    df: DataFrame, num_sources: int, *agg_exprs: Column
) -> list[list[int]]:
    """Return one list per aggregate, indexed by source number, with 0 for sources that have no rows."""
    by_source = {
        source: values
        for source, *values in df.groupBy("source_no").agg(*agg_exprs).collect()
    }
    return [
        [
            by_source[source][i] if source in by_source else 0
            for source in range(num_sources)
        ]
        for i in range(len(agg_exprs))
    ]


def _assign_pools(docs: DataFrame, weights: Weights, scratch: Scratch) -> DataFrame:
    """Deduplicate rows, drop their text and assign a ``pool`` to those eligible for sampling."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sized_df = docs.select(
        "doc_id", "source", digest("text").alias("content"), word_count.alias("size")
    )
    distinct_df = sized_df.groupBy(*sized_df.columns).agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    source_index = create_local_dataframe(
        docs.sparkSession, enumerate(weights), "source_no int, source string"
    )
    indexed_df = lookup(
        distinct_df, F.broadcast(source_index), "source", match_nulls=True
    )
    keyed_df = scratch.store(
        indexed_df.withColumn("identity", digest("doc_id", "source", F.hex("content")))
    )

    patterns = keyed_df.groupBy("content").agg(
        F.sort_array(F.collect_set("source_no")).alias("pattern")
    )
    overlaps = patterns.filter(F.size("pattern") > 1).select(
        "content", F.xxhash64("pattern").alias("pool")
    )
    pool = F.when(
        (F.col("size") > 0) & F.isnotnull("source_no"), F.coalesce("pool", "source_no")
    )
    return scratch.store(
        salted_lookup(keyed_df, overlaps, "content").withColumn("pool", pool)
    )


def _aggregate_pools(pooled_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Count each pool's words in total (``words``), over distinct texts (``size``) and by source (``offers``)."""
    eligible_df = pooled_df.filter(F.isnotnull("pool"))
    by_source = eligible_df.groupBy("pool", "source_no").agg(
        F.sum("words").alias("words")
    )
    offers = F.sort_array(F.collect_list(F.struct("source_no", "words"))).alias(
        "offers"
    )
    pool_sizes = (
        eligible_df.select("pool", "content", "size")
        .distinct()
        .groupBy("pool")
        .agg(F.sum("size").alias("size"))
    )
    return scratch.store(
        by_source.groupBy("pool")
        .agg(F.sum("words").alias("words"), offers)
        .join(pool_sizes, "pool")
    )


def _compute_flows(
    pools: DataFrame,
    sizes: list[int],
    targets: list[Fraction],
    repeats: int,
    network_pools: int,
) -> DataFrame:
    """Compute the flow per pool and source as full ``copies`` of the ``offered`` words and the ``chance`` of one more.

    Each small pool is assigned to one network. Large pools, of which there are at most ``network_pools``, are split
    across all networks so that every network has the same alternatives to its small pools.
    """
    num_networks = max(math.ceil(pools.count() / network_pools), 1)
    is_large = F.col("words") >= sum(sizes) / network_pools
    network_ids = F.when(is_large, F.lit(list(range(num_networks)))).otherwise(
        F.array(F.pmod("pool", F.lit(num_networks)))
    )
    partitioned_df = pools.select(
        "*",
        F.size(network_ids).alias("slices"),
        F.posexplode(network_ids).alias("slice", "network"),
    )
    rates = [target / max(size, 1) for target, size in zip(targets, sizes)]
    solve = partial(_solve_network, rates, repeats, ddl_to_arrow_schema(FLOW_SCHEMA))
    network_flows = partitioned_df.groupBy("network").applyInArrow(
        lambda network: solve(network), FLOW_SCHEMA
    )

    totals = network_flows.groupBy("pool", "source_no").agg(
        F.sum("offered").alias("offered"), F.sum("flow").alias("flow")
    )
    if num_networks > 1:
        arcs = totals.join(
            pools.select("pool", "size", F.size("offers").alias("sources")), "pool"
        )
        totals = _rebalance_flows(
            arcs, list(map(round, targets)), repeats, network_pools
        )
    rate_exprs = "int(flow DIV offered) AS copies", "flow % offered / offered AS chance"
    return totals.selectExpr("pool", "source_no", "offered", *rate_exprs)


def _solve_network(
    rates: list[Fraction], repeats: int, schema: pa.Schema, network: pa.Table
) -> pa.Table:
    """Solve the flow for one network. A source's quota is its global rate times its words available in the network."""
    pool_rows = network.sort_by("pool").to_pylist()
    pools = []
    available_words = Counter()
    for pool_row in pool_rows:
        slice_counts = (
            (offer["source_no"], _split_word_count(offer["words"], pool_row))
            for offer in pool_row["offers"]
        )
        words_by_source = {source: words for source, words in slice_counts if words}
        available_words.update(words_by_source)
        capacities = {
            source: repeats * words for source, words in words_by_source.items()
        }
        pools.append(
            TextPool(max(_split_word_count(pool_row["size"], pool_row), 1), capacities)
        )
    flows = allocate_words(
        pools,
        [round(rate * available_words[source]) for source, rate in enumerate(rates)],
    )
    arcs = [
        (pool_row["pool"], source, pool.capacities[source] // repeats, words)
        for pool_row, pool, flow in zip(pool_rows, pools, flows)
        for source, words in flow.items()
    ]
    return build_arrow_table(list(zip(*arcs)), schema) if arcs else schema.empty_table()


def _split_word_count(word_count: int, pool_row: dict) -> int:
    """Return one pool slice's share of ``word_count``. Shares are nearly equal and sum exactly to the total."""
    return (word_count + pool_row["slice"]) // pool_row["slices"]


def _rebalance_flows(
    arcs: DataFrame, quotas: list[int], repeats: int, network_pools: int
) -> DataFrame:
    """Jointly re-solve the top candidate pools from all networks until the flow converges.

    Any cost reduction is a chain of moves: one pool increases its flow to a source, others shift words between
    sources, and one decreases its flow. The candidates include the best pool for every move, so the flow is optimal
    once they yield no improvement.
    """
    previous_scratch = Scratch(arcs.sparkSession)
    while True:
        with previous_scratch:
            current_scratch = Scratch(arcs.sparkSession)
            arcs = current_scratch.store(arcs)
        (allocated,) = _aggregate_by_source(arcs, len(quotas), F.sum("flow"))
        reroute = partial(
            _reroute,
            [quota - words for quota, words in zip(quotas, allocated)],
            repeats,
        )
        network = arcs.join(
            _select_rebalance_candidates(arcs, len(quotas), repeats, network_pools),
            "pool",
            "left_semi",
        )
        updated_arcs = current_scratch.store(
            network.groupBy().applyInArrow(lambda table: reroute(table), arcs.schema)
        )
        if updated_arcs.isEmpty():
            return arcs
        arcs = arcs.join(updated_arcs, "pool", "left_anti").unionByName(updated_arcs)
        previous_scratch = current_scratch


def _select_rebalance_candidates(
    arcs: DataFrame, num_sources: int, repeats: int, network_pools: int
) -> DataFrame:
    """Select the cheapest unsaturated and costliest used pools per source, and those that can shift most per pair."""

    def select_top_pools(
        moves: DataFrame, partition_cols: list[str], sort_key: Column
    ) -> DataFrame:
        limit = min(
            math.ceil(network_pools / 3 / num_sources ** len(partition_cols)),
            MAX_POOLS_PER_MOVE,
        )
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(sort_key, "pool")
        )
        return (
            moves.withColumn("rank", rank).filter(F.col("rank") <= limit).select("pool")
        )

    pool_flow = F.sum("flow").over(Window.partitionBy("pool"))
    residual_capacity = repeats * F.col("offered") - F.col("flow")
    has_many_sources = F.col("sources") > MAX_PAIRED_SOURCES
    arcs_to_rank = arcs.filter(~has_many_sources).withColumns(
        {"given": pool_flow, "room": residual_capacity}
    )
    unsaturated_arcs = arcs_to_rank.filter(F.col("room") > 0)
    used_arcs = arcs_to_rank.filter(F.col("flow") > 0)
    pairs = unsaturated_arcs.select(
        "pool", F.col("source_no").alias("to"), "room"
    ).join(used_arcs.drop("room"), "pool")
    return (
        select_top_pools(
            unsaturated_arcs, ["source_no"], (F.col("given") + 1) / F.col("size")
        )
        .union(
            select_top_pools(used_arcs, ["source_no"], -F.col("given") / F.col("size"))
        )
        .union(
            select_top_pools(
                pairs.filter(F.col("source_no") != F.col("to")),
                ["source_no", "to"],
                -F.least("flow", "room"),
            )
        )
        .union(arcs.filter(has_many_sources).select("pool"))
    )


def _reroute(missing: list[int], repeats: int, network: pa.Table) -> pa.Table:
    """Reallocate these pools' flow plus the words ``missing`` due to rounding. Return no rows if nothing improves."""
    network = network.sort_by([("pool", "ascending"), ("source_no", "ascending")])
    pools = []
    current_cost = 0
    allocated = Counter()
    capacities = Counter()
    for _, rows in groupby(network.to_pylist(), itemgetter("pool")):
        arcs = list(rows)
        pools.append(
            TextPool(
                arcs[0]["size"],
                {arc["source_no"]: repeats * arc["offered"] for arc in arcs},
            )
        )
        current_cost += compute_pool_cost(pools[-1], sum(arc["flow"] for arc in arcs))
        allocated.update({arc["source_no"]: arc["flow"] for arc in arcs})
        capacities.update(pools[-1].capacities)
    deltas = [
        min(max(words, -allocated[source]), capacities[source] - allocated[source])
        for source, words in enumerate(missing)
    ]
    flows = allocate_words(
        pools, [allocated[source] + words for source, words in enumerate(deltas)]
    )
    if (
        not any(deltas)
        and sum(
            compute_pool_cost(pool, sum(flow.values()))
            for pool, flow in zip(pools, flows)
        )
        >= current_cost
    ):
        return network.schema.empty_table()
    words = pa.array([words for flow in flows for words in flow.values()], pa.int64())
    return network.set_column(network.schema.get_field_index("flow"), "flow", words)


def _top_up_sources(base_plan: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Add one extra copy of documents, in seeded random order, until each source's ``remainder`` is filled.

    Documents are ordered by a uniform random value minus their pool's ``chance``, so each pool contributes roughly
    its allocated flow. The sort key is split into bins; every bin is included or excluded as a whole, except the
    boundary bin in which the source reaches its target.
    """
    random_value = (
        F.shiftrightunsigned(F.xxhash64("identity", F.lit(seed)), 11) / 2.0**53
    )
    sort_key = F.when(
        F.col("copies") < max_repeats, (random_value - F.col("chance") + 1) / 2
    )
    binned_df = base_plan.withColumns(
        {"place": sort_key, "bin": F.floor(sort_key * F.col("bins"))}
    )

    bin_totals = (
        binned_df.dropna(subset="bin")
        .groupBy("source_no", "remainder", "bin")
        .agg(F.sum("words").alias("words"))
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("bin")
    ) - F.col("words")
    eligible_bins = bin_totals.withColumn(
        "room", F.col("remainder") - preceding_words
    ).filter(F.col("room") >= 0)
    last_bins = (
        eligible_bins.groupBy("source_no").agg(F.max("bin"), F.min("room")).collect()
    )
    cutoffs = create_local_dataframe(
        base_plan.sparkSession, last_bins, "source_no int, last_bin bigint, room bigint"
    )

    binned_df = lookup(binned_df, F.broadcast(cutoffs), "source_no")
    in_last_bin = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    extra_copies = F.when(F.col("bin") < F.col("last_bin"), F.col("rows")).otherwise(0)
    resolved_df = binned_df.filter(~in_last_bin).withColumn(
        "takes", F.col("takes") + extra_copies
    )
    boundary_groups = binned_df.filter(in_last_bin).groupBy("source_no")
    return resolved_df.unionByName(
        boundary_groups.applyInArrow(
            lambda table: _fill_remainder(max_repeats, table), binned_df.schema
        )
    )


def _fill_remainder(max_repeats: int, candidates: pa.Table) -> pa.Table:
    """Greedily add each row that fits, then the smallest skipped row if that gets closer to the target.

    If a source is dominated by a few long documents, both options may miss its target by more than ``TOLERANCE``.
    Short documents then close the gap: they either gain copies or lose them to make room for the long one.
    """
    candidates = candidates.sort_by([("place", "ascending"), ("identity", "ascending")])
    sizes, row_counts, initial_copies = (
        candidates[name].to_pylist() for name in ("size", "rows", "takes")
    )

    def adjust_copies(budget: int, copies: list[int]) -> tuple[int, list[int]]:
        """Add one copy of each row that fits the budget or, if over budget, remove one of each that fits the excess."""
        copies = list(copies)
        step = 1 if budget > 0 else -1
        for i, size in enumerate(sizes):
            max_change = (
                max_repeats * row_counts[i] - copies[i] if step > 0 else copies[i]
            )
            delta = step * min(max_change, row_counts[i], abs(budget) // size)
            budget, copies[i] = budget - delta * size, copies[i] + delta
        return budget, copies

    budget, copies = adjust_copies(candidates["room"][0].as_py(), initial_copies)
    options = [(budget, copies)]
    if skipped := [
        (size, i)
        for i, size in enumerate(sizes)
        if copies[i] < initial_copies[i] + row_counts[i]
    ]:
        size, i = min(skipped)
        options.append((budget - size, [*copies[:i], copies[i] + 1, *copies[i + 1 :]]))
    for _ in range(max_repeats):
        if all(
            abs(error) > TOLERANCE * candidates["target"][0].as_py()
            for error, _ in options
        ):
            options = [adjust_copies(*option) for option in options]
    _, copies = min(options, key=lambda option: abs(option[0]))
    return candidates.set_column(
        candidates.schema.get_field_index("takes"),
        "takes",
        pa.array(copies, pa.int64()),
    )
