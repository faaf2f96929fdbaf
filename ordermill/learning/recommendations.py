"""Recommend products by collaborative filtering with MinHash clustering (Das et al., WWW 2007).

Each hash function assigns a buyer to the peer group keyed by their product with the lowest hash, so two buyers
share a group with probability equal to the Jaccard similarity of their purchases. A global group of all buyers
provides best-sellers as a fallback for those without peers. A product's score for a buyer is its highest purchase
rate across their groups. The cost is linear in the number of purchases: no buyer or product pairs are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import broadcast_if_small, lookup, prefilter_for_join
from ordermill.operators.numbering import with_position_in_group
from ordermill.operators.skew import salted_lookups
from ordermill.operators.versions import top_n_per_key
from ordermill.sources.parquet import Tables
from ordermill.storage import Scratch

BUYER_KEY = "customer_unique_id"
NUM_HASH_FUNCTIONS = 8
GLOBAL_PEER_GROUP = 0

# Smoothing prior added to each group's size, so that a single peer does not produce an overconfident score.
PRIOR_MEMBERS = 5

# Number of top products stored as one array per group. Up to this size, Spark applies the limit before the shuffle.
MAX_SHORTLIST_SIZE = 1000

FIRST_PAGE_SIZE = 16
# Every buyer joins to the top best-sellers, so broadcast this many pages of them (at most 16,368 rows).
BROADCAST_PAGES = 10


def purchases(tables: Tables) -> DataFrame:
    """Return distinct (buyer, product) purchase pairs, limited to products in the products table."""
    buyers = lookup(
        tables["shop_orders"],
        tables["customers"].dropna(subset=BUYER_KEY),
        "customer_id",
        "inner",
    )
    dimensions = [
        (tables["products"].select("product_id"), "product_id"),
        (buyers, "order_id"),
    ]
    return (
        salted_lookups(tables["order_items"], dimensions, "inner")
        .select(BUYER_KEY, "product_id")
        .distinct()
    )


def recommend(purchases_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` highest-scoring products each buyer has not bought, ranked by ``position``.

    These always fall in the top ``owned + count`` of one of the buyer's groups, which bounds the search depth.
    """
    scratch = Scratch(purchases_df.sparkSession, compact=True)
    purchases_df = scratch.store(purchases_df)
    members = scratch.store(assign_peer_groups(purchases_df)).withColumn(
        "depth", F.col("owned") + count
    )
    group_sizes = members.groupBy("peer_group").agg(F.count("*").alias("members"))
    buyer_counts = scratch.store(_count_product_buyers(purchases_df, members))
    shortlists = scratch.store(_heads(buyer_counts, group_sizes))
    exceeds_shortlist = F.col("depth") > MAX_SHORTLIST_SIZE
    heavy_members = members.filter(exceeds_shortlist)
    if heavy_members.isEmpty():
        return _recommend_from_shortlists(purchases_df, members, shortlists, count)

    rankings = scratch.store(
        _rank_group_products(
            prefilter_for_join(buyer_counts, heavy_members, "peer_group"),
            group_sizes,
            scratch,
        )
    )
    heavy_buyers = broadcast_if_small(heavy_members.select(BUYER_KEY))
    heavy_purchases, other_purchases = (
        purchases_df.join(heavy_buyers, BUYER_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return _recommend_from_shortlists(
        other_purchases, members.filter(~exceeds_shortlist), shortlists, count
    ).unionByName(
        _recommend_from_pages(heavy_purchases, heavy_members, rankings, count)
    )


def _recommend_from_shortlists(
    purchases_df: DataFrame, members: DataFrame, shortlists: DataFrame, count: int
) -> DataFrame:
    """Recommend by merging each buyer's shortlists in one row. Requires ``depth <= MAX_SHORTLIST_SIZE``."""
    array_cols = ("costs", "products")
    is_global_group = F.col("peer_group") == GLOBAL_PEER_GROUP
    sliced_cols = (
        F.slice(name, 1, F.col("depth").cast("int")).alias(name) for name in array_cols
    )
    peer_candidates = lookup(
        members.filter(~is_global_group), shortlists, "peer_group", "inner"
    ).select(BUYER_KEY, *sliced_cols)
    # Repartition first: partial aggregation would sort every candidate without reducing the shuffle size.
    by_buyer = (
        peer_candidates.unionByName(purchases_df, allowMissingColumns=True)
        .repartition(BUYER_KEY)
        .groupBy(BUYER_KEY)
    )
    collected_cols = (
        F.flatten(F.collect_list(name)).alias(name) for name in array_cols
    )
    buyers = by_buyer.agg(F.collect_list("product_id").alias("basket"), *collected_cols)

    best_sellers = shortlists.filter(is_global_group).select(
        *(F.col(name).alias(f"top_{name}") for name in array_cols)
    )
    merged_cols = (
        F.concat(name, F.slice(f"top_{name}", 1, F.size("basket") + count)).alias(name)
        for name in array_cols
    )
    candidates = buyers.crossJoin(F.broadcast(best_sellers)).select(
        BUYER_KEY, "basket", *merged_cols
    )
    ranked = candidates.select(
        BUYER_KEY, "basket", F.sort_array(F.arrays_zip(*array_cols)).alias("offers")
    )
    ranked = ranked.select(BUYER_KEY, "basket", "offers.products", "offers.costs")
    unpurchased = F.posexplode(
        F.slice(F.array_except("products", "basket"), 1, count)
    ).alias("index", "product_id")
    score = -F.element_at(
        "costs", F.array_position("products", F.col("product_id")).cast("int")
    )
    position = F.col("index") + 1
    return ranked.select("*", unpurchased).select(
        BUYER_KEY, position.alias("position"), "product_id", score.alias("score")
    )


def _recommend_from_pages(
    purchases_df: DataFrame, members: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend by joining each buyer to only the ranking pages they need. Supports any number of purchases."""
    depth = F.col("depth")
    member_pages = members.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_number(depth)))
    )
    pages = rankings.withColumn("page", _page_number(F.col("position")))
    join_keys = ["peer_group", "page"]
    is_hot_page = (F.col("peer_group") == GLOBAL_PEER_GROUP) & (
        F.col("page") < BROADCAST_PAGES
    )
    best_sellers = member_pages.filter(is_hot_page).join(
        F.broadcast(pages.filter(is_hot_page)), join_keys
    )
    candidates = (
        member_pages.filter(~is_hot_page)
        .join(pages, join_keys)
        .unionByName(best_sellers)
    )
    scored = (
        candidates.filter(F.col("position") <= depth)
        .groupBy(BUYER_KEY, "product_id")
        .agg(F.max("score").alias("score"))
    )
    unpurchased = scored.join(purchases_df, [BUYER_KEY, "product_id"], "left_anti")
    top_products = top_n_per_key(
        unpurchased, BUYER_KEY, [F.desc("score"), "product_id"], count
    )
    return top_products.select(BUYER_KEY, "position", "product_id", "score")


def assign_peer_groups(purchases_df: DataFrame) -> DataFrame:
    """Return one row per buyer and assigned ``peer_group``, with the buyer's purchased product count (``owned``)."""
    product_hash = F.xxhash64("product_id")
    minhash_keys = (
        F.min_by(product_hash, F.xxhash64(F.lit(seed), product_hash))
        for seed in range(NUM_HASH_FUNCTIONS)
    )
    buyers = purchases_df.groupBy(BUYER_KEY).agg(
        F.count("*").alias("owned"),
        F.array(F.lit(GLOBAL_PEER_GROUP), *minhash_keys).alias("groups"),
    )
    return buyers.select(
        BUYER_KEY, "owned", F.explode(F.array_distinct("groups")).alias("peer_group")
    )


def _count_product_buyers(purchases_df: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``buyers`` per peer group and product."""
    return (
        purchases_df.join(members, BUYER_KEY)
        .groupBy("peer_group", "product_id")
        .agg(F.count("*").alias("buyers"))
    )


def _heads(buyer_counts: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Return each peer group's top ``products`` in rank order, with ``costs`` (scores negated so the best sort first)."""
    entries = F.sort_array(
        F.collect_list(F.struct("position", "product_id", "buyers"))
    ).alias("entries")
    top_products = top_n_per_key(
        buyer_counts, "peer_group", [F.desc("buyers"), "product_id"], MAX_SHORTLIST_SIZE
    )
    shortlists = (
        top_products.groupBy("peer_group").agg(entries).join(group_sizes, "peer_group")
    )
    negated_scores = F.transform(
        "entries.buyers", lambda buyer_count: -_score(buyer_count)
    )
    return shortlists.select(
        "peer_group",
        F.col("entries.product_id").alias("products"),
        negated_scores.alias("costs"),
    )


def _rank_group_products(
    buyer_counts: DataFrame, group_sizes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rank all products within each peer group, returning their ``position`` and ``score``."""
    ranked = with_position_in_group(
        buyer_counts, "peer_group", [-F.col("buyers"), "product_id"], scratch
    )
    score = _score(F.col("buyers"))
    return lookup(ranked, group_sizes, "peer_group").select(
        "peer_group", "position", "product_id", score.alias("score")
    )


def _score(buyer_count: Column) -> Column:
    """Return the smoothed fraction of a group's ``members`` that bought a product."""
    return buyer_count / (F.col("members") + PRIOR_MEMBERS)


def _page_number(position: Column) -> Column:
    """Return the zero-based page of a position. Page sizes double, so any ranking has at most a few dozen pages."""
    return F.floor(F.log2((position - 1) / FIRST_PAGE_SIZE + 1))
