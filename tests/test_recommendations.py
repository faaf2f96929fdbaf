"""Tests for recommendations to buyers with small and very large purchase histories."""

from collections import Counter, defaultdict

from ordermill.learning.recommendations import (
    BUYER_KEY,
    PRIOR_MEMBERS,
    MAX_SHORTLIST_SIZE,
    assign_peer_groups,
    recommend,
)
from tests.samples import collect_sorted_rows, table
from tests.shuffles import collect_shuffle_stats, create_session_without_auto_broadcast


def test_candidates_are_shuffled_as_arrays_not_individual_rows(spark):
    purchases_df = (
        create_session_without_auto_broadcast(spark)
        .range(200)
        .selectExpr(f"string(id) AS {BUYER_KEY}", "string(id % 50) AS product_id")
    )
    result_df = recommend(purchases_df)
    assert sum(count for _, count in collect_shuffle_stats(result_df)) < 4 * 200
    assert result_df.count() == 10 * 200


def test_recommendations_match_brute_force_when_purchases_exceed_shortlist_size(spark):
    product_ranges = {
        "all": range(MAX_SHORTLIST_SIZE + 9),
        "most": range(MAX_SHORTLIST_SIZE),
        "some": range(3, 40),
        "one": range(1),
    }
    baskets = {
        buyer: {f"p{i:04}" for i in indices}
        for buyer, indices in product_ranges.items()
    }
    purchase_rows = [
        (buyer, product) for buyer, basket in baskets.items() for product in basket
    ]
    purchases_df = table(spark, f"{BUYER_KEY} string, product_id string", purchase_rows)
    peer_groups = defaultdict(list)
    scores = defaultdict(Counter)
    for buyer, group in collect_sorted_rows(
        assign_peer_groups(purchases_df), BUYER_KEY, "peer_group"
    ):
        peer_groups[group].append(buyer)
    for peers in peer_groups.values():
        for product, buyer_count in Counter(
            product for peer in peers for product in baskets[peer]
        ).items():
            for peer in (peer for peer in peers if product not in baskets[peer]):
                scores[peer][product] = max(
                    scores[peer][product], buyer_count / (len(peers) + PRIOR_MEMBERS)
                )
    assert collect_sorted_rows(recommend(purchases_df, count=3)) == [
        (buyer, rank, *candidate)
        for buyer in sorted(scores)
        for rank, candidate in enumerate(
            sorted(
                scores[buyer].items(),
                key=lambda candidate: (-candidate[1], candidate[0]),
            )[:3],
            1,
        )
    ]
