"""Predict a product's category from its size, weight and listing features by a weighted vote of similar products.

Log-transformed features are binned into several randomly shifted grids (random binning; Rahimi and Recht,
2007). In each grid, a product's cell votes for the most frequent categories among its other products. The model is
a table of counts per cell and is applied with a join, so the cost is linear in the number of products regardless of
the number of categories. A product's own label is excluded from the counts before voting (leave-one-out), so the
labeled products can be used to evaluate the predictions.
"""

import random
from itertools import combinations, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import salted_lookup
from ordermill.operators.versions import first_per_key, top_n_per_key
from ordermill.sources.schemas import PRODUCT_MEASURES
from ordermill.storage import materialize

CATEGORY_COLUMN = "product_category_name"
PHYSICAL_FEATURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
LISTING_FEATURES = tuple(
    name for name in PRODUCT_MEASURES if name not in PHYSICAL_FEATURES
)

# The features used by each grid. Grids that omit a feature can still bin products where it is missing.
FEATURE_GRIDS = (
    *[PHYSICAL_FEATURES] * 8,
    *combinations(PHYSICAL_FEATURES, 3),
    *((*PHYSICAL_FEATURES, name) for name in LISTING_FEATURES),
    LISTING_FEATURES,
)
# Ratios of a cell's upper bound to its lower bound, assigned to the grids round-robin.
CELL_RATIOS = (1.5, 2.0, 4.0)
VOTES_PER_CELL = 2


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's actual category and ``predicted_category`` (null only if no other product is labeled)."""
    log_features = (
        F.when(F.col(name) > 0, F.log(name)).alias(name) for name in PRODUCT_MEASURES
    )
    features = products.select("product_id", CATEGORY_COLUMN, *log_features)
    binned = features.select(
        "product_id", CATEGORY_COLUMN, F.explode(_grid_cells()).alias("cell")
    )

    votes = salted_lookup(binned, _get_top_categories_by_cell(binned), "cell").select(
        "product_id", F.inline(_category_votes())
    )
    vote_totals = votes.groupBy("product_id", "category").agg(
        (-F.sum("share")).alias("rank")
    )
    top_categories = first_per_key(vote_totals, "product_id", ["rank"])
    prediction = F.coalesce("category", _fallback_category(products)).alias(
        "predicted_category"
    )
    return features.join(top_categories, "product_id", "left").select(
        "product_id", CATEGORY_COLUMN, prediction
    )


def _grid_cells() -> Column:
    """Return a product's hashed cell id in each grid. Missing feature values get a dedicated bin."""
    rng = random.Random(1)

    def bin_feature(name: str, ratio: float) -> Column:
        return F.coalesce(
            F.floor(F.col(name) / F.log(F.lit(ratio)) + rng.random()), F.lit(2**31)
        )

    grids = enumerate(zip(FEATURE_GRIDS, cycle(CELL_RATIOS)))
    return F.array(
        *(
            F.xxhash64(F.lit(grid_id), *(bin_feature(name, ratio) for name in names))
            for grid_id, (names, ratio) in grids
        )
    )


def _get_top_categories_by_cell(binned: DataFrame) -> DataFrame:
    """Return each cell's label count (``members``) and top categories (``leaders``, one extra for leave-one-out)."""
    counts = materialize(
        binned.dropna(subset=CATEGORY_COLUMN)
        .groupBy("cell", F.col(CATEGORY_COLUMN).alias("category"))
        .count()
    )
    top_counts = top_n_per_key(
        counts, "cell", [F.desc("count"), "category"], VOTES_PER_CELL + 1
    )
    top_categories = top_counts.groupBy("cell").agg(
        F.collect_list(F.struct("count", "category")).alias("leaders")
    )
    return top_categories.join(
        counts.groupBy("cell").agg(F.sum("count").alias("members")), "cell"
    )


def _category_votes() -> Column:
    """Return a cell's leave-one-out top categories and their vote shares, as decimals so that sums are exact."""
    neighbor_count = F.col("members") - F.isnotnull(CATEGORY_COLUMN).cast("int")

    def exclude_own_label(candidate: Column) -> Column:
        rank = (
            candidate["category"].eqNullSafe(F.col(CATEGORY_COLUMN)).cast("int")
            - candidate["count"]
        )
        return F.struct(rank.alias("rank"), candidate["category"].alias("category"))

    def build_vote(candidate: Column) -> Column:
        share = (-candidate["rank"] / (neighbor_count + 1)).cast("decimal(7,6)")
        return F.struct(candidate["category"].alias("category"), share.alias("share"))

    ranked = F.sort_array(
        F.filter(
            F.transform("leaders", exclude_own_label),
            lambda candidate: candidate["rank"] < 0,
        )
    )
    return F.transform(F.slice(ranked, 1, VOTES_PER_CELL), build_vote)


def _fallback_category(products: DataFrame) -> Column:
    """Return another product's category as the fallback for a product with no labeled neighbors in any cell."""
    examples = (
        products.select("product_id", CATEGORY_COLUMN)
        .dropna()
        .orderBy("product_id")
        .take(2)
    )
    candidates = (
        F.when(F.col("product_id") != product_id, category)
        for product_id, category in examples
    )
    return F.coalesce(*candidates, F.lit(None).cast("string"))
