"""Segment buyers by recency, frequency and monetary value (RFM) using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.values import money_sum_or_zero
from ordermill.plans.lines import buyer_orders, deduplicate_lines
from ordermill.session import map_concurrently
from ordermill.sources.parquet import Tables
from ordermill.storage import Scratch, materialize

RFM_FEATURES = ["recency", "frequency", "monetary"]
SEEDS = (1, 2, 3)


def buyer_activity(tables: Tables) -> DataFrame:
    """Return each buyer's last purchase date, order count and total spend on lines with a positive price."""
    order_spend = (
        deduplicate_lines(tables["order_items"].filter(F.col("price") > 0), "price")
        .groupBy("order_id")
        .agg(F.sum("price").alias("spend"))
    )
    return (
        buyer_orders(tables)
        .join(order_spend, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("date").alias("last_purchase"),
            F.count("*").alias("orders"),
            money_sum_or_zero("spend").alias("spend"),
        )
    )


def segment_buyers(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Return each buyer's recency, order count, spend and ``segment``, numbered from 1 by descending spend."""
    buyers = materialize(buyer_activity(tables))
    last_purchase_day = F.unix_date("last_purchase")
    reference_day = buyers.agg(F.max(last_purchase_day)).first()[0]
    buyers = buyers.select(
        "customer_unique_id",
        (F.lit(reference_day) - last_purchase_day).alias("recency_days"),
        "orders",
        "spend",
    )
    if reference_day is None:
        return buyers.withColumn("segment", F.lit(1))

    scaled_df = _standardize_features(
        buyers,
        dict(
            zip(
                RFM_FEATURES, (F.col("recency_days"), F.log("orders"), F.log1p("spend"))
            )
        ),
    )
    model = _fit_best_kmeans(scaled_df, num_segments)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(_assemble_features(scaled_df)).select(
        *buyers.columns, segment.alias("segment")
    )


def _standardize_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features.values()
    )
    scaled_cols = {
        name: (feature - mean) / stddev if has_variance else F.lit(0.0)
        for (name, feature), (mean, stddev, has_variance) in zip(
            features.items(), df.agg(*stats).first()
        )
    }
    return df.withColumns(scaled_cols)


def _fit_best_kmeans(df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Training uses distinct points weighted by buyer count, so duplicate points are processed as a single row.
    """
    with Scratch(df.sparkSession) as scratch:
        weighted_points = _assemble_features(
            scratch.store(df.groupBy(*RFM_FEATURES).agg(F.count("*").alias("buyers")))
        )
        estimators = {
            seed: KMeans(k=num_clusters, seed=seed, weightCol="buyers", tol=0.01)
            for seed in SEEDS
        }
        models = map_concurrently(
            df.sparkSession, SEEDS, lambda seed: estimators[seed].fit(weighted_points)
        )
    return min(models.values(), key=lambda model: model.summary.trainingCost)


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=RFM_FEATURES, outputCol="features").transform(df)
