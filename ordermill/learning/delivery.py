"""Predict delivery time and late-delivery risk at purchase time.

Both models use only features available when the order is placed: the delivery estimate, distances, weight, and
seller delays on the training orders. They are trained on orders purchased before a cutoff date and score the
rest, so the returned rows form a held-out test set.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.places import haversine_km
from ordermill.functions.times import date_of
from ordermill.functions.values import coalesce_zero
from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup
from ordermill.plans.dimensions import median_zip_coordinates
from ordermill.plans.lines import with_coordinates
from ordermill.plans.orders import with_delivery_metrics
from ordermill.sources.parquet import Tables, get_session
from ordermill.sources.schemas import PURCHASE
from ordermill.storage import Scratch, materialize

FEATURES = [
    "promise",
    "longest_leg",
    "mean_leg",
    "other_state",
    "heaviest_item",
    "slowest_seller",
    "mean_seller",
]

# Smoothing prior: at this many training orders, a seller's own history has the same weight as the global mean.
SELLER_PRIOR_ORDERS = 3
REGULARIZATION = 1e-3


def score_late_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Return ``is_late`` and its predicted probability for delivered orders with an estimate, from ``cutoff`` on."""
    orders = build_order_features(tables, cutoff).dropna(subset="estimated_days")
    train_df = orders.filter("is_training").withColumn(
        "label", F.col("is_late").cast("double")
    )
    test_df = orders.filter(~F.col("is_training"))

    late_rate = train_df.agg(F.avg("label")).first()[0]
    if late_rate in (None, 0, 1):
        probability = F.lit(0.5 if late_rate is None else late_rate)
    else:
        test_df = (
            LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select("order_id", "is_late", probability.alias("late_probability"))


def predict_delivery_days(tables: Tables, cutoff: date) -> DataFrame:
    """Return the actual and predicted delivery days for each delivered order purchased on or after ``cutoff``.

    The model is fit on log-transformed days, which targets the median and limits the effect of outliers.
    Predictions are clipped to the training range. Without training data, they fall back to the delivery estimate.
    """
    orders = build_order_features(tables, cutoff)
    train_df = (
        orders.filter("is_training")
        .withColumn("label", _log_scale("delivery_days"))
        .dropna(subset="label")
    )
    test_df = orders.filter(~F.col("is_training"))

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        log_days = (
            coalesce_zero(_log_scale("estimated_days"))
            if min_label is None
            else F.lit(min_label)
        )
    else:
        test_df = (
            LinearRegression(regParam=REGULARIZATION, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
        log_days = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return test_df.select(
        "order_id", "delivery_days", F.expm1(log_days).alias("predicted_days")
    )


def build_order_features(tables: Tables, cutoff: date) -> DataFrame:
    """Return delivered orders with outcomes, ``is_training`` and ``features``, imputing nulls with training means."""
    orders = with_delivery_metrics(tables["shop_orders"]).dropna(subset="delivery_days")
    orders = orders.select(
        *("order_id", "customer_id", "delivery_days", "estimated_days", "is_late"),
        (date_of(PURCHASE) < cutoff).alias("is_training"),
        _log_scale("estimated_days").alias("promise"),
    )
    with Scratch(get_session(tables)) as scratch:
        shipments = scratch.store(
            _build_shipments(
                tables,
                orders,
                scratch.store(median_zip_coordinates(tables["geolocation"])),
            )
        )
        shipment_features = (
            _add_seller_history(shipments)
            .groupBy("order_id")
            .agg(
                F.sqrt(F.max("km")).alias("longest_leg"),
                F.sqrt(F.avg("km")).alias("mean_leg"),
                F.avg("other_state").alias("other_state"),
                F.max("heaviest_item").alias("heaviest_item"),
                F.max("seller_record").alias("slowest_seller"),
                F.avg("seller_record").alias("mean_seller"),
            )
        )
        features = materialize(
            orders.drop("customer_id").join(shipment_features, "order_id", "left")
        )
    means = (
        features.filter("is_training")
        .agg(*(coalesce_zero(F.avg(name)).alias(name) for name in FEATURES))
        .first()
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features.fillna(means.asDict())
    )


def _build_shipments(
    tables: Tables, orders: DataFrame, zip_coordinates: DataFrame
) -> DataFrame:
    """Return one row per order and seller. Only training orders get ``pace``, the actual-to-estimated time log ratio."""
    shipments = (
        salted_lookup(tables["order_items"], tables["products"], "product_id")
        .groupBy("order_id", "seller_id")
        .agg(F.max(_log_scale("product_weight_g")).alias("heaviest_item"))
    )
    shipments = lookup(
        shipments,
        with_coordinates(tables["sellers"], "seller", zip_coordinates),
        "seller_id",
    )
    destinations = lookup(
        orders,
        with_coordinates(tables["customers"], "customer", zip_coordinates),
        "customer_id",
    )
    return lookup(shipments, destinations, "order_id", "inner").select(
        *("order_id", "seller_id", "heaviest_item"),
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng").alias(
            "km"
        ),
        (F.col("seller_state") != F.col("customer_state"))
        .cast("double")
        .alias("other_state"),
        F.when(
            F.col("is_training"), _log_scale("delivery_days") - F.col("promise")
        ).alias("pace"),
    )


def _add_seller_history(shipments: DataFrame) -> DataFrame:
    """Add the seller's smoothed leave-one-out mean delay on training orders, relative to the global mean."""
    mean_pace = shipments.agg(coalesce_zero(F.avg("pace"))).first()[0]
    delay = F.col("pace") - mean_pace
    seller_stats = shipments.groupBy("seller_id").agg(
        F.sum(delay).alias("delays"), F.count(delay).alias("orders")
    )
    other_order_count = coalesce_zero("orders") - delay.isNotNull().cast("int")
    smoothed_delay = (coalesce_zero("delays") - coalesce_zero(delay)) / (
        other_order_count + SELLER_PRIOR_ORDERS
    )
    has_seller = F.col("seller_id").isNotNull()
    return salted_lookup(shipments, seller_stats, "seller_id").withColumn(
        "seller_record", F.when(has_seller, smoothed_delay)
    )


def _log_scale(column: str) -> Column:
    """Return ln(1 + x), or null for negative values, since a negative duration or weight is a data error."""
    return F.when(F.col(column) >= 0, F.log1p(column))
