"""Streaming jobs for order versions, deliveries and reviews."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import date_of, is_after, truncate_to_month, parse_time
from ordermill.operators.joins import lookup, filter_by_keys
from ordermill.operators.reshape import union_all
from ordermill.session import run_concurrently
from ordermill.sources.increments import INCREMENT
from ordermill.sources.schemas import COLUMNS, DELIVERY, ESTIMATE
from ordermill.streaming.job import StreamJob, merge_running_totals, get_batch_periods

LATE_THRESHOLD_HOURS = 24
REVIEW_WINDOW_DAYS = 7


class OrderState(StreamJob):
    """Tracks each order's current status and late-delivery flag. An older version never overwrites a newer one.

    Orders can be resent years later, so the state (one small row per order) has no watermark.
    """

    inputs = ("order_feed",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        version_schema = {
            "feed_seq": "bigint",
            "changed_at": "timestamp_ntz",
            "order_status": "string",
            "is_late": "boolean",
        }
        history_schema = {"rows_seen": "bigint", "first_changed_at": "timestamp_ntz"}
        self._states = self._table(
            "states", {"order_id": "string", **version_schema, **history_schema}
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_late = is_after(parse_time(DELIVERY), parse_time(ESTIMATE)).alias("is_late")
        return feed.groupBy("order_id").agg(
            F.max(F.struct("changed_at", "feed_seq", "order_status", is_late)).alias(
                "current"
            ),
            F.count("*").alias("rows_seen"),
            F.min("changed_at").alias("first_changed_at"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.append(batch_df.select("*", "current.*"), batch_id)

    def result(self) -> DataFrame:
        """Return the latest state of each order."""
        return self._states.latest("order_id").drop(INCREMENT)


class StatusCounts(StreamJob):
    """Counts distinct order versions per day and status, routing rows over a day late to a separate table.

    Counted versions are partitioned by day, and each batch is deduplicated against its own partitions only. There is
    no watermark, so no row is dropped, regardless of arrival order or batch boundaries.
    """

    inputs = ("order_feed",)
    GROUP = ("day", "order_status")
    VERSION = ("order_id", "changed_at", "order_status")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        version_schema = {
            column: COLUMNS["order_feed"][column] for column in self.VERSION
        }
        counts_schema = {
            "day": "date",
            "order_status": "string",
            "changes": "bigint",
            "late_rows": "bigint",
        }
        self._counted = self._table(
            "counted_versions", {**version_schema, "day": "date"}, "day"
        )
        self._late = self._table("late_rows", COLUMNS["order_feed"])
        self._counts = self._table("counts", counts_schema)

    def prepare(self, feed: DataFrame) -> DataFrame:
        is_late = F.col("received_at") - F.col("changed_at") > timedelta(
            hours=LATE_THRESHOLD_HOURS
        )
        return feed.withColumns({"day": date_of("changed_at"), "late": is_late})

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = batch_df.filter(~F.col("late")).select(*self.VERSION, "day")
        late = batch_df.filter("late")
        counted = self._counted.read(before=batch_id).filter(
            F.col("day").isin(get_batch_periods(on_time, "day"))
        )
        uncounted = lookup(
            on_time.distinct(), counted, self.VERSION, "left_anti", match_nulls=True
        )
        new_versions, _ = run_concurrently(
            self.spark,
            lambda: self._counted.append(uncounted, batch_id),
            lambda: self._late.append(late, batch_id),
        )
        grouped = union_all([new_versions, late]).groupBy(*self.GROUP)
        agg_exprs = F.count_if(F.isnull("late")).alias("changes"), F.count(
            "late"
        ).alias("late_rows")
        merge_running_totals(
            self._counts, grouped.agg(*agg_exprs), self.GROUP, batch_id
        )

    def result(self) -> DataFrame:
        """Return the ``changes`` and ``late_rows`` counts for each day and status."""
        return self._counts.newest().drop(INCREMENT)

    def late_rows(self) -> DataFrame:
        """Return the late-arriving feed rows with all their columns."""
        return self._late.read().drop(INCREMENT)


class ReviewMatch(StreamJob):
    """Joins delivered orders to reviews written within a week of delivery, regardless of which arrives first.

    Neither stream is ordered, so both sides are buffered in tables rather than in stream-stream join state,
    and each batch recomputes only the affected orders. The tables are partitioned by month, and reads are pruned
    to the partitions that could match the batch's dates.
    """

    inputs = ("shop_orders", "order_reviews")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        delivery_schema = {"order_id": "string", "delivery_date": "date"}
        review_schema = {
            "order_id": "string",
            "review_id": "string",
            "review_score": "int",
            "review_date": "date",
        }
        metrics_schema = {
            "reviews": "bigint",
            "lowest_score": "int",
            "first_review_date": "date",
        }
        self._deliveries = self._table(
            "deliveries", {**delivery_schema, "month": "date"}, "month"
        )
        self._reviews = self._table(
            "reviews", {**review_schema, "month": "date"}, "month"
        )
        self._matches = self._table("matches", {**delivery_schema, **metrics_schema})

    def prepare(self, orders: DataFrame, reviews: DataFrame) -> DataFrame:
        deliveries = orders.select(
            "order_id", date_of(parse_time(DELIVERY)).alias("delivery_date")
        ).dropna()
        parsed_reviews = reviews.select(
            "order_id",
            "review_id",
            "review_score",
            date_of(parse_time("review_creation_date")).alias("review_date"),
        )
        events = union_all(
            [
                deliveries,
                parsed_reviews.dropna(subset=["order_id", "review_id", "review_date"]),
            ]
        )
        return events.withColumn(
            "month", truncate_to_month(F.coalesce("delivery_date", "review_date"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._deliveries.append(
                batch_df.dropna(subset="delivery_date"), batch_id
            ),
            lambda: self._reviews.append(batch_df.dropna(subset="review_id"), batch_id),
        )
        month = F.col("month")
        months = get_batch_periods(
            batch_df,
            F.explode(
                F.array(
                    month,
                    truncate_to_month(F.date_sub("review_date", REVIEW_WINDOW_DAYS)),
                )
            ),
        )
        candidate_deliveries = self._deliveries.read().filter(month.isin(months))
        candidate_reviews = self._reviews.read().filter(
            month.isin(months) | F.add_months(month, -1).isin(months)
        )
        deliveries = (
            filter_by_keys(candidate_deliveries, batch_df, "order_id")
            .select("order_id", "delivery_date")
            .distinct()
        )
        reviews = lookup(candidate_reviews, deliveries, "order_id", "inner")
        reviews_in_window = reviews.filter(
            F.datediff("review_date", "delivery_date").between(0, REVIEW_WINDOW_DAYS)
        )
        matches = (
            union_all([deliveries, reviews_in_window])
            .groupBy("order_id", "delivery_date")
            .agg(
                F.count_distinct("review_id").alias("reviews"),
                F.min("review_score").alias("lowest_score"),
                F.min("review_date").alias("first_review_date"),
            )
        )
        self._matches.append(matches, batch_id)

    def result(self) -> DataFrame:
        """Return one row per delivered order, including orders without reviews."""
        return self._matches.latest("order_id").drop(INCREMENT)
