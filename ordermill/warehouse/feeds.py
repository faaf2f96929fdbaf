"""Incremental loads that apply customer and order change feeds on top of an initial snapshot."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_to_month
from ordermill.operators.joins import filter_by_keys
from ordermill.operators.numbering import assign_surrogate_keys
from ordermill.operators.reshape import explode_records
from ordermill.operators.unique_keys import insertable_rows, without_clashes
from ordermill.operators.versions import first_per_new_key, last_per_key
from ordermill.plans import dimensions
from ordermill.sources.increments import INCREMENT, IncrementalTable
from ordermill.sources.schemas import COLUMNS
from ordermill.storage import Scratch
from ordermill.warehouse.model import DIM_CUSTOMER

log = logging.getLogger(__name__)

ORDER_VERSION = ("changed_at", "feed_seq")
ACCOUNT_KEYS = ("customer_id", "customer_unique_id")


class MonthlyLoad(NamedTuple):
    """Row counts for one monthly load of the customer feed."""

    load_month: date
    rows_inserted: int
    rows_existing: int


class CustomerDimension:
    """An insert-only customer dimension that keeps the first row for each id and assigns it a stable surrogate key."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = IncrementalTable(
            spark, location, {**DIM_CUSTOMER.columns, "load_month": "date"}
        )

    def start(self, customers: DataFrame) -> None:
        """Load the initial customer snapshot, unless the dimension is already initialized."""
        members = dimensions.with_surrogate_key(
            dimensions.build_dim_customer(customers), "customer"
        )
        self._table.append(members.withColumn("load_month", F.lit(None)), number=0)

    def append_feed(self, feed: DataFrame) -> list[MonthlyLoad]:
        """Apply the feed as one idempotent load per calendar month, oldest first."""
        feed = feed.withColumn("load_month", truncate_to_month("received_at"))
        loads = []
        for month, input_count in sorted(feed.groupBy("load_month").count().collect()):
            inserted_count = self._append_month(
                feed.filter(F.col("load_month") == month), month
            )
            loads.append(
                MonthlyLoad(month, inserted_count, input_count - inserted_count)
            )
            log.info("dim_customer, %s: %d new, %d present", *loads[-1])
        return loads

    def read(self) -> DataFrame:
        """Return the dimension with each row's ``load_month``, which is null for initial snapshot rows."""
        return self._table.read().drop(INCREMENT)

    def _append_month(self, feed: DataFrame, month: date) -> int:
        existing = self.read()
        with Scratch(feed.sparkSession) as scratch:
            new_customers = first_per_new_key(
                feed, existing, "customer_id", ["feed_seq"]
            )
            members = scratch.store(
                dimensions.build_dim_customer(new_customers).withColumn(
                    "load_month", F.lit(month)
                )
            )
            inserted_count = members.count()
            if inserted_count:
                self._table.append(
                    assign_surrogate_keys(
                        members, existing, "customer_id", "customer_key"
                    )
                )
        return inserted_count


class CustomerAccounts:
    """A table of customer feed rows with separate unique constraints on ``customer_id`` and ``customer_unique_id``."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = IncrementalTable(spark, location, COLUMNS["customer_feed"])

    def insert(self, feed: DataFrame) -> int:
        """Insert rows in arrival order, skipping unique key conflicts, and return the number inserted."""
        with Scratch(feed.sparkSession) as scratch:
            candidates = scratch.store(
                without_clashes(feed, self.read(), [*ACCOUNT_KEYS, "feed_seq"])
            )
            if candidates.isEmpty():
                return 0
            return self._table.append(
                insertable_rows(candidates, ACCOUNT_KEYS, "feed_seq", scratch)
            ).count()

    def read(self) -> DataFrame:
        """Return the stored accounts."""
        return self._table.read().drop(INCREMENT)


class CurrentOrders:
    """The latest version of every order. Each merge atomically appends only the affected orders."""

    def __init__(self, spark: SparkSession, location: str):
        metadata_schema = {
            "changed_at": "timestamp_ntz",
            "feed_seq": "bigint",
            "action": "string",
        }
        self._table = IncrementalTable(
            spark, location, {**COLUMNS["shop_orders"], **metadata_schema}
        )

    def start(self, orders: DataFrame) -> None:
        """Load the initial snapshot, unless the table is already initialized. Any feed row is considered newer."""
        self._table.append(
            orders.withColumns(dict.fromkeys((*ORDER_VERSION, "action"), F.lit(None))),
            number=0,
        )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert each order's latest feed row, replacing all columns unless the stored version is at least as recent.

        Return all orders with the ``action`` taken by this merge: 'inserted', 'updated' or 'unchanged'.
        """
        columns = list(COLUMNS["shop_orders"])
        existing = filter_by_keys(
            self._table.latest("order_id"), feed, "order_id"
        ).select(
            "order_id",
            F.struct(*columns).alias("stored_row"),
            F.struct(*ORDER_VERSION).alias("stored_version"),
        )
        is_new = F.col("stored_row").isNull()
        is_changed = F.struct(*columns) != F.col("stored_row")
        changes = (
            last_per_key(feed, "order_id", ORDER_VERSION)
            .join(existing, "order_id", "left")
            .filter(is_new | (F.struct(*ORDER_VERSION) > F.col("stored_version")))
            .withColumn(
                "action",
                F.when(is_new, "inserted")
                .when(is_changed, "updated")
                .otherwise("unchanged"),
            )
        )
        increment_id = self._table.next_number()
        self._table.append(changes, increment_id)
        action = F.when(F.col(INCREMENT) == increment_id, F.col("action")).otherwise(
            "unchanged"
        )
        return self._table.latest("order_id").select(*columns, action.alias("action"))

    def read(self) -> DataFrame:
        """Return the current version of every order."""
        return self._table.latest("order_id").select(*COLUMNS["shop_orders"])


def ignored_customer_changes(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per customer and column where the stored value differs from that customer's latest feed row."""
    attributes = [column for column in COLUMNS["customers"] if column != "customer_id"]
    latest_updates = last_per_key(
        feed.select("customer_id", "feed_seq", *attributes), "customer_id", ["feed_seq"]
    )
    comparisons = explode_records(
        {
            "column_name": column,
            "stored_value": F.col(f"stored.{column}").cast("string"),
            "offered_value": F.col(f"offered.{column}").cast("string"),
        }
        for column in attributes
    )
    return (
        customers.alias("stored")
        .join(latest_updates.alias("offered"), "customer_id")
        .select("customer_id", comparisons, "feed_seq")
        .filter(~F.col("stored_value").eqNullSafe(F.col("offered_value")))
    )
