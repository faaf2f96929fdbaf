"""An SCD Type 2 customer dimension that keeps every customer version with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.places import region_of
from ordermill.functions.values import coalesce_unknown
from ordermill.operators.joins import filter_by_keys
from ordermill.operators.numbering import with_position_in_group
from ordermill.operators.skew import salted_lookup
from ordermill.sources.increments import IncrementalTable
from ordermill.sources.schemas import COLUMNS
from ordermill.storage import Scratch

ID = "customer_id"
ATTRIBUTES = [column for column in COLUMNS["customers"] if column != ID]
# Orders versions by the arrival of their source row. Snapshot rows have nulls in both columns, so they sort first.
VERSION_ORDER = ["valid_from", "feed_seq"]


class CustomerHistory:
    """A Type 2 slowly changing dimension. Each load atomically appends only the versions it opens or closes."""

    def __init__(self, spark: SparkSession, location: str):
        validity_schema = {
            "valid_from": "timestamp_ntz",
            "feed_seq": "bigint",
            "valid_to": "timestamp_ntz",
        }
        self._table = IncrementalTable(
            spark,
            location,
            {**COLUMNS["customers"], "version": "int", **validity_schema},
        )

    def start(self, customers: DataFrame) -> None:
        """Load the initial snapshot as version 1, unless the history is already initialized."""
        null_columns = dict.fromkeys([*VERSION_ORDER, "valid_to"], F.lit(None))
        self._table.append(
            customers.withColumns({"version": F.lit(1), **null_columns}), number=0
        )

    def apply(self, feed: DataFrame) -> None:
        """Open a new version for each feed row that changes a customer's attributes, and close the previous version.

        Apply the feed in ``received_at`` order, in one or more batches. Rows no newer than the customer's current
        version are skipped, so loads are idempotent. Adjacent rows are compared using a self-join on position
        rather than a window function, to handle feeds that are heavily skewed towards one customer.
        """
        with Scratch(feed.sparkSession) as scratch:
            rows = with_position_in_group(
                self._current_and_newer(feed, scratch), ID, VERSION_ORDER, scratch
            )
            previous = rows.select(
                ID,
                (F.col("position") + 1).alias("position"),
                F.struct(*ATTRIBUTES).alias("before"),
            )
            is_changed = ~F.struct(*ATTRIBUTES).eqNullSafe(F.col("before"))
            version_starts = rows.join(previous, [ID, "position"], "left").filter(
                is_changed
            )

            versions = with_position_in_group(
                version_starts.drop("position", "before"), ID, VERSION_ORDER, scratch
            )
            end_times = versions.select(
                ID,
                (F.col("position") - 1).alias("position"),
                F.col("valid_from").alias("valid_to"),
            )
            periods = versions.join(end_times, [ID, "position"], "left").filter(
                "valid_to IS NOT NULL OR NOT is_stored"
            )
            changes = scratch.store(
                periods.withColumn(
                    "version", F.col("first_version") + F.col("position") - 1
                )
            )
            if not changes.isEmpty():
                self._table.append(changes)

    def read(self) -> DataFrame:
        """Return all versions. ``valid_from`` is null for snapshot rows, ``valid_to`` (exclusive) for current rows."""
        region = coalesce_unknown(region_of("customer_state")).alias("customer_region")
        validity_columns = (
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
        return self._table.latest([ID, "version"]).select(
            ID, "version", *ATTRIBUTES, region, *validity_columns
        )

    def _current_and_newer(self, feed: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each feed customer's current version and newer feed rows, with the starting version number."""
        existing = filter_by_keys(
            self._table.latest([ID, "version"]).filter(F.isnull("valid_to")), feed, ID
        )
        current = scratch.store(
            existing.select(
                ID, *ATTRIBUTES, *VERSION_ORDER, F.col("version").alias("first_version")
            )
        )
        high_water_marks = current.select(
            ID, "first_version", F.struct(*VERSION_ORDER).alias("reached")
        )
        incoming = salted_lookup(
            feed.withColumnRenamed("received_at", "valid_from"), high_water_marks, ID
        )
        is_newer = F.isnull("reached") | (F.struct(*VERSION_ORDER) > F.col("reached"))
        newer_rows = incoming.filter(is_newer).fillna({"first_version": 1})
        return current.withColumn("is_stored", F.lit(True)).union(
            newer_rows.select(*current.columns, F.lit(False))
        )
