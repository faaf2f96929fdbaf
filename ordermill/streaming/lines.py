"""Streaming jobs for order lines.

A duplicate line can arrive arbitrarily late, so a watermark cannot bound the deduplication state. To avoid an
unbounded state store, these jobs deduplicate each micro-batch against their target table. For lines joined to an
order, that table is partitioned by purchase month and a batch reads only its own partitions. This assumes that a
purchase timestamp never changes once known. Uploads have no date, so their table is bucketed by key instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import date_key
from ordermill.functions.values import MONEY_TOTAL_TYPE, all_of, all_not_null
from ordermill.operators.joins import broadcast_if_small, lookup, prefilter_for_join
from ordermill.operators.reshape import union_all
from ordermill.operators.versions import first_per_key, filter_earlier_than_stored
from ordermill.plans.lines import deduplicate_lines, with_category, with_purchase_date
from ordermill.plans.orders import with_delivery_metrics
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources import uploads
from ordermill.sources.increments import INCREMENT, BucketedTable
from ordermill.sources.parquet import Tables
from ordermill.sources.schemas import COLUMNS, LINE_AMOUNTS, LINE_KEY
from ordermill.storage import Scratch
from ordermill.streaming.job import StreamJob, merge_running_totals, get_batch_periods
from ordermill.warehouse.layout import MONTH, month_key

LINE_COLUMNS = COLUMNS["order_items"]
FACT_COLUMNS = {**LINE_COLUMNS, "customer_id": "string", "purchase_date_key": "int"}


class UploadIngest(StreamJob):
    """Ingests order lines from uploaded CSV files, keeping the first record from the lowest file id for each key.

    A record is appended if its key is new, or if the stored record came from a file with a higher id.
    """

    inputs = ("csv_files",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        line_schema = {**LINE_COLUMNS, "file_id": "bigint"}
        validation_schema = {"status": "string", "missing_columns": "string"}
        self._lines = BucketedTable(spark, f"{location}/lines", line_schema, LINE_KEY)
        self._keyless = self._table(
            "keyless_records", {**line_schema, "record_no": "int"}
        )
        self._refused = self._table(
            "refused_files", {**COLUMNS["csv_files"], **validation_schema}
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(F.col("source_table") == "order_items")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = all_not_null(*LINE_KEY)
        with Scratch(self.spark) as scratch:
            records = scratch.store(uploads.typed_records(batch_df, "order_items"))
            incoming = self._lines.aligned(
                first_per_key(
                    records.filter(has_key), LINE_KEY, ["file_id", "record_no"]
                )
            )
            to_append = filter_earlier_than_stored(
                incoming, self._lines.read(), LINE_KEY, "file_id"
            )
            run_concurrently(
                self.spark,
                lambda: self._lines.append(to_append, batch_id),
                lambda: self._keyless.append(records.filter(~has_key), batch_id),
                lambda: self._refused.append(
                    uploads.check_files(batch_df).filter(F.col("status") != "ok"),
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        """Return the deduplicated lines with their source file ids."""
        return first_per_key(self._lines.read().drop(INCREMENT), LINE_KEY, ["file_id"])

    def keyless_records(self) -> DataFrame:
        """Return the records that lack an order id or a parsable line number."""
        return self._keyless.read().drop(INCREMENT)

    def refused_files(self) -> DataFrame:
        """Return the files rejected as malformed or incomplete, with their full contents and rejection reason."""
        return self._refused.read().drop(INCREMENT)


class FactJob(StreamJob):
    """Base job for the fact table at ``location``. Lines stay pending until their order, product and seller exist."""

    def __init__(self, spark: SparkSession, location: str, tables: Tables):
        super().__init__(spark, location)
        self.tables = tables
        self._fact, self._held = (
            self._table(name, {**FACT_COLUMNS, MONTH: "int"}, MONTH)
            for name in ("fact", "held")
        )
        self._released = self._table("released", FACT_COLUMNS)
        self._released_by_feed = self._table(
            "released_by_feed", {**FACT_COLUMNS, "released_by": "bigint"}
        )

    def result(self) -> DataFrame:
        """Return lines with a known order, product and seller. ``released_by`` is the releasing row's ``feed_seq``."""
        feed_releases = first_per_key(
            self._released_by_feed.read(), LINE_KEY, ["released_by"]
        )
        return union_all(
            [self._fact.read(), self._released.read(), feed_releases]
        ).select(*FACT_COLUMNS, "released_by")

    def pending(self) -> DataFrame:
        """Return the lines that have not yet been released to the fact table."""
        released = union_all([self._released.read(), self._released_by_feed.read()])
        return (
            self._held.read()
            .join(released, list(LINE_KEY), "left_anti")
            .select(*FACT_COLUMNS)
        )

    def all_lines(self) -> DataFrame:
        """Return every received line with its ``destination``: 'fact' or 'pending'."""
        outputs = {"fact": self.result(), "pending": self.pending()}
        routed = union_all(
            lines.withColumn("destination", F.lit(name))
            for name, lines in outputs.items()
        )
        return routed.select(*FACT_COLUMNS, "destination", "released_by")


class FactAppend(FactJob):
    """Appends deduplicated fact lines, leaving them pending if their order, product or seller is not in ``tables``."""

    inputs = ("order_items",)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(LINE_KEY)
        with Scratch(self.spark, compact=True) as scratch:
            resolved = _resolve_parents(
                scratch.store(batch_df.distinct()), self.tables, scratch
            )
            lines = scratch.store(
                resolved.withColumn(MONTH, month_key("purchase_date_key"))
            )
            # Include the null partition: a duplicate that arrived before its order is stored without a month.
            month_filter = F.col(MONTH).isin(
                get_batch_periods(lines, MONTH)
            ) | F.isnull(MONTH)
            seen = union_all(
                table.read(before=batch_id).filter(month_filter)
                for table in (self._fact, self._held)
            )
            duplicates = scratch.store(
                prefilter_for_join(seen, lines, keys)
                .select(*keys)
                .join(lines, keys, "left_semi")
            )
            new_lines = lines.join(broadcast_if_small(duplicates), keys, "left_anti")
            pending = self._held.append(new_lines.filter(~F.col("resolved")), batch_id)
            # Anti-join against the stored pending lines so a replay loses nothing even if the lookup tables changed.
            self._fact.append(
                new_lines.join(
                    broadcast_if_small(pending.select(*keys)), keys, "left_anti"
                ),
                batch_id,
            )

    def release(self, tables: Tables) -> int:
        """Move pending lines resolved by the updated ``tables`` into the fact table and return their count."""
        with Scratch(self.spark) as scratch:
            lines = _resolve_parents(scratch.store(self.pending()), tables, scratch)
            return self._released.append(lines.filter("resolved")).count()


class PendingRelease(FactJob):
    """Releases lines left pending by ``FactAppend`` at the same location as their orders arrive in the feed.

    A line takes its customer and purchase date from its order's row with the lowest ``feed_seq``, regardless of which
    batch contains that row. Its product and seller must exist in ``tables``.
    """

    inputs = ("order_feed",)
    checkpoint = "release_checkpoint"

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest = first_per_key(batch_df, "order_id", ["feed_seq"])
        applied = prefilter_for_join(
            self._released_by_feed.read(), batch_df, "order_id"
        ).selectExpr("order_id", "released_by feed_seq")
        undated = prefilter_for_join(
            self._held.read().filter(F.isnull(MONTH)), batch_df, "order_id"
        )
        with Scratch(self.spark) as scratch:
            orders, pending = run_concurrently(
                self.spark,
                lambda: scratch.store(
                    filter_earlier_than_stored(
                        earliest, applied.distinct(), "order_id", "feed_seq"
                    )
                ),
                lambda: scratch.store(
                    undated.join(self._released.read(), list(LINE_KEY), "left_anti")
                ),
            )
            parents = {
                "shop_orders": orders,
                "products": self.tables["products"],
                "sellers": self.tables["sellers"],
            }
            release_seqs = orders.selectExpr("order_id", "feed_seq released_by")
            released = lookup(
                _resolve_parents(pending, parents, scratch).filter("resolved"),
                release_seqs,
                "order_id",
            )
            self._released_by_feed.append(released, batch_id)


def _resolve_parents(lines: DataFrame, tables: Tables, scratch: Scratch) -> DataFrame:
    """Add each line's customer and purchase date, and flag it ``resolved`` if its order, product and seller exist.

    Unmatched products and sellers are found from distinct ids. If there are few, lines are shuffled only by order id.
    """
    lookup_tables = {"product_id": tables["products"], "seller_id": tables["sellers"]}

    def find_unmatched_ids(key: str) -> DataFrame:
        return broadcast_if_small(
            scratch.store(
                lines.select(key).distinct().join(lookup_tables[key], key, "left_anti")
            )
        )

    orders = with_delivery_metrics(tables["shop_orders"]).select(
        "order_id", "customer_id", "purchase_date_key"
    )
    orders = prefilter_for_join(orders, lines, "order_id").withColumn(
        "has_order", F.lit(True)
    )
    enriched = lookup(lines.select(*LINE_COLUMNS), orders, "order_id")
    for key, unmatched_ids in map_concurrently(
        scratch.spark, lookup_tables, find_unmatched_ids
    ).items():
        enriched = lookup(
            enriched,
            unmatched_ids.withColumn(f"unknown_{key}", F.lit(True)),
            key,
            match_nulls=True,
        )
    has_product_and_seller = all_of(F.isnull(f"unknown_{key}") for key in lookup_tables)
    return enriched.withColumn(
        "resolved", F.isnotnull("has_order") & has_product_and_seller
    )


class DailySales(StreamJob):
    """Aggregates orders, lines, sales and freight by purchase date and category, handling late and duplicate lines."""

    inputs = ("order_items",)
    GROUP = ("date", "product_category")

    def __init__(self, spark: SparkSession, location: str, tables: Tables):
        super().__init__(spark, location)
        self.tables = tables
        group_schema = {"date": "date", "product_category": "string"}
        line_schema = {
            column: LINE_COLUMNS[column] for column in (*LINE_KEY, *LINE_AMOUNTS)
        }
        metrics_schema = {
            "orders": "bigint",
            "item_lines": "bigint",
            "sales_value": MONEY_TOTAL_TYPE,
            "freight_value": MONEY_TOTAL_TYPE,
        }
        self._counted = self._table(
            "counted_lines", {**line_schema, **group_schema, MONTH: "int"}, MONTH
        )
        self._summary = self._table("summary", {**group_schema, **metrics_schema})

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            lines = scratch.store(self._placed(batch_df))
            month_lines = self._counted.read(before=batch_id).filter(
                F.col(MONTH).isin(get_batch_periods(lines, MONTH))
            )
            counted_lines = prefilter_for_join(month_lines, batch_df, "order_id")
            new_lines = self._counted.append(
                lines.join(counted_lines, list(LINE_KEY), "left_anti"), batch_id
            )

        # An order has one purchase date, so order id and category are enough to tell if a group already counted it.
        orders = new_lines.select("order_id", *self.GROUP).distinct()
        counted_orders = counted_lines.select("order_id", "product_category").distinct()
        new_orders = lookup(orders, counted_orders, counted_orders.columns, "left_anti")
        deltas = union_all(
            [
                new_orders.select(*self.GROUP, F.lit(1).alias("orders")),
                new_lines.select(
                    *self.GROUP,
                    F.lit(1).alias("item_lines"),
                    F.col("price").alias("sales_value"),
                    "freight_value",
                ),
            ]
        )
        merge_running_totals(self._summary, deltas, self.GROUP, batch_id)

    def result(self) -> DataFrame:
        """Return the current totals, one row per purchase date and category."""
        return self._summary.newest().drop(INCREMENT)

    def _placed(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch, keep lines with a purchase date and a known product, and add month and category."""
        product_tables = {
            "products": prefilter_for_join(
                self.tables["products"], batch_df, "product_id"
            ),
            "category_translation": self.tables["category_translation"],
        }
        lines = deduplicate_lines(batch_df, "product_id", *LINE_AMOUNTS)
        dated = with_purchase_date(
            lines, prefilter_for_join(self.tables["shop_orders"], batch_df, "order_id")
        )
        return with_category(
            dated, product_tables, known_products_only=True
        ).withColumn(MONTH, month_key(date_key("date")))
