"""Full refresh of a loaded star schema. Unlike a load, a refresh may update and delete fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import count_by_key_per_table
from ordermill.plans.facts import validate_grain
from ordermill.session import map_concurrently, job_settings, run_concurrently
from ordermill.sources.parquet import Tables
from ordermill.storage import Scratch
from ordermill.warehouse import audit
from ordermill.warehouse.catalog import Warehouse
from ordermill.warehouse.loading import new_load_id, new_rows
from ordermill.warehouse.model import DIMENSIONS, FACT_SALES, TABLES

FACT = FACT_SALES.name


def refresh_star(
    warehouse: Warehouse, star: Tables, order_lines: DataFrame, invalid_inputs: Tables
) -> DataFrame:
    """Replace the stored fact table with the one in ``star`` and return the diff from ``fact_changes``.

    ``star`` must be a complete, current star schema built from ``order_lines``. Dimensions are append-only, so
    existing surrogate keys are preserved. Every row is revalidated, and the rejected rows, together with
    ``invalid_inputs``, replace the previously quarantined rows. All changes are published atomically, and nothing is
    written if there are none.
    """
    spark, load_id = warehouse.spark, new_load_id()
    warehouse.create_model()
    snapshot = warehouse.snapshot()
    retained = {**snapshot, FACT: snapshot[FACT].limit(0)}

    with Scratch(spark, compact=True) as scratch, job_settings(spark):
        audited = audit.audit_star(star, scratch, snapshot)
        validate_grain(audited[FACT], order_lines)

        def get_rows_to_write(name: str) -> DataFrame:
            df = new_rows(TABLES[name], audited[name], retained[name], scratch)
            return df if name == FACT else scratch.store(df)

        to_write = map_concurrently(spark, TABLES, get_rows_to_write)
        quarantined = {
            **{name: audit.rejected(df) for name, df in audited.items()},
            **invalid_inputs,
        }
        comparison_pairs = [
            *((None, to_write[name]) for name in DIMENSIONS),
            *((warehouse.rejected(name), df) for name, df in quarantined.items()),
        ]
        has_changes = any(
            map_concurrently(
                spark, comparison_pairs, lambda pair: _rows_differ(*pair)
            ).values()
        )
        if has_changes or _rows_differ(
            snapshot[FACT].select(_line_digest()), to_write[FACT].select(_line_digest())
        ):
            non_empty = [name for name, df in quarantined.items() if not df.isEmpty()]
            run_concurrently(
                spark,
                lambda: map_concurrently(
                    spark,
                    TABLES,
                    lambda name: warehouse.stage(TABLES[name], to_write[name], load_id),
                ),
                lambda: map_concurrently(
                    spark,
                    non_empty,
                    lambda name: warehouse.set_aside(name, quarantined[name], load_id),
                ),
            )
            warehouse.publish(load_id, supersedes=warehouse.current_loads())
    return fact_changes(snapshot[FACT], warehouse.snapshot()[FACT])


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the fact table.

    Return every order line in either version, with its values from ``after`` and an ``action`` of inserted, removed,
    updated or unchanged.
    """
    join_keys = list(FACT_SALES.key)
    old_df = before.select(*join_keys, _line_digest())
    new_df = after.select(*FACT_SALES.columns, F.lit(True).alias("stays"))
    action = (
        F.when(F.isnull("digest"), "inserted")
        .when(F.isnull("stays"), "removed")
        .when(F.col("digest") != _line_digest(), "updated")
    )
    return old_df.join(new_df, join_keys, "full").select(
        *FACT_SALES.columns, action.otherwise("unchanged").alias("action")
    )


def _line_digest() -> Column:
    """Return the SHA-256 hash of a fact row, so that comparisons shuffle the hash instead of every column."""
    row_json = F.to_json(
        F.struct(*FACT_SALES.columns),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return F.unhex(F.sha2(row_json, 256)).alias("digest")


def _rows_differ(old_df: DataFrame | None, new_df: DataFrame) -> bool:
    """Return whether the DataFrames differ in their rows or duplicate counts. None is treated as empty."""
    if old_df is None:
        return not new_df.isEmpty()
    return (
        not count_by_key_per_table({"old": old_df, "new": new_df}, new_df.columns)
        .filter("old != new")
        .isEmpty()
    )
