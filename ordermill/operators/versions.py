"""Deduplication and top-N selection by key. Rows are reduced before the shuffle wherever possible."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import ColumnOrName, all_of
from ordermill.operators.joins import JoinKeys, normalize_keys


def first_per_key(
    df: DataFrame, on: JoinKeys, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest row per key by ``order_by``. The other columns break ties, so retries are deterministic."""
    return _one_per_key(df, normalize_keys(on), order_by, F.min)


def first_per_new_key(
    df: DataFrame, existing_df: DataFrame, on: JoinKeys, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest row for each key that is not in ``existing_df``.

    Deduplicating first removes any key skew, so the join can reuse the partitioning and ``df`` is shuffled once.
    """
    keys = normalize_keys(on)
    return (
        first_per_key(df, keys, order_by)
        .join(existing_df.select(*keys), keys, "left_anti")
        .select(*df.columns)
    )


def filter_earlier_than_stored(
    df: DataFrame, existing_df: DataFrame, on: JoinKeys, order_by: str
) -> DataFrame:
    """Return the rows for which ``existing_df`` has no row with the same key and an equal or earlier ``order_by``.

    Appending them ensures that each key's earliest row is stored, even when batches arrive out of order.
    """
    same_key = all_of(
        F.col(f"offered.{key}") == F.col(f"stored.{key}") for key in normalize_keys(on)
    )
    join_condition = same_key & (
        F.col(f"stored.{order_by}") <= F.col(f"offered.{order_by}")
    )
    # Spark would push an anti join below a repartition of ``df``, and then shuffle a bucketed ``existing_df`` too.
    joined = df.alias("offered").join(
        existing_df.alias("stored"), join_condition, "left"
    )
    return joined.filter(F.isnull(f"stored.{order_by}")).select("offered.*")


def last_per_key(df: DataFrame, on: JoinKeys, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, keeping all its values, including nulls."""
    return _one_per_key(df, normalize_keys(on), order_by, F.max)


def _one_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, on: JoinKeys, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based row number in ``position``.

    Spark also applies the limit within each input task, so a hot key shuffles only ``n`` rows per task.
    """
    position = F.row_number().over(
        Window.partitionBy(*normalize_keys(on)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(F.col("position") <= n)
