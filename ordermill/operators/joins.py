"""Skew-tolerant joins that preserve the grain of the left side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import DuplicateKeyError
from ordermill.functions.values import all_of, all_not_null
from ordermill.operators.reshape import union_all

JoinKeys = str | Sequence[str]

MAX_BROADCAST_KEYS = 1_000_000


def normalize_keys(keys: JoinKeys) -> list[str]:
    """Return one or more key column names as a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most one row per key.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise adaptive query execution splits a hot
    key's partition across tasks, but only if both sides come directly from a shuffle and no later step relies on
    the join's partitioning. Plain equality prevents this whenever an adjacent step groups by the same key, which
    is the usual case here. Null-safe equality is partitioned on its own expressions, so the join never shares a
    shuffle and can always be split.
    """
    keys = normalize_keys(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    right = (
        lookup_df if match_nulls else lookup_df.filter(all_not_null(*keys))
    ).withColumnsRenamed(aliases)
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(right, join_condition, how).drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``."""
    return lookup(df, keys_df.select(*normalize_keys(on)).distinct(), on, "left_semi")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows it. Expects a materialized table with few non-key columns."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefilter_for_join(df: DataFrame, batch: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter ``df`` to a superset of the rows matching a materialized ``batch``, to reduce the join's shuffle.

    A small batch is broadcast as 8-byte key hashes to filter the scan. For a large one, ``df`` is returned unchanged.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*normalize_keys(on))
    return df.join(
        F.broadcast(batch.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def require_unique(df: DataFrame, on: JoinKeys, name: str) -> None:
    """Raise ``DuplicateKeyError`` with an example if ``df`` has duplicate keys. Null counts as a key."""
    keys = normalize_keys(on)
    # Hashes are cheaper to shuffle than keys, and unique hashes imply unique keys.
    hash_count, row_count = df.agg(
        F.count_distinct(F.xxhash64(*keys)), F.count("*")
    ).first()
    if hash_count == row_count:
        return
    duplicates = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).filter(F.col("_rows") > 1)
    )
    count, example = duplicates.agg(F.count("*"), F.min(F.struct(*keys))).first()
    if count:
        raise DuplicateKeyError(
            f"{name} repeats {count} value(s) of {', '.join(keys)}, such as {tuple(example)}"
        )


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    name: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join after validating that every key in ``lookup_df`` is unique, including unmatched keys."""
    require_unique(lookup_df, on, name)
    return lookup(df, lookup_df, on, match_nulls=match_nulls)


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: JoinKeys, left_name: str, right_name: str
) -> DataFrame:
    """Left join after validating that the join keys are unique on both sides."""
    require_unique(left, on, left_name)
    return join_many_to_one(left, right, on, right_name)


def count_by_key_per_table(tables: Mapping[str, DataFrame], on: JoinKeys) -> DataFrame:
    """Count rows per key, with one column named after each table. A key missing from a table has a count of 0.

    Null counts as a key. A single pre-aggregated shuffle replaces a full outer join.
    """
    keys = normalize_keys(on)
    tagged = union_all(
        table.select(*keys, F.lit(side).alias("_side"))
        for side, table in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("_side") == side).alias(name)
        for side, name in enumerate(tables)
    )
    return tagged.groupBy(*keys).agg(*counts)
