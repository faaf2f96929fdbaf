"""Dense, ordered keys and row numbers, computed without moving a whole table or group to a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ordermill.functions.values import ColumnOrName, coalesce_zero
from ordermill.operators.joins import JoinKeys, normalize_keys, lookup
from ordermill.storage import Scratch

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 20


def with_dense_key(
    df: DataFrame, id_column: str, key_column: str, after: int = 0
) -> DataFrame:
    """Prepend a key column equal to ``after`` plus the 1-based dense rank of each row's id.

    Equal ids share a key and a null id gets 0. The ids are range-partitioned at sampled split points, and each range
    is numbered by its own task and offset by the sizes of the preceding ranges. The split points are literals in
    the plan, so task retries produce the same keys; they affect load balancing but never the key values.
    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    ranged = df.withColumn(
        "_range", _range_index(F.col(id_column), *_split_points(df, id_column))
    )
    range_sizes = (
        ranged.groupBy("_range")
        .agg(F.count_distinct(id_column).alias("ids"), F.count("*").alias("rows"))
        .collect()
    )
    id_counts = {size["_range"]: size["ids"] for size in range_sizes}
    preceding_counts = (
        id_counts.get(index, 0) for index in range(max(id_counts, default=0))
    )
    offsets = F.lit(list(accumulate(preceding_counts, initial=after))).cast(
        "array<bigint>"
    )
    key = offsets[F.col("_range")] + F.row_number().over(
        Window.partitionBy("_range").orderBy(id_column)
    )

    if all(size["ids"] == size["rows"] for size in range_sizes):
        return ranged.select(key.alias(key_column), *df.columns)
    keys_df = (
        ranged.select(id_column, "_range")
        .dropna()
        .distinct()
        .select(id_column, key.alias(key_column))
    )
    return lookup(df, keys_df, id_column).select(
        coalesce_zero(key_column).alias(key_column), *df.columns
    )


def assign_surrogate_keys(
    new_members: DataFrame, existing_df: DataFrame, id_column: str, key_column: str
) -> DataFrame:
    """Assign consecutive surrogate keys to new members in id order, after the maximum key in ``existing_df``."""
    max_key = existing_df.agg(F.max(key_column)).first()[0]
    return with_dense_key(new_members, id_column, key_column, after=max_key or 0)


def with_position_in_group(
    df: DataFrame, by: JoinKeys, order_by: Sequence[ColumnOrName], scratch: Scratch
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group by ascending ``order_by``, for groups of any size."""
    keys = normalize_keys(by)
    sortable = scratch.store(df.withColumn("_order", F.struct(*keys, *order_by)))
    numbered = scratch.store(
        with_dense_key(sortable, "_order", "_overall").drop("_order")
    )
    group_starts = numbered.groupBy(*keys).agg(F.min("_overall").alias("_start"))
    position = F.col("_overall") - F.col("_start") + 1
    return lookup(numbered, group_starts, keys, match_nulls=True).select(
        *df.columns, position.alias("position")
    )


def _split_points(df: DataFrame, id_column: str) -> tuple[Column, int]:
    """Return a constant array of ascending ids that split ``df`` into similarly sized ranges, and its length."""
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(math.ceil(row_count / ROWS_PER_RANGE), parallelism), MAX_RANGES
    )
    sample = df.select(id_column).sample(
        min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1)), seed=1
    )
    split_points = F.filter(
        F.sort_array(F.collect_set(id_column)),
        lambda _, index: index % SAMPLES_PER_RANGE == 0,
    )
    points_json, length = sample.agg(
        F.to_json(split_points), F.size(split_points)
    ).first()
    return (
        F.from_json(F.lit(points_json), ArrayType(df.schema[id_column].dataType)),
        length,
    )


def _range_index(value: Column, split_points: Column, length: int) -> Column:
    """Count the split points at or below ``value`` using binary search."""
    strides = F.lit([2**power for power in range(length.bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.try_element_at(split_points, acc + stride) <= value, acc + stride
        ).otherwise(acc),
    )
