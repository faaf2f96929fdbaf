"""Skew-tolerant joins and running totals, balanced by row count regardless of how well a hot key's rows compress."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.values import any_of
from ordermill.operators.joins import JoinKeys, normalize_keys, lookup
from ordermill.session import shuffle_partitions
from ordermill.storage import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MIN_HOT_ROWS = 1000


def hot_key_conditions(df: DataFrame, *keys: JoinKeys) -> list[Column | None]:
    """Return a predicate matching the hot values of each key, or None for a key without any.

    A value is hot if it has more rows than an average shuffle partition, so a key has no more hot values than there
    are partitions. They are detected by sampling and embedded in the plan as literals, so they affect load
    balancing but never the result.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    schema = df.schema
    hashes = [
        F.xxhash64(
            *(
                F.col(name).try_cast(schema[name].dataType)
                for name in normalize_keys(key)
            )
        )
        for key in keys
    ]
    # Every row gets a trailing null, so its count is the total sample size.
    sample = df.sample(SAMPLE_FRACTION, seed=1).select(
        F.posexplode(F.array(*hashes, F.lit(None)))
    )
    frequent = (
        sample.groupBy(*sample.columns)
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = frequent.orderBy(F.desc("count")).take(num_partitions * len(keys) + 1)
    threshold = counts[0]["count"] / num_partitions if counts else 0
    hot_hashes = (
        [value for pos, value, count in counts if pos == index and count > threshold]
        for index in range(len(keys))
    )
    return [
        key_hash.isin(values) if values else None
        for key_hash, values in zip(hashes, hot_hashes)
    ]


def salted_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, JoinKeys]],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``lookup`` against each table, salting hot keys to spread even identical rows across all partitions.

    Hot-key rows are repartitioned round-robin, which Spark reproduces exactly on task retry, and salted with their
    partition id. Lookup rows for hot keys are replicated once per salt value. ``df`` is scanned more often than in
    a plain join, so materialize it first if it is expensive to compute.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    conditions = hot_key_conditions(df, *(on for _, on in lookups))
    if hot_conditions := [is_hot for is_hot in conditions if is_hot is not None]:
        hot_df = (
            df.filter(any_of(hot_conditions))
            .repartition(num_partitions)
            .withColumn("_hand", F.spark_partition_id() % num_partitions)
        )
        df = (
            df.filter(~any_of(hot_conditions))
            .withColumn("_hand", F.lit(0))
            .unionByName(hot_df)
        )

    for (lookup_df, on), is_hot in zip(lookups, conditions):
        if is_hot is None:
            df = lookup(df, lookup_df, on, how, match_nulls)
            continue
        salted = df.withColumn("_salt", F.when(is_hot, F.col("_hand")).otherwise(0))
        replicated = lookup_df.withColumn(
            "_salt",
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
            ),
        )
        df = lookup(
            salted, replicated, [*normalize_keys(on), "_salt"], how, match_nulls
        )
    return df.drop("_hand", "_salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run ``salted_lookups`` against a single table."""
    return salted_lookups(df, [(lookup_df, on)], how, match_nulls)


def with_preceding_sum(
    df: DataFrame, by: JoinKeys, id_column: str, weight: Column, name: str
) -> DataFrame:
    """Add the running total of ``weight`` within each group, ordered by id hash and excluding the current row.

    Ids must be unique within a group. A hot group is split into hash ranges, which are summed in parallel and
    offset by the totals of the preceding ranges.
    """
    keys = normalize_keys(by)
    id_hash = F.xxhash64(id_column)
    (is_hot,) = hot_key_conditions(df, keys)
    if is_hot is None:
        return df.withColumn(
            name,
            F.sum(weight).over(Window.partitionBy(*keys).orderBy(id_hash, id_column))
            - weight,
        )

    range_bits = shuffle_partitions(df.sparkSession).bit_length()
    ranged = df.withColumn(
        "_range", F.when(is_hot, F.shiftright(id_hash, 64 - range_bits)).otherwise(0)
    )
    totals = (
        ranged.filter(is_hot)
        .groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_total"))
    )
    range_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_total")
    offsets = totals.select(*keys, "_range", range_offset.alias("_earlier"))
    local_sum = (
        F.sum(weight).over(
            Window.partitionBy(*keys, "_range").orderBy(id_hash, id_column)
        )
        - weight
    )
    summed = lookup(
        ranged.withColumn(name, local_sum), offsets, [*keys, "_range"], match_nulls=True
    )
    return summed.withColumn(name, F.col(name) + F.coalesce("_earlier", F.lit(0))).drop(
        "_range", "_earlier"
    )


def join_with_row_index(
    df: DataFrame,
    counts_df: DataFrame,
    on: str,
    count_column: str,
    order_by: Column,
    name: str,
) -> DataFrame:
    """Inner join to ``counts_df``, a materialized table of row counts per key, and add a 0-based row index per key.

    Regular keys are numbered by ``order_by``, reusing the join's shuffle. Hot keys have more rows than an average
    partition, so there are fewer of them than partitions; they are numbered in parallel and in arbitrary order.
    Their rows may be identical, so they are materialized with unique ids that stay stable across task retries. If
    all keys are unique, this is a plain join, which needs no shuffle when ``counts_df`` is small.
    """
    row_count, key_count = counts_df.agg(F.sum(count_column), F.count("*")).first()
    if not key_count or row_count == key_count:
        return df.join(counts_df, on).withColumn(name, F.lit(0).cast("long"))
    hot_keys = counts_df.filter(
        F.col(count_column)
        > max(row_count / shuffle_partitions(df.sparkSession), MIN_HOT_ROWS)
    )
    hot_hashes = [key_hash for (key_hash,) in hot_keys.select(F.xxhash64(on)).collect()]
    is_hot = F.xxhash64(on).isin(hot_hashes)

    row_index = (
        F.row_number().over(Window.partitionBy(on).orderBy(order_by)).cast("long") - 1
    )
    regular_df = df.filter(~is_hot).join(counts_df, on).withColumn(name, row_index)
    if not hot_hashes:
        return regular_df
    hot_df = materialize(
        df.filter(is_hot).withColumn("_serial", F.monotonically_increasing_id())
    )
    numbered = with_preceding_sum(hot_df, on, "_serial", F.lit(1), name).drop("_serial")
    return regular_df.unionByName(numbered.join(F.broadcast(hot_keys), on))
