"""Equal-width histograms."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ordermill.functions.values import coalesce_zero
from ordermill.operators.reshape import unpivot_measures


def compute_histograms(
    df: DataFrame, measures: Mapping[str, Column], bins: int, unit: int = 1
) -> DataFrame:
    """Count each measure's values in ``bins`` equal-width bins from minimum to maximum, including empty bins.

    Bins include their start and exclude their end, except that the last also includes the maximum. If all values
    are equal, the range is widened by half a unit on each side. Integers and decimals are binned with exact
    arithmetic, so pass seconds with ``unit=86400`` rather than fractional days; edges and density use that unit.

    Returns ``measure``, ``bin`` (1-based), ``bin_start``, ``bin_end``, ``value_count`` and ``density``.
    """
    values = unpivot_measures(df, measures)
    range_per_measure = values.groupBy("measure").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )

    if isinstance(values.schema["value"].dataType, (DoubleType, FloatType)):
        raw_index = F.expr(f"floor((value - lo) * {bins} / (hi - lo))")
    else:
        raw_index = F.expr(f"((value - lo) * {bins}L) div (hi - lo)")
    is_constant = F.col("lo") == F.col("hi")
    bin_index = F.when(is_constant, bins // 2).otherwise(
        F.least(raw_index, F.lit(bins - 1))
    )

    bin_counts = (
        values.join(F.broadcast(range_per_measure), "measure")
        .groupBy("measure", "lo", "hi", (bin_index + 1).cast("int").alias("bin"))
        .count()
        .groupBy("measure", "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("n"),
        )
    )
    margin = F.when(is_constant, 0.5).otherwise(0.0)
    start = F.col("lo").cast("double") / unit - margin
    span = (F.col("hi") - F.col("lo")).cast("double") / unit + 2 * margin
    count = coalesce_zero(F.try_element_at("counts", F.col("bin")))
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "measure",
        "bin",
        (start + span * (F.col("bin") - 1) / bins).alias("bin_start"),
        (start + span * F.col("bin") / bins).alias("bin_end"),
        count.alias("value_count"),
        (count / F.col("n") / (span / bins)).alias("density"),
    )
