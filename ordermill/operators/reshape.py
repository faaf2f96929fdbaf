"""DataFrame reshaping helpers shared by the reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import MissingColumnsError
from ordermill.functions.values import named

Records = Iterable[Mapping[str, object]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _struct_array(records: Records) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Records) -> Column:
    """Generate one output row per record from every input row. Values are columns or literals."""
    return F.inline(_struct_array(records))


def summary_rows(df: DataFrame, records: Records) -> DataFrame:
    """Aggregate ``df`` in one scan, returning one row per record of aggregates and literals, even for empty input."""
    return df.agg(_struct_array(records).alias("records")).select(F.inline("records"))


def unpivot_measures(
    df: DataFrame, measures: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot measures into (``measure``, ``value``) rows in one scan, dropping null and NaN values."""
    unpivoted = explode_records(
        {"measure": name, "value": value} for name, value in measures.items()
    )
    return df.select(*keep, unpivoted).dropna(subset="value")


def constant_rows(spark: SparkSession, records: Records) -> DataFrame:
    """Create a small DataFrame of literal rows, such as the labels that a report must always show."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def conform_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Select exactly ``columns``, in order, or raise ``MissingColumnsError`` listing those missing from ``source``."""
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(source, missing)
    return df.select(*map(named, columns))
