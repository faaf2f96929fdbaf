"""Shared expressions that keep totals, ratios and null handling consistent across reports."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "unknown"
MONEY_TOTAL_TYPE = "decimal(24,2)"


def as_column(value: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sql_string(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def coalesce_unknown(*columns: ColumnOrName) -> Column:
    """Return the first non-null value, defaulting to 'unknown'."""
    return F.coalesce(*columns, F.lit(UNKNOWN))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), as_column(value))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return ratio(as_column(numerator) * 100, denominator)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate values into a mean using an exact sum. Spark's ``avg`` would round a decimal mean to a few places."""
    return ratio(F.sum(value), F.count(value))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return all_of(map(F.isnotnull, columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if there are none."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))
