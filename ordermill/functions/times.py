"""Date and timestamp expressions that are independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.values import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# yyyy-MM-dd, optionally followed by HH:mm:ss. Year 0000 is rejected.
TIME_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+\z"

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def parse_time(text: ColumnOrName) -> Column:
    """Parse a string matching ``TIME_PATTERN`` as ``timestamp_ntz``. Other formats and invalid dates become null."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the integer yyyyMMdd key. ``timestamp`` is referenced once, so a filter on the key parses it only once."""
    return F.replace(date_of(timestamp).cast("string"), F.lit("-")).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed whole seconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return (as_column(end) - as_column(start)).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional days from ``start`` to ``end``."""
    return seconds_to_days(seconds_between(start, end))


def seconds_to_days(seconds: ColumnOrName) -> Column:
    """Convert seconds to fractional days."""
    return as_column(seconds).cast("double") / SECONDS_PER_DAY


def is_after(timestamp: ColumnOrName, deadline: ColumnOrName) -> Column:
    """Return whether ``timestamp`` is strictly after ``deadline``; false rather than null if either is null."""
    return F.coalesce(as_column(timestamp) > as_column(deadline), F.lit(False))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if either is null."""
    return F.explode(F.sequence(date_of(start), date_of(end)))


def explode_month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per calendar month from ``start`` to ``end`` inclusive, as the first day of the month."""
    offsets = F.sequence(F.lit(0), calendar_months_between(start, end))
    return F.explode(
        F.transform(
            offsets, lambda offset: F.add_months(truncate_to_month(start), offset)
        )
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the calendar attributes of a date, with the ISO week number and Monday as day 0."""
    return {
        "year": F.year(date).cast("smallint"),
        "quarter": F.quarter(date).cast("smallint"),
        "month": F.month(date).cast("smallint"),
        "month_name": F.lit(MONTH_NAMES)[F.month(date) - 1],
        "week": F.weekofyear(date).cast("smallint"),
        "day": F.dayofmonth(date).cast("smallint"),
        "day_of_week": F.weekday(date).cast("smallint"),
        "day_name": F.lit(DAY_NAMES)[F.weekday(date)],
    }
