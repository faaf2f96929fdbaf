"""Parse CSV strings into typed values. Unparseable values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.times import parse_time

# Field values treated as null in CSV files, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

INTEGER_TYPES = ("smallint", "int", "bigint")

_NULL_TOKEN_PATTERN = (
    r"\A(?:" + "|".join(rf"\Q{token}\E" for token in NULL_TOKENS) + r")\z"
)
_LONGEST_NULL_TOKEN = max(map(len, NULL_TOKENS))


def null_if_token(text: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged."""
    return F.when(
        (F.octet_length(text) > _LONGEST_NULL_TOKEN) | ~text.rlike(_NULL_TOKEN_PATTERN),
        text,
    )


def infer_narrowest_type(text: Column) -> Column:
    """Return the narrowest of 'bigint', 'double' and 'string' that fits a value, or null for null input.

    The type names also sort in that order, so their maximum over a column is the type that fits all its values.
    """
    numeric_type = F.when(text.rlike(SHORT_INTEGER_PATTERN), "bigint").when(
        text.rlike(PLAIN_NUMBER_PATTERN), "double"
    )
    return numeric_type.when(text.isNotNull(), "string")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``.

    Integers and decimals are rounded exactly to the type's scale, with ties away from zero, so '10.0' is a valid
    integer. A number that overflows the type after rounding becomes null.
    """
    if data_type in ("date", "timestamp_ntz"):
        return parse_time(text).cast(data_type)
    if data_type in INTEGER_TYPES:
        return text.try_cast("decimal(19,0)").try_cast(data_type)
    return text.try_cast(data_type)


def parse_number(text: Column, data_type: str, pattern: str) -> Column:
    """Parse a number only if it matches ``pattern``; a plain Spark cast would also accept ' 1' and '1e3'."""
    return F.when(text.rlike(pattern), parse_value(text, data_type))
