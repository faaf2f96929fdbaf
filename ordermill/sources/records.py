"""The CSV dialect and a record reader for CSV files of any size.

Spark's built-in CSV reader detects one line ending per file, repairs misplaced quotes, truncates long records, and
cannot split a file in multiline mode. Files are therefore read as plain text lines, which is always splittable, and
parsed with regular expressions. All quantifiers are possessive, so matching takes linear time and constant stack
space regardless of field length.

A line continues a record if and only if an odd number of quotes precedes it in its file. An initial scan computes
quote parity per split, so each split can be parsed without reading the preceding ones.
"""

from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.errors import MalformedFileError

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
WELL_QUOTED_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|\r(?!\n))++'

_EMPTY_LINES = ("", "\r")

# Sort key that restores the file order of lines and records.
POSITION_COLUMNS = ("file", "split", "number")


def raw_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields, keeping any enclosing quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def fields_of(record: Column) -> Column:
    """Parse a correctly quoted record into an array of unquoted values."""
    return F.transform(raw_fields(record), unquoted)


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header names and each record's ``POSITION_COLUMNS`` and ``text`` for a file or folder of part files.

    LF and CRLF may be mixed, and empty lines are skipped. A missing header, a duplicate column name, mismatched
    part file headers or an unclosed quote raises ``MalformedFileError``. A misplaced quote or a record with more
    fields than the header fails the job that reads it. Each of these errors includes the file path.
    """
    position_columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = (
        spark.read.text(path, lineSep="\n")
        .select(*position_columns, "value")
        .toDF(*POSITION_COLUMNS, "text")
    )
    first_line, column_names = _header(_clean_records(lines_df), path)
    fixed_splits_df = _with_fixed_splits(lines_df)
    splits = _count_per_split(fixed_splits_df, first_line)
    if any(split["unbalanced"] for split in splits) or _has_repeated_header(splits):
        records_df = _clean_records(_merge_multiline_records(fixed_splits_df, splits))
        if first_line.count('"') % 2:
            _, column_names = _header(records_df.filter("is_header"), path)
        records_df = records_df.filter(~F.col("is_header")).drop("is_header")
    else:
        records_df = _clean_records(lines_df).filter(F.col("text") != first_line)
    if column_names is None or len(set(column_names)) < len(column_names):
        raise MalformedFileError(
            path, "its header has a misplaced quote or a name twice"
        )
    return column_names, records_df.filter(_validate_record(len(column_names)))


def _with_fixed_splits(lines_df: DataFrame) -> DataFrame:
    """Pin the scan's input splits. Spark sizes them by available cores, so they could differ between queries."""
    spark = lines_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _clean_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(~F.col("text").isin(*_EMPTY_LINES)).withColumn(
        "text", _strip_line_ending(F.col("text"))
    )


def _is_unbalanced(text: Column) -> Column:
    return text.contains('"') & (
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
    )


def _header(records_df: DataFrame, path: str) -> tuple[str, list[str] | None]:
    """Return the first record's text and fields. The fields are None if its quoting is invalid."""
    text = F.col("text")
    first_row = records_df.select(
        text, F.when(text.rlike(WELL_QUOTED_FILE), fields_of(text))
    ).first()
    if first_row is None:
        raise MalformedFileError(path, "it has no header")
    return first_row


def _count_per_split(lines_df: DataFrame, first_line: str) -> list[dict]:
    """Collect quote and header statistics, with one entry per input split that Spark plans.

    Each entry holds the number of ``unbalanced`` lines (those with an odd number of quotes), the number of such
    lines ``earlier`` in the file, and the ``header`` line number, or -1 if the header is in another split.
    """
    text, line_number = F.col("text"), F.col("number")
    header_match = F.when(_strip_line_ending(text) == first_line, line_number)
    counts_df = lines_df.groupBy("file", "split").agg(
        F.count_if(_is_unbalanced(text)).alias("unbalanced"),
        F.min(F.when(~text.isin(*_EMPTY_LINES), line_number)).alias("first"),
        F.min(header_match).alias("first_like_header"),
        F.count(header_match).alias("like_header"),
    )
    splits = sorted(
        (row.asDict() for row in counts_df.collect()), key=itemgetter("file", "split")
    )
    for file, group in groupby(splits, itemgetter("file")):
        file_splits = list(group)
        header_split = next(
            (split for split in file_splits if split["first"] is not None), None
        )
        if (
            header_split is None
            or header_split["first"] != header_split["first_like_header"]
        ):
            raise MalformedFileError(
                file, "its header does not conform to that of the other part files"
            )
        if sum(split["unbalanced"] for split in file_splits) % 2:
            raise MalformedFileError(file, "it has an unclosed or misplaced quote")
        for split, prior_count in zip(
            file_splits,
            accumulate((split["unbalanced"] for split in file_splits), initial=0),
        ):
            split |= {
                "earlier": prior_count,
                "header": split["first"] if split is header_split else -1,
            }
    return splits


def _has_repeated_header(splits: list[dict]) -> bool:
    return any(split["like_header"] > (split["header"] >= 0) for split in splits)


def _merge_multiline_records(lines_df: DataFrame, splits: list[dict]) -> DataFrame:
    """Merge the lines of each multiline record and flag each file's header."""
    splits_df = F.broadcast(
        lines_df.sparkSession.createDataFrame(pa.Table.from_pylist(splits))
    )
    flagged_df = lines_df.join(splits_df, ["file", "split"]).withColumns(
        {
            "is_header": F.col("number") == F.col("header"),
            "toggles": _is_unbalanced(F.col("text")),
        }
    )
    running_window = (
        Window.partitionBy("file", "split")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted_df = flagged_df.withColumn(
        "toggled", F.col("earlier") + F.count_if("toggles").over(running_window)
    )

    # Fail early on two misplaced quotes far apart, before all lines between them are collected into one record.
    ends_in_quotes = F.col("toggled") % 2 == 1
    quote = F.lit('"')
    text = _strip_line_ending(F.col("text"))
    balanced_text = F.when(ends_in_quotes, F.concat(text, quote)).otherwise(
        F.concat(quote, text)
    )
    counted_df = counted_df.filter(
        _assert_valid(~F.col("toggles") | balanced_text.rlike(WELL_QUOTED_FILE))
    )

    is_multiline = F.col("toggles") | ends_in_quotes
    line = F.struct("split", "number", "is_header", "text")
    lines_by_record = counted_df.filter(is_multiline).groupBy(
        "file", F.ceil(F.col("toggled") / 2)
    )
    multiline_df = lines_by_record.agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )
    merged_record = F.col("lines")[0].withField(
        "text", F.array_join("lines.text", "\n")
    )
    records_df = (
        counted_df.filter(~is_multiline)
        .select("file", line.alias("record"))
        .union(multiline_df.select("file", merged_record))
    )
    return records_df.select("file", "record.*")


def _validate_record(max_fields: int) -> Column:
    """Return true for a correctly quoted record with at most ``max_fields`` fields; otherwise fail the job."""
    text = F.col("text")
    within_field_limit = F.octet_length(
        F.substring_index(text, ",", max_fields)
    ) == F.octet_length(text)
    is_well_formed = text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+\z")
    return _assert_valid(
        F.when(text.contains('"'), is_well_formed).otherwise(within_field_limit)
    )


def _assert_valid(is_valid: Column) -> Column:
    error_message = F.lit(
        " is malformed: a record has a misplaced quote or is longer than the header: "
    )
    return F.assert_true(
        is_valid, F.concat("file", error_message, F.left("text", F.lit(200)))
    ).isNull()
