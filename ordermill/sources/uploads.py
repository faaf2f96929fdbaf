"""Uploaded CSV files, stored one per row (``file_id``, ``source_table``, ``content``).

Uploads are external input and are validated file by file, in the JVM and without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import (
    PLAIN_NUMBER_PATTERN,
    WHOLE_NUMBER_PATTERN,
    infer_narrowest_type,
    null_if_token,
    parse_number,
)
from ordermill.functions.values import (
    any_of,
    concat_matching_names,
    coalesce_zero,
    percent,
)
from ordermill.operators.joins import lookup
from ordermill.sources.records import RECORD, WELL_QUOTED_FILE, fields_of
from ordermill.sources.schemas import COLUMNS
from ordermill.storage import save_table

UPLOAD_TABLES = ("order_items", "products", "order_reviews")


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``header``, its ``records`` as arrays of fields, and a ``well_formed`` flag."""
    content = F.col("content")
    lines = F.col("_lines")
    header = F.col("header")
    parsed_lines = F.transform(
        F.regexp_extract_all(content, F.lit(RECORD), 0), fields_of
    )
    has_unique_names = F.size(F.array_distinct(header)) == F.size(header)
    within_field_limit = F.forall(lines, lambda line: F.size(line) <= F.size(header))
    return (
        files_df.withColumn(
            "_lines", F.when(content.rlike(WELL_QUOTED_FILE), parsed_lines)
        )
        .withColumns(
            {
                "header": F.get(lines, 0),
                "records": F.slice(lines, 2, F.array_size(lines)),
            }
        )
        .withColumn(
            "well_formed", header.isNotNull() & has_unique_names & within_field_limit
        )
        .drop("_lines")
    )


def check_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, adding ``status``, ``missing_columns``, ``extra_columns`` and ``record_count``.

    The status is 'unknown_table', 'malformed', 'missing_columns' or 'ok', whichever applies first. A file is
    malformed if it has no header, a duplicate column name, an unclosed or misplaced quote, or a record with more
    fields than its header. The other three columns are null for malformed files and unknown tables.
    """
    required = F.coalesce(
        *(
            F.when(F.col("source_table") == table, F.lit(list(COLUMNS[table])))
            for table in UPLOAD_TABLES
        )
    )
    missing = F.array_except(required, "header")
    extra = F.array_except("header", required)
    is_comparable = required.isNotNull() & F.col("well_formed")
    status = (
        F.when(required.isNull(), "unknown_table")
        .when(~F.col("well_formed"), "malformed")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return _parse_files(files_df).select(
        *files_df.columns,
        status.alias("status"),
        F.when(is_comparable, F.array_join(F.sort_array(missing), ",")).alias(
            "missing_columns"
        ),
        F.when(is_comparable, F.array_join(F.sort_array(extra), ",")).alias(
            "extra_columns"
        ),
        F.when(is_comparable, F.size("records")).cast("bigint").alias("record_count"),
    )


def validate_and_quarantine_files(files_df: DataFrame, location: str) -> DataFrame:
    """Validate all uploads in one pass and save the results, keeping the content of rejected files only."""
    rejected_content = F.when(F.col("status") != "ok", F.col("content"))
    return save_table(
        check_files(files_df).withColumn("content", rejected_content), location
    )


def text_records(files_df: DataFrame, table: str) -> DataFrame:
    """Return records from the valid files of ``table``: ``file_id``, ``record_no`` and its columns as strings.

    Fields are mapped by header name. Null tokens and missing trailing fields become null.
    """
    columns = list(COLUMNS[table])
    positions = F.transform(
        F.lit(columns), lambda name: F.array_position("header", name).cast("int")
    )
    is_valid = F.col("well_formed") & ~F.array_contains("places", 0)
    records_df = (
        _parse_files(files_df.filter(F.col("source_table") == table))
        .withColumn("places", positions)
        .select(
            "file_id",
            "places",
            F.posexplode(F.when(is_valid, F.col("records"))).alias("index", "fields"),
        )
    )
    values = (
        null_if_token(F.try_element_at("fields", F.col("places")[index])).alias(column)
        for index, column in enumerate(columns)
    )
    return records_df.select(
        "file_id", (F.col("index") + 1).alias("record_no"), *values
    )


def typed_records(
    files_df: DataFrame, table: str, number_pattern: str = PLAIN_NUMBER_PATTERN
) -> DataFrame:
    """Cast records of ``table`` to its declared types; ``bad_columns`` lists the columns nulled by a failed parse."""
    typed_columns = {
        column: parse_number(F.col(column), data_type, number_pattern)
        for column, data_type in COLUMNS[table].items()
        if data_type != "string"
    }
    parse_failures = {
        column: F.col(column).isNotNull() & typed_columns[column].isNull()
        for column in sorted(typed_columns)
    }
    return text_records(files_df, table).withColumns(
        {**typed_columns, "bad_columns": concat_matching_names(parse_failures)}
    )


def review_records(files_df: DataFrame) -> DataFrame:
    """Parse uploaded reviews. Scores are discrete, so '4.0' parses as 4 but '4.5' becomes null instead of rounding."""
    return typed_records(files_df, "order_reviews", WHOLE_NUMBER_PATTERN).drop(
        "bad_columns"
    )


def malformed_files(files_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``source_table`` of every malformed upload, regardless of its table."""
    return (
        _parse_files(files_df)
        .filter(~F.col("well_formed"))
        .select("file_id", "source_table")
    )


def _explode_cells(files_df: DataFrame) -> DataFrame:
    """Explode well-formed files into one row per cell, with ``column_name``, ``value`` and 1-based record ``index``.

    The header is included at index 0 with null values, so header-only files are covered in the same pass.
    """
    lines = F.when(F.col("well_formed"), F.array_prepend("records", F.col("header")))
    return (
        _parse_files(files_df)
        .select("source_table", "header", F.posexplode(lines).alias("index", "fields"))
        .select(
            "source_table",
            "index",
            F.inline(F.arrays_zip("header", "fields")).alias("column_name", "value"),
        )
        .withColumn("value", F.when(F.col("index") > 0, null_if_token(F.col("value"))))
    )


def profile_exports(files_df: DataFrame) -> DataFrame:
    """Profile every column in each table's well-formed uploads, including undeclared columns.

    Values are compared as strings, and a column missing from a file counts as null in that file's records. Column
    names are treated as data, so there is no restriction on the number of columns or their names.
    """
    value_counts_df = (
        _explode_cells(files_df)
        .groupBy("source_table", "column_name", "value")
        .agg(F.count("value").alias("cells"))
    )
    column_stats_df = value_counts_df.groupBy("source_table", "column_name").agg(
        F.sum("cells").alias("filled"), F.count("value").alias("values")
    )
    records_df = _parse_files(files_df).select(
        "source_table",
        "header",
        F.explode(F.when(F.col("well_formed"), F.col("records"))).alias("fields"),
    )
    non_null_cells = F.filter(
        F.arrays_zip("header", "fields"),
        lambda cell: null_if_token(cell["fields"]).isNotNull(),
    )
    record_counts_df = records_df.groupBy(
        "source_table", F.sort_array(non_null_cells)
    ).count()
    table_stats_df = record_counts_df.groupBy("source_table").agg(
        F.sum("count").alias("records"), F.count("*").alias("unlike")
    )

    null_count = coalesce_zero("records") - F.col("filled")
    schema_matches = (
        (F.col("source_table") == name) & F.col("column_name").isin(*COLUMNS[name])
        for name in UPLOAD_TABLES
    )
    return lookup(
        column_stats_df, table_stats_df, "source_table", match_nulls=True
    ).select(
        "source_table",
        "column_name",
        any_of(schema_matches).alias("declared"),
        coalesce_zero("records").alias("row_count"),
        null_count.alias("null_count"),
        percent(null_count, "records").alias("null_pct"),
        (F.col("values") + (null_count > 0).cast("int")).alias("unique_count"),
        coalesce_zero(F.col("records") - F.col("unlike")).alias("exact_duplicate_rows"),
    )


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer each column's type from all well-formed files of its table, and count the values of each type."""
    is_record = F.col("index") > 0
    value_type = F.col("value_type")
    inferred_type = (
        F.when(F.col("text_values") > 0, "string")
        .when(F.col("decimal_values") > 0, "double")
        .when(F.col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return (
        _explode_cells(files_df)
        .withColumn("value_type", infer_narrowest_type(F.col("value")))
        .groupBy("source_table", "column_name")
        .agg(
            F.count_if(~is_record).alias("files"),
            F.count_if(is_record & value_type.isNull()).alias("null_values"),
            F.count_if(value_type == "bigint").alias("integer_values"),
            F.count_if(value_type == "double").alias("decimal_values"),
            F.count_if(value_type == "string").alias("text_values"),
        )
        .withColumn("inferred_type", inferred_type)
    )
