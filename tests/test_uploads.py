"""Tests for CSV uploads against a character-by-character reference parser. The malformed files are synthetic."""

import random

import pytest

from ordermill.sources import uploads
from ordermill.sources.parquet import ParquetTables
from ordermill.sources.schemas import COLUMNS
from tests import brute_force
from tests.samples import create_source_df, collect_sorted_rows

REVIEW_HEADER = ",".join(COLUMNS["order_reviews"])
PRODUCT_HEADER = ",".join(reversed(COLUMNS["products"]))


def _generate_fuzzed_csv_files() -> list[tuple[str, str]]:
    rng = random.Random(4)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "4",
        "4.0",
        "4.5",
        "NA",
        '"x"',
        "\U0001f600",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(12)))

    return [
        *(
            ("order_reviews", f"{REVIEW_HEADER}\n{generate_random_text()}")
            for _ in range(1_500)
        ),
        *(("products", generate_random_text()) for _ in range(500)),
        (
            "order_reviews",
            f'\r\n\n{REVIEW_HEADER},\n""\no,r,2147483648,"' + 'a""\r\n,' * 50_000 + '"',
        ),
        ("order_reviews", REVIEW_HEADER + "\no,r,-3.00" * 5_000),
        ("order_reviews", f"{REVIEW_HEADER},order_id\n"),
        (
            "products",
            f"{PRODUCT_HEADER}\n1.005,-1.005,99999999.995,1e3,7.5,2147483647.5, 1,null,p\n.5,5.,+5",
        ),
        ("customers", "customer_id\nc1\n"),
    ]


@pytest.fixture(scope="module")
def files(spark, data_dirs):
    """Return the union of the generated uploads and the fuzzed CSV files."""
    fuzzed_rows = [
        (-index, "2025-01-01", *file)
        for index, file in enumerate(_generate_fuzzed_csv_files(), start=1)
    ]
    return ParquetTables(spark, data_dirs["medium"])["csv_files"].unionByName(
        create_source_df(spark, "csv_files", fuzzed_rows)
    )


def test_validation_matches_reference_and_quarantines_rejected_files(files, tmp_path):
    file_rows = files.collect()
    expected_by_file_id = {
        file["file_id"]: brute_force.validate_file(
            file["source_table"], file["content"]
        )
        for file in file_rows
    }
    assert {status for status, *_ in expected_by_file_id.values()} == {
        "ok",
        "missing_columns",
        "malformed",
        "unknown_table",
    }

    validated_df = uploads.validate_and_quarantine_files(
        files, str(tmp_path / "verdicts")
    )
    actual = collect_sorted_rows(
        validated_df,
        "file_id",
        "status",
        "missing_columns",
        "extra_columns",
        "record_count",
    )
    assert actual == [
        (file_id, *expected_by_file_id[file_id])
        for file_id in sorted(expected_by_file_id)
    ]
    expected_rejected = [
        (file["file_id"], file["content"])
        for file in file_rows
        if expected_by_file_id[file["file_id"]][0] != "ok"
    ]
    assert collect_sorted_rows(
        validated_df.dropna(subset="content"), "file_id", "content"
    ) == sorted(expected_rejected)


def test_review_records_preserve_text_and_nullify_non_integer_scores(files):
    expected = []
    for file_id, record_no, raw_values in brute_force.text_records(
        files.collect(), "order_reviews"
    ):
        score = brute_force.read_number(raw_values["review_score"], "int")
        is_integer = score is not None and score == float(raw_values["review_score"])
        expected.append(
            (
                file_id,
                record_no,
                *(
                    raw_values | {"review_score": score if is_integer else None}
                ).values(),
            )
        )
    assert collect_sorted_rows(uploads.review_records(files)) == expected


def test_product_records_round_values_and_report_invalid_columns(files):
    expected = []
    for file_id, record_no, raw_values in brute_force.text_records(
        files.collect(), "products"
    ):
        typed_values = brute_force.typed_values(raw_values, "products")
        invalid_columns = sorted(
            column
            for column in raw_values
            if raw_values[column] is not None and typed_values[column] is None
        )
        expected.append(
            (
                file_id,
                record_no,
                *typed_values.values(),
                ",".join(invalid_columns) or None,
            )
        )
    assert collect_sorted_rows(uploads.typed_records(files, "products")) == expected


def test_type_inference_counts_values_across_all_well_formed_files(files):
    metrics = [
        "files",
        "null_values",
        "integer_values",
        "decimal_values",
        "text_values",
    ]
    type_by_metric = {
        "text_values": "string",
        "decimal_values": "double",
        "integer_values": "bigint",
        "files": "string",
    }
    expected = [
        (
            *column_key,
            *(counts[metric] for metric in metrics),
            next(
                data_type
                for metric, data_type in type_by_metric.items()
                if counts[metric]
            ),
        )
        for column_key, counts in brute_force.count_type_evidence(
            files.collect()
        ).items()
    ]
    assert collect_sorted_rows(uploads.infer_types(files)) == sorted(expected)


def test_profile_exports_covers_every_column(spark, files):
    extra_files = [
        ("sellers", "a.b,A.B,\n"),
        ("notes", 'x,y\n1,NA\n"1"\n1,2\n'),
        ("notes", "y,z,x\n2,,1\n2,3,1\n"),
    ]
    files = files.unionByName(
        create_source_df(
            spark, "csv_files", [(0, "2025-01-01", *file) for file in extra_files]
        )
    )
    profile_df = uploads.profile_exports(files)
    file_rows = files.collect()
    assert collect_sorted_rows(
        profile_df.drop("null_pct")
    ) == brute_force.export_profiles(file_rows)
    assert collect_sorted_rows(
        profile_df.filter("column_name IN ('a.b', 'z')"), "null_pct"
    ) == [(None,), (80.0,)]
    expected_malformed = [
        (file["file_id"],)
        for file in file_rows
        if brute_force.parse_csv(file["content"]) is None
    ]
    assert collect_sorted_rows(uploads.malformed_files(files), "file_id") == sorted(
        expected_malformed
    )
