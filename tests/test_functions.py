"""Tests for the column expression helpers."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import places, text, times, values


def evaluate_expression(spark, expression, inputs):
    """Evaluate a single-argument column expression on each input and return the results."""
    return (
        spark.range(1)
        .select(F.transform(F.lit(inputs), lambda value: expression(value)))
        .first()[0]
    )


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 10:00:00.5",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
        "٢٠٢٤-01-05",
        "today",
        "",
    ]
    assert evaluate_expression(spark, times.parse_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_days_between_uses_wall_clock_time_across_dst(spark):
    start = times.parse_time(F.lit("2024-03-10 00:00:00"))
    ends = ["2024-03-10 02:24:00", "2024-03-11", "2024-03-09 12:00:00", "never"]
    assert evaluate_expression(
        spark, lambda end: times.days_between(start, times.parse_time(end)), ends
    ) == [0.1, 1, -0.5, None]


def test_double_day_counts_round_half_away_from_zero_when_cast_to_decimal(spark):
    # Odd multiples of 108 seconds are exactly the durations that are rounding ties when stored as decimal(12,4) days.
    ties_df = spark.range(-400_001, 400_000, 2)
    rounded_days = times.seconds_to_days(F.col("id") * 108).cast("decimal(12,4)")
    assert ties_df.filter(
        rounded_days != F.round(F.col("id") * Decimal("0.00125"), 4)
    ).isEmpty()


def test_is_after_is_strict_and_never_null(spark):
    deadline = times.parse_time(F.lit("2023-01-10"))
    delivery_times = ["2023-01-10 00:00:00", "2023-01-10 00:00:01", "unknown"]
    late_flags = evaluate_expression(
        spark,
        lambda value: times.is_after(times.parse_time(value), deadline),
        delivery_times,
    )
    assert late_flags == [False, True, False]


def test_calendar_attributes_use_calendar_year_and_iso_week(spark):
    day = F.lit(date(2023, 1, 1))
    date_parts = (
        spark.range(1)
        .select(times.date_key(day), *times.calendar_attributes(day).values())
        .first()
    )
    assert tuple(date_parts) == (20230101, 2023, 1, 1, "January", 52, 1, 6, "Sunday")


def test_region_of_maps_each_state_to_one_region_and_invalid_codes_to_null(spark):
    regions = {
        state: region
        for region, states in places.STATES_BY_REGION.items()
        for state in states
    }
    assert len(regions) == 27
    assert evaluate_expression(
        spark, places.region_of, [*regions, "sp", " SP", "ZZ"]
    ) == [*regions.values(), None, None, None]


def test_haversine_handles_antipodal_points_and_null_coordinates(spark):
    start_lat = F.lit(8.0)
    end_lat = F.lit(-8.0)
    start_lng = F.lit(0.0)
    distances = evaluate_expression(
        spark,
        lambda lng: places.haversine_km(start_lat, start_lng, end_lat, lng),
        [0, 180, None],
    )
    assert distances == [
        pytest.approx(1779.12, abs=0.01),
        pytest.approx(20015.09, abs=0.01),
        None,
    ]


def test_null_tokens_match_exactly(spark):
    non_tokens = ["na", " NA", "NA\n", "NAN", "1x#IND", "nullable values"]
    assert (
        evaluate_expression(spark, text.null_if_token, [*text.NULL_TOKENS, *non_tokens])
        == [None] * len(text.NULL_TOKENS) + non_tokens
    )


def test_parsed_numbers_round_exactly_and_overflow_to_null(spark):
    integers = {"10.0": 10, "7.5": 8, "-7.5": -8, "2147483647.4": 2147483647}
    integers |= dict.fromkeys(["2147483647.5", "1e3", " 1"])
    parsed = evaluate_expression(
        spark,
        lambda value: text.parse_number(value, "int", text.PLAIN_NUMBER_PATTERN),
        [*integers],
    )
    assert parsed == [*integers.values()]
    decimals = {
        "1.005": Decimal("1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "99999999.995": None,
        "9" * 60: None,
    }
    assert evaluate_expression(
        spark, lambda value: text.parse_value(value, "decimal(10,2)"), [*decimals]
    ) == [*decimals.values()]


def test_exact_mean_of_decimals_is_not_rounded(spark):
    prices_df = spark.range(3).select(
        (F.col("id") % 2).cast("decimal(14,2)").alias("price")
    )
    assert prices_df.agg(values.exact_mean("price")).first()[0] == 1 / 3
