"""Estimate the effective freight tariff from order lines using ordinary least squares.

A single aggregation sums all pairwise products of the terms as exact decimals. The four normal equations are then
solved with rational arithmetic, so singularity is detected without a tolerance and the result is identical
regardless of partitioning.
"""

import math
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.values import coalesce_zero
from ordermill.operators.joins import lookup
from ordermill.operators.reshape import constant_rows
from ordermill.plans.lines import deduplicate_lines
from ordermill.sources.parquet import Tables, get_session

TERMS = ("intercept", "weight_kg", "price", "other_state")
TARGET = "freight_value"


def fit_tariff(tables: Tables) -> DataFrame:
    """Fit the regression and return one row per term with its coefficient, the order line count and the RMSE.

    The coefficients and RMSE are null if there is no unique least-squares solution.
    """
    pairs = list(combinations_with_replacement((*TERMS, TARGET), 2))
    totals = (
        build_tariff_features(tables)
        .agg(*(coalesce_zero(F.sum(F.col(a) * F.col(b))) for a, b in pairs))
        .first()
    )
    moments = {
        pair: Fraction(total)
        for (a, b), total in zip(pairs, totals)
        for pair in ((a, b), (b, a))
    }
    line_count = int(moments["intercept", "intercept"])

    solution = _solve_normal_equations(
        [[moments[row, column] for column in (*TERMS, TARGET)] for row in TERMS]
    )
    coefficients, rmse = [None] * len(TERMS), None
    if solution:
        explained_sum_squares = sum(
            coefficient * moments[term, TARGET]
            for term, coefficient in zip(TERMS, solution)
        )
        coefficients, rmse = map(float, solution), math.sqrt(
            (moments[TARGET, TARGET] - explained_sum_squares) / line_count
        )
    return constant_rows(
        get_session(tables),
        (
            {
                "term": term,
                "coefficient": F.lit(coefficient).cast("double"),
                "item_lines": F.lit(line_count).cast("bigint"),
                "rmse": F.lit(rmse).cast("double"),
            }
            for term, coefficient in zip(TERMS, coefficients)
        ),
    )


def build_tariff_features(tables: Tables) -> DataFrame:
    """Return the terms and target for each distinct line with valid amounts, weight, and seller and customer states."""
    valid_products = tables["products"].filter(F.col("product_weight_g") >= 0)
    valid_customers = tables["customers"].dropna(subset="customer_state")
    lines = deduplicate_lines(
        tables["order_items"], "product_id", "seller_id", "price", TARGET
    )
    lines = lookup(
        lines.filter((F.col("price") >= 0) & (F.col(TARGET) >= 0)),
        valid_products,
        "product_id",
        "inner",
    )
    lines = lookup(
        lines, tables["sellers"].dropna(subset="seller_state"), "seller_id", "inner"
    )
    lines = lookup(
        lines,
        lookup(tables["shop_orders"], valid_customers, "customer_id", "inner"),
        "order_id",
        "inner",
    )
    return lines.select(
        F.lit(1).alias("intercept"),
        (F.col("product_weight_g") * Decimal("0.001")).alias("weight_kg"),
        "price",
        (F.col("seller_state") != F.col("customer_state"))
        .cast("int")
        .alias("other_state"),
        TARGET,
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination. Return None on a zero pivot, which means the normal equations are singular."""
    for index in range(len(equations)):
        pivot = equations[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in equations[index]]
        equations = [
            [
                value - row[index] * pivot_row_value
                for value, pivot_row_value in zip(row, pivot_row)
            ]
            for row in equations
        ]
        equations[index] = pivot_row
    return [row[-1] for row in equations]
