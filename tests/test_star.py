"""Tests for the star schema against hand-computed results for a small marketplace dataset."""

import pytest

from ordermill.errors import GrainError, DuplicateKeyError
from ordermill.plans import facts, lines
from ordermill.plans.star import build_star, with_surrogate_keys
from ordermill.reports.sales import category_totals
from tests.samples import CLEAN_TABLES, create_source_dfs, collect_sorted_rows


@pytest.fixture(scope="module")
def star(spark):
    """Build the five star schema tables with surrogate keys."""
    return with_surrogate_keys(build_star(create_source_dfs(spark, CLEAN_TABLES)))


def test_dimensions(star):
    assert collect_sorted_rows(
        star["dim_customer"], "customer_key", "customer_id", "customer_region"
    ) == [
        (1, "c1", "Sudeste"),
        (2, "c10", "Norte"),
        (3, "c2", "Sudeste"),
    ]
    assert collect_sorted_rows(star["dim_seller"], "seller_key", "seller_region") == [
        (1, "Sul"),
        (2, "Nordeste"),
    ]
    assert collect_sorted_rows(
        star["dim_product"],
        "product_key",
        "product_category_name",
        "product_category_name_english",
    ) == [
        (1, "brinquedos", "toys"),
        (2, "livros", "books"),
        (3, "novidades", "unknown"),
    ]
    date_keys = collect_sorted_rows(star["dim_date"], "date_key")
    assert (date_keys[0], date_keys[-1], len(date_keys)) == (
        (20230101,),
        (20230220,),
        51,
    )


def test_fact_denormalizes_order_measures_without_fan_out(star):
    measures = [
        "item_count",
        "delivery_days",
        "is_late",
        "payment_value_total",
        "payment_types",
        "review_count",
    ]
    assert collect_sorted_rows(
        star["fact_sales"], "order_id", "sales_value", *measures
    ) == [
        ("o1", 40, 2, 3.5, False, 176, "boleto|voucher", 2),
        ("o1", 120, 2, 3.5, False, 176, "boleto|voucher", 2),
        ("o2", 65, 1, None, False, None, None, None),
    ]


def test_reports_fall_back_to_original_name_for_untranslated_category(spark):
    assert collect_sorted_rows(
        category_totals(create_source_dfs(spark, CLEAN_TABLES)), "category"
    ) == [("books",), ("novidades",), ("toys",)]


@pytest.mark.parametrize("name", ["shop_orders", "category_translation"])
def test_build_star_rejects_duplicate_join_keys(spark, name):
    with pytest.raises(DuplicateKeyError, match=name):
        build_star(
            create_source_dfs(spark, CLEAN_TABLES, **{name: CLEAN_TABLES[name][:1]})
        )


@pytest.mark.parametrize(
    "name", ["shop_orders", "customers", "sellers", "products", "category_translation"]
)
def test_enriched_items_rejects_duplicate_lookup_keys(spark, name):
    with pytest.raises(DuplicateKeyError, match=name):
        lines.enriched_items(
            create_source_dfs(spark, CLEAN_TABLES, **{name: CLEAN_TABLES[name][:1]})
        )


def test_grain_error_reports_both_row_counts(spark, star):
    with pytest.raises(GrainError, match="has 2 rows, but order_items has 3"):
        facts.validate_grain(
            star["fact_sales"].limit(2),
            create_source_dfs(spark, CLEAN_TABLES)["order_items"],
        )


def test_fulfilment_fact_rejects_duplicate_orders(spark):
    with pytest.raises(DuplicateKeyError, match="shop_orders"):
        facts.build_fulfilment_fact(
            create_source_dfs(
                spark, CLEAN_TABLES, shop_orders=CLEAN_TABLES["shop_orders"][:1]
            )
        )
