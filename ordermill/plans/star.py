"""Build the five star schema tables from the source tables."""

from collections.abc import Iterable

from ordermill.operators.joins import require_unique
from ordermill.plans import dimensions, facts
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources.parquet import Tables, get_session
from ordermill.sources.schemas import DECLARED_KEYS

ENTITIES = ("customer", "product", "seller")


def require_unique_keys(tables: Tables, table_names: Iterable[str]) -> None:
    """Fail if any named table has duplicates in its declared key, which would cause join fan-out."""
    selected = {name: tables[name] for name in table_names}
    map_concurrently(
        get_session(selected),
        selected,
        lambda name: require_unique(selected[name], DECLARED_KEYS[name], name),
    )


def build_star(tables: Tables) -> Tables:
    """Validate the join keys and return lazy plans for the sales fact and four dimensions, without surrogate keys."""
    _, fact = run_concurrently(
        get_session(tables),
        lambda: require_unique_keys(tables, ["shop_orders", "category_translation"]),
        lambda: facts.sales_fact(tables),
    )
    return {
        "dim_customer": dimensions.build_dim_customer(tables["customers"]),
        "dim_product": dimensions.build_dim_product(
            tables["products"], tables["category_translation"]
        ),
        "dim_seller": dimensions.build_dim_seller(tables["sellers"]),
        "dim_date": dimensions.build_dim_date(tables["shop_orders"]),
        "fact_sales": fact,
    }


def with_surrogate_keys(star: Tables) -> Tables:
    """Add surrogate keys to the customer, product and seller dimensions for standalone use outside a warehouse."""
    keyed_dimensions = map_concurrently(
        get_session(star),
        ENTITIES,
        lambda entity: dimensions.with_surrogate_key(star[f"dim_{entity}"], entity),
    )
    return {
        **star,
        **{
            f"dim_{entity}": dimension for entity, dimension in keyed_dimensions.items()
        },
    }
