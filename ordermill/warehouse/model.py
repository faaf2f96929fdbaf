"""Schemas, keys and constraints for the five warehouse tables.

Parquet enforces no constraints, so the audit, the catalog DDL and the database DDL are all derived from this module.
Surrogate keys and zip prefixes are 64-bit, since a large marketplace can exceed two billion customers.
"""

from dataclasses import dataclass

from pyspark.sql import Column

from ordermill.functions.places import STATES_BY_REGION
from ordermill.functions.values import UNKNOWN
from ordermill.sources.schemas import (
    APPROVAL,
    DELIVERY,
    ESTIMATE,
    HANDOVER,
    LINE_KEY,
    PRODUCT_MEASURES,
    PURCHASE,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``may_overflow`` marks a numeric column that the transform computes in a wider type."""

    name: str
    data_type: str
    required: bool = True
    max_length: int | None = None
    may_overflow: bool = False


@dataclass(frozen=True)
class Check:
    """A CHECK constraint that restricts non-null values to an ``allowed`` list or an inclusive range.

    ``name`` is also the constrained column, unless ``shared_by`` lists the columns explicitly.
    """

    name: str
    low: int | None = None
    high: int | None = None
    allowed: tuple[str, ...] = ()
    shared_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns this constraint applies to."""
        return self.shared_by or (self.name,)

    def passes(self, column: Column) -> Column:
        """Return the constraint as a Spark predicate."""
        if self.allowed:
            return column.isin(*self.allowed)
        return (
            column >= self.low
            if self.high is None
            else column.between(self.low, self.high)
        )

    def sql(self, column: str) -> str:
        """Return the constraint as a standard SQL predicate."""
        if self.allowed:
            return (
                f"{column} IN ("
                + ", ".join(f"'{value}'" for value in self.allowed)
                + ")"
            )
        return (
            f"{column} >= {self.low}"
            if self.high is None
            else f"{column} BETWEEN {self.low} AND {self.high}"
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must match a natural key in the parent dimension."""

    column: str
    parent: "Table"


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are matched on the natural ``key``; the warehouse assigns the ``surrogate_key``.

    A table with a single-column key may declare a ``second_key``, an alternate key that must also be unique.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    surrogate_key: str | None = None
    second_key: str | None = None
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types, in schema order."""
        return {field.name: field.data_type for field in self.fields}

    @property
    def offered_columns(self) -> list[str]:
        """The columns a load must supply: all except the surrogate key."""
        return [field.name for field in self.fields if field.name != self.surrogate_key]


def _text(name: str, max_length: int) -> Field:
    return Field(name, "string", max_length=max_length)


_MONEY = "decimal(14,2)"
_LINE_AMOUNTS = ("price", "freight_value", "sales_value", "freight_total")
_REGIONS = (*STATES_BY_REGION, UNKNOWN)

DIM_CUSTOMER = Table(
    "dim_customer",
    fields=(
        Field("customer_key", "bigint"),
        _text("customer_id", 32),
        _text("customer_unique_id", 32),
        Field("customer_zip_code_prefix", "bigint"),
        _text("customer_city", 120),
        _text("customer_state", 2),
        Field("customer_region", "string"),
    ),
    key=("customer_id",),
    surrogate_key="customer_key",
    checks=(Check("customer_region", allowed=_REGIONS),),
)

DIM_PRODUCT = Table(
    "dim_product",
    fields=(
        Field("product_key", "bigint"),
        _text("product_id", 32),
        _text("product_category_name", 100),
        _text("product_category_name_english", 100),
        *(
            Field(name, data_type, required=False)
            for name, data_type in PRODUCT_MEASURES.items()
        ),
    ),
    key=("product_id",),
    surrogate_key="product_key",
    checks=(Check("measures", low=0, shared_by=tuple(PRODUCT_MEASURES)),),
)

DIM_SELLER = Table(
    "dim_seller",
    fields=(
        Field("seller_key", "bigint"),
        _text("seller_id", 32),
        Field("seller_zip_code_prefix", "bigint"),
        _text("seller_city", 120),
        _text("seller_state", 2),
        Field("seller_region", "string"),
    ),
    key=("seller_id",),
    surrogate_key="seller_key",
    checks=(Check("seller_region", allowed=_REGIONS),),
)

DIM_DATE = Table(
    "dim_date",
    fields=(
        Field("date_key", "int"),
        Field("date", "date"),
        Field("year", "smallint"),
        Field("quarter", "smallint"),
        Field("month", "smallint"),
        _text("month_name", 20),
        Field("week", "smallint"),
        Field("day", "smallint"),
        Field("day_of_week", "smallint"),
        _text("day_name", 20),
    ),
    key=("date_key",),
    second_key="date",
    checks=(
        Check("quarter", low=1, high=4),
        Check("month", low=1, high=12),
        Check("week", low=1, high=53),
        Check("day", low=1, high=31),
        Check("day_of_week", low=0, high=6),
    ),
)

FACT_SALES = Table(
    "fact_sales",
    fields=(
        _text("order_id", 32),
        Field("order_item_id", "smallint", may_overflow=True),
        _text("product_id", 32),
        _text("seller_id", 32),
        _text("customer_id", 32),
        _text("order_status", 20),
        Field("shipping_limit_date", "timestamp_ntz", required=False),
        Field(PURCHASE, "timestamp_ntz"),
        Field(APPROVAL, "timestamp_ntz", required=False),
        Field(HANDOVER, "timestamp_ntz", required=False),
        Field(DELIVERY, "timestamp_ntz", required=False),
        Field(ESTIMATE, "timestamp_ntz"),
        Field("purchase_date_key", "int"),
        Field("estimated_delivery_date_key", "int"),
        *(Field(amount, _MONEY) for amount in _LINE_AMOUNTS),
        Field("item_count", "smallint", may_overflow=True),
        Field("delivery_days", "decimal(12,4)", required=False),
        Field("estimated_days", "decimal(12,4)", required=False),
        Field("is_late", "boolean", required=False),
        Field("payment_value_total", _MONEY, required=False, may_overflow=True),
        Field("payment_count", "smallint", required=False, may_overflow=True),
        Field(
            "payment_installments_max", "smallint", required=False, may_overflow=True
        ),
        Field("payment_types", "string", required=False, max_length=120),
        Field("review_score_average", "decimal(4,2)", required=False),
        Field("review_count", "int", required=False),
    ),
    key=LINE_KEY,
    checks=(
        *(Check(amount, low=0) for amount in _LINE_AMOUNTS),
        Check("item_count", low=1),
        Check("order_item_id", low=1),
        Check("review_score_average", low=1, high=5),
    ),
    foreign_keys=(
        ForeignKey("purchase_date_key", DIM_DATE),
        ForeignKey("estimated_delivery_date_key", DIM_DATE),
        ForeignKey("customer_id", DIM_CUSTOMER),
        ForeignKey("product_id", DIM_PRODUCT),
        ForeignKey("seller_id", DIM_SELLER),
    ),
)

DIMENSIONS = {
    table.name: table for table in (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE)
}
TABLES = {**DIMENSIONS, FACT_SALES.name: FACT_SALES}
