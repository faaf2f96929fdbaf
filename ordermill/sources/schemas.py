"""Schemas, declared keys and relationships of the marketplace exports."""

from typing import NamedTuple

PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
HANDOVER = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASE, APPROVAL, HANDOVER, DELIVERY, ESTIMATE)

LINE_KEY = ("order_id", "order_item_id")
LINE_AMOUNTS = ("price", "freight_value")

# The "lenght" misspelling comes from the source exports.
PRODUCT_MEASURES = {
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    "product_weight_g": "decimal(12,2)",
    "product_length_cm": "decimal(10,2)",
    "product_height_cm": "decimal(10,2)",
    "product_width_cm": "decimal(10,2)",
}

_ORDER = dict.fromkeys(
    ("order_id", "customer_id", "order_status", *ORDER_TIMES), "string"
)
_CUSTOMER = {
    "customer_id": "string",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "bigint",
    "customer_city": "string",
    "customer_state": "string",
}

COLUMNS: dict[str, dict[str, str]] = {
    "shop_orders": _ORDER,
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "decimal(14,2)",
        "freight_value": "decimal(14,2)",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_value": "decimal(14,2)",
        "payment_installments": "int",
        "payment_type": "string",
    },
    "order_reviews": {
        "order_id": "string",
        "review_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        **PRODUCT_MEASURES,
    },
    "customers": _CUSTOMER,
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "order_feed": {
        "feed_seq": "bigint",
        "received_at": "timestamp_ntz",
        "changed_at": "timestamp_ntz",
        **_ORDER,
    },
    "customer_feed": {
        "feed_seq": "bigint",
        "received_at": "timestamp_ntz",
        **_CUSTOMER,
    },
    "csv_files": {
        "file_id": "bigint",
        "received_at": "timestamp_ntz",
        "source_table": "string",
        "content": "string",
    },
}

# The expected primary key of each snapshot table. The data quality checks test whether it holds.
DECLARED_KEYS = {
    "shop_orders": ("order_id",),
    "order_items": LINE_KEY,
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
    "category_translation": ("product_category_name",),
}

SNAPSHOT_TABLES = tuple(DECLARED_KEYS)
DELIVERY_TABLES = tuple(name for name in COLUMNS if name not in SNAPSHOT_TABLES)
STAR_SOURCES = tuple(name for name in SNAPSHOT_TABLES if name != "geolocation")


class Relationship(NamedTuple):
    """Two tables and their join key."""

    left_table: str
    right_table: str
    key_column: str


# Join relationships between the exported tables.
RELATIONSHIPS = (
    Relationship("shop_orders", "order_items", "order_id"),
    Relationship("shop_orders", "order_payments", "order_id"),
    Relationship("shop_orders", "order_reviews", "order_id"),
    Relationship("shop_orders", "customers", "customer_id"),
    Relationship("order_items", "products", "product_id"),
    Relationship("order_items", "sellers", "seller_id"),
    Relationship("products", "category_translation", "product_category_name"),
)

# The left joins needed to denormalize the order lines.
LOOKUPS = (
    Relationship("order_items", "shop_orders", "order_id"),
    Relationship("order_items", "order_payments", "order_id"),
    Relationship("order_items", "order_reviews", "order_id"),
    Relationship("order_items", "products", "product_id"),
    Relationship("order_items", "sellers", "seller_id"),
    Relationship("shop_orders", "customers", "customer_id"),
    Relationship("products", "category_translation", "product_category_name"),
)


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
