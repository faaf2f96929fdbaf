"""Small sample marketplace datasets for the tests. All IDs, addresses and comments are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sources.schemas import COLUMNS, to_ddl

NAN = float("nan")
LONG_ID = "x" * 33


def order(
    order_id,
    customer_id="c1",
    status="delivered",
    purchase="2023-01-01 10:00:00",
    **timestamps,
):
    """Build an order row. The delivery estimate defaults to 2023-01-10; approval, handover and delivery default to null."""
    milestones = (
        timestamps.get(milestone) for milestone in ("approval", "handover", "delivery")
    )
    return (
        order_id,
        customer_id,
        status,
        purchase,
        *milestones,
        timestamps.get("estimate", "2023-01-10"),
    )


def line(
    order_id,
    line_number=1,
    product="p1",
    seller="s1",
    price="10.00",
    freight="1.00",
    deadline=None,
):
    """Build an order line row."""
    return (order_id, line_number, product, seller, deadline, price, freight)


def product(product_id, category="toys", weight="100"):
    """Build a product row with every attribute null except category and weight."""
    return (product_id, category, None, None, None, weight, None, None, None)


def customer(
    customer_id, customer_unique_id="u1", city="Santos", state="SP", zip_prefix=11111
):
    """Build a customer row."""
    return (customer_id, customer_unique_id, zip_prefix, city, state)


CLEAN_TABLES = {
    "customers": [
        customer("c1"),
        customer("c2", "u2", "Niteroi", "RJ"),
        customer("c10", "u3", "Belem", "PA"),
    ],
    "sellers": [("s1", 44444, "Londrina", "PR"), ("s2", 55555, "Natal", "RN")],
    "products": [
        product("p1", "brinquedos"),
        product("p2", "livros"),
        product("p3", "novidades"),
    ],
    "category_translation": [("brinquedos", "toys"), ("livros", "books")],
    "shop_orders": [
        order(
            "o1",
            approval="2023-01-01 11:00:00",
            handover="2023-01-02",
            delivery="2023-01-04 22:00:00",
        ),
        order("o2", "c2", "canceled", "2023-02-01 16:00:00", estimate="2023-02-20"),
    ],
    "order_items": [
        line("o1", 1, "p1", "s1", "120.00", "12.00", "2023-01-03 10:00:00"),
        line("o1", 2, "p2", "s2", "40.00", "4.00", "2023-01-03 10:00:00"),
        line("o2", 1, "p3", "s1", "65.00", "6.50"),
    ],
    "order_payments": [
        ("o1", 1, "100.00", 1, "voucher"),
        ("o1", 2, "76.00", 4, "boleto"),
    ],
    "order_reviews": [
        ("o1", "r1", 5, None, None),
        ("o1", "r2", 4, None, None),
        ("o1", "r2", 4, None, None),
    ],
}

EDGE_CASE_TABLES = {
    "customers": [
        *CLEAN_TABLES["customers"],
        customer("", "u1", zip_prefix=0),
        customer("\U0001f600", "u4", "\U0001f600" * 120, "sp", 2**40),
        customer("￮", None, "a" * 121, " SP", None),
        customer("C1", "c1", 'say "hi",\r\nthen go \\', None),
        customer(LONG_ID, LONG_ID),
    ],
    "sellers": [
        *CLEAN_TABLES["sellers"],
        ("s3", None, None, None),
        ("s4", 11111, " padded ", "ZZ"),
        ("idle", 1, "Ita", "SP"),
    ],
    "products": [
        *CLEAN_TABLES["products"],
        product("p4", None, None),
        product("p5", "Livros", "-1"),
        product("p6", "sem_nome", "0"),
        product("p7", "unknown"),
        product("p8", "c" * 101),
        ("p9", "revistas", 10, 200, 1, "350.50", "20", "1.5", "14"),
    ],
    "category_translation": [
        *CLEAN_TABLES["category_translation"],
        ("sem_nome", None),
        ("revistas", "books"),
        ("x", "y"),
    ],
    "shop_orders": [
        *CLEAN_TABLES["shop_orders"],
        order("on_time", delivery="2023-01-10 00:00:00"),
        order(
            "a_second_late",
            "c10",
            delivery="2023-01-10 00:00:01",
            handover="2023-01-11",
        ),
        order("half_way", "", delivery="2023-01-01 10:01:48"),
        order(
            "backwards",
            "\U0001f600",
            approval="2022-12-30",
            delivery="2023-01-01 09:58:12",
            estimate="2022-12-31",
        ),
        order(
            "summer",
            "c2",
            purchase="2024-03-10 02:30:00",
            delivery="2024-11-03 01:30:00",
            estimate="2024-04-01",
        ),
        order("leap_day", "C1", None, "2024-02-29", estimate="2024-03-01"),
        order("peak", "c1", "s" * 21, "2024-11-30 23:59:59", estimate="2024-12-30"),
        order(
            "bad_times",
            None,
            purchase="2023-02-30 00:00:00",
            approval="2023-1-1",
            delivery="2023-01-05T10:00:00",
        ),
        order(
            "padded",
            "gone",
            "unavailable",
            handover=" 2023-01-02",
            delivery="2023-01-03\n",
            estimate="0000-01-01",
        ),
        order("no_lines", "￮", "CANCELED"),
    ],
    "order_items": [
        *CLEAN_TABLES["order_items"],
        *[line("on_time", 1, "p9", "s4", "0.00", "0.00")] * 3,
        line("on_time", 5, "p2", "s2", None, None),
        line("a_second_late", 0, "p4", "s3", deadline="2023-01-10"),
        line("a_second_late", 99001, "p5", None, "-3.00", "-1.00", "soon"),
        line("a_second_late", -40000, None, "gone", "999999999999.99"),
        line("half_way", 1, "p6"),
        line("backwards", 1, "p7", "s4"),
        line("summer", 1, deadline="2024-03-10 02:30:00"),
        line("summer", 2, "p8", LONG_ID),
        line("leap_day", 1, "gone"),
        line("peak", 1),
        line("bad_times", 1, LONG_ID),
        line("padded", 1),
        line("no_order", 1),
    ],
    "order_payments": [
        *CLEAN_TABLES["order_payments"],
        *[("on_time", 1, "0.00", 0, "")] * 2,
        ("a_second_late", None, None, None, None),
        ("half_way", 1, "5.00", 1, "Voucher"),
        ("half_way", 1, "6.00", 2, "voucher "),
        ("peak", 1, "999999999999.99", 99999, "t" * 121),
        ("peak", 2, "0.01", 1, None),
        ("no_order", 1, "-11.00", 1, "boleto"),
        ("only_paid", 1, "1.00", 1, "boleto"),
    ],
    "order_reviews": [
        *CLEAN_TABLES["order_reviews"],
        (None, None, None, None, None),
        (None, "r0", 3, "NA", "2023-01-05"),
        (
            "on_time",
            "r1",
            5,
            ' "so" so,\r\nback\\slash\nand \U0001f600 ',
            "2023-01-17 23:59:59",
        ),
        ("on_time", "r3", 4, "", "2023-01-18"),
        ("on_time", None, 1, "#" + "long " * 3000, "2023-01-11"),
        ("half_way", "r4", None, "lone\rreturn", "2023-01-01"),
        ("leap_day", "r5", 100, "\\", "never"),
        ("no_order", "r6", 0, '"', None),
    ],
    "geolocation": [
        *[(11111, -23.9, -46.3)] * 4,
        (11111, -23.8, -46.3),
        (11111, 23.9, 46.4),
        (11111, -239.0, -46.3),
        (44444, -23.3, -51.1),
        (44444, -23.4, -51.2),
        (55555, NAN, -35.2),
        (55555, None, -35.2),
        (0, 0.0, 180.0),
        (0, -0.0, 180.0),
        (None, -5.0, -35.0),
    ],
    "order_feed": [
        (
            1,
            "2025-01-01 00:00:00",
            "2023-01-04 22:00:00",
            *CLEAN_TABLES["shop_orders"][0],
        ),
        (
            3,
            "2025-01-02 12:00:00",
            "2025-01-01 12:00:00",
            *order("o2", status="shipped"),
        ),
        (
            4,
            "2025-01-02 12:00:00",
            "2025-01-01 12:00:00",
            *order("o2", status=None, delivery="2025-01-01"),
        ),
        (
            6,
            "2025-01-02 12:00:01",
            "2025-01-01 12:00:00",
            *order("fresh", status="shipped"),
        ),
        (
            7,
            "2025-01-03 00:00:00",
            "2031-01-01 00:00:00",
            *order("early", status="created"),
        ),
        (8, "2025-03-09 02:30:00", "2025-03-09 02:15:00", *order("fresh")),
        (9, "2025-03-09 09:00:00", "2025-03-09 02:15:00", *order("fresh")),
        (
            12,
            "2025-03-20 00:00:00",
            "2024-12-01 00:00:00",
            *order("o2", status="approved"),
        ),
        (
            13,
            "2025-03-21 00:00:00",
            "2031-01-01 00:00:00",
            *order("early", status="created"),
        ),
    ],
    "customer_feed": [
        (1, "2025-02-01 00:00:00", *customer("n2", "u9")),
        (2, "2025-01-31 23:59:59", *customer("n2", None, None, None, None)),
        (4, "2025-01-05 00:00:00", *customer("c1", "u2", "Bauru")),
        (5, "2025-01-06 00:00:00", *customer("c2", "u3", state=None, zip_prefix=7)),
        (6, "2025-02-07 00:00:00", *customer("c1")),
        (8, "2025-02-08 00:00:00", *customer("a1", None)),
        (9, "2025-04-01 00:00:00", *customer("a1", None)),
    ],
}


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with a source table's schema, parsing decimals and timestamps from strings."""
    columns = {}
    for index, (column, data_type) in enumerate(COLUMNS[table_name].items()):
        arrow_type, convert = _get_arrow_type_and_converter(data_type)
        columns[column] = pa.array(
            [None if row[index] is None else convert(row[index]) for row in rows],
            arrow_type,
        )
    return pa.table(columns)


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows. Uses Arrow so that actions don't need a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), to_ddl(COLUMNS[table_name])
    )


def create_source_dfs(
    spark: SparkSession, tables: dict[str, list[tuple]], **extra_rows: list[tuple]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each table, appending any ``extra_rows`` passed under its name."""
    return {
        name: create_source_df(spark, name, [*rows, *extra_rows.get(name, [])])
        for name, rows in tables.items()
    }


def write_parquet_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write all twelve source tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_arrow_type_and_converter(data_type: str):
    if data_type.startswith("decimal"):
        return (
            pa.decimal128(
                *map(int, data_type.removeprefix("decimal").strip("()").split(","))
            ),
            Decimal,
        )
    return {
        "string": (pa.string(), str),
        "int": (pa.int32(), int),
        "bigint": (pa.int64(), int),
        "double": (pa.float64(), float),
        "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    }[data_type]
