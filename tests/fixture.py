"""A tiny household shop: six orders, eight lines, four customers, five products.

Every name, e-mail and amount here is made up for the tests. Expected marts were worked
out by hand from the model definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ORDERS_SCHEMA = (
    "order_id bigint, customer_id bigint, store_id int, order_date string, status string, "
    "total_amount string, source_file string, landed_at timestamp_ntz"
)
ITEMS_SCHEMA = (
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price string, "
    "source_file string, landed_at timestamp_ntz"
)
CUSTOMERS_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, country string, "
    "segment string, created_at timestamp_ntz"
)
PRODUCTS_SCHEMA = (
    "product_id bigint, name string, category string, unit_price decimal(10,2), stock int, "
    "cost decimal(10,2)"
)

LANDED = dt.datetime(2024, 3, 12, 6, 30, 0)
CREATED = dt.datetime(2023, 6, 1, 12, 0, 0)


def orders_rows():
    return [
        (71, 11, 4, "2024-03-02", "delivered", "80.50", "march_orders.csv", LANDED),
        (72, 14, 4, "2024-03-02", "delivered", "51.00", "march_orders.csv", LANDED),
        (73, 11, 5, "2024-03-05", "cancelled", "120.00", "march_orders.csv", LANDED),
        (74, 13, 5, "2024-03-07", "shipped", "181.00", "march_orders.csv", LANDED),
        (75, 12, 4, "2024-03-09", "delivered", "40.00", "march_orders.csv", LANDED),
        (76, 12, 6, "2024-03-10", "pending", "8.50", "march_orders.csv", LANDED),
    ]


def items_rows():
    return [
        (901, 71, 501, 1, "38.00", "march_lines.csv", LANDED),
        (902, 71, 504, 10, "4.25", "march_lines.csv", LANDED),
        (903, 72, 502, 2, "25.50", "march_lines.csv", LANDED),
        (904, 73, 505, 1, "120.00", "march_lines.csv", LANDED),
        (905, 74, 503, 3, "55.00", "march_lines.csv", LANDED),
        (906, 74, 504, 4, "4.00", "march_lines.csv", LANDED),
        (907, 75, 501, 1, "40.00", "march_lines.csv", LANDED),
        (908, 76, 504, 2, "4.25", "march_lines.csv", LANDED),
    ]


def customers_rows():
    return [
        (11, "Noor", "Haddad", "noor@example.org", "Norway", "vip", CREATED),
        (12, "Jonas", "Lind", "jonas@example.org", "Sweden", "retail", CREATED),
        (13, "Priya", "Nair", "priya@example.org", "Norway", "enterprise", CREATED),
        (14, "Tomás", "Ruiz", "tomas@example.org", "Chile", "retail", CREATED),
    ]


def products_rows():
    d = Decimal
    return [
        (501, "Kettle", "Kitchen", d("40.00"), 35, d("18.20")),
        (502, "Teapot", "Kitchen", d("25.50"), 12, d("9.00")),
        (503, "Desk lamp", "Lighting", d("60.00"), 20, d("31.75")),
        (504, "Candle", "Lighting", d("4.25"), 900, d("0.80")),
        (505, "Wool rug", "Floor", d("120.00"), 3, d("66.00")),
    ]


def raw_tables(spark, orders=None, items=None, customers=None, products=None):
    """The four raw sources as DataFrames, each replaceable by a modified row list."""
    return {
        "shop_orders": spark.createDataFrame(orders or orders_rows(), ORDERS_SCHEMA),
        "order_items": spark.createDataFrame(items or items_rows(), ITEMS_SCHEMA),
        "customers": spark.createDataFrame(customers or customers_rows(), CUSTOMERS_SCHEMA),
        "products": spark.createDataFrame(products or products_rows(), PRODUCTS_SCHEMA),
    }


def write_tables(spark, folder, tables):
    """Store raw tables as ``<folder>/<name>.parquet`` so plans can read them."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        [("customers", "public"), ("orders", "public")], "table_name string, table_schema string"
    ).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/pg_sample.parquet")
    return folder
