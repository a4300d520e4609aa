"""Landing: put each source into the warehouse as it arrived, minus exact repeats.

Landing normalises column names, parses exported money text so that '120.5' and
'120.50' are the same value, and removes rows that repeat another row in every data
column (NULLs equal). Nothing else changes: no trimming, no case change, NULL stays
NULL. Rows that share a key but differ anywhere else all stay; the landing checks
report them.

Deduplication is one hash aggregation over the data columns with map-side partial
aggregation, so a row repeated many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.functions.parsing import parse_money

ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_date", "status", "total_amount")
LINE_COLUMNS = ("item_id", "order_id", "product_id", "quantity", "unit_price")
CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "segment",
    "created_at",
)
PRODUCT_COLUMNS = ("product_id", "name", "category", "unit_price", "stock", "cost")

# Export metadata carried by every exported row; not landed.
FILE_COLUMNS = ("source_file", "landed_at")


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names and lower-case them; inner spaces stay."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return df.toDF(*names)


def typed_orders_export(raw: DataFrame) -> DataFrame:
    """Order-header export rows with the amount parsed; text columns as written."""
    df = normalise_headers(raw)
    return df.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("store_id").cast("int").alias("store_id"),
        F.col("order_date").cast("string").alias("order_date"),
        F.col("status").cast("string").alias("status"),
        parse_money("total_amount", "total_amount").alias("total_amount"),
        *[c for c in FILE_COLUMNS if c in df.columns],
    )


def typed_lines_export(raw: DataFrame) -> DataFrame:
    """Order-line export rows with the price parsed."""
    df = normalise_headers(raw)
    return df.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_money("unit_price", "unit_price").alias("unit_price"),
        *[c for c in FILE_COLUMNS if c in df.columns],
    )


def land_orders(raw: DataFrame) -> DataFrame:
    """Landed orders: every export file as one table, distinct data rows."""
    return typed_orders_export(raw).select(*ORDER_COLUMNS).dropDuplicates()


def land_order_items(raw: DataFrame) -> DataFrame:
    """Landed order lines: every export file as one table, distinct data rows."""
    return typed_lines_export(raw).select(*LINE_COLUMNS).dropDuplicates()


def land_customers(raw: DataFrame) -> DataFrame:
    """Landed customers: the database rows, distinct, values unchanged."""
    df = normalise_headers(raw)
    return df.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        *[F.col(c) for c in CUSTOMER_COLUMNS[1:]],
    ).dropDuplicates()


def land_products(raw: DataFrame) -> DataFrame:
    """Landed products: the database rows, distinct, values unchanged."""
    df = normalise_headers(raw)
    return df.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("name"),
        F.col("category"),
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("stock").cast("int").alias("stock"),
        F.col("cost").cast("decimal(10,2)").alias("cost"),
    ).dropDuplicates()


def to_text(df: DataFrame, null_token: str | None = None) -> DataFrame:
    """Every column as text; NULL stays NULL unless a replacement token is given."""
    cols = []
    for name in df.columns:
        c = F.col(name).cast("string")
        if null_token is not None:
            c = F.coalesce(c, F.lit(null_token))
        cols.append(c.alias(name))
    return df.select(*cols)
