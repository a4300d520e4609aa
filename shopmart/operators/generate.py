"""Seeded generation of shop tables of any size, and a planted pricing anomaly.

Every generated value is a function of (seed, row id, column name) through a 64-bit
hash, never of the partition a row lands in, so the same seed gives the same rows for
any partition count and any cluster size. Rows are produced by ``spark.range``, so
generation is as parallel as the cluster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value sets drawn from, as the seeded test tables use them.
COUNTRIES = ("FR", "DE", "US", "UK", "ES")
SEGMENTS = ("retail", "enterprise", "vip")
CATEGORIES = ("electronics", "clothing", "sports", "home")
STATUSES = ("pending", "shipped", "cancelled")

# Plain ASCII given and family names for generated customers.
FIRST_NAMES = (
    "alex", "sam", "camille", "jordan", "lea", "hugo", "nina", "tom",
    "ines", "paul", "emma", "louis", "jade", "noah", "chloe", "adam",
)
LAST_NAMES = (
    "martin", "bernard", "dubois", "thomas", "robert", "richard", "petit", "durand",
    "leroy", "moreau", "simon", "laurent", "lefebvre", "michel", "garcia", "david",
)

SIGNUP_START = "2023-01-01"
SIGNUP_DAYS = 730
ORDER_START = "2024-01-01"
ORDER_DAYS = 366

ANOMALY_PRICE = Decimal("-99.99")


def _hash(seed: int, id_col: str, column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.lit(column))


def _between(seed: int, id_col: str, column: str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi], drawn per (seed, id, column)."""
    return F.lit(lo) + F.pmod(_hash(seed, id_col, column), F.lit(hi - lo + 1))


def _pick(values, seed: int, id_col: str, column: str) -> Column:
    return F.element_at(
        F.array(*[F.lit(v) for v in values]), _between(seed, id_col, column, 1, len(values)).cast("int")
    )


def _money(seed: int, id_col: str, column: str, lo_cents: int, hi_cents: int) -> Column:
    cents = _between(seed, id_col, column, lo_cents, hi_cents)
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def _ids(spark: SparkSession, n: int, name: str, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, 1, partitions).select(F.col("id").alias(name))


def customers(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Customers 1..n with names, a unique e-mail, country, signup day and segment."""
    ids = _ids(spark, n, "customer_id", partitions)
    first = _pick(FIRST_NAMES, seed, "customer_id", "first_name")
    last = _pick(LAST_NAMES, seed, "customer_id", "last_name")
    return ids.select(
        "customer_id",
        F.initcap(first).alias("first_name"),
        F.initcap(last).alias("last_name"),
        F.concat(first, F.lit("."), last, F.lit("."), F.col("customer_id").cast("string"),
                 F.lit("@example.com")).alias("email"),
        _pick(COUNTRIES, seed, "customer_id", "country").alias("country"),
        F.date_add(
            F.lit(SIGNUP_START).cast("date"),
            F.pmod(F.col("customer_id") - 1, F.lit(SIGNUP_DAYS)).cast("int"),
        ).alias("signup_date"),
        _pick(SEGMENTS, seed, "customer_id", "segment").alias("segment"),
    )


def products(spark: SparkSession, n: int, seed: int, partitions: int | None = None) -> DataFrame:
    """Products 1..n named ``Product_<id>`` with category, cost, list price and stock."""
    ids = _ids(spark, n, "product_id", partitions)
    return ids.select(
        "product_id",
        F.concat(F.lit("Product_"), F.col("product_id").cast("string")).alias("name"),
        _pick(CATEGORIES, seed, "product_id", "category").alias("category"),
        _money(seed, "product_id", "cost", 500, 20000).alias("cost"),
        _money(seed, "product_id", "unit_price", 1000, 30000).alias("unit_price"),
        _between(seed, "product_id", "stock", 0, 500).cast("int").alias("stock"),
    )


def orders(
    spark: SparkSession, n: int, n_customers: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Order headers 1..n referring to customers 1..n_customers."""
    ids = _ids(spark, n, "order_id", partitions)
    return ids.select(
        "order_id",
        _between(seed, "order_id", "customer_id", 1, n_customers).alias("customer_id"),
        _between(seed, "order_id", "store_id", 1, 9).cast("int").alias("store_id"),
        F.date_add(
            F.lit(ORDER_START).cast("date"),
            F.pmod(F.col("order_id") - 1, F.lit(ORDER_DAYS)).cast("int"),
        ).alias("order_date"),
        _pick(STATUSES, seed, "order_id", "status").alias("status"),
        _money(seed, "order_id", "total_amount", 0, 1_000_000).alias("total_amount"),
    )


def order_items(
    spark: SparkSession,
    n: int,
    n_orders: int,
    n_products: int,
    seed: int,
    partitions: int | None = None,
) -> DataFrame:
    """Order lines 1..n referring to orders 1..n_orders and products 1..n_products."""
    ids = _ids(spark, n, "item_id", partitions)
    return ids.select(
        "item_id",
        _between(seed, "item_id", "order_id", 1, n_orders).alias("order_id"),
        _between(seed, "item_id", "product_id", 1, n_products).alias("product_id"),
        _between(seed, "item_id", "quantity", 1, 4).cast("int").alias("quantity"),
        _money(seed, "item_id", "unit_price", 1000, 30000).alias("unit_price"),
    )


def inject_anomaly(lines: DataFrame, seed: int, price: Decimal = ANOMALY_PRICE) -> DataFrame:
    """Set ``unit_price`` of exactly one line with an item id, chosen by ``seed``.

    The chosen line is the one with the smallest hash of (seed, all its values), with the
    values themselves breaking hash ties, so the choice does not depend on partitioning.
    Only that line's price changes. Without any line having an item id, nothing changes.
    """
    cols = lines.columns
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    chosen = (
        lines.where(F.col("item_id").isNotNull())
        .select(F.struct(row_hash.alias("__h"), *[F.col(c) for c in cols]).alias("r"))
        .agg(F.min("r").alias("r"))
        .first()["r"]
    )
    if chosen is None:
        return lines
    match = row_hash == F.lit(chosen["__h"])
    for c in cols:
        match = match & F.col(c).eqNullSafe(F.lit(chosen[c]).cast(lines.schema[c].dataType))
    price_type = lines.schema["unit_price"].dataType
    return lines.withColumn(
        "unit_price",
        F.when(match, F.lit(price).cast(price_type)).otherwise(F.col("unit_price")),
    )
