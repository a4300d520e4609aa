"""Analyses over the order-line fact beyond the three published marts.

Every analysis aggregates before anything is ranked or accumulated, so windows run
over small per-group results. Per-category rankings are done in two stages over a
salted product key, so that a category holding most products never lands in one task;
running totals use the distributed prefix sum of :mod:`shopmart.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.text import trim_spaces
from shopmart.operators.fact import sold
from shopmart.operators.ordering import with_position
from shopmart.session import checkpoint_dir

TOP_K_SALTS = 16


def _stored(aggregate: DataFrame) -> DataFrame:
    """A small aggregate that is read more than once, computed once."""
    checkpoint_dir(aggregate.sparkSession)
    return aggregate.checkpoint()


def revenue_by_country(fact: DataFrame) -> DataFrame:
    return (
        sold(fact)
        .groupBy("country")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.countDistinct("customer_id").alias("total_customers"),
            F.sum("line_total").alias("total_revenue"),
        )
    )


def revenue_by_month(fact: DataFrame) -> DataFrame:
    return (
        sold(fact)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.sum("line_total").alias("total_revenue"),
        )
    )


def customer_order_span(fact: DataFrame) -> DataFrame:
    spans = sold(fact).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("total_orders"),
    )
    return spans.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("days_between"),
        "total_orders",
        (F.col("total_orders") >= 2).alias("repeat_buyer"),
    )


def top_products_per_category(fact: DataFrame, k: int = 5, salts: int = TOP_K_SALTS) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category (NULL revenue last,
    ties by product id)."""
    per_product = (
        sold(fact)
        .groupBy("category", "product_id", "product_name")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    # Stage 1: best k within each (category, salt) slice of products.
    salt = F.pmod(F.xxhash64("product_id"), F.lit(salts))
    local = Window.partitionBy("category", "__salt").orderBy(*order)
    candidates = (
        per_product.withColumn("__salt", salt)
        .withColumn("__r", F.row_number().over(local))
        .where(F.col("__r") <= k)
    )
    # Stage 2: at most k * salts candidates per category.
    final = Window.partitionBy("category").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "product_name", "units", "revenue")
    )


def category_revenue_share(by_category: DataFrame) -> DataFrame:
    """Each category's share of the total of non-NULL category revenues."""
    by_category = _stored(by_category)
    total = by_category.agg(F.sum("total_revenue")).first()[0]
    denominator = F.lit(float(total) if total is not None else None).cast("double")
    return by_category.select(
        "category",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), denominator).alias("share"),
    )


def running_revenue_by_day(fact: DataFrame) -> DataFrame:
    daily = (
        sold(fact)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.coalesce(F.sum("line_total"), F.lit(0).cast("decimal(31,2)")).alias("day_revenue"))
    )
    ranked = with_position(
        _stored(daily),
        [F.col("order_date").asc()],
        position="__pos",
        running_sum=("day_revenue", "cumulative_revenue"),
    )
    return ranked.select(
        "order_date",
        F.col("day_revenue").cast("decimal(31,2)").alias("day_revenue"),
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
    )


def basket_size_histogram(fact: DataFrame) -> DataFrame:
    baskets = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").alias("revenue")
    )
    return baskets.groupBy(F.col("n_lines").cast("bigint").alias("n_lines")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def stock_cover(products: DataFrame, fact: DataFrame) -> DataFrame:
    units = sold(fact).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    joined = products.select("product_id", "product_name", "stock").join(
        units, "product_id", "left"
    )
    units_sold = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "product_name",
        "stock",
        units_sold.alias("units_sold"),
        F.when(units_sold != 0, F.col("stock").cast("double") / units_sold.cast("double")).alias(
            "cover"
        ),
    )


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per (first-purchase month, purchase month)."""
    activity = (
        sold(fact)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        activity.join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
    )


def price_deviation_by_category(fact_with_list_price: DataFrame) -> DataFrame:
    """Sold lines charged below, at or above the product's list price, per category.

    The fact must carry ``list_price`` (``orders_enriched(..., product_extras=...)``)."""
    price, lst = F.col("unit_price"), F.col("list_price")
    known = price.isNotNull() & lst.isNotNull()
    return sold(fact_with_list_price).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(known & (price < lst)).alias("below"),
        F.count_if(known & (price == lst)).alias("equal"),
        F.count_if(known & (price > lst)).alias("above"),
        F.count_if(~known).alias("n_unknown"),
    )


# Approximate forms for fast dashboards -------------------------------------------

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is a
# five-sigma event.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_category(fact: DataFrame) -> DataFrame:
    return sold(fact).groupBy("category").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_orders_by_status(fact: DataFrame) -> DataFrame:
    return fact.groupBy("status").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("approx_orders")
    )


def approx_line_value_quantiles(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx(
        F.col("line_total").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        sold(fact)
        .where(F.col("line_total").isNotNull())
        .groupBy("category")
        .agg(q.alias("q"))
        .select(
            "category",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# Figures using attributes the typed models do not carry ----------------------------


def margin_by_category(fact_with_cost: DataFrame) -> DataFrame:
    """Per category, over sold lines: revenue, cost of goods at the product's purchase
    cost, and the margin between them.

    ``cost_of_goods`` and ``margin`` cover the lines whose quantity, line total and cost
    are all known; ``lines_without_cost`` counts the others, so a margin is never
    silently computed over part of the revenue. The fact must carry the product's ``cost``.
    """
    known = F.col("quantity").isNotNull() & F.col("line_total").isNotNull() & F.col("cost").isNotNull()
    goods = F.col("quantity") * F.col("cost").cast("decimal(10,2)")
    return sold(fact_with_cost).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("line_total").alias("revenue"),
        F.sum(F.when(known, goods)).alias("cost_of_goods"),
        F.sum(F.when(known, F.col("line_total") - goods)).alias("margin"),
        F.count_if(~known).alias("lines_without_cost"),
    )


def revenue_by_segment(fact_with_segment: DataFrame) -> DataFrame:
    """Per customer segment (trimmed, as typed; NULL one group), over sold lines: distinct
    orders, distinct customers and revenue. The fact must carry the customer's ``segment``."""
    return sold(fact_with_segment).groupBy(trim_spaces("segment").alias("segment")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.sum("line_total").alias("total_revenue"),
    )


def purchase_intervals(fact: DataFrame) -> DataFrame:
    """Per customer, over sold lines: distinct order days, and the mean and longest gap
    in days between consecutive order days (NULL with a single day).

    Rows are first reduced to distinct (customer, order day) pairs, so even the busiest
    account contributes at most one row per calendar day to its window.
    """
    days = (
        sold(fact)
        .where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(by_customer))
    )
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


def revenue_by_store(fact_with_store: DataFrame) -> DataFrame:
    """Per selling store (NULL one group), over sold lines: distinct orders, distinct
    customers and revenue. The fact must carry ``store_id`` from each line's order
    version (``orders_enriched(..., order_extras=("store_id",))``)."""
    return (
        sold(fact_with_store)
        .groupBy("store_id")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.countDistinct("customer_id").alias("total_customers"),
            F.sum("line_total").alias("total_revenue"),
        )
    )
