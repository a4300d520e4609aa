"""Exact figures per day, month, year and in total, for each category and for all.

Distinct orders and customers of a long period can't be added up from its days. Instead,
each id is reduced to the days and categories it occurs in. Put in order, these show where
the id comes first in a cell of any level, so one shuffle by id serves all levels, and only
counts per day and category are shuffled after that. An id with a third of all rows has no more days and categories
than the calendar, so it makes no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("day", "month", "year", "all")
CELL = ("period_type", "period_start", "all_categories", "category")


LEVELS = tuple((period, whole) for period in PERIODS for whole in (False, True))


def _start(period: str, day: Column) -> Column:
    """The first day of the period that a day lies in; NULL for all."""
    if period == "all":
        return F.lit(None).cast("date")
    return day if period == "day" else F.trunc(day, period)


def _cell(period: str, whole: bool, day: Column, category: Column) -> Column:
    """The cell of one level that a row of this day and category belongs to, if any."""
    named = F.lit(None).cast("string") if whole else category
    values = (F.lit(period), _start(period, day), F.lit(whole), named)
    made = F.struct(*[v.alias(name) for v, name in zip(values, CELL)])
    return made if period == "all" else F.when(day.isNotNull(), made)


def _per_cell(days: DataFrame, values: list[str], name: str) -> DataFrame:
    """Sums per cell of figures per day and category; ``values`` names one for each level."""
    cells = [
        F.struct(_cell(*level, F.col("order_date"), F.col("category")).alias("cell"),
                 F.col(value).alias(name))
        for level, value in zip(LEVELS, values)
    ]
    spread = days.select(F.inline(F.array(*cells))).where(F.col("cell").isNotNull())
    return spread.groupBy("cell").agg(F.sum(name).alias(name))


def _distinct_per_cell(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many ids each cell holds: an id counts where it comes first in the cell."""
    places = (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_set(F.struct("order_date", "category")).alias("places"))
        .select(key, F.inline("places"))
    )
    by_day = Window.partitionBy(key).orderBy("order_date", "category")
    by_category = Window.partitionBy(key).orderBy("category", "order_date")
    first = []
    for period, whole in LEVELS:
        start = _start(period, F.col("order_date")).alias("start")
        place = F.struct(start) if whole else F.struct(start, "category")
        before = F.lag(place).over(by_day if whole else by_category)
        first.append((~place.eqNullSafe(before)).cast("long"))
    names = [f"first_{i}" for i in range(len(LEVELS))]
    marked = places.select("order_date", "category", *[f.alias(n) for f, n in zip(first, names)])
    days = marked.groupBy("order_date", "category").agg(*[F.sum(n).alias(n) for n in names])
    return _per_cell(days, names, name)


def sales_drilldown(sold_lines: DataFrame) -> DataFrame:
    """One row per period and category, and one per period over all categories.

    period_type is day, month, year or all; period_start its first day, NULL for all. Lines
    without an order date count only in all.
    """
    orders = _distinct_per_cell(sold_lines, "order_id", "orders")
    customers = _distinct_per_cell(sold_lines, "customer_id", "customers")
    days = sold_lines.groupBy("order_date", "category").agg(F.sum("line_total").alias("revenue"))
    revenue = _per_cell(days, ["revenue"] * len(LEVELS), "revenue")
    none = F.lit(0).cast("long")
    parts = [
        orders.select("cell", "orders", none.alias("customers"), F.lit(None).alias("revenue")),
        customers.select("cell", none.alias("orders"), "customers", F.lit(None).alias("revenue")),
        revenue.select("cell", none.alias("orders"), none.alias("customers"), "revenue"),
    ]
    return (
        parts[0].union(parts[1]).union(parts[2])
        .groupBy("cell")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
            F.max("revenue").cast("decimal(31,2)").alias("revenue"),
        )
        .select("cell.*", "orders", "customers", "revenue")
    )
