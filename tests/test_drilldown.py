"""Distinct counts per period and category where one customer buys every day."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from shopmart.operators.drilldown import sales_drilldown


def test_a_customer_with_sales_everywhere_costs_no_more_than_its_days(spark):
    # Made up for the test: one customer buys in 20 categories on each of 1,000 days.
    lines = spark.range(20_000).select(
        F.col("id").alias("order_id"),
        F.lit(1).cast("long").alias("customer_id"),
        F.date_add(F.lit(dt.date(2022, 1, 1)), (F.col("id") % 1000).cast("int")).alias("order_date"),
        F.concat(F.lit("c"), F.floor(F.col("id") / 1000)).alias("category"),
        F.lit(1).cast("decimal(12,2)").alias("line_total"),
    )
    figures = sales_drilldown(lines)
    # Spark's array_distinct compares each struct with all others: minutes for this customer.
    assert "array_distinct" not in figures._jdf.queryExecution().optimizedPlan().toString()
    found = figures.collect()
    assert len(found) == 21 * (1000 + 33 + 3 + 1)
    assert all(r.customers == 1 and r.orders == r.revenue for r in found)


def test_counts_equal_those_of_each_cell(spark):
    # Made up for the test: ids, days and categories repeat, and each may be missing.
    day = dt.date(2023, 12, 30)
    rows = [
        (i % 5 or None, i % 3 or None, day + dt.timedelta(i % 4) if i % 7 else None,
         "ab|"[i % 4 : i % 4 + 1] if i % 11 else None)
        for i in range(60)
    ]
    kind = "order_id long, customer_id long, order_date date, category string"
    lines = spark.createDataFrame(rows, kind).withColumn("line_total", F.lit(1).cast("decimal(12,2)"))
    cut = {"day": lambda d: d, "month": lambda d: d.replace(day=1),
           "year": lambda d: d.replace(month=1, day=1), "all": lambda d: None}
    cells = {}
    for (order, customer, date, category), (period, start), whole in itertools.product(
        rows, cut.items(), (True, False)
    ):
        if date or period == "all":
            cell = (period, date and start(date), whole, None if whole else category)
            orders, customers, n = cells.setdefault(cell, (set(), set(), []))
            orders.add(order), customers.add(customer), n.append(1)
    expected = {
        c: (len(o - {None}), len(k - {None}), sum(n)) for c, (o, k, n) in cells.items()
    }
    assert {tuple(r)[:4]: tuple(r)[4:] for r in sales_drilldown(lines).collect()} == expected
