"""Generated tables: ranges, keys, no NULLs, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopmart.operators import generate
from shopmart.plans import generation, models


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _no_nulls(df):
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in row), row


def test_customers(spark):
    df = generate.customers(spark, 800, 7, partitions=3)
    assert _sorted(df) == _sorted(generate.customers(spark, 800, 7, partitions=11))
    assert _sorted(df) != _sorted(generate.customers(spark, 800, 8, partitions=3))
    _no_nulls(df)
    rows = df.collect()
    assert [r.customer_id for r in sorted(rows)] == list(range(1, 801))
    assert len({r.email for r in rows}) == 800
    assert all(r.email == r.email.lower() and r.email.isascii() for r in rows)
    assert {r.country for r in rows} <= set(generate.COUNTRIES)
    assert {r.segment for r in rows} <= set(generate.SEGMENTS)
    assert all(r.first_name and r.last_name for r in rows)
    first = min(r.signup_date for r in rows)
    assert str(first) == "2023-01-01"
    by_id = {r.customer_id: r for r in rows}
    assert (by_id[731].signup_date - by_id[1].signup_date).days == 0
    assert (by_id[2].signup_date - by_id[1].signup_date).days == 1


def test_products(spark):
    df = generate.products(spark, 300, 3, partitions=2)
    assert _sorted(df) == _sorted(generate.products(spark, 300, 3, partitions=7))
    _no_nulls(df)
    for r in df.collect():
        assert r.name == f"Product_{r.product_id}"
        assert r.category in generate.CATEGORIES
        assert Decimal("5.00") <= r.cost <= Decimal("200.00")
        assert Decimal("10.00") <= r.unit_price <= Decimal("300.00")
        assert 0 <= r.stock <= 500


def test_orders_and_lines(spark):
    o = generate.orders(spark, 1000, 50, 5, partitions=4)
    assert _sorted(o) == _sorted(generate.orders(spark, 1000, 50, 5, partitions=9))
    _no_nulls(o)
    for r in o.collect():
        assert 1 <= r.customer_id <= 50 and 1 <= r.store_id <= 9
        assert r.status in generate.STATUSES
        assert Decimal("0") <= r.total_amount <= Decimal("10000.00")
        assert (r.order_date - dt.date(2024, 1, 1)).days == (r.order_id - 1) % 366
    i = generate.order_items(spark, 2000, 1000, 30, 5, partitions=3)
    assert _sorted(i) == _sorted(generate.order_items(spark, 2000, 1000, 30, 5, partitions=8))
    _no_nulls(i)
    for r in i.collect():
        assert 1 <= r.order_id <= 1000 and 1 <= r.product_id <= 30 and 1 <= r.quantity <= 4
        assert Decimal("10.00") <= r.unit_price <= Decimal("300.00")


def test_generated_tables_feed_the_marts(spark, scratch_dir):
    from tests.fixture import write_tables

    c = generate.customers(spark, 50, 1)
    p = generate.products(spark, 30, 1)
    o = generate.orders(spark, 200, 50, 1)
    i = generate.order_items(spark, 500, 200, 30, 1)
    ts = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    tables = {
        "customers": c.withColumnRenamed("signup_date", "created_at").withColumn(
            "created_at", F.col("created_at").cast("timestamp_ntz")
        ),
        "products": p,
        "shop_orders": o.select(
            "order_id", "customer_id", "store_id", F.col("order_date").cast("string"), "status",
            F.col("total_amount").cast("string"), F.lit("gen.csv").alias("source_file"),
            ts.alias("landed_at"),
        ),
        "order_items": i.select(
            "item_id", "order_id", "product_id", F.col("quantity").cast("bigint"),
            F.col("unit_price").cast("string"), F.lit("gen.csv").alias("source_file"),
            ts.alias("landed_at"),
        ),
    }
    folder = write_tables(spark, f"{scratch_dir}/gen", tables)
    check = models.mart_consistency_check(spark, folder).first()
    assert check.consistent and check.by_customer > 0


def test_inject_anomaly_changes_exactly_one_line(spark, sf_small):
    landed = models.land_order_items(spark, sf_small)
    out = generation.inject_anomaly(spark, sf_small)
    before, after = _sorted(landed), _sorted(out)
    assert len(before) == len(after)
    changed = set(after) - set(before)
    assert len(changed) == 1
    (row,) = changed
    assert row[4] == Decimal("-99.99") and row[0] is not None
    again = generate.inject_anomaly(landed.repartition(5), 42)
    assert _sorted(again) == after
    other = generate.inject_anomaly(landed, 43)
    assert _sorted(other) != after


def test_inject_anomaly_without_item_ids_changes_nothing(spark):
    rows = [(None, 1, 2, 3, Decimal("4.00")), (None, 5, 6, 7, None)]
    df = spark.createDataFrame(
        rows, "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price decimal(10,2)"
    )
    assert _sorted(generate.inject_anomaly(df, 1)) == _sorted(df)


def test_registered_generators_follow_table_sizes(spark, sf_small):
    assert generation.generate_customers(spark, sf_small).count() == 130
    assert generation.generate_products(spark, sf_small).count() == 25
    assert generation.generate_orders(spark, sf_small).count() == 1337
    assert generation.generate_order_items(spark, sf_small).count() == 3974
