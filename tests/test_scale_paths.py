"""Paths that only engage at scale, forced on small data and compared with plain plans."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmart.operators import analytics, joins, ordering
from shopmart.operators.fact import orders_enriched
from shopmart.plans import models


def _sorted(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_salted_fact_equals_broadcast_fact(spark, odd_dir):
    t = models.typed_from_sources(spark, odd_dir)
    plain = orders_enriched(t.orders, t.items, t.customers, t.products)
    # No side may be broadcast, and many keys hold more than a ninetieth of the rows.
    salted = orders_enriched(
        t.orders, t.items, t.customers, t.products,
        broadcast_rows=0, partitions=90,
    )
    assert _sorted(salted) == _sorted(plain)


def test_the_dominant_key_is_hot_beside_many_heavy_ones(spark):
    big = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id") % 5_000).alias("k")
    )
    hot = {r[0]: r[1] for r in joins.hot_keys(big, "k", 12).collect()}
    assert hot == {-1: 4}
    keyed = big.distinct().withColumn("name", F.col("k") * 2)
    got = joins.join_keyed(big, keyed, "k", broadcast_rows=0, partitions=12)
    assert _sorted(got.groupBy("k", "name").count()) == _sorted(
        big.join(keyed, "k").groupBy("k", "name").count()
    )


def test_salted_left_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "c"), (2, "d"), (None, "e"), (3, "f")], "k long, v string"
    )
    keyed = spark.createDataFrame([(1, "one"), (2, "two")], "k long, name string")
    got = joins.salted_join(big, keyed, "k", joins.hot_keys(big, "k", 3), how="left")
    assert _sorted(got) == _sorted(big.join(keyed, "k", "left"))


def test_positions_across_many_partitions(spark):
    df = spark.range(0, 5_000).select(
        (F.col("id") * 7919 % 5_000).alias("id"), (F.col("id") % 13).alias("v")
    ).repartition(9)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = ordering.with_position(df, order, running_sum=("v", "running"), single_task_rows=0)
    w = Window.orderBy(*order)
    want = df.select(
        "id",
        "v",
        F.row_number().over(w).cast("int").alias("position"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
    )
    assert _sorted(got.select("id", "v", "position", "running")) == _sorted(want)


def test_top_k_with_one_salt_equals_many_salts(spark, odd_dir):
    fact = models.fact_from_sources(spark, odd_dir)
    one = analytics.top_products_per_category(fact, 5, salts=1)
    many = analytics.top_products_per_category(fact, 5, salts=31)
    assert _sorted(one) == _sorted(many)


def test_results_do_not_depend_on_partition_count(spark, sf_small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = _sorted(models.mart_revenue_by_customer(spark, sf_small).drop("refreshed_at"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = _sorted(models.mart_revenue_by_customer(spark, sf_small).drop("refreshed_at"))
    assert few == many


def test_small_inputs_rank_in_one_window(spark):
    df = spark.createDataFrame([(3, 1), (1, 2), (2, 2)], "id long, v long")
    got = ordering.with_position(df, [F.col("v").desc(), F.col("id")], running_sum=("v", "s"))
    assert _sorted(got) == [(1, 2, 1, 2), (2, 2, 2, 4), (3, 1, 3, 5)]
