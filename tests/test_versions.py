"""File audit, monthly restatement, baskets and published views, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopmart.operators import baskets, restatement
from shopmart.plans import analytics, history, jobs, models
from shopmart.sources.warehouse import Warehouse
from tests import fixture
from tests.oracle import assert_same

ORDERS = (
    "order_id long, customer_id long, store_id int, order_date string, status string, "
    "total_amount string, source_file string, landed_at timestamp_ntz"
)
LINES = (
    "item_id long, order_id long, product_id long, quantity long, unit_price string, "
    "source_file string, landed_at timestamp_ntz"
)


def _at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2024, month, day)


def test_pairs_of_products(spark):
    rows = [(1, 10), (1, 10), (1, 20), (2, 20), (2, 10), (3, 30), (4, 20), (4, 30)]
    got = baskets.bought_together(spark.createDataFrame(rows, "order_id long, product_id long"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (10, 20, 2, 2, 3, 4 * 2 / 6), (20, 30, 1, 3, 2, 4 / 6),
    ]


def test_against_reference_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(history.export_file_audit(spark, folder), folder, history.EXPORT_FILE_AUDIT_SQL)
    assert_same(
        analytics.products_bought_together(spark, sf_small), sf_small,
        analytics.PRODUCTS_BOUGHT_TOGETHER_SQL,
    )


def test_views_follow_the_next_load(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse", namespace="views_test")
    raw = fixture.raw_tables(spark)
    first = raw | {"order_items": raw["order_items"].limit(0)}
    jobs.ingest(first, warehouse)
    jobs.transform(warehouse)
    assert warehouse.table("models", "orders_enriched").count() == 0
    jobs.ingest(raw, warehouse)
    folder = fixture.write_tables(spark, f"{scratch_dir}/src", raw)
    other = spark.newSession()
    for name in ("stg_orders", "stg_order_items", "stg_customers", "stg_products", "orders_enriched"):
        view = other.table(f"views_test_models.{name}")
        model = getattr(models, name)(spark, folder)
        assert view.dtypes == model.dtypes
        assert sorted(map(repr, view.collect())) == sorted(map(repr, model.collect()))
    assert warehouse.table("analytics", "mart_revenue_by_category").count() == 0
