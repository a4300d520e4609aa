"""Landing, typed models, fact, marts, KPIs and panels against reference SQL."""

from __future__ import annotations

import pytest

from shopmart.plans import models
from tests.oracle import assert_same

CASES = [
    ("land_orders", models.LAND_ORDERS_SQL),
    ("land_order_items", models.LAND_ORDER_ITEMS_SQL),
    ("land_customers", models.LAND_CUSTOMERS_SQL),
    ("land_products", models.LAND_PRODUCTS_SQL),
    ("stg_orders", models.STG_ORDERS_SQL),
    ("stg_order_items", models.STG_ORDER_ITEMS_SQL),
    ("stg_customers", models.STG_CUSTOMERS_SQL),
    ("stg_products", models.STG_PRODUCTS_SQL),
    ("orders_enriched", models.ORDERS_ENRICHED_SQL),
    ("mart_revenue_by_customer", models.MART_REVENUE_BY_CUSTOMER_SQL),
    ("mart_revenue_by_category", models.MART_REVENUE_BY_CATEGORY_SQL),
    ("mart_orders_summary", models.MART_ORDERS_SUMMARY_SQL),
    ("kpi_headline", models.KPI_HEADLINE_SQL),
    ("mart_consistency_check", models.MART_CONSISTENCY_CHECK_SQL),
    ("report_status", models.REPORT_STATUS_SQL),
    ("report_category", models.REPORT_CATEGORY_SQL),
    ("report_top_customers", models.REPORT_TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(models, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_small, name, sql):
    assert_same(getattr(models, name)(spark, sf_small), sf_small, sql)
