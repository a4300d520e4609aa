"""Analyses and diagnostics against reference SQL; approximations against exact counts."""

from __future__ import annotations

import math

import pytest

from shopmart.plans import analytics
from tests.oracle import assert_same, duck_rows
from shopmart.plans.models import FACT_SQL

CASES = [
    ("revenue_by_country", analytics.REVENUE_BY_COUNTRY_SQL),
    ("revenue_by_month", analytics.REVENUE_BY_MONTH_SQL),
    ("customer_order_span", analytics.CUSTOMER_ORDER_SPAN_SQL),
    ("top_products_per_category", analytics.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("category_revenue_share", analytics.CATEGORY_REVENUE_SHARE_SQL),
    ("running_revenue_by_day", analytics.RUNNING_REVENUE_BY_DAY_SQL),
    ("basket_size_histogram", analytics.BASKET_SIZE_HISTOGRAM_SQL),
    ("stock_cover", analytics.STOCK_COVER_SQL),
    ("monthly_cohort_retention", analytics.MONTHLY_COHORT_RETENTION_SQL),
    ("price_deviation_by_category", analytics.PRICE_DEVIATION_BY_CATEGORY_SQL),
    ("orphan_lines", analytics.ORPHAN_LINES_SQL),
    ("orders_without_lines", analytics.ORDERS_WITHOUT_LINES_SQL),
    ("key_conflicts", analytics.KEY_CONFLICTS_SQL),
    ("negative_price_lines", analytics.NEGATIVE_PRICE_LINES_SQL),
    ("email_case_collisions", analytics.EMAIL_CASE_COLLISIONS_SQL),
    ("quarantine_lines", analytics.QUARANTINE_LINES_SQL),
    ("late_arrivals_by_day", analytics.LATE_ARRIVALS_BY_DAY_SQL),
    ("margin_by_category", analytics.MARGIN_BY_CATEGORY_SQL),
    ("revenue_by_segment", analytics.REVENUE_BY_SEGMENT_SQL),
    ("purchase_intervals", analytics.PURCHASE_INTERVALS_SQL),
    ("revenue_by_store", analytics.REVENUE_BY_STORE_SQL),
    ("sales_drilldown", analytics.SALES_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(analytics, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_small, name, sql):
    assert_same(getattr(analytics, name)(spark, sf_small), sf_small, sql)


def _exact(source_dir, sql):
    names, rows = duck_rows(source_dir, sql)
    return {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact_c = _exact(d, f"WITH {FACT_SQL} SELECT category, COUNT(DISTINCT customer_id) FROM sold GROUP BY 1")
    got_c = {r[0]: r[1] for r in analytics.approx_customers_by_category(spark, d).collect()}
    assert got_c.keys() == exact_c.keys()
    for k, v in exact_c.items():
        assert abs(got_c[k] - v) <= 0.05 * v, (k, got_c[k], v)
    exact_s = _exact(d, f"WITH {FACT_SQL} SELECT status, COUNT(DISTINCT order_id) FROM orders_enriched GROUP BY 1")
    got_s = {r[0]: r[1] for r in analytics.approx_orders_by_status(spark, d).collect()}
    assert got_s.keys() == exact_s.keys()
    for k, v in exact_s.items():
        assert abs(got_s[k] - v) <= 0.05 * v, (k, got_s[k], v)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    names, rows = duck_rows(
        d,
        f"WITH {FACT_SQL} SELECT category, list_sort(list(CAST(line_total AS DOUBLE))) "
        "FROM sold WHERE line_total IS NOT NULL GROUP BY 1",
    )
    values = {r[0]: r[1] for r in rows}
    got = {r[0]: r for r in analytics.approx_line_value_quantiles(spark, d).collect()}
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got[cat][col] <= vs[hi - 1], (cat, q, got[cat][col])
