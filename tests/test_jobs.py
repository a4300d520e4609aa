"""Golden marts on a tiny shop, gates against planted defects, and job reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shopmart.plans import jobs, models
from shopmart.sources.warehouse import Warehouse
from tests import fixture
from tests.oracle import assert_same


def _warehouse(spark, scratch_dir):
    return Warehouse(spark, f"{scratch_dir}/warehouse")


def test_golden_marts_and_kpis(spark, scratch_dir):
    folder = fixture.write_tables(spark, f"{scratch_dir}/src", fixture.raw_tables(spark))
    fact = models.orders_enriched(spark, folder)
    assert sorted(r.line_total for r in fact.collect()) == sorted(
        Decimal(x)
        for x in ["38.00", "42.50", "51.00", "120.00", "165.00", "16.00", "40.00", "8.50"]
    )
    cust = {r.customer_id: r for r in models.mart_revenue_by_customer(spark, folder).collect()}
    assert set(cust) == {11, 12, 13, 14}
    assert cust[11].customer_name == "Noor Haddad"
    assert cust[11].total_orders == 1 and cust[11].total_revenue == Decimal("80.50")
    assert cust[12].total_orders == 2 and cust[12].total_revenue == Decimal("48.50")
    assert cust[12].avg_order_value == 24.25 and cust[13].avg_order_value == 90.5
    cat = {r.category: r for r in models.mart_revenue_by_category(spark, folder).collect()}
    assert set(cat) == {"Kitchen", "Lighting"}
    assert (cat["Kitchen"].total_orders, cat["Kitchen"].units_sold) == (3, 4)
    assert cat["Kitchen"].total_revenue == Decimal("129.00")
    assert (cat["Lighting"].total_orders, cat["Lighting"].units_sold) == (3, 19)
    assert cat["Lighting"].total_revenue == Decimal("232.00")
    status = [tuple(r)[1:] for r in models.report_status(spark, folder).orderBy("position").collect()]
    assert status == [
        ("delivered", 3, Decimal("171.50")),
        ("cancelled", 1, Decimal("120.00")),
        ("pending", 1, Decimal("8.50")),
        ("shipped", 1, Decimal("181.00")),
    ]
    kpi = models.kpi_headline(spark, folder).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.total_customers) == (Decimal("361.00"), 6, 4)


def test_gated_run_passes_clean_data(spark, scratch_dir):
    wh = _warehouse(spark, scratch_dir)
    results = jobs.gated_run(fixture.raw_tables(spark), wh).collect()
    steps = {}
    for r in results:
        steps.setdefault(r.step, []).append(r)
    assert {s: len(v) for s, v in steps.items()} == {1: 13, 3: 19, 4: 2, 6: 36, 7: 14}
    assert all(r.outcome == "pass" for r in results)
    counts = {r.model_name: r.row_count for r in jobs.transform(wh).collect()}
    assert counts["orders_enriched"] == 8 and counts["mart_revenue_by_customer"] == 4


def _stops_at(spark, scratch_dir, **changed):
    with pytest.raises(jobs.JobStopped) as err:
        jobs.gated_run(fixture.raw_tables(spark, **changed), _warehouse(spark, scratch_dir))
    return err.value


def test_repeated_order_row_is_removed_and_passes(spark, scratch_dir):
    rows = fixture.orders_rows()
    results = jobs.gated_run(
        fixture.raw_tables(spark, orders=rows + [rows[0]]), _warehouse(spark, scratch_dir)
    )
    assert results.where("outcome != 'pass'").count() == 0


def test_repeated_customer_row_stops_at_source_gate(spark, scratch_dir):
    rows = fixture.customers_rows()
    stop = _stops_at(spark, scratch_dir, customers=rows + [rows[0]])
    assert stop.step == 1


def test_two_orders_with_one_id_stop_at_landing_gate(spark, scratch_dir):
    rows = fixture.orders_rows()
    clash = (71, 12, 4, "2024-03-02", "shipped", "10.00", "resent.csv", fixture.LANDED)
    stop = _stops_at(spark, scratch_dir, orders=rows + [clash])
    assert stop.step == 3
    assert {r["check_name"] for r in stop.failed} == {"duplicate_count(order_id) = 0"}


def test_unknown_status_stops_at_landing_gate(spark, scratch_dir):
    rows = fixture.orders_rows()
    rows[1] = rows[1][:4] + ("returned",) + rows[1][5:]
    stop = _stops_at(spark, scratch_dir, orders=rows)
    assert stop.step == 3
    assert {r["check_name"] for r in stop.failed} == {"invalid_count(status) = 0"}


def test_null_email_stops_at_source_gate(spark, scratch_dir):
    rows = fixture.customers_rows()
    rows[0] = rows[0][:3] + (None,) + rows[0][4:]
    assert _stops_at(spark, scratch_dir, customers=rows).step == 1


def test_emails_differing_in_case_stop_at_model_tests(spark, scratch_dir):
    rows = fixture.customers_rows()
    rows[1] = rows[1][:3] + ("Noor@Example.org",) + rows[1][4:]
    stop = _stops_at(spark, scratch_dir, customers=rows)
    assert stop.step == 6
    assert {(r["table_name"], r["check_name"]) for r in stop.failed} == {
        ("stg_customers", "unique(email)")
    }


def test_negative_price_on_a_lone_line_stops_at_mart_gate(spark, scratch_dir):
    rows = fixture.items_rows()
    rows[2] = rows[2][:4] + ("-99.99",) + rows[2][5:]
    stop = _stops_at(spark, scratch_dir, items=rows)
    assert stop.step == 7
    results = {(r.step, r.check_name) for r in stop.results.collect()}
    assert (6, "unique(customer_id)") in results


def test_results_stored_when_stopped(spark, scratch_dir):
    rows = fixture.customers_rows()
    stop = _stops_at(spark, scratch_dir, customers=rows + [rows[0]])
    stored = spark.table("audit.gate_results")
    assert stored.count() == stop.results.count() == 13


CASES = [
    ("job_ingest", jobs.JOB_INGEST_SQL),
    ("job_transform", jobs.JOB_TRANSFORM_SQL),
    ("job_gated_run", jobs.JOB_GATED_RUN_SQL),
    ("job_load_preview", jobs.LOAD_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


def test_gated_run_against_sql_on_clean_data(spark, scratch_dir):
    folder = fixture.write_tables(spark, f"{scratch_dir}/src", fixture.raw_tables(spark))
    assert assert_same(jobs.job_gated_run(spark, folder), folder, jobs.JOB_GATED_RUN_SQL) == 84


def test_load_preview_shows_rows_of_every_landed_table(spark, scratch_dir):
    wh = _warehouse(spark, scratch_dir)
    shown = {}
    jobs.ingest(fixture.raw_tables(spark), wh, show=lambda name, rows: shown.setdefault("ingest", (name, rows)))
    assert shown["ingest"][0] == "orders" and len(shown["ingest"][1]) == 5
    previews = {}
    counts = jobs.load_preview(wh, show=lambda name, rows: previews.__setitem__(name, rows))
    assert set(previews) == {"orders", "order_items", "customers", "products"}
    assert all(0 < len(rows) <= 5 for rows in previews.values())
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        "orders": 6, "order_items": 8, "customers": 4, "products": 5,
    }
