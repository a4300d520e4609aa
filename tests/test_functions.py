"""Parsing, trimming and casting rules, checks on empty and defective tables, guards."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopmart.functions import full_name, is_blank, parse_iso_date, parse_money, strict_int, trim_spaces
from shopmart.operators import landing, quality, reconcile
from shopmart.plans import jobs, models
from shopmart.sources.warehouse import MartsNotBuilt, Warehouse
from tests import fixture


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


def test_money_text_parses_exactly(spark):
    for text, want in [("75", "75.00"), ("75.0", "75.00"), ("120.500", "120.50"), ("-99.99", "-99.99")]:
        assert _one(spark, parse_money, text) == Decimal(want)
    assert _one(spark, parse_money, None) is None


@pytest.mark.parametrize("bad", ["abc", "1e3", "12,50", "", "12\n", " 12"])
def test_money_text_that_is_not_a_number_stops_the_job(spark, bad):
    with pytest.raises(PySparkException):
        _one(spark, parse_money, bad)


def test_dates_are_iso_only(spark):
    import datetime as dt

    assert _one(spark, parse_iso_date, "2024-01-15") == dt.date(2024, 1, 15)
    assert _one(spark, parse_iso_date, None) is None
    for bad in ["2024/01/15", "15-01-2024", "2024-13-01"]:
        with pytest.raises(PySparkException):
            _one(spark, parse_iso_date, bad)


def test_int_narrowing_is_strict(spark):
    assert _one(spark, strict_int, 2_147_483_647, "bigint") == 2_147_483_647
    with pytest.raises(PySparkException):
        _one(spark, strict_int, 2_147_483_648, "bigint")


def test_trim_removes_unicode_spaces_but_not_tabs(spark):
    assert _one(spark, trim_spaces, "  Paris　 ") == "Paris"
    assert _one(spark, trim_spaces, "\tParis\t") == "\tParis\t"
    assert _one(spark, trim_spaces, "  ") == ""
    assert _one(spark, trim_spaces, "x \n") == "x \n"
    assert _one(spark, trim_spaces, None) is None


def test_blank_and_full_name(spark):
    df = spark.createDataFrame(
        [("", "a", None), (" \t ", None, "b"), ("x ", "Ann", "Lee")], "s string, f string, l string"
    )
    rows = df.select(is_blank("s").alias("b"), full_name("f", "l").alias("n")).collect()
    assert [r.b for r in rows] == [True, True, False]
    assert [r.n for r in rows] == [None, None, "Ann Lee"]


def test_checks_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "k long, s string, p decimal(10,2)")
    res = {
        r.check_name: (r.value, r.outcome)
        for r in quality.measure(
            empty,
            [
                quality.row_count("t"),
                quality.missing("t", "k"),
                quality.duplicates("t", "k"),
                quality.invalid("t", "s", ["a"]),
                quality.minimum("t", "p", ">", 0),
            ],
        ).collect()
    }
    assert res == {
        "row_count > 0": (0.0, "fail"),
        "missing_count(k) = 0": (0.0, "pass"),
        "duplicate_count(k) = 0": (0.0, "pass"),
        "invalid_count(s) = 0": (0.0, "pass"),
        "min(p) > 0": (None, "fail"),
    }


def test_duplicate_count_counts_values_not_surplus_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "a")], "k long, s string"
    )
    res = {r.check_name: r.value for r in quality.measure(
        df, [quality.duplicates("t", "k"), quality.duplicates("t", "s"), quality.duplicates("t", "k", "s")]
    ).collect()}
    assert res == {
        "duplicate_count(k) = 0": 2.0,
        "duplicate_count(s) = 0": 1.0,
        "duplicate_count(k, s) = 0": 1.0,
    }


def test_gate_raises_with_all_results(spark):
    df = spark.createDataFrame([(1,), (1,)], "k long")
    results = quality.run_checks({"t": df}, [quality.row_count("t"), quality.duplicates("t", "k")])
    with pytest.raises(quality.GateFailed) as err:
        quality.gate(results, "test")
    assert len(err.value.results) == 2 and len(err.value.failed) == 1


def test_reconciliation_reports_a_removed_repeat(spark):
    rows = fixture.customers_rows()
    raw = spark.createDataFrame(rows + [rows[0]], fixture.CUSTOMERS_SCHEMA)
    results = reconcile.reconcile({"customers": (raw, landing.land_customers(raw))})
    with pytest.raises(reconcile.ReconciliationFailed) as err:
        reconcile.enforce(results)
    (row,) = err.value.rows
    assert (row.source_count, row.staging_count, row.status) == (5, 4, "MISMATCH")


def test_headline_stops_when_marts_are_missing(spark, scratch_dir):
    empty = Warehouse(spark, f"{scratch_dir}/empty", namespace="never_built")
    with pytest.raises(MartsNotBuilt):
        models.headline_from_warehouse(empty)
    half = Warehouse(spark, f"{scratch_dir}/half", namespace="half_built")
    half.save(spark.createDataFrame([("x", 1)], "status string, nb_orders long"), "analytics",
              "mart_orders_summary")
    with pytest.raises(MartsNotBuilt, match="mart_revenue_by_customer"):
        models.headline_from_warehouse(half)


def test_top_customers_limit(spark, sf_small):
    top = models.report_top_customers(spark, sf_small, n=10).orderBy("position").collect()
    full = models.report_top_customers(spark, sf_small).orderBy("position").limit(10).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full]
    assert [r.position for r in top] == list(range(1, 11))


def test_landing_from_csv_exports_with_untidy_headers(spark, scratch_dir, sf_small):
    raw = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    messy = raw.select(
        *[F.col(c).alias(f" {c.title()} " if c == "order_id" else c.upper()) for c in reversed(raw.columns)]
    )
    messy.write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(f"{scratch_dir}/orders")
    items = spark.read.parquet(f"{sf_small}/order_items.parquet")
    items.write.option("header", True).csv(f"{scratch_dir}/items")
    exports = jobs.read_exports(spark, f"{scratch_dir}/orders", f"{scratch_dir}/items")
    from_csv = landing.land_orders(exports["shop_orders"])
    from_parquet = landing.land_orders(raw)
    assert from_csv.subtract(from_parquet).count() == 0
    assert from_parquet.subtract(from_csv).count() == 0
    assert from_csv.count() == from_parquet.count()


def test_header_collisions_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`Order_ID` long, ` order_id ` long")
    with pytest.raises(ValueError):
        landing.normalise_headers(df)


def test_text_coercion_keeps_nulls_unless_asked(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    assert tuple(landing.to_text(df).first()) == ("1", None)
    assert tuple(landing.to_text(df, "None").first()) == ("1", "None")
