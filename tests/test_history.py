"""Order histories, amount checks and CSV headers, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopmart.operators import history


def _at(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day)


def test_status_runs_of_an_order(spark):
    rows = [
        (1, "pending", "a", _at(1)),
        (1, " pending ", "b", _at(2)),
        (1, "shipped", "a", _at(3)),
        (1, "pending", "b", _at(3)),
        (1, None, "c", _at(4)),
        (1, "x", "d", _at(5)),
        (1, "y", "d", _at(5)),
        (1, "pending", "e", _at(6)),
        (None, "pending", "e", _at(6)),
    ]
    raw = spark.createDataFrame(
        rows + rows, "order_id long, status string, source_file string, landed_at timestamp_ntz"
    )
    got = [tuple(r) for r in history.order_status_history(raw).orderBy("valid_from").collect()]
    assert got == [
        (1, "pending", _at(1), _at(4)),
        (1, None, _at(4), _at(6)),
        (1, "pending", _at(6), None),
    ]


def test_each_outcome_of_the_amount_check(spark):
    d = Decimal
    totals = spark.createDataFrame(
        [(1, d("10.00")), (2, d("9.99")), (3, None), (4, d("5.00")), (5, d("1.00"))],
        "order_id long, total_amount decimal(10,2)",
    )
    lines = spark.createDataFrame(
        [(1, 2, d("5.00")), (2, 1, d("4.00")), (2, 3, d("2.00")), (3, 1, d("1.00")),
         (5, None, d("1.00")), (5, 1, d("1.00")), (6, 1, d("2.00"))],
        "order_id long, quantity long, unit_price decimal(10,2)",
    )
    got = history.order_amount_check(totals, lines).orderBy("order_id").collect()
    assert [tuple(r) for r in got] == [
        (1, d("10.00"), 1, d("10.00"), d("0.00"), "match"),
        (2, d("9.99"), 2, d("10.00"), d("-0.01"), "mismatch"),
        (3, None, 1, d("1.00"), None, "unknown"),
        (4, d("5.00"), 0, None, None, "no_lines"),
        (5, d("1.00"), 2, None, None, "unknown"),
        (6, None, 1, d("2.00"), None, "no_header"),
    ]
