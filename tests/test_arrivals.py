"""Logged arrivals and the daily revenue from them, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopmart.streaming import arrivals, daily
from tests.fixture import ITEMS_SCHEMA, ORDERS_SCHEMA


def _at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 5, 1, hour) + dt.timedelta(days=day - 1)


def _line(item: int, order: int, price: str, landed: dt.datetime) -> tuple:
    return (item, order, 1, 2, price, f"lines_{landed:%m%d}.csv", landed)


def _order(order: int, day: str, landed: dt.datetime, status: str = "delivered") -> tuple:
    return (order, 5, 1, day, status, "1.00", f"orders_{landed:%m%d}.csv", landed)


def _feed(spark, folder, kind, schema, *files):
    """Let the files arrive one run of the stream after the other; the last run has none."""
    for number, rows in enumerate([*files, None]):
        if rows is not None:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                f"{folder}/{kind}/file={number}"
            )
        arrivals.start_arrivals(
            spark, f"{folder}/{kind}", kind, f"{folder}/log_{kind}", f"{folder}/progress_{kind}"
        ).awaitTermination()
    return arrivals.read_arrivals(spark, f"{folder}/log_{kind}", kind)


def test_nothing_is_lost_whatever_the_order_of_files(spark, scratch_dir):
    lines = _feed(
        spark,
        scratch_dir,
        "order_items",
        ITEMS_SCHEMA,
        # Weeks ahead of the files that follow; line 2 is sent again here, late.
        [_line(1, 10, "3.00", _at(30)), _line(2, 10, "5.00", _at(30))],
        # The first copy of line 2, written differently, and a line before its order.
        [_line(2, 10, "5.0", _at(2)), _line(3, 11, "7.50", _at(2))],
        [_line(4, 12, "100.00", _at(2)), _line(5, 99, "1.00", _at(2))],
    )
    orders = _feed(
        spark,
        scratch_dir,
        "orders",
        ORDERS_SCHEMA,
        [_order(10, "2024-05-01", _at(1)), _order(12, "2024-05-01", _at(1), "cancelled")],
        [_order(11, "2024-05-02", _at(20))],
    )
    customers = spark.createDataFrame([(5,)], "customer_id long")
    products = spark.createDataFrame([(1,)], "product_id long")
    figures = daily.daily_revenue(lines, orders, customers, products)
    assert sorted(tuple(r) for r in figures.collect()) == [
        (dt.date(2024, 5, 1), Decimal("10.00"), 1, 1),
        (dt.date(2024, 5, 2), Decimal("0.00"), 0, 1),
    ]
    by_day = {r.landing_day.day: tuple(r)[1:] for r in arrivals.revenue_by_landing_day(lines).collect()}
    assert by_day == {30: (1, 2, Decimal("6.00")), 2: (4, 8, Decimal("227.00"))}


def test_lines_and_orders_are_shuffled_once_by_order(spark, scratch_dir, capsys):
    lines, orders = [_line(1, 10, "3.00", _at(1))], [_order(10, "2024-05-01", _at(1))]
    logs = []
    for kind, schema, rows in (
        ("order_items", ITEMS_SCHEMA, lines),
        ("orders", ORDERS_SCHEMA, orders),
    ):
        _feed(spark, scratch_dir, kind, schema, rows)
        logs.append(arrivals.read_arrivals(spark, f"{scratch_dir}/log_{kind}", kind, by="order_id"))
    customers = spark.createDataFrame([(5,)], "customer_id long")
    products = spark.createDataFrame([(1,)], "product_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        figures = daily.daily_revenue(*logs, customers, products)
        assert [r.revenue for r in figures.collect()] == [Decimal("6.00")]
        capsys.readouterr()
        daily.daily_revenue(*logs, customers, products).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Each log by order, then the figures by day.
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("- Sort [") == 2


def test_a_day_is_published_once_when_it_closes(spark, scratch_dir):
    figures = spark.createDataFrame(
        [(dt.date(2024, 5, d), Decimal(d), d, 0) for d in (1, 2, 3)],
        "order_date date, revenue decimal(31,2), counted_lines long, late_lines long",
    )
    path = f"{scratch_dir}/closed"
    closed = daily.close_days(spark, figures, dt.datetime(2024, 5, 5), path)
    assert [r.order_date.day for r in closed.collect()] == [1]
    closed = daily.close_days(spark, figures, dt.datetime(2024, 5, 6, 12), path)
    assert sorted(r.order_date.day for r in closed.collect()) == [1, 2]
