"""Breaks in weekly revenue against a search through all cuts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from shopmart.operators.breaks import find_cuts, revenue_breaks


def _searched(values):
    size, best = len(values), None
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (size - 1) / 2
    for count in range(size // 4):
        for cuts in combinations(range(4, size - 3), count):
            edges = [0, *cuts, size]
            if any(b - a < 4 for a, b in zip(edges, edges[1:])):
                continue
            cost = count * 3 * math.log(size) * noise
            for a, b in zip(edges, edges[1:]):
                mean = sum(values[a:b]) / (b - a)
                cost += sum((v - mean) ** 2 for v in values[a:b])
            if best is None or cost < best[0] * (1 - 1e-9):
                best = cost, list(cuts)
    return best[1]


def test_cuts_equal_a_search_through_all():
    draw = random.Random(2)
    for _ in range(150):
        level, values = 0, []
        for _ in range(draw.randint(8, 18)):
            level = draw.choice([level, level, level, draw.randint(0, 900)])
            values.append(level + draw.randint(0, 60))
        assert find_cuts(values) == _searched(values), values
    assert find_cuts([5] * 100) == [] and find_cuts([1, 900] * 3) == []


def test_planted_breaks_are_found_and_flat_series_have_none(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(None, 1, "a", 1)]
    for week in range(30):
        day = monday + dt.timedelta(weeks=week, days=week % 7)
        rows += [(day, 1, "a", 100 if week < 12 else 300), (day, None, None, 50)]
    lines = spark.createDataFrame(
        rows, "order_date date, store_id int, category string, line_total int"
    ).selectExpr("order_date", "store_id", "category", "cast(line_total as decimal(21,2)) line_total")
    found = sorted(tuple(r) for r in revenue_breaks(lines).collect())
    week = monday + dt.timedelta(weeks=12)
    assert found == [("category", "a", week, 100.0, 300.0), ("store", "1", week, 100.0, 300.0)]
    assert revenue_breaks(lines.limit(0)).count() == 0
