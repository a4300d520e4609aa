"""Weeks in which weekly revenue moved to a new level.

A series is cut into stretches so that the squared distances from each stretch's own mean,
plus a price for every cut, are least. The price follows from how much the series moves from
one week to the next, so ordinary noise does not pay for a cut. Spark sums up the weeks; a
series then has as many rows as there are weeks, and each is searched in a task of its own.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import partial
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir

LEAST_WEEKS = 4
#: A cut costs this times the logarithm of the number of weeks times the series' noise.
CUT_PRICE = 3
SAME = 1e-9  # costs that differ by a smaller share are equal


def find_cuts(values: list[int], least: int = LEAST_WEEKS) -> list[int]:
    """Where the stretches after the first begin. Of equally good cuts the fewest, earliest."""
    size = len(values)
    if size < 2 * least:
        return []
    moves = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    price = CUT_PRICE * math.log(size) * moves / (size - 1) / 2
    sums = [0, *accumulate(values)]
    squares = [0, *accumulate(v * v for v in values)]
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * size
    for end in range(least, size + 1):
        for start in (0, *range(least, end - least + 1)):
            before = best[start]
            if before is None:
                continue
            weeks = end - start
            # Whole numbers up to the division, so equal stretches cost exactly nothing.
            apart = weeks * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2
            found = before[0] + apart / weeks, before[1]
            if start:
                found = found[0] + price, [*before[1], start]
            if best[end] is None or _better(found, best[end]):
                best[end] = found
    return best[size][1]


def _better(one: tuple[float, list[int]], other: tuple[float, list[int]]) -> bool:
    if math.isclose(one[0], other[0], rel_tol=SAME):
        return (len(one[1]), one[1]) < (len(other[1]), other[1])
    return one[0] < other[0]


def _breaks(series: pd.DataFrame, first: dt.date, last: dt.date) -> pd.DataFrame:
    cents = [0] * ((last - first).days // 7 + 1)
    for week, value in zip(series["week"], series["cents"]):
        cents[(week - first).days // 7] = int(value)
    cuts = find_cuts(cents)
    edges = [0, *cuts, len(cents)]
    means = [sum(cents[a:b]) / (b - a) / 100 for a, b in zip(edges, edges[1:])]
    return pd.DataFrame(
        {
            "dimension": pd.Series([series["dimension"].iloc[0]] * len(cuts), dtype=object),
            "member": pd.Series([series["member"].iloc[0]] * len(cuts), dtype=object),
            "break_week": pd.Series([first + dt.timedelta(weeks=c) for c in cuts], dtype=object),
            "mean_before": means[:-1],
            "mean_after": means[1:],
        }
    )


def revenue_breaks(sold_lines: DataFrame) -> DataFrame:
    """One row per break in the weekly revenue of a store or a category.

    ``sold_lines`` needs order_date, store_id, category and line_total; lines without a date
    are left out. All series run from the first week of the input to its last, with 0 for
    weeks without revenue. A NULL store or category is a series of its own.
    """
    checkpoint_dir(sold_lines.sparkSession)
    series = F.explode(
        F.array(
            F.struct(F.lit("store").alias("dimension"),
                     F.col("store_id").cast("string").alias("member")),
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("member")),
        )
    )
    weeks = (
        sold_lines.where(F.col("order_date").isNotNull())
        .select(series.alias("s"), F.trunc("order_date", "week").alias("week"), "line_total")
        .groupBy("s.dimension", "s.member", "week")
        .agg((F.coalesce(F.sum("line_total"), F.lit(0)) * 100).cast("decimal(38,0)").alias("cents"))
        .checkpoint()
    )
    first, last = weeks.agg(F.min("week"), F.max("week")).first()
    return weeks.groupBy("dimension", "member").applyInPandas(
        partial(_breaks, first=first, last=last),
        "dimension string, member string, break_week date, mean_before double, mean_after double",
    )
