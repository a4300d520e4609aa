"""Reconciliation by content: the rows in which two versions of a table differ.

Equal row counts hide changed values. Both tables are first reduced to a checksum per range
of keys; ranges that differ are cut into narrower ones, and only where these differ too are
rows compared. What is equal is read once, and only its key range afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 1024
LEVELS = 2
#: Key ranges named in a filter; beyond that, ranges with the smallest gaps become one.
MOST_RUNS = 50


def _checksums(table: DataFrame, key: str, columns: list[str], low: int, width: int) -> DataFrame:
    """Per range of keys: rows and two checksums of their content. A NULL counts as a value."""
    cells = [*[F.col(c).isNull() for c in columns], *columns]
    content = F.xxhash64(key, *cells)
    return table.groupBy(
        F.floor((F.col(key).cast("decimal(20,0)") - low) / width).cast("long").alias("range")
    ).agg(
        F.count("*").alias("rows"),
        F.bit_xor(content).alias("mixed"),
        F.sum((content % (1 << 40))).alias("summed"),
    )


def _differing(
    left: DataFrame, right: DataFrame, key: str, columns: list[str], low: int, width: int
) -> list[tuple[int, int]]:
    """First and last key of each run of ranges whose checksums differ."""
    sums = _checksums(left, key, columns, low, width).withColumn("side", F.lit(1)).unionByName(
        _checksums(right, key, columns, low, width).withColumn("side", F.lit(2))
    )
    facts = F.struct("rows", "mixed", "summed")
    apart = (
        sums.groupBy("range")
        .agg(F.count("*").alias("sides"), F.min(facts).alias("a"), F.max(facts).alias("b"))
        .where((F.col("sides") < 2) | (F.col("a") != F.col("b")))
    )
    runs: list[tuple[int, int]] = []
    for number in sorted(row["range"] for row in apart.select("range").collect()):
        start = low + number * width
        if runs and runs[-1][1] + 1 == start:
            runs[-1] = (runs[-1][0], start + width - 1)
        else:
            runs.append((start, start + width - 1))
    gaps = sorted((b[0] - a[1] for a, b in zip(runs, runs[1:])), reverse=True)
    if len(runs) <= MOST_RUNS:
        return runs
    least, joined = gaps[MOST_RUNS - 2], runs[:1]
    for run in runs[1:]:
        if run[0] - joined[-1][1] > least:
            joined.append(run)
        else:
            joined[-1] = (joined[-1][0], run[1])
    return joined


def _within(key: str, runs: list[tuple[int, int]]) -> Column:
    return reduce(
        Column.__or__, (F.col(key).between(a, b) for a, b in runs), F.lit(False)
    )


def content_differences(
    true: DataFrame,
    copy: DataFrame,
    key: str,
    ignore: tuple[str, ...] = (),
    ranges: int = RANGES,
    levels: int = LEVELS,
) -> DataFrame:
    """The keys whose rows differ: key_value, difference and the columns that changed.

    ``key`` is a unique whole number in both tables. difference is missing (only in
    ``true``), extra (only in ``copy``) or changed. ``ignore`` names columns left out of the
    comparison. NULL equals NULL. Both tables should be stored: they are read once for every
    level that finds a difference, from the second level on only in differing key ranges.
    """
    columns = sorted(c for c in true.columns if c != key and c not in ignore)
    bounds = [t.agg(F.min(key), F.max(key)).first() for t in (true, copy)]
    found = [b for b in bounds if b[0] is not None]
    runs = []
    if found:
        low, high = min(b[0] for b in found), max(b[1] for b in found)
        width = -(-(high - low + 1) // ranges)
        runs = _differing(true, copy, key, columns, low, width)
        for _ in range(levels - 1):
            # Narrower ranges pay off only where most of the table is equal.
            if width == 1 or sum(b - a + 1 for a, b in runs) > (high - low + 1) // 2:
                break
            true, copy = (t.where(_within(key, runs)) for t in (true, copy))
            width = -(-width // ranges)
            runs = _differing(true, copy, key, columns, low, width) if runs else []
    values = F.struct(*columns)
    left, right = (
        t.where(_within(key, runs)).select(key, values.alias(side))
        for t, side in ((true, "true"), (copy, "copy"))
    )
    changed = F.filter(
        F.array(
            *[F.when(~F.col(f"true.{c}").eqNullSafe(F.col(f"copy.{c}")), F.lit(c)) for c in columns]
        ),
        lambda name: name.isNotNull(),
    )
    difference = F.when(F.col("copy").isNull(), "missing").when(F.col("true").isNull(), "extra")
    return (
        left.join(right, key, "full")
        .select(
            F.col(key).alias("key_value"),
            difference.alias("difference"),
            F.when(difference.isNull(), changed)
            .otherwise(F.array().cast("array<string>"))
            .alias("columns"),
        )
        .where(F.col("difference").isNotNull() | (F.size("columns") > 0))
        .withColumn("difference", F.coalesce("difference", F.lit("changed")))
    )
