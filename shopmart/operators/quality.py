"""Table-level data-quality checks.

A :class:`Check` names a table, a metric and a bound. :func:`measure` evaluates all
checks of one table with at most two passes over it:

- one fused aggregation for row counts, NULL counts, invalid counts and minimums;
- one grouping for duplicate and distinct counts of every checked column (or column
  tuple): each row is exploded into (check, value) pairs and grouped once, with
  map-side partial aggregation collapsing repeated values before the shuffle.

Results are a DataFrame ``(table_name, check_name, column_name, value, outcome)`` with
one row per check; ``value`` is a double and a NULL value fails its bound. Counting
rules: a missing value is NULL (an empty string is present); a duplicate count is the
number of distinct non-NULL values (or tuples with no NULL part) held by more than one
row; an invalid count is the number of non-NULL rows outside the allowed values; a
minimum ignores NULLs.

:func:`gate` collects the (bounded) results and raises :class:`GateFailed` if any
check failed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

ROWS = "row_count"
NULLS = "missing_count"
DUPLICATES = "duplicate_count"
DISTINCT = "distinct_count"
INVALID_ROWS = "invalid_count"
INVALID_VALUES = "invalid_values"
MINIMUM = "min"

_GROUPED = (DUPLICATES, DISTINCT)

RESULT_COLUMNS = ("table_name", "check_name", "column_name", "value", "outcome")


@dataclass(frozen=True)
class Check:
    """One check: ``metric`` over ``columns`` of ``table``, compared with ``threshold``."""

    table: str
    metric: str
    columns: tuple[str, ...] = ()
    op: str = "="
    threshold: float = 0
    allowed: tuple[str, ...] = field(default=())
    name: str | None = None

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        if self.metric == ROWS:
            return f"row_count {self.op} {self.threshold:g}"
        return f"{self.metric}({', '.join(self.columns)}) {self.op} {self.threshold:g}"

    @property
    def column_name(self) -> str | None:
        return ", ".join(self.columns) if self.columns else None


# Constructors named after the checks' usual wording.


def row_count(table: str) -> Check:
    return Check(table, ROWS, (), ">", 0)


def missing(table: str, column: str) -> Check:
    return Check(table, NULLS, (column,), "=", 0)


def duplicates(table: str, *columns: str) -> Check:
    return Check(table, DUPLICATES, tuple(columns), "=", 0)


def invalid(table: str, column: str, allowed) -> Check:
    return Check(table, INVALID_ROWS, (column,), "=", 0, tuple(allowed))


def minimum(table: str, column: str, op: str, threshold: float) -> Check:
    return Check(table, MINIMUM, (column,), op, threshold)


def not_null_test(table: str, column: str) -> Check:
    return Check(table, NULLS, (column,), "=", 0, name=f"not_null({column})")


def unique_test(table: str, column: str) -> Check:
    return Check(table, DUPLICATES, (column,), "=", 0, name=f"unique({column})")


def accepted_values_test(table: str, column: str, allowed) -> Check:
    return Check(
        table, INVALID_VALUES, (column,), "=", 0, tuple(allowed), name=f"accepted_values({column})"
    )


def _aggregate(check: Check) -> Column:
    if check.metric == ROWS:
        return F.count(F.lit(1)).cast("double")
    col = F.col(check.columns[0])
    if check.metric == NULLS:
        return F.count_if(col.isNull()).cast("double")
    if check.metric == INVALID_ROWS:
        return F.count_if(col.isNotNull() & ~col.isin(list(check.allowed))).cast("double")
    if check.metric == INVALID_VALUES:
        bad = F.when(col.isNotNull() & ~col.isin(list(check.allowed)), col)
        return F.count_distinct(bad).cast("double")
    if check.metric == MINIMUM:
        return F.min(col).cast("double")
    raise ValueError(f"not an aggregate metric: {check.metric}")


def _outcome(check: Check, value: Column) -> Column:
    bound = F.lit(float(check.threshold))
    holds = {
        ">": value > bound,
        ">=": value >= bound,
        "=": value == bound,
        "<": value < bound,
        "<=": value <= bound,
    }[check.op]
    return F.when(holds, F.lit("pass")).otherwise(F.lit("fail"))


def _result(check: Check, value: Column) -> Column:
    return F.struct(
        F.lit(check.table).alias("table_name"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column_name).cast("string").alias("column_name"),
        value.alias("value"),
        _outcome(check, value).alias("outcome"),
    )


def value_key(columns: tuple[str, ...]) -> Column:
    """A text key for a column or tuple, NULL when any part is NULL.

    Single columns compare by their text form, which is exact for the integer, decimal,
    text, date and timestamp columns checked here; tuples use their JSON array form.
    """
    if len(columns) == 1:
        return F.col(columns[0]).cast("string")
    parts = [F.col(c) for c in columns]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    return F.when(~any_null, F.to_json(F.array(*[p.cast("string") for p in parts])))


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def value_frequencies(df: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """``(set_idx, value, n)``: how many rows hold each non-NULL value of each column set.

    Single integer columns are grouped as 64-bit numbers and everything else by its text
    key, so the shuffle carries eight bytes rather than a digit string for id columns;
    ``value`` is the text form either way.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def entry(i: int, cols: tuple[str, ...]) -> Column:
        integral = len(cols) == 1 and isinstance(types[cols[0]], _INTEGRAL)
        number = F.col(cols[0]).cast("bigint") if integral else F.lit(None).cast("bigint")
        text = F.lit(None).cast("string") if integral else value_key(cols)
        return F.struct(F.lit(i).alias("set_idx"), number.alias("num"), text.alias("txt"))

    pairs = F.explode(F.array(*[entry(i, cols) for i, cols in enumerate(column_sets)]))
    counted = (
        df.select(pairs.alias("p"))
        .select("p.set_idx", "p.num", "p.txt")
        .where(F.col("num").isNotNull() | F.col("txt").isNotNull())
        .groupBy("set_idx", "num", "txt")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select(
        "set_idx", F.coalesce(F.col("num").cast("string"), F.col("txt")).alias("value"), "n"
    )


def value_statistics(df: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """``(set_idx, distinct_count, duplicate_count)`` for each column set, zeros included."""
    spark = df.sparkSession
    stats = value_frequencies(df, column_sets).groupBy("set_idx").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.count_if(F.col("n") > 1).alias("duplicate_count"),
    )
    ids = spark.range(len(column_sets)).select(F.col("id").cast("int").alias("set_idx"))
    return ids.join(F.broadcast(stats), "set_idx", "left").select(
        "set_idx",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("duplicate_count", F.lit(0)).cast("bigint").alias("duplicate_count"),
    )


def measure(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate checks of one table; one result row per check."""
    parts: list[DataFrame] = []
    fused = [(i, c) for i, c in enumerate(checks) if c.metric not in _GROUPED]
    grouped = [(i, c) for i, c in enumerate(checks) if c.metric in _GROUPED]
    if fused:
        row = df.agg(*[_aggregate(c).alias(f"m{i}") for i, c in fused])
        parts.append(
            row.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(i).alias("pos"), _result(c, F.col(f"m{i}")).alias("r"))
                            for i, c in fused
                        ]
                    )
                ).alias("x")
            ).select("x.pos", "x.r.*")
        )
    if grouped:
        stats = value_statistics(df, [c.columns for _, c in grouped])
        value = {
            DUPLICATES: F.col("duplicate_count").cast("double"),
            DISTINCT: F.col("distinct_count").cast("double"),
        }
        cases = [
            F.when(F.col("set_idx") == k, F.struct(F.lit(i).alias("pos"), _result(c, value[c.metric]).alias("r")))
            for k, (i, c) in enumerate(grouped)
        ]
        parts.append(stats.select(F.coalesce(*cases).alias("x")).select("x.pos", "x.r.*"))
    return reduce(DataFrame.unionByName, parts).drop("pos")


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate checks over several tables; one result row per check."""
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    parts = [measure(tables[t], cs) for t, cs in by_table.items()]
    return reduce(DataFrame.unionByName, parts)


class GateFailed(RuntimeError):
    """A quality gate found failing checks; ``results`` holds every result of the gate."""

    def __init__(self, gate: str, results: list, failed: list):
        names = ", ".join(f"{r['table_name']}: {r['check_name']}" for r in failed)
        super().__init__(f"gate '{gate}' failed {len(failed)} check(s): {names}")
        self.gate = gate
        self.results = results
        self.failed = failed


def gate(results: DataFrame, name: str) -> list:
    """Collect a gate's results (one row per check) and raise if any failed."""
    rows = results.collect()
    failed = [r for r in rows if r["outcome"] != "pass"]
    if failed:
        raise GateFailed(name, rows, failed)
    return rows
