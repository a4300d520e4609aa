"""Positions and running totals over a total order, computed without one task.

A window with no partition moves every row into a single task, so it is used only when
a count has shown the input to be small (at most ``single_task_rows`` rows). Otherwise
the rows are range-sorted once and checkpointed, so partition boundaries stay fixed;
each partition's row count (and value total) is then aggregated into a table with one
row per partition, whose prefix sums give each partition its offset. The offsets table
is bounded by the partition count, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir

SINGLE_TASK_ROWS = 100_000

_RID = "__rid"
_PART = "__part"
_IDX = "__idx"


def _sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order: list[Column],
    position: str = "position",
    running_sum: tuple[str, str] | None = None,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add the 1-based position in ``order`` (which must be a total order).

    With ``running_sum=(value_col, out_col)`` also add the sum of ``value_col`` over all
    rows up to and including this one (NULLs skipped).
    """
    if df.limit(single_task_rows + 1).count() <= single_task_rows:
        whole = Window.orderBy(*order)
        out = df.withColumn(position, F.row_number().over(whole).cast("int"))
        if running_sum:
            value, name = running_sum
            upto = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(name, F.sum(value).over(upto))
        return out
    ordered = _sorted_checkpoint(df, order)
    tagged = (
        ordered.withColumn(_RID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_RID), 33))
        .withColumn(_IDX, F.col(_RID) - F.shiftleft(F.col(_PART), 33))
    )
    aggs = [F.count(F.lit(1)).alias("__n")]
    if running_sum:
        aggs.append(F.sum(running_sum[0]).alias("__s"))
    per_part = tagged.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *(
            [F.sum("__s").over(before).alias("__soff")]
            if running_sum
            else []
        ),
    )
    out = tagged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(position, (F.col("__off") + F.col(_IDX) + 1).cast("int"))
    if running_sum:
        value, name = running_sum
        within = Window.partitionBy(_PART).orderBy(_IDX).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local = F.sum(value).over(within)
        out = out.withColumn(
            name,
            F.when(
                local.isNull() & F.col("__soff").isNull(), F.lit(None)
            ).otherwise(F.coalesce(local, F.lit(0)) + F.coalesce(F.col("__soff"), F.lit(0))),
        )
    return out.drop(_RID, _PART, _IDX, "__off", "__soff")


def asc_nulls_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()
