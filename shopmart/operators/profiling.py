"""Column profiles: rows, NULLs, blank texts and distinct values of every column.

One fused aggregation per table gives rows, NULLs and blanks; one grouping over the
exploded (column, value) pairs gives distinct and duplicate counts for every column at
once (see :mod:`shopmart.operators.quality`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmart.functions.text import is_blank
from shopmart.operators.quality import value_statistics


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, row_count, null_count, blank_count, distinct_count,
    duplicate_count)`` for every column; ``blank_count`` is NULL for non-text columns."""
    cols = df.columns
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if c in texts:
            aggs.append(F.count_if(is_blank(c)).alias(f"b{i}"))
    counts = df.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("set_idx"),
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("row_count"),
                        F.col(f"n{i}").alias("null_count"),
                        (F.col(f"b{i}") if c in texts else F.lit(None).cast("bigint")).alias(
                            "blank_count"
                        ),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x")
    ).select("x.*")
    stats = value_statistics(df, [(c,) for c in cols])
    return counts.join(F.broadcast(stats), "set_idx").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("blank_count").cast("bigint").alias("blank_count"),
        "distinct_count",
        "duplicate_count",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(df, name) for name, df in tables.items()])
