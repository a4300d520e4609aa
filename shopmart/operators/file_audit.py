"""What each export file brought: new rows, repeats, changed versions, rows without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.operators.current_state import VERSION_COLUMNS


def file_audit(versions: DataFrame, key: str, data_columns: Sequence[str]) -> DataFrame:
    """One row per export file of ``versions`` (typed rows with landed_at and source_file).

    A distinct data row belongs to the file that brought it first. It is a change when an
    earlier file or landing brought another row of its key. The rows that open a key are
    found by a minimum per key, so the whole audit is aggregations: no join, and a key or a
    row sent very many times is combined before each shuffle.
    """
    first = F.min(F.struct(*VERSION_COLUMNS)).alias("first")
    landed = versions.groupBy(*data_columns).agg(first)
    arrivals = landed.groupBy(key, "first").agg(F.count("*").alias("n"))
    openings = arrivals.groupBy(key).agg(F.min(F.struct("first", "n")).alias("opening"))
    keyed = F.col(key).isNotNull()
    none = F.lit(0).cast("bigint")
    parts = (
        versions.groupBy("source_file").agg(F.count("*").alias("n_rows")),
        arrivals.select(
            F.col("first.source_file").alias("source_file"),
            F.col("n").alias("new_rows"),
            F.when(keyed, F.col("n")).otherwise(none).alias("changed_rows"),
            F.when(keyed, none).otherwise(F.col("n")).alias("null_keys"),
        ),
        openings.select(
            F.col("opening.first.source_file").alias("source_file"),
            F.when(keyed, -F.col("opening.n")).otherwise(none).alias("changed_rows"),
        ),
    )
    rows, brought, opened = parts
    figures = rows.unionByName(brought, allowMissingColumns=True).unionByName(
        opened, allowMissingColumns=True
    )
    total = {c: F.coalesce(F.sum(c), none) for c in ("n_rows", "new_rows", "changed_rows", "null_keys")}
    return figures.groupBy("source_file").agg(
        total["n_rows"].alias("n_rows"),
        total["new_rows"].alias("new_rows"),
        (total["n_rows"] - total["new_rows"]).alias("repeated_rows"),
        total["changed_rows"].alias("changed_rows"),
        total["null_keys"].alias("null_keys"),
    )
