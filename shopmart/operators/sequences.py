"""Categories that many customers buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir

#: A sequence is reported if this many of a hundred customers follow it.
MIN_PERCENT = 20


def purchase_sequences(sold_lines: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every sequence of two or more categories that enough customers follow.

    A customer follows a sequence by buying its categories in order, each on a later day
    than the one before. Lines without a customer, an order date or a category don't count.

    Sequences grow by one category at a time. For each customer and sequence only the
    earliest day on which it can be complete is kept, which leaves the most days for the
    next category. A sequence is tried only if it also does without its first and without
    its last category, so rows are made for promising ones alone. A customer's purchases
    are reduced to days per category first, so no customer brings more rows than there are
    sequences, however much they buy.
    """
    checkpoint_dir(sold_lines.sparkSession)
    days = (
        sold_lines.select("customer_id", F.col("category").alias("next"), "order_date")
        .dropna()
        .groupBy("customer_id", "next")
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        .checkpoint()
    )
    customers = days.select("customer_id").distinct().count()
    enough = F.col("n_customers") * 100 >= F.lit(min_percent * customers)

    followed = days.select(
        "customer_id", F.array("next").alias("sequence"), F.col("days")[0].alias("done")
    )
    found = []
    while True:
        frequent = (
            followed.groupBy("sequence")
            .agg(F.count("*").alias("n_customers"))
            .where(enough)
            .checkpoint()
        )
        found.append(frequent)
        if frequent.isEmpty():
            break
        followed = _grow(followed, _candidates(frequent, len(found)), days).checkpoint()
    # Single categories are no sequences; the last level is empty.
    return reduce(DataFrame.union, found[1:] or found)


def _candidates(frequent: DataFrame, length: int) -> DataFrame:
    """Each frequent sequence with the categories that may follow it."""
    heads = frequent.select("sequence", F.slice("sequence", 2, length - 1).alias("shared"))
    tails = frequent.select(
        F.slice("sequence", 1, length - 1).alias("shared"),
        F.element_at("sequence", -1).alias("next"),
    )
    return heads.join(tails, "shared").select("sequence", "next")


def _grow(followed: DataFrame, candidates: DataFrame, days: DataFrame) -> DataFrame:
    """The candidates that each customer follows, with the day that completes them."""
    later = F.filter("days", lambda day: day > F.col("done"))
    return (
        followed.join(candidates, "sequence")
        .join(days, ["customer_id", "next"])
        .select(
            "customer_id",
            F.concat("sequence", F.array("next")).alias("sequence"),
            F.get(later, F.lit(0)).alias("done"),
        )
        .where(F.col("done").isNotNull())
    )
