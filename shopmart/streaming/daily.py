"""Daily sold revenue that closes each order day three days after it ends.

Input are the logs of arrivals of both exports (see :mod:`shopmart.streaming.arrivals`).
A line waits until its order has landed too, and arrives with the later of both. It
counts for order day D when it arrives before midnight ending D+3; a line arriving later
is late: it adds to the day's late count, not to its revenue, also long after the day
was closed. Only landing times decide, not when files are read.

The figures of a day are final once every export up to its closing time has been read.
:func:`close_days` then publishes the day, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.operators.fact import sold
from shopmart.operators.joins import join_keyed
from shopmart.operators.staging import stg_order_items, stg_orders

CLOSE_AFTER_DAYS = 4  # midnight ending D+3


def daily_revenue(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    exports: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Per order day: revenue and number of counted lines, and number of late ones.

    ``lines`` and ``orders`` are arrivals, ``customers`` and ``products`` typed models.
    ``exports`` are the tables ``orders`` and ``order_items`` that the arrivals come from;
    frequent keys are then counted there, which is cheaper than in the arrivals.
    """
    exports = exports or {"orders": orders, "order_items": lines}
    heads = sold(stg_orders(orders, extras=("first_landed",))).where("order_date IS NOT NULL")
    heads = heads.select(
        "order_id", "order_date", "customer_id", F.col("first_landed").alias("order_landed")
    )
    # There are fewer orders than lines, so customers are looked up first.
    heads = join_keyed(
        heads, customers.select("customer_id"), "customer_id", hot_source=exports["orders"]
    )
    sales = stg_order_items(lines, extras=("first_landed",)).select(
        "order_id", "product_id", "line_total", "first_landed"
    )
    closing = F.date_add("order_date", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
    in_time = F.greatest("first_landed", "order_landed") < closing
    rows = sales.join(heads.drop("customer_id"), "order_id").select(
        "order_date", "product_id", "line_total", in_time.alias("counted")
    )
    rows = join_keyed(
        rows, products.select("product_id"), "product_id", hot_source=exports["order_items"]
    )
    revenue = F.sum(F.when(F.col("counted"), F.col("line_total")))
    return rows.groupBy("order_date").agg(
        F.coalesce(revenue, F.lit(0)).cast("decimal(31,2)").alias("revenue"),
        F.count_if("counted").alias("counted_lines"),
        F.count_if(~F.col("counted")).alias("late_lines"),
    )


def close_days(
    spark: SparkSession, figures: DataFrame, read_until: dt.datetime, closed_path: str
) -> DataFrame:
    """Append the days closed by ``read_until`` that were not published yet.

    Run it after a micro-batch, with the newest landing time up to which both exports
    have been read. Returns all published days as they were when they closed.
    """
    closing = F.date_add("order_date", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
    due = figures.where(closing <= F.lit(read_until).cast("timestamp_ntz"))
    due = due.select("order_date", "revenue", "counted_lines")
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(closed_path)
    if hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        published = spark.read.parquet(closed_path).select("order_date")
        due = due.join(published, "order_date", "left_anti")
    due.write.mode("append").parquet(closed_path)
    return spark.read.parquet(closed_path)
