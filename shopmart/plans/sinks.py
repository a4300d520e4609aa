"""Runnable plans that write a table out and read it back without loss.

The CSV export goes to a new version folder under ``<warehouse>/exports/`` and is read
back by header name with the original column types. Quoted values may span lines, so
the read-back uses multi-line parsing; each written file is then one read task, and
the write produces one file per partition, which keeps the read parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import warehouse_root
from shopmart.sources.csv import read_csv_typed, write_csv
from shopmart.sources.tables import read_source


def csv_round_trip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV under ``folder`` and read it back with the same types."""
    path = write_csv(df, folder)
    return read_csv_typed(df.sparkSession, path, df.schema, multi_line=True)


def sink_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-header export written as CSV and read back."""
    orders = read_source(spark, source_dir, "shop_orders")
    return csv_round_trip(orders, f"{warehouse_root(spark)}/exports/shop_orders")


SINK_CSV_SQL = "SELECT * FROM shop_orders"
