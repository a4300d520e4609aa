"""When each distinct export row first landed, kept as a log that streams append to.

Every micro-batch appends its data rows with their landing times, as they are. Reading the
log makes them distinct and takes the earliest time of each: a minimum does not care how
files were batched, in which order they came or whether a batch was written twice after
a stop, so the stream needs no state beyond its own progress, shuffles nothing, and nothing
is ever dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.streaming.exports import export_stream
from shopmart.streaming.landing import TYPED


def first_landings(rows: DataFrame, data_columns) -> DataFrame:
    """Distinct data rows with first_landed, the earliest landed_at of each."""
    return rows.groupBy(*data_columns).agg(F.min("landed_at").alias("first_landed"))


def start_arrivals(
    spark: SparkSession,
    export_folder: str,
    kind: str,
    log_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Log the arrivals of ``kind`` ('orders' or 'order_items') from ``export_folder``."""
    typer, columns = TYPED[kind]
    rows = typer(export_stream(spark, export_folder, kind, fmt, max_files_per_trigger))

    def append(batch: DataFrame, _: int) -> None:
        logged = batch.select(*columns, F.col("landed_at").alias("first_landed"))
        logged.write.mode("append").parquet(log_path)

    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def read_arrivals(
    spark: SparkSession, log_path: str, kind: str, by: str | None = None
) -> DataFrame:
    """Every distinct row of ``kind`` logged so far, with its first_landed.

    ``by`` names a column on which the rows are to be joined. They are shuffled and sorted
    once for both, so a task holds one row at a time after its sort; rows without a value,
    which match nothing, are left out.
    """
    log = spark.read.parquet(log_path)
    columns = TYPED[kind][1]
    if by is None:
        return first_landings(log.withColumnRenamed("first_landed", "landed_at"), columns)
    # The least of a struct is found in sorted rows, that of a plain time in a hash table.
    earliest = F.min(F.struct("first_landed")).alias("earliest")
    rows = log.where(F.col(by).isNotNull()).repartition(by)
    rows = rows.groupBy(by, *[c for c in columns if c != by]).agg(earliest)
    return rows.select(*columns, "earliest.first_landed")


def revenue_by_landing_day(lines: DataFrame) -> DataFrame:
    """Distinct lines, units and value per day of first landing."""
    value = F.sum((F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)"))
    return lines.groupBy(F.to_date("first_landed").alias("landing_day")).agg(
        F.count("*").alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(value, F.lit(0)).cast("decimal(38,2)").alias("value"),
    )
