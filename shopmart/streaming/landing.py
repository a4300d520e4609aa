"""Continuous landing of the exports, with the same final table as a batch load.

The export stream is typed (money parsed) and deduplicated on all data columns with
Structured Streaming's stateful ``dropDuplicates``: a row repeating one landed earlier,
in the same file or any later one, is not added again. The state of seen rows and the
stream's progress live in the checkpoint folder, and the Parquet file sink commits each
micro-batch once through its own log, so a stop at any point followed by a restart
neither loses nor repeats a row. Seen-row state grows with the distinct rows landed, so it
is kept in RocksDB, on the executors' disks with bounded memory, unless the session names
a state store of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopmart.operators.landing import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    typed_lines_export,
    typed_orders_export,
)
from shopmart.sources.warehouse import LANDING, Warehouse
from shopmart.streaming.exports import export_stream

TYPED = {
    "orders": (typed_orders_export, ORDER_COLUMNS),
    "order_items": (typed_lines_export, LINE_COLUMNS),
}

_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; the session's settings stay as they were."""
    added = [name for name in STATE_ON_DISK if spark.conf.get(name, None) is None]
    if f"{_STORE}.providerClass" not in added:
        added = []
    for name in added:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def landed_rows(stream: DataFrame, kind: str) -> DataFrame:
    """New distinct data rows of an export stream."""
    typer, columns = TYPED[kind]
    return typer(stream).select(*columns).dropDuplicates(list(columns))


def start_landing(
    spark: SparkSession,
    export_folder: str,
    kind: str,
    landed_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing ``kind`` ('orders' or 'order_items') from ``export_folder``.

    With ``available_now`` the query processes every file present and stops; otherwise
    it keeps picking up new files every ten seconds.
    """
    rows = landed_rows(export_stream(spark, export_folder, kind, fmt, max_files_per_trigger), kind)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", landed_path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"land_{kind}_{abs(hash(landed_path)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    with state_on_disk(spark):
        return writer.start()


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table as committed by the stream."""
    return spark.read.parquet(landed_path)


def publish_landed(warehouse: Warehouse, kind: str, landed_path: str) -> DataFrame:
    """Make the folder a stream lands in the warehouse's landed table of ``kind``.

    Batch jobs and published views then read what the stream has committed. Call it once
    the stream has landed its first rows, and again to see later ones in a session that
    has read the table before.
    """
    return warehouse.point(LANDING, kind, landed_path)
