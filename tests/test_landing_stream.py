"""Where the landing stream keeps the rows it has seen."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from shopmart.streaming import landing
from tests.fixture import ITEMS_SCHEMA


def test_seen_rows_are_kept_on_disk(spark, scratch_dir):
    row = (1, 10, 1, 2, "3.00", "lines.csv", dt.datetime(2024, 5, 1))
    spark.createDataFrame([row, row], ITEMS_SCHEMA).write.parquet(f"{scratch_dir}/exports/file=1")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    landing.start_landing(
        spark,
        f"{scratch_dir}/exports",
        "order_items",
        f"{scratch_dir}/landed",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    assert landing.read_landed(spark, f"{scratch_dir}/landed").count() == 1
    assert "RocksDBStateStoreProvider" in Path(scratch_dir, "progress/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before
