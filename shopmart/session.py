"""Where jobs write: the warehouse root and the checkpoint folder.

Both come from the session. On a cluster they point at shared storage
(``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir``); the library only fills
in the checkpoint folder when the session has none, and then places it under the
warehouse root so that it is never a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_SUBDIR = "_checkpoints"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _require_shared(master: str, folder: str) -> None:
    """Stop if a cluster's tasks would each write to a disk of their own."""
    one_machine = master == "local" or master.startswith("local[")
    if not one_machine and (":" not in folder or folder.startswith("file:")):
        raise ValueError(f"set spark.checkpoint.dir to shared storage; {folder} is a local folder")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None)
    if not target:
        target = f"{warehouse_root(spark)}/{CHECKPOINT_SUBDIR}"
        _require_shared(sc.master, target)
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def streaming_checkpoint(spark: SparkSession, name: str) -> str:
    """A per-query folder for a streaming query's offsets and state."""
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/streaming"
    return f"{base.rstrip('/')}/{name}"
