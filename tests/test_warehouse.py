"""Stored tables: replacement by version, rebuilding a table from itself, namespaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmart.plans import models
from shopmart.session import _require_shared
from shopmart.sources.warehouse import Warehouse


def test_save_replaces_and_keeps_the_previous_version_readable(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", namespace="versions")
    first = wh.save(spark.range(3), "staging", "t")
    old_rows = sorted(r.id for r in first.collect())
    wh.save(spark.range(5, 7), "staging", "t")
    assert sorted(r.id for r in wh.table("staging", "t").collect()) == [5, 6]
    # A DataFrame read before the replacement still reads its own version.
    assert sorted(r.id for r in first.collect()) == old_rows == [0, 1, 2]


def test_a_table_can_be_rebuilt_from_itself(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", namespace="rebuild")
    wh.save(spark.range(4), "current", "t")
    wh.save(wh.table("current", "t").withColumn("id", F.col("id") * 10), "current", "t")
    assert sorted(r.id for r in wh.table("current", "t").collect()) == [0, 10, 20, 30]


def test_namespaces_keep_warehouses_apart(spark, scratch_dir):
    a = Warehouse(spark, f"{scratch_dir}/a", namespace="ns_a")
    b = Warehouse(spark, f"{scratch_dir}/b", namespace="ns_b")
    a.save(spark.range(1), "analytics", "m")
    assert a.exists("analytics", "m") and not b.exists("analytics", "m")


def test_landing_plans_replace_the_landed_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        for name in ("orders", "order_items", "customers", "products"):
            landed = getattr(models, f"land_{name}")(spark, folder)
            assert Warehouse(spark).table("staging", name).count() == landed.count() > 0


def test_a_cluster_needs_a_shared_checkpoint_folder():
    _require_shared("local[8]", "file:/tmp/x")
    _require_shared("yarn", "hdfs://name/x")
    for folder in ("file:/tmp/x", "/tmp/x"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            _require_shared("spark://host:7077", folder)
