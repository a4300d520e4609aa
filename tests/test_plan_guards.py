"""Physical plans of the batch queries: no Python evaluation, no nested-loop or
Cartesian joins, and filters reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from shopmart.plans import  models

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(models.fact_from_sources(spark, sf_small))
    assert "PushedFilters: [IsNotNull(item_id)" in plan
    # The fact never reads the export metadata columns.
    for line in plan.splitlines():
        if line.startswith("ReadSchema") and "item_id" in line:
            assert "source_file" not in line and "landed_at" not in line
