"""Per-month running totals: deltas add up, and a replayed batch is not added twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from strata.streaming.state import _merge_month_deltas, _replace_partitions

SCHEMA = "periodo date, invoices long"


def _totals(spark, path):
    return {r["periodo"]: r["invoices"] for r in spark.read.parquet(path).collect()}


def test_month_deltas_are_idempotent_per_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-months-"), "totals")
    apr, may = dt.date(2025, 4, 1), dt.date(2025, 5, 1)
    first = spark.createDataFrame([(apr, 3), (None, 1)], SCHEMA)
    _merge_month_deltas(first, path, 0, ["invoices"])
    _merge_month_deltas(first, path, 0, ["invoices"])
    assert _totals(spark, path) == {apr: 3, None: 1}
    second = spark.createDataFrame([(apr, 2), (may, 5)], SCHEMA)
    _merge_month_deltas(second, path, 1, ["invoices"])
    _merge_month_deltas(second, path, 1, ["invoices"])
    assert _totals(spark, path) == {apr: 5, may: 5, None: 1}


def test_each_replaced_partition_is_written_by_one_task(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="strata-days-"), "rows")
    rows = spark.range(400, numPartitions=4).selectExpr("id", "id % 5 AS day")
    _replace_partitions(spark, path, "day", 0, lambda: rows)
    stored = spark.read.parquet(path)
    assert stored.count() == 400 and len(stored.inputFiles()) == 5
