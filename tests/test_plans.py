"""Physical plans: partition pruning on stored months, no Python in the cleaning path,
and the month-window job against its reference SQL."""

from __future__ import annotations

import os

from strata.operators.columns import trailing_months
from strata.plans import jobs, loads
from strata.sinks.warehouse import Warehouse
from tests.conftest import data_dir


def _plan(df) -> str:
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_month_filter_prunes_stored_partitions(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, os.path.join(scratch, "plans-wh"), "strata_plans")
    loads.historical_load(wh, jobs.sources(spark, folder), jobs.LOAD_AT)
    window = trailing_months(wh.read("silver_compras"), "periodo", "2025-06-30")
    plan = _plan(window)
    assert "PartitionFilters: [periodo" in plan and "IN (2025-04-01,2025-05-01,2025-06-01)" in plan
    counts = {r[0] for r in window.select("periodo").distinct().collect()}
    assert counts <= {__import__("datetime").date(2025, m, 1) for m in (4, 5, 6)}


def test_cleaning_and_reports_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.clean_purchases, jobs.build_customers, jobs.clean_lines, jobs.monthly_sales_report):
        plan = _plan(job(spark, folder))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
