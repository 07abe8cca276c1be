"""Plan properties: Python runs only in the grouped fitters, and filters and
column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from tillage.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NATIVE_JOBS = ("market_summary", "annual_sales_enriched", "monthly_sales_clean", "trade_flows_enriched",
               "top_exporters", "price_vs_sales", "linear_trend_forecast", "quadratic_trend_forecast",
               "holt_fixed_forecast", "dealer_trend_forecast", "trade_payload_ingest", "headline_kpis")
FITTER_JOBS = ("holt_forecast", "arima_forecast", "adf_stationarity")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_native_jobs_run_no_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", FITTER_JOBS)
def test_fitters_use_grouped_pandas(spark, sf001, name):
    assert "FlatMapGroupsInPandas" in _plan(getattr(jobs, name)(spark, sf001))


def test_year_filter_reaches_scan(spark, sf001):
    df = jobs.annual_indices(spark, sf001)
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(observation_date,2000-01-01)" in plan
    assert "LessThan(observation_date,2026-01-01)" in plan
