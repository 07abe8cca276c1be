"""Grouped model fitters: parameter recovery on seeded series, status rows
for series too short to fit, and the ADF decision on known processes."""

from __future__ import annotations

import numpy as np
import pytest

from tillage.operators import fitters
from tillage.plans import forecasts


def _frame(spark, series: dict[str, list[float]]):
    rows = [(k, 1990 + i, float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "country_code string, year_start int, total_units_sold double")


def test_holt_recovers_a_line():
    y = 100.0 + 5.0 * np.arange(20)
    res = fitters.holt_fit(y)
    assert res["sse"] == pytest.approx(0.0, abs=1e-6)
    assert res["level"] + res["trend"] == pytest.approx(200.0, abs=1e-6)


def test_arima_recovers_ar_coefficient():
    rng = np.random.default_rng(7)
    w = np.zeros(400)
    for t in range(1, 400):
        w[t] = 0.5 + 0.6 * w[t - 1] + rng.normal()
    y = np.cumsum(w) + 1000.0
    fit = fitters.arima_fit(np.arange(400), y, 1, 0)
    assert fit["phi"][0] == pytest.approx(0.6, abs=0.1)


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(3)
    noise = rng.normal(size=200)
    assert fitters.adf_test(noise)["stationary"] is True
    walk = np.cumsum(rng.normal(size=200))
    assert fitters.adf_test(walk)["p_value"] > 0.05


def test_adf_pvalue_near_five_percent_at_critical_value():
    assert fitters.adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.003)


def test_grouped_jobs_give_status_rows_for_short_series(spark):
    rng = np.random.default_rng(11)
    long = list(1000 + np.cumsum(rng.normal(10, 5, size=22)))
    df = _frame(spark, {"LONG": long, "SHORT": [5.0, 6.0]})
    holt = forecasts.holt_forecast(df).collect()
    assert {r.status for r in holt if r.country_code == "SHORT"} == {"too_short"}
    assert sum(1 for r in holt if r.country_code == "LONG" and r.kind == "forecast") == 5
    arima = forecasts.arima_forecast(df).collect()
    assert {r.status for r in arima if r.country_code == "SHORT"} == {"not_fitted"}
    auto = [r for r in forecasts.auto_arima_order(df).collect() if r.country_code == "LONG"]
    assert len(auto) == 5 and 0 <= auto[0].p <= 3 and 0 <= auto[0].q <= 3
    adf = forecasts.adf_stationarity(df).collect()
    assert {r.transform for r in adf if r.country_code == "LONG"} == {"level", "difference", "growth"}
    ens = forecasts.ensemble_forecast(df).collect()
    assert all(r.ensemble == pytest.approx(0.45 * r.holt + 0.35 * r.arima + 0.2 * r.quadratic) for r in ens
               if r.country_code == "LONG")
