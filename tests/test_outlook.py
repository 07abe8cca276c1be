"""Bands, reconciled forecasts, estimates of missing figures and leading drivers,
against figures worked out another way."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tillage.operators import fitters, kalman
from tillage.plans import forecasts


def national(spark, series: dict[str, dict[int, int | None]]):
    rows = [(c, t, v) for c, points in series.items() for t, v in points.items()]
    return spark.createDataFrame(rows, "country_code string, year_start int, total_units_sold long")


@pytest.fixture(scope="module")
def sales(spark):
    draw = np.random.default_rng(2)
    years = [y for y in range(2000, 2026) if y not in (2007, 2013, 2014)]
    series = {c: {y: int(1e5 + 4e3 * (y - 2000) * slope + draw.normal(0, 9e3)) for y in years[skip:]}
              for c, slope, skip in (("AA", 1, 0), ("BB", 2, 4), ("CC", -0.3, 12), ("DD", 1, 20))}
    series["AA"][2024] = None
    return national(spark, series), {c: {y: v for y, v in s.items() if v is not None} for c, s in series.items()}


def direct_moments(t, phi, theta):
    """Covariance of the changes between points, from the process's autocovariances."""
    start = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    next_ = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
    n = t[-1] - t[0]
    yearly = np.array([[start if i == j else next_ * phi ** (abs(i - j) - 1) for j in range(n)] for i in range(n)])
    sums = np.array([[a <= t[0] + i < b for i in range(n)] for a, b in zip(t, t[1:])], float)
    return yearly, sums


@pytest.mark.parametrize("seed", range(5))
def test_likelihood_equals_that_of_the_covariance_matrix(seed):
    draw = np.random.default_rng(seed)
    t = np.sort(draw.choice(np.arange(2000, 2020), 12, replace=False))
    y = np.cumsum(draw.normal(5, 3, 12))
    phi, theta = draw.uniform(-0.9, 0.9, 2)
    found = kalman.filtered(t, y, np.array([phi]), np.array([theta]))
    yearly, sums = direct_moments(t, phi, theta)
    spread, spans, changes = sums @ yearly @ sums.T, np.diff(t), np.diff(y)
    c = spans @ np.linalg.solve(spread, changes) / (spans @ np.linalg.solve(spread, spans))
    rest = changes - c * spans
    sigma2 = rest @ np.linalg.solve(spread, rest) / len(rest)
    likelihood = -0.5 * (len(rest) * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(spread)[1])
    assert (found["c"], found["sigma2"], found["log_likelihood"]) == pytest.approx((c, sigma2, likelihood))


def test_chosen_order_is_that_of_the_series():
    draw = np.random.default_rng(4)
    noise, changes = draw.normal(size=300), np.zeros(300)
    for i in range(2, 300):
        changes[i] = 1.2 * changes[i - 1] - 0.6 * changes[i - 2] + noise[i]
    fit = fitters.auto_arima(np.arange(300), np.cumsum(changes), max_p=2, max_q=1)
    assert fit["p"] == 2 and fit["phi"] == pytest.approx([1.2, -0.6], abs=0.15)


def test_headroom_by_density(spark):
    # Three states of one country: 10, 20 and 60 thousand units on 1, 4 and 2 million hectares.
    sales = [("2020-21", "AA", state, units) for state, units in (("North", 10), (" SOUTH ", 20), ("West", 60), ("Bare", 7), ("Total", 97))]
    table = spark.createDataFrame([(*s, "Tractor") for s in sales], "fiscal_year string, country_code string, state string, value int, vehicle_type string")
    land = spark.createDataFrame([("AA", "north", 2010, 9.0), ("AA", "NORTH", 2019, 1.0), ("AA", "North", 2021, 5.0), ("AA", "South", 2020, 4.0),
                                  ("AA", "West", 2001, 2.0), ("AA", "Bare", 2023, 2.0)],
                                 "country_code string, state string, survey_year int, net_sown_area_mha double")
    found = {r.state: r for r in forecasts.regional_headroom(table, land).collect()}
    national_density = 90_000 / 7
    for state, units, area in (("North", 10_000, 1), ("South", 20_000, 4), ("West", 60_000, 2)):
        potential = int(1.6 * max(units, area * national_density))
        assert (found[state].sown_area_mha, found[state].potential_units) == (area, potential)
        assert found[state].upside_units == potential - units
    assert found["Bare"].potential_units is None and found["Bare"].current_units == 7000


REPORTS = ("report_id long, dealer_id long, country_code string, state string, year int, month int, hp_category string, "
           "drive_type string, brand string, units_sold int, reported_at timestamp")
