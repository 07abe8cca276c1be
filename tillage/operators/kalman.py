"""ARMA models of yearly changes by exact likelihood, for series in which any
years may be missing.

A Kalman filter carries the state of the changes and the level they add up to from
year to year; years without a value are predicted and passed over.  The change
between two known points is thus compared with the sum of the yearly changes
between them.  The mean change and the variance follow from the filter's errors in
closed form, which leaves the autoregressive and moving-average weights to search.
"""

from __future__ import annotations

import numpy as np


def arma_state(phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition, noise vector and stationary covariance of an ARMA process with
    unit noise, whose value is the state's first entry."""
    size = max(len(phi), len(theta) + 1)
    move = np.eye(size, k=1)
    move[:len(phi), 0] += phi
    noise = np.concatenate([[1.0], theta, np.zeros(size - len(theta) - 1)])
    spread = np.linalg.solve(np.eye(size * size) - np.kron(move, move), np.outer(noise, noise).ravel())
    return move, noise, spread.reshape(size, size)


def stationary(weights: np.ndarray, sign: float = -1.0) -> bool:
    """Whether 1 + sign * sum(w_i z^i) has no root inside or on the unit circle."""
    return bool((np.abs(np.roots(np.concatenate([[1.0], sign * weights]))) < 1 - 1e-9).all())


def filtered(t: np.ndarray, y: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> dict:
    """Run the filter over points ``y`` at whole ``t``, in ascending order.

    Returns the mean change ``c`` and ``sigma2`` that make the joint density of the
    changes greatest, its logarithm ``log_likelihood``, and the last ``state``."""
    move, noise, spread = arma_state(phi, theta)
    size = len(noise)
    # The level comes last: it grows by each year's change.
    step = np.zeros((size + 1, size + 1))
    step[:size, :size] = move
    step[size] = np.append(move[0], 1.0)
    shock = np.append(noise, noise[0])
    shocks = np.outer(shock, shock)
    covariance = np.zeros((size + 1, size + 1))
    covariance[:size, :size] = spread
    # Two series share the filter: the points, and the years, by which a mean change adds up.
    state = np.zeros((size + 1, 2))
    errors, variances = [], []
    at = t[0]
    for year, value in zip(t[1:], y[1:] - y[0]):
        for _ in range(int(year - at)):
            state = step @ state
            covariance = step @ covariance @ step.T + shocks
        at = year
        variance = covariance[size, size]
        error = np.array([value, float(year - t[0])]) - state[size]
        gain = covariance[:, size] / variance
        state = state + np.outer(gain, error)
        covariance = covariance - np.outer(gain, covariance[size])
        errors.append(error)
        variances.append(variance)
    (of_points, of_years), variances = np.array(errors).T, np.array(variances)
    c = (of_points * of_years / variances).sum() / (of_years ** 2 / variances).sum()
    sigma2 = ((of_points - c * of_years) ** 2 / variances).mean()
    n = len(variances)
    likelihood = -0.5 * (n * (np.log(2 * np.pi * sigma2) + 1) + np.log(variances).sum()) if sigma2 > 0 else np.inf
    return {"phi": phi, "theta": theta, "c": float(c), "sigma2": float(sigma2), "log_likelihood": float(likelihood),
            "state": state[:size, 0] - c * state[:size, 1]}


def best_weights(t: np.ndarray, y: np.ndarray, p: int, q: int, minimise) -> dict | None:
    """The stationary and invertible weights of greatest likelihood; ``minimise``
    is a function (f, start, step) -> (point, value).  None for a straight line."""
    def value(weights: np.ndarray) -> float:
        phi, theta = weights[:p], weights[p:]
        if not (stationary(phi) and stationary(theta, 1.0)):
            return 1e12
        found = filtered(t, y, phi, theta)["log_likelihood"]
        return -found if np.isfinite(found) else 1e12

    if p + q == 0:
        found = filtered(t, y, np.zeros(0), np.zeros(0))
        return found if np.isfinite(found["log_likelihood"]) else None
    # The likelihood has several peaks: search from the best points of a coarse grid.
    grid = np.array([-0.99, *np.linspace(-0.9, 0.9, 10), 0.99]) if p + q <= 2 else np.array([-0.5, 0.0, 0.5])
    starts = np.array(np.meshgrid(*[grid] * (p + q))).reshape(p + q, -1).T
    if p + q > 2:
        starts = starts[(starts != 0).sum(1) <= 1]
    values = np.array([value(x) for x in starts])
    found = min((minimise(value, starts[i], 0.1) for i in np.argsort(values)[:3]), key=lambda f: f[1])
    found = minimise(value, found[0], 0.02)
    return filtered(t, y, found[0][:p], found[0][p:]) if found[1] < 1e12 else None


def later_values(y_last: float, fit: dict, horizon: int) -> np.ndarray:
    """Expected values one to ``horizon`` years after the last point."""
    move, state = arma_state(fit["phi"], fit["theta"])[0], fit["state"]
    changes = []
    for _ in range(horizon):
        state = move @ state
        changes.append(fit["c"] + state[0])
    return y_last + np.cumsum(changes)


def change_covariance(n: int, fit: dict) -> np.ndarray:
    """Covariance of ``n`` successive yearly changes."""
    move, _, spread = arma_state(fit["phi"], fit["theta"])
    column, lags = spread[:, 0], []
    for _ in range(n):
        lags.append(column[0])
        column = move @ column
    return fit["sigma2"] * np.array(lags)[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]


def missing_values(t: np.ndarray, y: np.ndarray, fit: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Years between the first and the last point that have none, with expected
    value and standard deviation given all points."""
    years = np.arange(t[0] + 1, t[-1] + 1)
    upto = np.tril(np.ones((len(years), len(years))))
    levels = upto @ change_covariance(len(years), fit) @ upto.T
    known = np.isin(years, t)
    weights = np.linalg.solve(levels[np.ix_(known, known)], levels[np.ix_(known, ~known)]).T
    drift = y[0] + fit["c"] * (years - t[0])
    variance = np.diag(levels)[~known] - (weights * levels[np.ix_(~known, known)]).sum(1)
    return years[~known], drift[~known] + weights @ (y[1:] - drift[known]), np.sqrt(np.maximum(variance, 0))
