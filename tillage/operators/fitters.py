"""Per-series model fitting with NumPy inside grouped pandas functions.

Spark shuffles the points by series key once and each task fits its series
(``groupBy(keys).applyInPandas``), so the number of series can grow without
limit while one series stays small (an annual series has one point per
year).  A series that is too short, constant or fails to fit gives a status
row instead of failing the job.

Methods (published):
- Holt's linear trend (Holt 1957): smoothing weights by grid search on the
  one-step squared error; the initial level and trend, on which the errors
  depend linearly, by least squares.
- ARIMA(p, 1, q) with a constant (Box and Jenkins 1970) by exact likelihood with
  a Kalman filter (see ``kalman``), stationary and invertible; stepwise order
  search by AIC (Hyndman and Khandakar 2008).
- Augmented Dickey-Fuller (Said and Dickey 1984) with a constant, the lag
  chosen by AIC up to ``12 (n/100)^(1/4)`` (Schwert 1989); approximate
  p-values (MacKinnon 1994) and 5% critical values (MacKinnon 2010).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tillage.operators import kalman

# --- shared ---------------------------------------------------------------------


def _sorted_series(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.dropna(subset=["y"]).sort_values("t")
    return pdf["t"].to_numpy(dtype=np.int64), pdf["y"].to_numpy(dtype=float)


def nelder_mead(f, x0: np.ndarray, step: float = 0.1, iters: int = 400, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex method."""
    n = len(x0)
    pts = [np.asarray(x0, dtype=float)]
    for i in range(n):
        p = pts[0].copy()
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    best = int(np.argmin(vals))
    return pts[best], float(vals[best])


# --- Holt's linear trend ------------------------------------------------------------

def _holt_filter(y: np.ndarray, alpha: float, beta: float, l0: float, b0: float):
    n = len(y)
    fitted = np.empty(n)
    level, trend = l0, b0
    for i in range(n):
        fitted[i] = level + trend
        new_level = alpha * y[i] + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return fitted, level, trend


def _holt_grid_sse(y: np.ndarray, alphas: np.ndarray, betas: np.ndarray):
    """For many weight pairs at once: the least-squares initial state and its
    squared one-step error.  The errors are affine in (l0, b0), so three
    filter runs per pair (vectorised over pairs) give the exact solution."""
    n = len(y)

    def run(l0: float, b0: float) -> np.ndarray:
        level = np.full(alphas.shape, l0)
        trend = np.full(alphas.shape, b0)
        err = np.empty(alphas.shape + (n,))
        for i in range(n):
            err[:, i] = y[i] - (level + trend)
            new_level = alphas * y[i] + (1 - alphas) * (level + trend)
            trend = betas * (new_level - level) + (1 - betas) * trend
            level = new_level
        return err

    e0, el, eb = run(0.0, 0.0), run(1.0, 0.0), run(0.0, 1.0)
    m = np.stack([el - e0, eb - e0], axis=-1)
    theta = -np.einsum("gij,gnj,gn->gi", np.linalg.pinv(np.einsum("gni,gnj->gij", m, m)), m, e0)
    resid = e0 + np.einsum("gni,gi->gn", m, theta)
    return np.einsum("gn,gn->g", resid, resid), theta


def holt_fit(y: np.ndarray) -> dict:
    """Weights on a coarse grid refined twice, each with its optimal start."""
    grid = np.linspace(0.05, 0.95, 19)
    a0 = b0 = None
    for width in (None, 0.05, 0.01):
        if width is None:
            alphas, betas = grid, grid
        else:
            alphas = np.clip(np.linspace(a0 - 2 * width, a0 + 2 * width, 9), 0.01, 0.99)
            betas = np.clip(np.linspace(b0 - 2 * width, b0 + 2 * width, 9), 0.01, 0.99)
        aa, bb = (g.ravel() for g in np.meshgrid(alphas, betas, indexing="ij"))
        sse, theta = _holt_grid_sse(y, aa, bb)
        k = int(np.argmin(sse))
        a0, b0 = float(aa[k]), float(bb[k])
        best = (float(sse[k]), a0, b0, float(theta[k, 0]), float(theta[k, 1]))
    sse, alpha, beta, l0, b0 = best
    fitted, level, trend = _holt_filter(y, alpha, beta, l0, b0)
    return {"alpha": alpha, "beta": beta, "l0": l0, "b0": b0, "sse": sse, "fitted": fitted,
            "level": level, "trend": trend}


HOLT_SCHEMA = ("country_code string, model string, kind string, step int, year_start int, value double, "
               "alpha double, beta double, status string")


def holt_group(key_col: str, horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[key_col].iloc[0]
        t, y = _sorted_series(pdf)
        if len(y) < 3:
            return pd.DataFrame([[key, "holt", "status", 0, None, None, None, None, "too_short"]],
                                columns=HOLT_SCHEMA_COLS)
        res = holt_fit(y)
        rows = [[key, "holt", "fitted", 0, int(ti), float(v), res["alpha"], res["beta"], "ok"]
                for ti, v in zip(t, res["fitted"])]
        rows += [[key, "holt", "forecast", h, int(t[-1] + h), float(res["level"] + h * res["trend"]),
                  res["alpha"], res["beta"], "ok"] for h in range(1, horizon + 1)]
        return pd.DataFrame(rows, columns=HOLT_SCHEMA_COLS)
    return fit


HOLT_SCHEMA_COLS = [c.split()[0] for c in HOLT_SCHEMA.split(", ")]


# --- ARIMA(p, 1, q) with a constant ------------------------------------------------------

def arima_fit(t: np.ndarray, y: np.ndarray, p: int, q: int) -> dict | None:
    """ARIMA(p, 1, q) with a constant by exact likelihood; years may be missing."""
    if len(y) - 1 <= p + q + 2:
        return None
    scale = float(np.std(np.diff(y))) or 1.0
    found = kalman.best_weights(t, y / scale, p, q, nelder_mead)
    if found is None:
        return None
    likelihood = found["log_likelihood"] - (len(y) - 1) * math.log(scale)
    return found | {"p": p, "q": q, "c": found["c"] * scale, "sigma2": found["sigma2"] * scale ** 2,
                    "state": found["state"] * scale, "log_likelihood": likelihood,
                    "aic": 2 * (p + q + 2) - 2 * likelihood}


def auto_arima(t: np.ndarray, y: np.ndarray, max_p: int = 3, max_q: int = 3) -> dict | None:
    """Stepwise search over p, q with d = 1 by AIC, from four usual orders to
    better neighbours until there is none."""
    tried: dict[tuple[int, int], dict | None] = {}

    def aic(order: tuple[int, int]) -> float:
        if order not in tried:
            tried[order] = arima_fit(t, y, *order)
        return tried[order]["aic"] if tried[order] else math.inf

    best = min(((2, 2), (0, 0), (1, 0), (0, 1)), key=aic)
    while True:
        near = [(best[0] + i, best[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        better = min((o for o in near if 0 <= o[0] <= max_p and 0 <= o[1] <= max_q), key=aic)
        if not aic(better) < aic(best) - 1e-9:
            return tried[best]
        best = better


ARIMA_COLS = ["country_code", "model", "p", "d", "q", "step", "year_start", "forecast", "aic", "status"]
ARIMA_SCHEMA = ("country_code string, model string, p int, d int, q int, step int, year_start int, "
                "forecast double, aic double, status string")


def arima_group(key_col: str, horizon: int, order: tuple[int, int] | None):
    """Fixed ``(p, q)`` order, or the stepwise search when ``order`` is None."""
    model = "arima" if order else "auto_arima"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[key_col].iloc[0]
        t, y = _sorted_series(pdf)
        res = None
        if len(y) >= 8 and np.std(np.diff(y)) > 0:
            res = arima_fit(t, y, *order) if order else auto_arima(t, y)
        if res is None:
            return pd.DataFrame([[key, model, None, 1, None, 0, None, None, None, "not_fitted"]], columns=ARIMA_COLS)
        fc = kalman.later_values(y[-1], res, horizon)
        rows = [[key, model, res["p"], 1, res["q"], h, int(t[-1] + h), float(fc[h - 1]), float(res["aic"]), "ok"]
                for h in range(1, horizon + 1)]
        return pd.DataFrame(rows, columns=ARIMA_COLS)
    return fit


# --- years never reported ---------------------------------------------------------------

MISSING_SCHEMA = ("country_code string, year_start int, estimate double, std_error double, phi double, theta double, "
                  "c double, sigma2 double, log_likelihood double")


def missing_years_group(key_col: str):
    """Estimates for the years between a series' first and last point that have none."""
    columns = [c.split()[0] for c in MISSING_SCHEMA.split(", ")]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t, y = _sorted_series(pdf)
        slopes = np.diff(y) / np.diff(t)
        if len(y) < 5 or len(y) > t[-1] - t[0] or np.allclose(slopes, slopes[0], rtol=1e-12, atol=0):
            return pd.DataFrame([], columns=columns)
        scale = float(np.std(slopes))
        found = kalman.best_weights(t, y / scale, 1, 1, nelder_mead)
        years, estimates, errors = kalman.missing_values(t, y / scale, found)
        return pd.DataFrame({
            key_col: pdf[key_col].iloc[0], "year_start": years, "estimate": estimates * scale, "std_error": errors * scale,
            "phi": found["phi"][0], "theta": found["theta"][0], "c": found["c"] * scale, "sigma2": found["sigma2"] * scale ** 2,
            "log_likelihood": found["log_likelihood"] - (len(y) - 1) * math.log(scale)})[columns]
    return fit


# --- Augmented Dickey-Fuller ---------------------------------------------------------------

# MacKinnon (1994) approximate p-value surface, constant-only regression, one
# variable: statistic bounds, switch point, small-p and large-p coefficients.
ADF_TAU_MAX, ADF_TAU_MIN, ADF_TAU_STAR = 2.74, -18.83, -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) 5% critical value, constant only: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRIT_5 = (-2.86154, -2.8903, -4.234, -40.040)


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coefs)))


def adf_critical_5(nobs: int) -> float:
    return sum(b / nobs ** i for i, b in enumerate(ADF_CRIT_5))


def _adf_regression(x: np.ndarray, lag: int, start: int):
    dx = np.diff(x)
    rows = range(start, len(dx))
    yv = np.array([dx[t] for t in rows])
    cols = [np.ones(len(yv)), np.array([x[t] for t in rows])]
    for i in range(1, lag + 1):
        cols.append(np.array([dx[t - i] for t in rows]))
    xm = np.column_stack(cols)
    beta, *_ = np.linalg.lstsq(xm, yv, rcond=None)
    resid = yv - xm @ beta
    ssr = float(resid @ resid)
    n, k = xm.shape
    return beta, ssr, n, k, xm


def adf_test(x: np.ndarray) -> dict | None:
    x = x[~np.isnan(x)]
    nobs = len(x)
    if nobs < 6 or np.std(x) == 0:
        return None
    maxlag = int(math.ceil(12.0 * (nobs / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, nobs // 2 - 2))
    best = None
    for lag in range(maxlag + 1):
        _, ssr, n, k, _ = _adf_regression(x, lag, maxlag)
        if n <= k:
            continue
        llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(max(ssr / n, 1e-300)) + 1)
        aic = -2 * llf + 2 * k
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return None
    lag = best[1]
    beta, ssr, n, k, xm = _adf_regression(x, lag, lag)
    if n <= k:
        return None
    sigma2 = ssr / (n - k)
    cov = sigma2 * np.linalg.pinv(xm.T @ xm)
    se = math.sqrt(max(cov[1, 1], 1e-300))
    stat = float(beta[1] / se)
    pvalue = adf_pvalue(stat)
    return {"statistic": stat, "p_value": pvalue, "critical_5pct": adf_critical_5(n), "lag": lag, "nobs": n,
            "stationary": pvalue < 0.05}


ADF_COLS = ["country_code", "transform", "n_obs", "lag", "statistic", "p_value", "critical_5pct", "stationary",
            "status"]
ADF_SCHEMA = ("country_code string, transform string, n_obs int, lag int, statistic double, p_value double, "
              "critical_5pct double, stationary boolean, status string")


def adf_group(key_col: str):
    """ADF on the level, first difference and growth rate of one series."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[key_col].iloc[0]
        _, y = _sorted_series(pdf)
        prev = y[:-1]
        growth = np.where(prev != 0, (y[1:] - prev) / np.where(prev != 0, prev, 1.0) * 100.0, np.nan)
        rows = []
        for name, x in (("level", y), ("difference", np.diff(y)), ("growth", growth)):
            res = adf_test(np.asarray(x, dtype=float))
            if res is None:
                rows.append([key, name, int(np.sum(~np.isnan(np.asarray(x, dtype=float)))), None, None, None, None,
                             None, "not_tested"])
            else:
                rows.append([key, name, res["nobs"], res["lag"], res["statistic"], res["p_value"],
                             res["critical_5pct"], bool(res["stationary"]), "ok"])
        return pd.DataFrame(rows, columns=ADF_COLS)
    return fit
