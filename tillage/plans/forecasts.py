"""Demand forecasts over every country's annual series (and dealer and
monthly series), as many-series Spark jobs.

The annual series of a country is ``(country_code, t = year_start,
y = total_units_sold)`` from the enriched national sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.operators import trend
from tillage.operators.series import as_of_join, period_delta, period_growth, trailing_average
from tillage.operators.stats import weighted_mean
from tillage.plans.silver import MACHINE, SEGMENT_COLUMNS, clean_fiscal_label, fiscal_year_parse

KEYS = ["country_code"]
HORIZON = 5
HOLDOUT_CUTOFF = 2021


def annual_points(enriched: DataFrame) -> DataFrame:
    """The annual series of each country: points with known units."""
    return enriched.where(F.col("total_units_sold").isNotNull()).select(
        "country_code", F.col("year_start").alias("t"), F.col("total_units_sold").alias("y"))


def linear_trend_forecast(enriched: DataFrame, horizon: int = HORIZON) -> DataFrame:
    return trend.linear_forecast(annual_points(enriched), KEYS, horizon)


def quadratic_trend_forecast(enriched: DataFrame, horizon: int = HORIZON) -> DataFrame:
    return trend.quadratic_forecast(annual_points(enriched), KEYS, horizon)


def holt_fixed_forecast(enriched: DataFrame, alpha: float = 0.5, beta: float = 0.3,
                        horizon: int = HORIZON) -> DataFrame:
    return trend.holt_fixed(annual_points(enriched), KEYS, alpha, beta, horizon)


def flat_growth_forecast(enriched: DataFrame, horizon: int = HORIZON, rate: float = 0.02) -> DataFrame:
    return trend.flat_growth_forecast(annual_points(enriched), KEYS, horizon, rate)


def holdout_mape(enriched: DataFrame, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    return trend.holdout_mape(annual_points(enriched), KEYS, cutoff)


def forecast_bands(enriched: DataFrame, cutoff: int = HOLDOUT_CUTOFF) -> DataFrame:
    """Bands around the linear trend forecast from its own backtest error."""
    fc = linear_trend_forecast(enriched).select("country_code", "step", "year_start", "forecast")
    mape = holdout_mape(enriched, cutoff).where(F.col("model") == "linear").select("country_code", "mape_pct")
    return trend.forecast_bands(fc, mape, KEYS).select(
        "country_code", "step", "year_start", "forecast", "mape_pct", "band_pct", "lower", "upper")


def forecast_scenarios(enriched: DataFrame, swing: float = 0.06) -> DataFrame:
    """Bear, base and bull cases with growth chained from the last actual."""
    fc = linear_trend_forecast(enriched)
    last = annual_points(enriched).groupBy("country_code").agg(F.max_by("y", "t").alias("_last"))
    prev = F.coalesce(F.lag("forecast").over(Window.partitionBy("country_code").orderBy("step")),
                      F.col("_last").cast("double"))
    out = fc.join(last, "country_code", "left").withColumn("_prev", prev)
    return out.select(
        "country_code", "step", "year_start",
        (F.col("forecast") * (1.0 - swing)).alias("bear"),
        F.col("forecast").alias("base"),
        (F.col("forecast") * (1.0 + swing)).alias("bull"),
        F.when(F.col("_prev") != 0, (F.col("forecast") - F.col("_prev")) / F.col("_prev") * 100.0).alias("growth_pct"),
    )


def _with_changes(enriched: DataFrame) -> DataFrame:
    w = Window.partitionBy("country_code").orderBy("t")
    pts = annual_points(enriched)
    prev = F.lag("y").over(w).cast("double")
    pts = pts.withColumns({
        "change": F.col("y").cast("double") - prev,
        "growth": F.when(prev != 0, (F.col("y") - prev) / prev * 100.0),
    })
    return trailing_average(pts, KEYS, "t", "y", "ma3", 3, dp=None)


MA_UPLIFT = 1.018


def drift_forecast(enriched: DataFrame, since: int = 2020) -> DataFrame:
    """Peak units plus the mean yearly change since ``since``, ± one
    deviation, and a moving-average alternative; 0 dp."""
    pts = _with_changes(enriched)
    recent = F.col("t") >= since
    agg = pts.groupBy("country_code").agg(
        F.avg(F.when(recent, F.col("change"))).alias("mean_change"),
        F.stddev_samp(F.when(recent, F.col("change"))).alias("sd_change"),
        F.count(F.when(recent, F.col("change"))).alias("_n"),
        F.max("y").alias("_anchor"),
        F.max("ma3").alias("_ma3"),
    ).where(F.col("_n") >= 1)
    fc = F.col("_anchor") + F.col("mean_change")
    return agg.select(
        "country_code",
        F.round("mean_change", 0).alias("mean_change"),
        F.round("sd_change", 0).alias("sd_change"),
        F.round(fc, 0).alias("forecast"),
        F.round(fc - F.col("sd_change"), 0).alias("low"),
        F.round(fc + F.col("sd_change"), 0).alias("high"),
        F.round(F.col("_ma3") * MA_UPLIFT, 0).alias("ma3_forecast"),
    )


def growth_rate_forecast(enriched: DataFrame, since: int = 2021) -> DataFrame:
    """Peak units grown by the mean yearly growth rate since ``since``."""
    pts = _with_changes(enriched)
    recent = F.col("t") >= since
    agg = pts.groupBy("country_code").agg(
        F.avg(F.when(recent, F.col("growth"))).alias("mean_growth_pct"),
        F.count(F.when(recent, F.col("growth"))).alias("_n"),
        F.max("y").alias("_anchor"),
        F.max("ma3").alias("_ma3"),
    ).where(F.col("_n") >= 1)
    return agg.select(
        "country_code", "mean_growth_pct",
        F.round(F.col("_anchor") * (1.0 + F.col("mean_growth_pct") / 100.0), 0).alias("forecast"),
        F.round(F.col("_ma3") * MA_UPLIFT, 0).alias("ma3_forecast"),
    )


def trend_table(enriched: DataFrame) -> DataFrame:
    """Trailing three- and five-year means, yearly change and growth."""
    pts = annual_points(enriched)
    pts = trailing_average(pts, KEYS, "t", "y", "ma3", 3, dp=0)
    pts = trailing_average(pts, KEYS, "t", "y", "ma5", 5, dp=0)
    pts = period_growth(period_delta(pts, KEYS, "t", "y", "change"), KEYS, "t", "y", "growth_pct")
    return pts.select("country_code", F.col("t").alias("year_start"), F.col("y").cast("long").alias("units"),
                      "ma3", "ma5", F.col("change").cast("long"), "growth_pct")


def weighted_mix_forecast(enriched: DataFrame, segments: DataFrame, since: int = 2018, recent: int = 2022,
                          recent_weight: float = 2.0) -> DataFrame:
    """Recency-weighted horsepower mix applied to the next two trend totals."""
    rows = segments.where((F.col("year") >= since) & (F.col("total_units") > 0))
    long = rows.unpivot(["country_code", "year", "total_units"],
                        [F.col(name).alias(label) for label, name in SEGMENT_COLUMNS], "hp_category", "units")
    long = long.withColumns({
        "share": F.round(F.col("units").cast("double") / F.col("total_units"), 3),
        "w": F.when(F.col("year") >= recent, F.lit(recent_weight)).otherwise(F.lit(1.0)),
    })
    mix = long.groupBy("country_code", "hp_category").agg(
        F.round(weighted_mean("share", "w"), 3).alias("weighted_share"))
    totals = linear_trend_forecast(enriched, 2).select(
        "country_code", "step", "year_start", F.col("forecast").alias("total_forecast"))
    out = mix.join(totals, "country_code", "inner")
    return out.select("country_code", "hp_category", "step", "year_start", "weighted_share", "total_forecast",
                      F.round(F.col("weighted_share") * F.col("total_forecast"), 0).alias("units_forecast"))


def fixed_mix_forecast(enriched: DataFrame, segments: DataFrame, step_growth: float = 1.02) -> DataFrame:
    """The latest observed segment shares times the trend totals for two
    steps, truncated to whole units."""
    share_cols = [(label, f"{name[:-len('_units')]}_share_pct") for label, name in SEGMENT_COLUMNS]
    latest = segments.groupBy("country_code").agg(
        F.max_by(F.struct(*[F.col(c) for _, c in share_cols]), F.col("year")).alias("_s"))
    long = latest.select("country_code", F.inline(F.array(*[
        F.struct(F.lit(label).alias("hp_category"), F.col(f"_s.{c}").alias("share_pct")) for label, c in share_cols
    ]))).where(F.col("share_pct").isNotNull())
    fc = linear_trend_forecast(enriched, 2).groupBy("country_code").agg(
        F.max(F.when(F.col("step") == 1, F.col("forecast"))).alias("_t1"),
        F.max(F.when(F.col("step") == 2, F.col("forecast"))).alias("_t2"),
    ).where(F.col("_t1").isNotNull())
    totals = fc.select("country_code", F.inline(F.array(
        F.struct(F.lit(1).alias("step"), F.col("_t1").alias("total_forecast")),
        F.struct(F.lit(2).alias("step"), F.coalesce(F.col("_t2"), F.col("_t1") * step_growth).alias("total_forecast")),
    )))
    out = long.join(totals, "country_code", "inner")
    return out.select("country_code", "hp_category", "step", "share_pct", "total_forecast",
                      (F.col("total_forecast") * F.col("share_pct") / 100.0).cast("long").alias("units_forecast"))


def demand_forecast_backtest(dense: DataFrame, test_start: str = "2024-01-01",
                             test_end: str = "2025-12-01") -> DataFrame:
    """Backtest simple forecasts of dense monthly demand per country.

    Every month gets what its country's training months say as window figures, so
    the series is built once for all models."""
    month, units = F.col("month_start"), F.col("units")
    trains = month < F.lit(test_start).cast("date")
    known, when = F.when(trains, units), F.when(trains, month)
    country = Window.partitionBy("country_code")
    told = dense.withColumns({
        "n_train": F.count(known).over(country),
        "linear": (F.regr_intercept(known, F.col("t")).over(country)
                   + F.regr_slope(known, F.col("t")).over(country) * F.col("t")),
        "last_value": F.max_by(units, when).over(country).cast("double"),
        "seasonal_naive": F.max_by(units, when).over(Window.partitionBy("country_code", F.month("month_start"))).cast("double"),
    }).where(~trains & (month <= F.lit(test_end).cast("date")) & (units != 0))
    forecasts = told.unpivot(["country_code", "n_train", "units"], ["linear", "last_value", "seasonal_naive"],
                             "model", "forecast").where(F.col("forecast").isNotNull())
    error = F.abs(units - F.col("forecast")) / F.abs(units) * 100.0
    return forecasts.groupBy("country_code", "model", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(error).alias("mape_pct")).select(
        "country_code", "model", "n_train", "n_test", "mape_pct")


def dealer_trend_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Straight-line monthly trend for every dealer, ``horizon`` months ahead."""
    # A month with rows counts even when all its units are null (sum 0).
    per = monthly.groupBy("dealer_id", "year", "month").agg(
        F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).alias("y"))
    pts = per.select("dealer_id", (F.col("year") * 12 + F.col("month") - 1).alias("t"), "y")
    fit = trend.linear_fit(pts, ["dealer_id"])
    out = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.col("last_t") + F.col("step")
    return out.select(
        "dealer_id", F.col("step").cast("int"),
        F.make_date(F.floor(m / 12).cast("int"), (F.pmod(m, F.lit(12)) + 1).cast("int"), F.lit(1)).alias("month_start"),
        (F.col("intercept") + F.col("slope") * m).alias("forecast"), "slope", "r2")


def regional_headroom(annual_sales: DataFrame, state_land: DataFrame, uplift: float = 1.6, years: int = 2,
                      cagr_span: int = 5) -> DataFrame:
    """Room for more machines in each state, in its own latest year (``year_start``).

    Density is units per million hectares of sown area, by the latest land survey up
    to that year.  potential_units = uplift x the larger of the state's units and
    its area x national density, the density of all its country's surveyed states
    together; null for states without a survey by then.  upside = potential - current;
    forecast_units = current x (1 + cagr/100)^years, with the state's CAGR over its
    last ``cagr_span`` years.  Units are truncated to whole ones.
    """
    label = clean_fiscal_label("fiscal_year")
    rows = (annual_sales.distinct()
            .where((F.lower(F.trim("vehicle_type")) == MACHINE) & (F.lower(F.trim("state")) != "total"))
            .select("country_code", F.initcap(F.trim("state")).alias("state"),
                    fiscal_year_parse(label).alias("year_start"), (F.col("value").cast("long") * 1000).alias("units"))
            .where(F.col("year_start").isNotNull()))
    state = ["country_code", "state"]
    per = rows.groupBy(*state, "year_start").agg(F.sum("units").alias("units"))
    base = F.lag("units", cagr_span).over(Window.partitionBy(*state).orderBy("year_start")).cast("double")
    per = per.withColumn("cagr_pct", F.when(base > 0, (F.pow(F.col("units") / base, 1.0 / cagr_span) - 1) * 100.0))
    current = per.where(F.col("units") > 0).groupBy(*state).agg(
        F.max("year_start").alias("year_start"), F.max_by(F.struct("units", "cagr_pct"), "year_start").alias("now")).select(
        *state, "year_start", "now.*")
    surveys = state_land.where(F.col("net_sown_area_mha") > 0).groupBy(
        "country_code", F.initcap(F.trim("state")).alias("state"), "survey_year").agg(
        F.max("net_sown_area_mha").alias("sown_area_mha"))
    current = as_of_join(current, surveys, state, "year_start", "survey_year", ["sown_area_mha"])
    country, area, units = Window.partitionBy("country_code"), F.col("sown_area_mha"), F.col("units")
    density = F.sum(F.when(area.isNotNull(), units)).over(country) / F.sum(area).over(country)
    current = current.withColumn("national_density", density)
    potential = F.when(area.isNotNull(), F.greatest(units, area * F.col("national_density")) * uplift).cast("long")
    growth = F.pow(1.0 + F.coalesce(F.col("cagr_pct"), F.lit(0.0)) / 100.0, F.lit(years))
    return current.select(
        *state, "year_start", units.cast("long").alias("current_units"), "sown_area_mha",
        F.round(units / area, 1).alias("units_per_mha"), F.round("national_density", 1).alias("national_units_per_mha"),
        F.round("cagr_pct", 2).alias("cagr_pct"), potential.alias("potential_units"),
        (potential - units).alias("upside_units"), (units * growth).cast("long").alias("forecast_units"))


# --- fitted models (grouped NumPy fits) ---------------------------------------------

def _points_by_country(enriched: DataFrame) -> DataFrame:
    return annual_points(enriched).select("country_code", F.col("t").cast("long"), F.col("y").cast("double"))


def holt_forecast(enriched: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Holt's linear trend with weights and initial state estimated per country."""
    from tillage.operators.fitters import HOLT_SCHEMA, holt_group
    return _points_by_country(enriched).groupBy("country_code").applyInPandas(
        holt_group("country_code", horizon), HOLT_SCHEMA)


def arima_forecast(enriched: DataFrame, horizon: int = HORIZON, order: tuple[int, int] = (1, 1)) -> DataFrame:
    """ARIMA(p, 1, q) with a constant per country; (1, 1, 1) by default."""
    from tillage.operators.fitters import ARIMA_SCHEMA, arima_group
    return _points_by_country(enriched).groupBy("country_code").applyInPandas(
        arima_group("country_code", horizon, order), ARIMA_SCHEMA)


def auto_arima_order(enriched: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The stepwise AIC choice of ARIMA order per country and its forecasts."""
    from tillage.operators.fitters import ARIMA_SCHEMA, arima_group
    return _points_by_country(enriched).groupBy("country_code").applyInPandas(
        arima_group("country_code", horizon, None), ARIMA_SCHEMA)


def adf_stationarity(enriched: DataFrame) -> DataFrame:
    """ADF test per country on the level, first difference and growth rate."""
    from tillage.operators.fitters import ADF_SCHEMA, adf_group
    return _points_by_country(enriched).groupBy("country_code").applyInPandas(adf_group("country_code"), ADF_SCHEMA)


# Ensemble weights of the smoothing, ARIMA and quadratic forecasts.
ENSEMBLE_WEIGHTS = (("holt", 0.45), ("arima", 0.35), ("quadratic", 0.20))


def model_forecasts(enriched: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of every model in long form ``(country_code, model, step, year_start, forecast)``."""
    cols = ["country_code", "model", "step", "year_start", "forecast"]
    holt = holt_forecast(enriched, horizon).where(F.col("kind") == "forecast").select(
        "country_code", "model", "step", "year_start", F.col("value").alias("forecast"))
    arima = arima_forecast(enriched, horizon).where(F.col("status") == "ok").select(*cols)
    parts = [holt, arima, quadratic_trend_forecast(enriched, horizon).select(*cols),
             linear_trend_forecast(enriched, horizon).select(*cols),
             flat_growth_forecast(enriched, horizon).select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensemble_forecast(enriched: DataFrame, horizon: int = HORIZON, weights=ENSEMBLE_WEIGHTS) -> DataFrame:
    """The weighted blend beside its models; null when a model is missing."""
    return ensemble_of(model_forecasts(enriched, horizon), weights)


def ensemble_of(models: DataFrame, weights=ENSEMBLE_WEIGHTS) -> DataFrame:
    """Blend long-form model forecasts ``(country_code, model, step, year_start, forecast)``."""
    names = [m for m, _ in weights]
    long = models.where(F.col("model").isin(*names))
    wide = long.groupBy("country_code", "step", "year_start").pivot("model", names).agg(F.first("forecast"))
    blend = sum((F.col(m) * w for m, w in weights), F.lit(0.0))
    complete = F.lit(True)
    for m in names:
        complete = complete & F.col(m).isNotNull()
    return wide.select("country_code", "step", "year_start", *names,
                       F.when(complete, blend).alias("ensemble"))


def with_ensemble(models: DataFrame) -> DataFrame:
    """Long-form model forecasts with the ensemble, where complete, as one more model."""
    blend = ensemble_of(models).where(F.col("ensemble").isNotNull())
    return models.unionByName(blend.select("country_code", F.lit("ensemble").alias("model"), "step", "year_start",
                                           F.col("ensemble").alias("forecast")))


def model_backtest(enriched: DataFrame, cutoff: int = HOLDOUT_CUTOFF, materialise=None) -> DataFrame:
    """Mean absolute percentage error of every model and the ensemble, fitted up
    to ``cutoff`` and scored on all later years with units other than zero:
    ``country_code``, ``model``, ``n_test``, ``mape_pct``."""
    train = enriched.where(F.col("year_start") <= cutoff)
    actual = annual_points(enriched).where((F.col("t") > cutoff) & (F.col("y") != 0)).withColumnRenamed("t", "year_start")
    # The forecasts reach from the earliest end of a country's training years to the last year of all.
    ends = annual_points(train).groupBy(*KEYS).agg(F.max("t").alias("end")).agg(F.min("end")).first()[0]
    last = actual.agg(F.max("year_start")).first()[0]
    horizon = 1 if ends is None or last is None else last - ends
    fitted = model_forecasts(train, horizon)
    scored = with_ensemble(materialise(fitted) if materialise else fitted).join(actual, [*KEYS, "year_start"])
    error = F.abs(F.col("y") - F.col("forecast")) / F.abs(F.col("y")) * 100.0
    return scored.groupBy(*KEYS, "model").agg(F.count(F.lit(1)).alias("n_test"), F.avg(error).alias("mape_pct"))


# Models in the order in which they stand for a country's total.
PREFERRED_MODELS = ("ensemble", "holt", "linear", "flat_growth")


def preferred_totals(forecasts: DataFrame) -> DataFrame:
    """One total per country and year: the ensemble's or, where a series is too
    short for it, that of the next model, named in ``model``."""
    rank = F.array_position(F.array(*[F.lit(m) for m in PREFERRED_MODELS]), F.col("model"))
    best = F.min_by(F.struct("model", "forecast"), rank).alias("best")
    return forecasts.where(rank > 0).groupBy("country_code", "year_start").agg(best).select(
        "country_code", "year_start", F.col("best.forecast").cast("long").alias("forecast_units"), "best.model")


def forecast_run(enriched: DataFrame, segments: DataFrame, annual_sales: DataFrame, state_land: DataFrame,
                 cutoff: int = HOLDOUT_CUTOFF, materialise=None) -> dict[str, DataFrame]:
    """Every forecast product of one run: models, ensemble with bands,
    backtest errors, segment mix and regional headroom.  ``materialise``
    (for example a checkpoint) is applied to the model forecasts so the
    fits run once for the ensemble, the bands and the exports."""
    materialise = materialise or (lambda df: df)
    models = with_ensemble(materialise(model_forecasts(enriched)))
    mape = materialise(model_backtest(enriched, cutoff, materialise))
    banded = trend.forecast_bands(models, mape.drop("n_test"), [*KEYS, "model"])
    return {
        "forecasts": banded.select("country_code", "model", "step", "year_start", "forecast", "mape_pct",
                                   "band_pct", "lower", "upper"),
        "backtest": mape,
        "segments": weighted_mix_forecast(enriched, segments),
        "headroom": regional_headroom(annual_sales, state_land),
    }
