"""Operators on small frames built here, with worked values and odd rows
(nulls, ties, gaps, constant and short series)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tillage.operators.series import centered_average, period_growth
from tillage.operators.stats import pearson_pairs
from tillage.plans import forecasts, gold, silver
from tillage.plans.silver import MACHINE


def test_growth_and_centred_average(spark):
    df = spark.createDataFrame([("A", 1, 276000), ("A", 2, 302000), ("A", 3, 346000), ("B", 1, 918000),
                                ("B", 2, 912000)], "k string, t int, y long")
    out = centered_average(period_growth(df, ["k"], "t", "y", "g"), ["k"], "t", "y", "ma")
    got = {(r.k, r.t): (r.g, r.ma) for r in out.collect()}
    assert got[("A", 1)] == (None, 289000.0)
    assert got[("A", 2)] == (9.42, 308000.0)
    assert got[("A", 3)][1] == 324000.0
    assert got[("B", 2)][0] == -0.65


def test_pearson_complete_pairs_only(spark):
    df = spark.createDataFrame([("k", 1.0, 2.0), ("k", 2.0, 4.0), ("k", 3.0, 6.0), ("k", 4.0, None),
                                ("c", 1.0, 5.0), ("c", 2.0, 5.0)], "g string, x double, y double")
    got = {r.g: (r.n_pairs, r.r) for r in pearson_pairs(df, ["g"], [("x", "y")]).collect()}
    assert got["k"] == (3, 1.0)
    assert got["c"] == (2, None)  # constant side


def _holt_brute(ys, alpha, beta):
    level, slope = ys[0], ys[1] - ys[0]
    fitted = []
    for y in ys[1:]:
        fitted.append(level + slope)
        new_level = alpha * y + (1 - alpha) * (level + slope)
        slope = beta * (new_level - level) + (1 - beta) * slope
        level = new_level
    return fitted, level, slope


def _enriched(spark, rows):
    return spark.createDataFrame(rows, "country_code string, year_start int, total_units_sold long")


def test_drift_forecast_worked_example(spark):
    units = [874, 735, 891, 939, 932, 918, 912]
    df = _enriched(spark, [("IN", 2018 + i, u * 1000) for i, u in enumerate(units)])
    r = forecasts.drift_forecast(df).collect()[0]
    assert (r.mean_change, r.sd_change, r.forecast, r.low, r.high, r.ma3_forecast) == (
        35400.0, 71860.0, 974400.0, 902540.0, 1046260.0, 946401.0)


def test_brand_pareto_worked_example(spark):
    shares = [42.5, 13.2, 10.8, 9.7, 9.1, 6.6, 4.8, 1.9, 1.4]
    brands = spark.createDataFrame(
        [("IN", f"b{i}", None, "Home", s, "20-75 HP" if i == 0 else ("Various" if i == 1 else None), None, None)
         for i, s in enumerate(shares)],
        "market_code string, brand string, parent_company string, country_of_origin string, "
        "market_share_2023_pct double, hp_range_focus string, key_models string, notes string")
    codes = spark.createDataFrame([(356, "IN", "Home")], "m49_code int, iso2_code string, country_name string")
    out = {r.brand: r for r in gold.brand_pareto(silver.brand_ranking(brands, codes)).collect()}
    cum = [out[f"b{i}"].cumulative_share_pct for i in range(9)]
    assert cum == [42.5, 55.7, 66.5, 76.2, 85.3, 91.9, 96.7, 98.6, 100.0]
    tiers = [out[f"b{i}"].brand_tier for i in range(9)]
    assert tiers.count("Tier-1") == 1 and tiers.count("Tier-2") == 5 and tiers.count("Tier-3") == 3
    assert (out["b0"].hp_min, out["b0"].hp_max, out["b0"].hp_midpoint, out["b0"].segment_label) == (
        20, 75, 48.0, "20–75 HP")
    assert out["b1"].hp_min is None and out["b1"].segment_label == "Various"
    assert out["b2"].segment_label is None
    assert out["b0"].is_domestic_brand is True


def test_seasonal_demand_worked_example(spark):
    enriched = spark.createDataFrame([("IN", "2024-25", 2024, 2025, 912000)],
                                     "country_code string, fiscal_year string, year_start int, year_end int, "
                                     "total_units_sold long")
    weights = spark.createDataFrame([("IN", 4, "July", 12.4, "Kharif", None), ("IN", 10, "January", 5.8, "Rabi", None)],
                                    "country_code string, month int, month_name string, avg_share_pct double, "
                                    "season_label string, notes string")
    out = {r.fiscal_month: r for r in gold.seasonal_demand(enriched, silver.season_profile(weights)).collect()}
    assert (out[4].estimated_monthly_units, out[4].month_label) == (113088, "Jul 2024")
    assert (out[10].estimated_monthly_units, out[10].month_label) == (52896, "Jan 2025")


def test_segment_trend_shares(spark):
    seg = spark.createDataFrame([("US", 2020, 154823, 62341, 28456, 14201, 245620, "<=30HP")],
                                "country_code string, year int, under_30hp_units long, hp31_to_50_units long, "
                                "over_50hp_units long, hp_4wd_units long, total_units long, dominant_segment string")
    got = {r.hp_category: r.share_pct for r in gold.segment_trend(seg).collect()}
    assert got == {"<=30HP": 63.0, "31-50HP": 25.4, ">50HP": 11.6, "4WD": 5.8}


def test_lower_median_flag(spark):
    rows = [("X", 2000 + i, None, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, None])]
    idx = spark.createDataFrame(
        [(f"s{y}", "farm_income", "X", y, v) for _, y, _, v in rows],
        "series_id string, category string, country_code string, year int, annual_mean double")
    enriched = spark.createDataFrame([("X", 1999, 2000, 10)], "country_code string, year_start int, calendar_year int, "
                                     "total_units_sold long")
    out = {r.year: r.high_farm_income_flag for r in gold.price_vs_sales(enriched, idx, 2000, 2004).collect()}
    assert [out[y] for y in range(2000, 2005)] == [False, True, True, True, None]


def test_monthly_sales_clean_resolves_resubmissions(spark):
    ts = "2024-02-01 00:00:00"
    rows = [
        (1, 7, "IN", " North ", 2024, 1, " 21-30hp ", "4wd", "Acme", 5, ts),
        (1, 7, "IN", " North ", 2024, 1, " 21-30hp ", "4wd", "Acme", 5, ts),  # exact repeat
        (2, 7, "IN", "North", 2024, 1, "21-30 HP", "4WD", "Acme", 9, "2024-03-01 00:00:00"),  # later resubmission
        (3, 7, "IN", "North", 2024, 1, "21-30 HP", None, "Acme", -2, ts),  # null drive is its own key
        (5, 7, "IN", "North", 2024, 2, "31-40 HP", "2WD", "Acme", 3, ts),
        (4, 7, "IN", "North", 2024, 2, "31-40 HP", "2WD", "Acme", 4, ts),  # tie on time: larger id wins
    ]
    df = spark.createDataFrame(rows, "report_id long, dealer_id long, country_code string, state string, year int, "
                                     "month int, hp_category string, drive_type string, brand string, units_sold int, "
                                     "reported_at string").withColumn("reported_at", F.to_timestamp("reported_at"))
    out = {(r.month, r.drive_type): (r.hp_category, r.units_sold, r.state) for r in silver.monthly_sales_clean(df).collect()}
    assert out == {(1, "4WD"): ("21-30 HP", 9, "North"), (1, None): ("21-30 HP", -2, "North"),
                   (2, "2WD"): ("31-40 HP", 3, "North")}


def test_annual_sales_enriched_cleans_labels(spark):
    rows = [
        ("﻿2003-04", None, 2004, "IN", "Total", MACHINE.title(), 98, "T", "src", None),
        (" 2004-05", 2004, 2005, "IN", " TOTAL ", MACHINE, 100, "T", "src", "Provisional"),
        (" 2004-05", 2004, 2005, "IN", " TOTAL ", MACHINE, 100, "T", "src", "Provisional"),  # exact repeat
        ("2005-06", 2005, 2006, "IN", "Total", MACHINE.title(), None, "T", "src", "YTD to March"),
        ("2005-06", 2005, 2006, "IN", "Goa", MACHINE.title(), 7, "T", "src", None),
        (None, None, None, "IN", "Total", MACHINE, 5, "T", "src", None),
        ("unknown", None, None, "FR", "Total", MACHINE, 6, "T", "src", None),
    ]
    df = spark.createDataFrame(rows, "fiscal_year string, year_start int, year_end int, country_code string, "
                                     "state string, vehicle_type string, value int, units string, source string, "
                                     "notes string")
    rows = silver.annual_sales_enriched(df).collect()
    undated = [(r.country_code, r.total_units_sold, r.yoy_growth_pct, r.rolling_avg_3yr) for r in rows if r.year_start is None]
    assert sorted(undated) == [("FR", 6000, None, None), ("IN", 5000, None, None)]
    out = {r.year_start: r for r in rows if r.year_start}
    assert out[2003].fiscal_year == "2003-04" and out[2003].calendar_year == 2004
    assert out[2004].total_units_sold == 100000 and out[2004].yoy_growth_pct == 2.04
    assert out[2004].is_provisional is True and out[2005].is_provisional is False
    assert out[2003].is_provisional is None
    assert out[2005].total_units_sold is None and out[2005].rolling_avg_3yr == 100000.0


def test_fiscal_month_mapping(spark):
    from tillage.functions.columns import calendar_month_of_fiscal
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    got = [r.c for r in df.select(calendar_month_of_fiscal("m").alias("c")).orderBy("m").collect()]
    assert got == [4, 5, 6, 7, 8, 9, 10, 11, 12, 1, 2, 3]
    assert not math.isnan(sum(got))


def test_warning_counts_every_failing_row(spark):
    from tillage.plans import gold
    report = spark.range(2000, 2026).selectExpr("id as year", "id - 1999 as diff", "'WARN' as status")
    with pytest.warns(UserWarning, match="'failures': 26.*'highest': 2025") as caught:
        gold.warn_on(report, "check")
    assert sum("failures" in str(w.message) for w in caught) == 1


def test_gate_returns_its_report_or_raises(spark):
    from tillage.operators import quality
    good = quality.checked(spark.range(3), "t", [quality.not_null("t", ["id"])])
    assert quality.gated(spark, good, "gate").first()["status"] == "PASS"
    with pytest.raises(quality.QualityGateError):
        quality.gated(spark, quality.checked(spark.sql("select cast(null as int) id"), "t", [quality.not_null("t", ["id"])]), "gate")


def test_top_exporters_of_a_year_keep_ties(spark):
    from tillage.plans import gold
    rows = [("annual", 2020, min(i, 5), f"r{i}") for i in range(1, 8)] + [("cumulative", None, 1, "r1")]
    table = spark.createDataFrame(rows, "summary_type string, year int, export_rank int, reporter_iso2 string").selectExpr(
        "*", "reporter_iso2 as reporter_name", "1.0D as total_fob_value_bn_usd", "2.0D as value_share_pct")
    assert gold.yearly_top_exporters(table).count() == 7


def test_each_model_has_its_own_backtest_error(spark):
    # Country A rises by 100 a year; B has too few years for most models.
    rows = [("A", t, 1000 + 100 * (t - 2010)) for t in range(2010, 2024)] + [("B", 2020, 50), ("B", 2021, 60)]
    sales = spark.createDataFrame(rows, "country_code string, year_start int, total_units_sold long")
    errors = {(r.country_code, r.model): (r.n_test, r.mape_pct) for r in forecasts.model_backtest(sales, 2021).collect()}
    assert errors["A", "linear"] == (2, pytest.approx(0, abs=1e-6))
    # 2100 x 1.02 against 2200, then 2100 x 1.02^2 against 2300.
    assert errors["A", "flat_growth"] == (2, pytest.approx((58 / 2200 + 115.16 / 2300) * 50))
    totals = forecasts.preferred_totals(forecasts.with_ensemble(forecasts.model_forecasts(sales)))
    chosen = {(r.country_code, r.model): r["count"] for r in totals.groupBy("country_code", "model").count().collect()}
    assert chosen == {("A", "holt"): 5, ("B", "linear"): 5}
