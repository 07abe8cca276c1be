"""Cleaned tables, KPI tables, measures and forecasts from a few made-up rows,
each worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tillage.plans import forecasts, gold, silver
from tillage.sources import layers


@pytest.fixture(scope="module")
def table(spark):
    return lambda columns, *rows: spark.createDataFrame(list(rows), columns)


def found(df):
    return {tuple(r) for r in df.collect()}


MONTHLY = "country_code string, year int, hp_category string, drive_type string, units_sold int"
SEGMENTS = ("country_code string, year int, under_30hp_units long, hp31_to_50_units long, over_50hp_units long, total_units long, "
            "under_30hp_share_pct double, hp31_to_50_share_pct double, over_50hp_share_pct double")


def test_segment_shares_and_mix(table):
    monthly = table(MONTHLY, ("AA", 2020, "<20 HP", "2WD", 10), ("AA", 2020, "31-40 HP", "4WD", 30), ("AA", 2020, ">50 HP", None, None),
                    ("AA", 2020, "Other", "4WD", 5), ("AA", 2021, ">50 HP", "4WD", 80))
    assert found(silver.segment_shares(monthly)) == {
        ("AA", 2020, 10, 30, 0, 35, 40, 25.0, 75.0, 0.0, None, "31-50HP"), ("AA", 2021, 0, 0, 80, 80, 80, 0.0, 0.0, 100.0, 100.0, ">50HP")}
    mix = {(r.year, r.hp_category): (r.units_sold, r.year_total, r.pct_of_year) for r in gold.segment_mix(monthly).collect()}
    assert mix == {(2020, "<20 HP"): (10, 45, 22.2), (2020, "31-40 HP"): (30, 45, 66.7), (2020, ">50 HP"): (0, 45, 0.0),
                   (2020, "Other"): (5, 45, 11.1), (2021, ">50 HP"): (80, 80, 100.0)}


def test_land_area_of_known_countries_since_1990(table):
    land = table("area_code_m49 string, item string, element string, year int, value double, unit string, flag string",
                 ("'004", "Arable land", "Area", 1990, 1234.5, "1000 ha", "A"), ("'004", "Arable land", "Area", 1989, 1.0, "1000 ha", "A"),
                 ("'004", "Cropland", "Area", 1990, 1.0, "1000 ha", "A"), ("'004", "Arable land", "Share in Land area", 1990, 1.0, "%", "A"),
                 ("'999", "Arable land", "Area", 1990, 1.0, "1000 ha", "A"), ("'004", "Arable land", "Area", 1991, None, "1000 ha", "A"))
    codes = table("m49_code int, country_name string", (4, "Aland"))
    assert found(silver.land_area_clean(land, codes)) == {("Aland", 4, 1990, 1234.5, 1.235, "1000 ha", "A")}


def test_production_ratios(table):
    production = table(f"country string, country_code string, year int, {silver.PRODUCED} int, {silver.EXPORTED} int, domestic_sales_estimate int",
                       (" aland ", "AA", 2020, 200, 50, 120), (" aland ", "AA", 2020, 200, 50, 120), (" be LAND", "BB", 2020, 300, None, 310), ("c", "CC", 2020, 0, 4, 1))
    codes = table("iso2_code string, country_name string", ("AA", "Åland"))
    ratios = silver.production_ratios(production, codes)
    assert ratios.columns[3:5] == ["units_produced", "units_exported"]
    assert found(ratios) == {("Åland", "AA", 2020, 200, 50, 120, 25.0, 60.0, 2), ("Be Land", "BB", 2020, 300, None, 310, None, 103.3, 1),
                             ("C", "CC", 2020, 0, 4, 1, None, None, 3)}


def test_monthly_estimates_are_cut_to_whole_units(table):
    clean = table("country_code string, state string, calendar_year int, fiscal_year_label string, units_sold long",
                  ("AA", "TOTAL", 2020, "y", 3000), ("AA", "North", 2020, "y", 2000), ("BB", "Total", 2020, "y", 5))
    weights = table("country_code string, month int, avg_share_pct double", ("AA", 3, 2.3), ("AA", 11, None))
    estimates = silver.monthly_estimates(clean, weights)
    assert found(estimates) == {("AA", 2020, "y", 6, "June", "Kharif", 68, 2.3), ("AA", 2020, "y", 2, "February", "Rabi", None, None)}


def test_landed_records_and_prices(table):
    records = table("payload_id long, record_index int, period int, reporter_desc string, reporter_code int, partner_desc string, "
                    "primary_value double, net_wgt double, qty long, cmd_code string, flow_code string",
                    (1, 1, 2020, "Aland", 1, "World", 5.0, 2.0, 3, "c", "X"), (1, 2, 2020, "Aland", 1, "World", 0.0, 2.0, 3, "c", "X"),
                    (1, 3, 2020, "Aland", 1, "World", None, 2.0, 3, "c", "X"))
    assert found(silver.trade_records_clean(records)) == {(1, 1, 2020, "Aland", 1, "World", 5.0, 2.0, 3, "c", "X")}
    day, early, late = dt.date(2020, 3, 1), dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    seen = table("payload_id long, series_id string, series_name string, fetched_at timestamp, observation_date date, index_value string",
                 (9, "s", "S", early, day, "7"), (1, "s", "S", late, day, " 8.5 "), (2, "s", "S", late, dt.date(2020, 4, 1), "."),
                 (2, "s", "S", late, dt.date(2020, 5, 1), "0"))
    assert found(silver.price_index_clean(seen)) == {("s", "S", day, 2020, 3, 8.5)}


def test_dense_months_and_january_values(table):
    monthly = table("country_code string, date date, units_sold int", ("AA", dt.date(2020, 11, 1), 5), ("AA", dt.date(2020, 11, 1), -1),
                    ("AA", dt.date(2021, 1, 1), None), ("BB", dt.date(2020, 1, 1), 2))
    assert found(silver.monthly_series_densify(monthly)) == {
        ("AA", dt.date(2020, 11, 1), 1, 4, True), ("AA", dt.date(2020, 12, 1), 2, 0, False), ("AA", dt.date(2021, 1, 1), 3, 0, True),
        ("BB", dt.date(2020, 1, 1), 1, 2, True)}
    seen = table("series_id string, observation_date date, value string", ("s", dt.date(2020, 1, 1), "4"), ("s", dt.date(2020, 2, 1), "9"),
                 ("s", dt.date(1999, 1, 1), "1"), ("s", dt.date(2021, 1, 1), "."))
    series = table("series_id string, frequency string", ("s", "M"))
    assert found(silver.annual_point_sample(seen, series)) == {("s", "M", 2020, 4.0), ("s", "M", 2021, None)}


def test_price_vs_sales(table):
    enriched = table("country_code string, calendar_year int, total_units_sold long", ("AA", 2001, 100), ("AA", 2002, 150), ("AA", None, 9), ("BB", None, 9))
    indices = table("category string, country_code string, year int, annual_mean double", ("equipment_price", "AA", 2001, 99.0),
                    ("equipment_price", "AA", 2001, 101.0), ("equipment_price", "AA", 2002, 110.0), ("farm_income", "AA", 2001, 5.0),
                    ("farm_income", "AA", 2002, 7.0), ("farm_income", "AA", 2003, 9.0))
    assert found(gold.price_vs_sales(enriched, indices, 2001, 2003)) == {
        ("AA", 2001, 100, 100.0, 5.0, None, None, None, "Normal", False), ("AA", 2002, 150, 110.0, 7.0, 50.0, 10.0, 40.0, "High PPI Growth", True),
        ("AA", 2003, None, None, 9.0, None, None, 28.57, "Normal", True),
        *[("BB", y, None, None, None, None, None, None, "Normal", None) for y in (2001, 2002, 2003)]}


def test_first_generation_reports(table):
    clean = table("country_code string, state string, calendar_year int, fiscal_year_label string, units_sold long",
                  ("AA", "Total", 2019, "y", 1000), ("AA", "Total", 2020, "z", 1500))
    growth = gold.country_growth(clean, table(MONTHLY, ("AA", 2020, "<20 HP", "2WD", 7)))
    assert found(growth) == {("annual", "AA", 2019, 1000, None, None, None, 1.0), ("annual", "AA", 2020, 1500, None, 1000, 50.0, 1.5),
                             ("monthly", "AA", 2020, 7, None, None, None, 0.0)}
    estimates = table("country_code string, month_num int, season string, calendar_year int, month_name string, estimated_units long, pct_share double",
                      ("AA", 6, "Kharif", 2022, "June", 2000, 10.0), ("AA", 6, "Kharif", 2023, "June", 3000, 10.0))
    assert found(gold.monthly_profile(estimates)) == {("AA", 6, "June", "Kharif", 10.0, 2.5, 2, 3.0, 10.0)}
    prices = table("series_id string, year int, month int, index_val double", ("s", 2020, 1, 101.0), ("t", 2020, 1, 103.0), ("s", 2020, 2, 999.0), ("s", 2021, 1, 5.0))
    series = table("series_id string, category string, country_code string", ("s", "equipment_price", "AA"), ("t", "equipment_price", "AA"))
    assert found(gold.january_price_vs_units(prices, series, table(MONTHLY, ("AA", 2020, "<20 HP", "2WD", 5000)))) == {("AA", 2020, 102.0, 5000, 5.0)}
    pairs = table("country_code string, ppi_value double, total_units long", ("AA", 1.0, 30), ("AA", 2.0, 20), ("AA", 3.0, 10), ("BB", 1.0, 1))
    assert found(gold.price_correlation_summary(pairs)) == {("AA", "ppi_vs_units_pearson_r", -1.0, 3), ("BB", "ppi_vs_units_pearson_r", None, 1)}


def test_latest_top_exporters(table):
    columns = "year int, exporter_country string, exporter_code int, flow_type string, trade_value_usd double, quantity_units long"
    rows = [(2020, "Beland", 2, "X", 3e9, None), (2020, "Aland", 1, "X", 2e9, 5), (2020, "Aland", 1, "X", 1e9, None),
            (2020, "Aland", 1, "M", 9e9, 9), (2020, "Celand", 3, "M", 9e9, 9), (2019, "Deland", 4, "X", 9e9, 9)]
    assert found(gold.latest_top_exporters(table(columns, *rows))) == {("Aland", 1, 3.0, 5, 1, 2020), ("Beland", 2, 3.0, None, 2, 2020)}
    assert found(gold.latest_top_exporters(table(columns, *rows), k=1)) == {("Aland", 1, 3.0, 5, 1, 2020)}
    assert not found(gold.latest_top_exporters(table(columns, *rows, (2021, "Aland", 1, "M", 1.0, 1))))


def test_forecasts_along_a_straight_line(table):
    enriched = table("country_code string, year_start int, total_units_sold long", *[("AA", 2019 + i, 100 + 10 * i) for i in range(4)], ("AA", 2030, None))
    cases = {r.step: r for r in forecasts.forecast_scenarios(enriched).collect()}
    assert (cases[1].year_start, cases[2].year_start) == (2023, 2024)
    assert [cases[1].bear, cases[1].base, cases[1].bull] == pytest.approx([131.6, 140.0, 148.4])
    assert [cases[1].growth_pct, cases[2].growth_pct] == pytest.approx([100 / 13, 100 / 14])
    grown = forecasts.growth_rate_forecast(enriched).first()
    assert grown.mean_growth_pct == pytest.approx((100 / 11 + 100 / 12) / 2) and (grown.forecast, grown.ma3_forecast) == (141.0, 122.0)
    assert ("AA", 2022, 130, 120.0, 115.0, 10, 8.33) in found(forecasts.trend_table(enriched))
    segments = table(SEGMENTS, ("AA", 2021, 10, 30, 60, 100, 10.0, 30.0, 60.0), ("AA", 2022, 20, 20, 60, 100, 21.5, 18.5, 60.1),
                     ("AA", 2017, 100, 0, 0, 100, 100.0, 0.0, 0.0))
    weighted = {(r.hp_category, r.step): (r.weighted_share, r.units_forecast) for r in forecasts.weighted_mix_forecast(enriched, segments).collect()}
    assert len(weighted) == 6 and weighted["<=30HP", 1] == (0.167, 23.0) and weighted["31-50HP", 1] == (0.233, 33.0)
    fixed = {(r.hp_category, r.step): r.units_forecast for r in forecasts.fixed_mix_forecast(enriched, segments).collect()}
    assert fixed == {("<=30HP", 1): 30, ("<=30HP", 2): 32, ("31-50HP", 1): 25, ("31-50HP", 2): 27, (">50HP", 1): 84, (">50HP", 2): 90}


def test_backtest_of_monthly_demand(table):
    months = [("AA", dt.date(2023, m, 1), m, 10 * m) for m in range(1, 13)]
    tested = [("AA", dt.date(2024, m, 1), 12 + m, u) for m, u in ((1, 100), (2, 0), (3, 200))]
    late = [("AA", dt.date(2026, 1, 1), 37, 1), ("BB", dt.date(2024, 1, 1), 1, 5)]
    scores = forecasts.demand_forecast_backtest(table("country_code string, month_start date, t int, units long", *months, *tested, *late))
    rows = {r.model: (r.country_code, r.n_train, r.n_test, round(r.mape_pct, 6)) for r in scores.collect()}
    assert rows == {"linear": ("AA", 12, 2, 27.5), "last_value": ("AA", 12, 2, 30.0), "seasonal_naive": ("AA", 12, 2, 87.5)}


def test_exported_text_reads_back_with_inferred_types(spark, table, tmp_path):
    df = table("name string, units int, share double", ('a, "b"', 1, 0.5), ("ü", None, 2.0))
    layers.csv_export(df, str(tmp_path / "out"))
    back = layers.csv_scan_inferred(spark, str(tmp_path / "out"))
    assert back.dtypes == df.dtypes and found(back) == found(df)
