"""The main tables from a few made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tillage.plans import gold, silver

ENRICHED = "country_code string, calendar_year int, total_units_sold long, source string"


def test_unified_sales_keeps_undated_rows_and_fills_gaps_from_production(spark):
    enriched = spark.createDataFrame([("AA", 2020, 5000, "s"), ("AA", None, 700, "s"), ("BB", 2020, None, "s")], ENRICHED)
    segments = spark.createDataFrame([("AA", 2020, 1, 2, 3)], "country_code string, year int, under_30hp_units long, hp31_to_50_units long, over_50hp_units long")
    production = spark.createDataFrame([("AA", 2020, 9), ("AA", 2021, 4), ("AA", 2021, 4), ("AA", 2021, 6), ("CC", 2020, None)],
                                       "country_code string, year int, domestic_sales_estimate int")
    codes = spark.createDataFrame([(1, "AA", "Aland")], "m49_code int, iso2_code string, country_name string")
    found = {tuple(r) for r in silver.unified_sales(enriched, segments, production, codes).collect()}
    assert found == {
        (2020, "Aland", "AA", "annual_total", "all", 5000, "s"), (None, "Aland", "AA", "annual_total", "all", 700, "s"),
        (2020, None, "BB", "annual_total", "all", None, "s"), (2020, "Aland", "AA", "hp_segment", "<=30HP", 1, "dealer_reports"),
        (2020, "Aland", "AA", "hp_segment", "31-50HP", 2, "dealer_reports"), (2020, "Aland", "AA", "hp_segment", ">50HP", 3, "dealer_reports"),
        (2021, "Aland", "AA", "production_domestic", "all", 10, "production")}


@pytest.fixture(scope="module")
def summary(spark):
    years = {2018: 100, 2019: 110, 2020: 121, 2021: 100, 2022: 100, 2023: 200, None: 50}
    rows = [(y, "Aland", "AA", "annual_total", "all", u, "s") for y, u in years.items()] + [
        (2023, "Beland", "BB", "annual_total", "all", 600, "s"), (2023, "Beland", "BB", "hp_segment", ">50HP", 5, "s"),
        (2022, "Beland", "BB", "annual_total", "all", 0, "s")]
    rows += [(2023, c, c, "annual_total", "all", u, "s") for c, u in (("C1", 50), ("C2", 50), ("C3", 50), ("C4", 50))]
    table = spark.createDataFrame(rows, "year int, country string, country_code string, data_type string, hp_category string, units_sold long, source string")
    return gold.market_summary(table)


def test_market_summary(summary):
    found = {(r.country_code, r.year): r for r in summary.collect()}
    assert tuple(found["AA", 2023]) == (2023, "Aland", "AA", "annual_total", 200, 1000, 20.0, 100.0, 14.87, True)
    assert tuple(found["WLD", 2023]) == (2023, "World", "WLD", "aggregate", 1000, 1000, 100.0, 900.0, 58.49, True)
    assert found["AA", 2018].yoy_growth_pct is None and found["AA", 2019].yoy_growth_pct == 10.0
    assert found["WLD", None].units_sold == found["AA", None].units_sold == 50
    assert ("BB", 2022) not in found
    assert {c for c, y in found if y == 2023 and found[c, y].is_top5} == {"WLD", "AA", "BB", "C1", "C2", "C3"}


def trade(spark, rows):
    columns = ("year int, reporter_code int, flow_code string, partner_code int, qty int, net_wgt_kg double, fob_value_usd double, "
               "primary_value_usd double, released_at timestamp")
    return spark.createDataFrame([(*r, dt.datetime(2024, 1, day)) for *r, day in rows], columns)


@pytest.fixture(scope="module")
def enriched_trade(spark):
    codes = spark.createDataFrame([(1, "AA", "Aland"), (2, "BB", "Beland"), (0, "WLD", "World")], "m49_code int, iso2_code string, country_name string")
    rows = [(2020, 1, "X", 2, 4, 10.0, 1000.0, 5.0, 1), (2020, 1, "X", 2, 4, 11.0, 1000.0, 6.0, 2), (2020, 1, "X", 2, 4, 11.0, 1000.0, 6.0, 2),
            (2021, 1, "X", 2, 0, 1.0, 500.0, 5.0, 1), (2020, 2, "X", 1, 10, 1.0, 3000.0, 5.0, 1), (2020, 2, "RX", 77, None, 1.0, 9.0, None, 1)]
    return silver.trade_flows_enriched(trade(spark, rows), codes)


def test_trade_flows_are_counted_once_and_named(enriched_trade):
    found = {tuple(r) for r in enriched_trade.collect()}
    assert found == {
        (2020, 1, "AA", "Aland", "X", "Export", 2, "BB", "Beland", 4, 11.0, 1000.0, 6.0, 250.0),
        (2021, 1, "AA", "Aland", "X", "Export", 2, "BB", "Beland", 0, 1.0, 500.0, 5.0, None),
        (2020, 2, "BB", "Beland", "X", "Export", 1, "AA", "Aland", 10, 1.0, 3000.0, 5.0, 300.0),
        (2020, 2, "BB", "Beland", "RX", "RX", 77, None, None, None, 1.0, 9.0, None, None)}


def test_exporters_and_headline_figures(spark, enriched_trade, summary):
    exporters = gold.top_exporters(enriched_trade)
    ranks = {(r.summary_type, r.year, r.reporter_iso2): (r.export_rank, r.total_fob_value_usd, r.value_share_pct) for r in exporters.collect()}
    assert ranks["annual", 2020, "BB"] == (1, 3000.0, 75.0) and ranks["annual", 2020, "AA"] == (2, 1000.0, 25.0)
    assert ranks["annual", 2021, "AA"] == (1, 500.0, 100.0)
    assert {k[2]: v[:2] for k, v in ranks.items() if k[0] == "cumulative"} == {"BB": (1, 3000.0), "AA": (2, 1500.0)}
    profile = spark.createDataFrame([("AA", 4, "July", 12.0), ("BB", 4, "July", 10.0), ("AA", 5, "August", 11.5)],
                                    "country_code string, month int, month_name string, avg_share_pct double")
    figures = {r.kpi: (r.label, r.value) for r in gold.headline_kpis(summary, profile, exporters).collect()}
    assert figures["world_units"] == ("2023", 1000.0) and figures["world_yoy_pct"][1] == 900.0
    assert figures["top_country_1"] == ("Beland", 600.0) and figures["top_country_2"] == ("Aland", 200.0)
    assert figures["peak_month"] == ("August", 11.5) and figures["top_exporter"] == ("Beland", 3000.0)
