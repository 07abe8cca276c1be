"""Reports on small frames built here, with nulls, ties and gaps."""

from __future__ import annotations

from tillage.functions.columns import format_lakh, format_signed_pct, format_thousands
from tillage.plans import reports


def test_report_texts_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(912000, 2.45), (1500, -0.65), (-500, 0.04), (None, None)], "u long, g double")
    got = [tuple(r) for r in df.select(format_thousands("u"), format_lakh("u"), format_signed_pct("g")).collect()]
    assert got == [("912,000", "9.12L", "+2.5%"), ("1,500", "0.02L", "-0.7%"), ("-500", "-0.01L", "0.0%"), (None, None, None)]


def test_season_pattern_only_beside_annual_rows(spark):
    growth = spark.createDataFrame([("annual", "IN", 2020, 1000, None), ("monthly", "IN", 2020, 900, None),
                                    ("annual", "IN", None, 5, None)],
                                   "source_kind string, country_code string, year int, units_sold long, yoy_pct double")
    estimates = spark.createDataFrame(
        [("IN", 2020, 6, "June", "Kharif", 40.0), ("IN", 2020, 5, "May", "Harvest/Slack", 40.0), ("IN", 2020, 1, "January", "Rabi", 20.0)],
        "country_code string, calendar_year int, month_num int, month_name string, season string, pct_share double")
    rows = reports.market_seasonality_report(growth, estimates).collect()
    got = {(r.source_kind, r.year): (r.market_key, r.peak_month, r.kharif_share_pct, r.rabi_share_pct) for r in rows}
    assert got == {("annual", 2020): ("IN_2020", "May", 40.0, 20.0), ("monthly", 2020): ("IN_2020", None, None, None),
                   ("annual", None): (None, None, None, None)}


def test_returning_partner_is_lost_but_not_new_again(spark):
    flows = spark.createDataFrame([(y, "X", 1, "A", "Aland", p, "P", v) for y, p, v in
                                   ((2000, 2, 3.0), (2000, 3, 1.0), (2002, 2, None), (2003, 3, 2.0), (2003, 1, 9.0))],
                                  "year int, flow_code string, reporter_m49 int, reporter_iso2 string, reporter_name string, "
                                  "partner_m49 int, partner_iso2 string, fob_value_usd double")
    got = [tuple(r)[2:] for r in reports.export_reach(flows).orderBy("year").collect()]
    assert got == [(2000, 2, 2, 0, 2, 75.0), (2002, 1, 0, 1, 2, None), (2003, 1, 0, 1, 2, 100.0)]
