"""KPI (gold) tables built from the cleaned tables.

Windows are partitioned by series keys (country, segment, reporter) and
global windows run only over already-aggregated rows (one per year and
country), whose number does not grow with the fact tables.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.functions.columns import growth_pct, month_abbrev, threshold_band
from tillage.operators import quality
from tillage.operators.series import (
    dense_periods,
    period_growth,
    rank_within,
    rolling_cagr,
    running_total,
    series_window,
    share_of_partition,
)
from tillage.operators.stats import lower_median, pearson
from tillage.plans.silver import SEGMENT_COLUMNS, SPINE_FIRST, SPINE_LAST, national_annual_v1

WORLD = ("World", "WLD", "aggregate")
TOP_N_COUNTRIES = 5


def market_summary(unified: DataFrame) -> DataFrame:
    """Yearly volume per country with a World row, world share, growth,
    five-year CAGR and the top-five flag.

    The per-country aggregate is consumed once: the year total comes from a
    window by year, the World row of each year is emitted beside the year's
    first country row (``inline``), and the top five come from a rank over
    the country totals.  Only aggregated rows (years x countries) reach the
    global rank window.
    """
    rows = unified.where((F.col("hp_category") == "all") & (F.col("units_sold") > 0))
    # The country name and data type are functions of (year, country_code),
    # so grouping by them keeps a hash aggregate (no string min buffer).
    detail = rows.groupBy("year", "country_code", "data_type", "country").agg(F.sum("units_sold").alias("units_sold"))
    by_year = Window.partitionBy("year")
    country_total = F.sum("units_sold").over(Window.partitionBy("country_code"))
    staged = detail.withColumns({
        "global_units": F.sum("units_sold").over(by_year),
        "_first": F.row_number().over(by_year.orderBy("country_code")) == 1,
        "_total": country_total,
    })
    top_rank = F.dense_rank().over(Window.orderBy(F.col("_total").desc(), F.col("country_code")))
    staged = staged.withColumn("_top", top_rank <= TOP_N_COUNTRIES)
    fields = ("year", "country", "country_code", "data_type", "units_sold", "global_units", "is_top5")
    own = F.struct(*[F.col(c).alias(c) for c in fields[:-1]], F.col("_top").alias("is_top5"))
    world = F.struct(F.col("year").alias("year"), F.lit(WORLD[0]).alias("country"),
                     F.lit(WORLD[1]).alias("country_code"), F.lit(WORLD[2]).alias("data_type"),
                     F.col("global_units").alias("units_sold"), F.col("global_units").alias("global_units"),
                     F.lit(True).alias("is_top5"))
    both = staged.select(F.inline(F.when(F.col("_first"), F.array(own, world)).otherwise(F.array(own))))
    out = both.withColumn(
        "country_share_pct",
        F.round(F.try_divide(F.col("units_sold").cast("double"), F.col("global_units")) * 100.0, 2))
    out = period_growth(out, ["country_code"], "year", "units_sold", "yoy_growth_pct")
    out = rolling_cagr(out, ["country_code"], "year", "units_sold", "cagr_5yr_pct", 5)
    return out.select(
        "year", "country", "country_code", "data_type",
        F.col("units_sold").cast("long").alias("units_sold"),
        F.col("global_units").cast("long").alias("global_units"),
        "country_share_pct", "yoy_growth_pct", "cagr_5yr_pct", "is_top5",
    )


def world_total_reconcile(summary: DataFrame, tolerance: int = 100) -> DataFrame:
    """Warn-only: each year's World units against the sum of its countries."""
    is_world = F.col("country_code").eqNullSafe(F.lit(WORLD[1]))
    per_year = summary.groupBy("year").agg(
        F.sum(F.when(is_world, F.col("units_sold"))).alias("world_units"),
        F.sum(F.when(~is_world, F.col("units_sold"))).alias("country_sum"),
    ).withColumn("diff", F.col("world_units") - F.col("country_sum"))
    status = F.when(F.abs(F.col("diff")) <= tolerance, "PASS").otherwise("WARN")
    return per_year.select("year", "world_units", "country_sum", "diff", status.alias("status"))


def world_total_check(tolerance: int = 100) -> quality.Check:
    """Warn-only: in every year the World row equals the sum of its countries."""
    by_year, is_world = Window.partitionBy("year"), F.col("country_code") == WORLD[1]
    gap = F.sum(F.when(is_world, F.col("units_sold")).otherwise(-F.col("units_sold"))).over(by_year)
    return quality.groups_where("reconcile:world_total", ["year"], F.abs(gap) > tolerance,
                                "years where World differs from its countries", warn_only=True)


def warn_on(report: DataFrame, what: str) -> None:
    """Warn once if a warn-only check has failing rows (never fails): how many
    there are, and the lowest and highest value of each column among them."""
    ranges = [F.struct(F.min(c).alias("lowest"), F.max(c).alias("highest")).alias(c)
              for c in report.columns if c != "status"]
    bad = report.where(F.col("status") != "PASS").agg(F.count(F.lit(1)).alias("failures"), *ranges).first()
    if bad["failures"]:
        warnings.warn(f"{what}: {bad.asDict(recursive=True)}", stacklevel=2)


def yearly_top_exporters(exporters: DataFrame, n: int = 5) -> DataFrame:
    """The leading ``n`` exporters of every year by export value; those tied at
    the last rank all stay."""
    return exporters.where((F.col("summary_type") == "annual") & (F.col("export_rank") <= n)).select(
        "year", "export_rank", "reporter_name", "reporter_iso2", "total_fob_value_bn_usd", "value_share_pct")


def seasonal_demand(enriched: DataFrame, profile: DataFrame) -> DataFrame:
    """Each fiscal year's national total spread over fiscal months, rounded."""
    joined = enriched.join(profile, "country_code", "inner")
    cal_year = F.when(F.col("month") <= 9, F.col("year_start")).otherwise(F.col("year_end"))
    est = F.round(F.col("total_units_sold").cast("double") * F.col("avg_share_pct") / 100.0, 0).cast("long")
    return joined.select(
        "country_code", "fiscal_year", "year_start",
        F.col("month").alias("fiscal_month"),
        "calendar_month",
        cal_year.alias("calendar_year"),
        F.concat(month_abbrev("calendar_month"), F.lit(" "), cal_year.cast("string")).alias("month_label"),
        "season_group", "total_units_sold", "avg_share_pct",
        est.alias("estimated_monthly_units"),
    )


SEGMENT_TREND_BANDS = tuple(SEGMENT_COLUMNS) + (("4WD", "hp_4wd_units"),)


def segment_trend(segments: DataFrame) -> DataFrame:
    """Segment shares in long form with each segment's growth."""
    long = segments.unpivot(
        ["country_code", "year", "total_units", "dominant_segment"],
        [F.col(name).alias(label) for label, name in SEGMENT_TREND_BANDS],
        "hp_category", "units_sold",
    )
    share = F.when(F.col("total_units") != 0, F.col("units_sold").cast("double") / F.col("total_units") * 100.0)
    long = long.withColumn("share_pct", F.round(share, 1))
    long = period_growth(long, ["country_code", "hp_category"], "year", "units_sold", "yoy_segment_growth_pct")
    return long.select("country_code", "year", "hp_category", F.col("units_sold").cast("long"), "share_pct",
                       "total_units", "dominant_segment", "yoy_segment_growth_pct")


PRICE_CATEGORIES = (("equipment_price", "equipment_ppi"), ("farm_income", "farm_income"))
# Price regime by yearly price-index change (percent).
PPI_REGIMES = ((">", 5.0, "High PPI Growth"), ("<", -2.0, "PPI Decline"))


def country_indices(indices: DataFrame, categories=PRICE_CATEGORIES) -> DataFrame:
    """Mean annual index per country, year and category, one column per category."""
    cats = [c for c, _ in categories]
    wide = (indices.where(F.col("category").isin(*cats) & F.col("country_code").isNotNull())
            .groupBy("country_code", "year").pivot("category", cats).agg(F.avg("annual_mean")))
    return wide.select("country_code", "year", *[F.round(F.col(c), 2).alias(name) for c, name in categories])


def price_vs_sales(enriched: DataFrame, indices: DataFrame, first: int = SPINE_FIRST,
                   last: int = SPINE_LAST) -> DataFrame:
    """National units beside equipment price and farm income per country and year."""
    units = enriched.groupBy("country_code", F.col("calendar_year").alias("year")).agg(
        F.sum("total_units_sold").alias("units"))
    out = dense_periods(units, ["country_code"], "year", ["units"], first, last).join(
        country_indices(indices), ["country_code", "year"], "left")
    w = Window.partitionBy("country_code").orderBy("year")
    out = out.withColumns({
        "units_yoy_pct": growth_pct(F.col("units"), F.lag("units").over(w)),
        "ppi_yoy_pct": growth_pct(F.col("equipment_ppi"), F.lag("equipment_ppi").over(w)),
        "income_yoy_pct": growth_pct(F.col("farm_income"), F.lag("farm_income").over(w)),
    })
    out = out.withColumn("_median", lower_median("farm_income").over(Window.partitionBy("country_code")))
    return out.select(
        "country_code", "year", F.col("units").cast("long"), "equipment_ppi", "farm_income",
        "units_yoy_pct", "ppi_yoy_pct", "income_yoy_pct",
        threshold_band("ppi_yoy_pct", PPI_REGIMES, "Normal").alias("ppi_regime"),
        F.when(F.col("farm_income").isNotNull(), F.col("farm_income") >= F.col("_median"))
        .alias("high_farm_income_flag"),
    )


EXCLUDED_REPORTERS = ("WLD", "EU")
TOP_N_EXPORTERS = 10


def top_exporters(enriched_flows: DataFrame) -> DataFrame:
    """Exporters by FOB value per year and over all years, with ranks, shares,
    unit values and the top-ten flag.  Flows are summed by year once; the figures
    over all years come from those sums."""
    exports = enriched_flows.where((F.col("flow_code") == "X") & F.col("reporter_iso2").isNotNull()
                                   & ~F.col("reporter_iso2").isin(*EXCLUDED_REPORTERS))
    exporter = ["reporter_iso2", "reporter_name"]
    yearly = exports.groupBy("year", *exporter).agg(
        F.sum("fob_value_usd").alias("fob"), F.sum(F.col("quantity_units").cast("long")).alias("units"),
        F.sum("usd_per_unit").alias("unit_values"), F.count("usd_per_unit").alias("valued"))
    grouped = yearly.groupingSets([["year", *exporter], exporter], "year", *exporter).agg(
        F.grouping("year").alias("_g"),
        F.sum("fob").alias("total_fob_value_usd"),
        F.sum("units").alias("total_quantity_units"),
        F.try_divide(F.sum("unit_values"), F.sum("valued")).alias("avg_usd_per_unit"),
    )
    grouped = grouped.withColumn("summary_type", F.when(F.col("_g") == 1, "cumulative").otherwise("annual"))
    by = ["summary_type", "year"]
    part_total = F.sum("total_fob_value_usd").over(Window.partitionBy(*by))
    ranked = grouped.withColumns({
        "export_rank": rank_within(by, "total_fob_value_usd"),
        "value_share_pct": F.round(F.try_divide(F.col("total_fob_value_usd"), part_total) * 100.0, 2),
    })
    top_flag = F.max(F.when((F.col("summary_type") == "cumulative") & (F.col("export_rank") <= TOP_N_EXPORTERS),
                            F.lit(True))).over(Window.partitionBy("reporter_iso2", "reporter_name"))
    return ranked.select(
        "summary_type", "year", "reporter_name", "reporter_iso2", "total_fob_value_usd",
        F.round(F.col("total_fob_value_usd") / 1e9, 3).alias("total_fob_value_bn_usd"),
        "total_quantity_units", "avg_usd_per_unit", F.col("export_rank").cast("int"), "value_share_pct",
        F.coalesce(top_flag, F.lit(False)).alias("is_top10"),
    )


def _exporter_totals() -> tuple[Column, Column, Column]:
    """Annual and cumulative exporter totals and their difference in percent, as aggregates."""
    annual, cumulative = (F.sum(F.when(F.col("summary_type") == kind, F.col("total_fob_value_usd")))
                          for kind in ("annual", "cumulative"))
    return annual, cumulative, F.when(F.coalesce(cumulative, F.lit(0.0)) == 0, F.lit(100.0)).otherwise(
        F.abs(annual - cumulative) / cumulative * 100.0)


def exporter_grain_check(tolerance_pct: float = 1.0) -> quality.Check:
    """Warn-only: annual and cumulative exporter totals agree within 1%."""
    pct = _exporter_totals()[2]
    return quality.Check((quality.line("reconcile:exporter_grain", pct < tolerance_pct, pct,
                                       "annual against cumulative exporter totals, percent", warn_only=True),))


def exporter_grain_reconcile(exporters: DataFrame, tolerance_pct: float = 1.0) -> DataFrame:
    """Warn-only: annual and cumulative exporter totals agree within 1%."""
    annual, cumulative, pct = _exporter_totals()
    out = exporters.agg(annual.alias("annual_total"), cumulative.alias("cumulative_total"), pct.alias("pct_diff"))
    return out.select("annual_total", "cumulative_total", "pct_diff",
                      F.when(F.col("pct_diff") < tolerance_pct, "PASS").otherwise("WARN").alias("status"))


# Brand tiers by normalised share (percent).
BRAND_TIERS = ((">=", 15.0, "Tier-1"), (">=", 5.0, "Tier-2"))


def brand_pareto(ranking: DataFrame) -> DataFrame:
    """Running normalised share by falling share, tier, midpoint and label."""
    order = [F.col("market_share_2023_pct").desc_nulls_last(), F.col("brand").asc_nulls_last()]
    both = F.col("hp_min").isNotNull() & F.col("hp_max").isNotNull()
    return ranking.select(
        "market_code", "brand", "market_share_2023_pct", "market_share_2023_pct_norm", "market_share_rank",
        "hp_range_focus", "hp_min", "hp_max", "is_domestic_brand",
        running_total("market_share_2023_pct_norm", ["market_code"], order).alias("cumulative_share_pct"),
        threshold_band("market_share_2023_pct_norm", BRAND_TIERS, "Tier-3").alias("brand_tier"),
        F.when(both, F.round((F.col("hp_min") + F.col("hp_max")) / 2.0, 0)).alias("hp_midpoint"),
        F.when(both, F.concat(F.col("hp_min").cast("string"), F.lit("–"), F.col("hp_max").cast("string"),
                              F.lit(" HP"))).otherwise(F.col("hp_range_focus")).alias("segment_label"),
    )


def headline_kpis(summary: DataFrame, profile: DataFrame, exporters: DataFrame) -> DataFrame:
    """Headline figures as ``(kpi, label, value)`` rows.

    Each input is consumed once: the latest year's rows are picked with a
    window maximum, ranked, and expanded into KPI rows with ``inline``.
    """
    kpi = T.StructType([T.StructField("kpi", T.StringType()), T.StructField("label", T.StringType()),
                        T.StructField("value", T.DoubleType())])
    latest = summary.withColumn("_y", F.max("year").over(Window.partitionBy())).where(F.col("year") == F.col("_y"))
    is_world = F.col("country_code") == WORLD[1]
    ranked = latest.withColumn("_pos", F.row_number().over(
        Window.orderBy(is_world.desc(), F.col("units_sold").desc(), F.col("country_code"))) - 1)
    label = F.col("year").cast("string")

    def row(name, lab, value):
        return F.struct(name.alias("kpi"), lab.alias("label"), value.cast("double").alias("value"))

    world_rows = F.array(row(F.lit("world_units"), label, F.col("units_sold")),
                         row(F.lit("world_yoy_pct"), label, F.col("yoy_growth_pct")),
                         row(F.lit("world_cagr_5yr_pct"), label, F.col("cagr_5yr_pct")))
    top_row = F.array(row(F.concat(F.lit("top_country_"), F.col("_pos").cast("string")), F.col("country"),
                          F.col("units_sold")))
    picks = ranked.where(is_world | (F.col("_pos") <= TOP_N_COUNTRIES)).select(F.inline(
        F.when(is_world, world_rows).otherwise(top_row)))
    months = profile.groupBy("month").agg(F.avg("avg_share_pct").alias("_m"), F.min("month_name").alias("_n"))
    peak = months.agg(F.max_by(F.struct("_n", "_m"), F.struct(F.col("_m"), -F.col("month"))).alias("_p")).select(
        F.lit("peak_month").alias("kpi"), F.col("_p._n").alias("label"), F.col("_p._m").alias("value"))
    firsts = exporters.where((F.col("summary_type") == "cumulative") & (F.col("export_rank") == 1))
    first = firsts.agg(F.min_by(F.struct("reporter_name", "total_fob_value_usd"), F.col("reporter_name")).alias("_e"))
    top_exp = first.where(F.col("_e").isNotNull()).select(
        F.lit("top_exporter").alias("kpi"), F.col("_e.reporter_name").alias("label"),
        F.col("_e.total_fob_value_usd").alias("value"))
    out = picks.select(*[F.col(f.name).cast(f.dataType) for f in kpi.fields])
    return out.unionByName(peak).unionByName(top_exp)


# --- first-generation KPI tables -----------------------------------------------

def country_growth(annual_clean: DataFrame, monthly: DataFrame) -> DataFrame:
    """Yearly units per country from annual registrations and rolled-up
    monthly dealer sales, with the prior year and growth."""
    annual = national_annual_v1(annual_clean).select(
        F.lit("annual").alias("source_kind"), "country_code", F.col("calendar_year").alias("year"),
        F.col("units_sold").cast("long").alias("units_sold"))
    rolled = monthly.groupBy("country_code", "year").agg(F.sum(F.col("units_sold").cast("long")).alias("units_sold"))
    rolled = rolled.select(F.lit("monthly").alias("source_kind"), "country_code", "year", "units_sold")
    both = annual.unionByName(rolled)
    prev = F.lag("units_sold").over(series_window(["source_kind", "country_code"], "year"))
    return both.select(
        "source_kind", "country_code", "year", "units_sold",
        F.lit(None).cast("double").alias("market_value_usd"),
        prev.alias("prev_units"),
        growth_pct(F.col("units_sold"), prev).alias("yoy_pct"),
        F.round(F.col("units_sold") / 1000.0, 1).alias("units_sold_thousands"),
    )


def monthly_profile(estimates: DataFrame, focus_year: int = 2023) -> DataFrame:
    """Average share and units per country, calendar month and season, plus
    the focus fiscal year, in one conditional aggregation."""
    focus = F.col("calendar_year") == focus_year
    return estimates.groupBy("country_code", "month_num", "season").agg(
        F.min("month_name").alias("month_name"),
        F.round(F.avg("pct_share"), 2).alias("avg_pct_share"),
        F.round(F.avg(F.col("estimated_units") / 1000.0), 2).alias("avg_units_thousands"),
        F.countDistinct("calendar_year").alias("years_of_data"),
        F.round(F.max(F.when(focus, F.col("estimated_units") / 1000.0)), 2).alias("fy2324_units_thousands"),
        F.max(F.when(focus, F.col("pct_share"))).alias("fy2324_pct_share"),
    ).select("country_code", "month_num", "month_name", "season", "avg_pct_share", "avg_units_thousands",
             "years_of_data", "fy2324_units_thousands", "fy2324_pct_share")


def segment_mix(monthly: DataFrame) -> DataFrame:
    """Units per year, country and band with the year total and its share."""
    per = monthly.groupBy("year", "country_code", "hp_category").agg(
        F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).alias("units_sold"))
    total, pct = share_of_partition("units_sold", ["year", "country_code"])
    return per.select("year", "country_code", "hp_category", "units_sold",
                      F.col("hp_category").alias("segment_label"), total.alias("year_total"), pct.alias("pct_of_year"))


EQUIPMENT_PRICE = "equipment_price"


def january_price_vs_units(prices: DataFrame, index_series: DataFrame, monthly: DataFrame) -> DataFrame:
    """January equipment price per country and year beside dealer units."""
    series = index_series.where(F.col("category") == EQUIPMENT_PRICE).select("series_id", "country_code")
    price = (prices.where(F.col("month") == 1).join(series, "series_id", "inner")
             .groupBy("country_code", "year").agg(F.round(F.avg("index_val"), 2).alias("ppi_value")))
    units = monthly.groupBy("country_code", "year").agg(F.sum(F.col("units_sold").cast("long")).alias("total_units"))
    joined = price.join(units, ["country_code", "year"], "inner")
    return joined.select("country_code", "year", "ppi_value", "total_units",
                         F.round(F.col("total_units") / 1000.0, 1).alias("units_thousands"))


def price_correlation_summary(joined: DataFrame) -> DataFrame:
    """Pearson r of January price and yearly units per country."""
    r, n = pearson("ppi_value", "total_units", 2)
    return joined.groupBy("country_code").agg(F.round(r, 4).alias("value"), n.alias("n_pairs")).select(
        "country_code", F.lit("ppi_vs_units_pearson_r").alias("metric"), "value", "n_pairs")


TOP_K_TRADE = 15


def latest_top_exporters(records: DataFrame, k: int = TOP_K_TRADE) -> DataFrame:
    """Top exporters by trade value in the latest year of the records, which may
    be a year without exports.  All years are summed in one pass, and the latest
    is picked from the sums."""
    export = F.col("flow_type") == "X"
    yearly = records.groupBy("exporter_country", "exporter_code", F.col("year").alias("data_year")).agg(
        F.round(F.sum(F.when(export, F.col("trade_value_usd"))) / 1e9, 3).alias("export_value_usd_bn"),
        F.sum(F.when(export, F.col("quantity_units"))).alias("total_units"),
        F.coalesce(F.bool_or(export), F.lit(False)).alias("exports"))
    latest = F.max("data_year").over(Window.partitionBy())
    grouped = yearly.withColumn("latest", latest).where((F.col("data_year") == F.col("latest")) & F.col("exports"))
    order = Window.orderBy(F.col("export_value_usd_bn").desc_nulls_last(), F.col("exporter_country").asc_nulls_last(),
                           F.col("exporter_code").asc_nulls_last())
    ranked = grouped.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("exporter_country", "exporter_code", "export_value_usd_bn",
                         F.col("total_units").cast("long"), F.col("rank").cast("int"), "data_year")
