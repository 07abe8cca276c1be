"""Runnable jobs: each takes a session and the folder of raw tables and
returns the result DataFrame of one report, table or check.

``Tables`` wires the cleaned and KPI tables lazily on top of the raw scans,
so a job builds only the plans it needs and shares common sub-plans.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.operators import quality
from tillage.plans import forecasts as fc
from tillage.plans import gold, insights, outlook, reports, silver, upkeep
from tillage.sources import payloads
from tillage.session import checkpoint_dir, lake_dir
from tillage.sources.layers import Lake
from tillage.sources.tables import RawTables


class Tables:
    """Cleaned and KPI tables derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None, raw=None):
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, folder)

    # silver, second generation
    @functools.cached_property
    def annual_sales_enriched(self) -> DataFrame:
        return silver.annual_sales_enriched(self.raw.annual_sales)

    @functools.cached_property
    def dated_sales(self) -> DataFrame:
        return silver.dated_sales(self.annual_sales_enriched)

    @functools.cached_property
    def season_profile(self) -> DataFrame:
        return silver.season_profile(self.raw.season_weights)

    @functools.cached_property
    def brand_ranking(self) -> DataFrame:
        return silver.brand_ranking(self.raw.brand_shares, self.raw.country_codes)

    @functools.cached_property
    def monthly_sales_clean(self) -> DataFrame:
        return silver.monthly_sales_clean(self.raw.dealer_sales)

    @functools.cached_property
    def segment_shares(self) -> DataFrame:
        return silver.segment_shares(self.monthly_sales_clean)

    @functools.cached_property
    def production_ratios(self) -> DataFrame:
        return silver.production_ratios(self.raw.production, self.raw.country_codes)

    @functools.cached_property
    def trade_flows_enriched(self) -> DataFrame:
        return silver.trade_flows_enriched(self.raw.trade_flows, self.raw.country_codes)

    @functools.cached_property
    def annual_indices(self) -> DataFrame:
        return silver.annual_indices(self.raw.index_observations, self.raw.index_series)

    @functools.cached_property
    def land_area_clean(self) -> DataFrame:
        return silver.land_area_clean(self.raw.land_use, self.raw.country_codes)

    @functools.cached_property
    def unified_sales(self) -> DataFrame:
        return silver.unified_sales(self.annual_sales_enriched, self.segment_shares, self.raw.production,
                                    self.raw.country_codes)

    # silver, first generation
    @functools.cached_property
    def annual_sales_clean(self) -> DataFrame:
        return silver.annual_sales_clean(self.raw.annual_sales)

    @functools.cached_property
    def monthly_estimates(self) -> DataFrame:
        return silver.monthly_estimates(self.annual_sales_clean, self.raw.season_weights)

    @functools.cached_property
    def trade_records(self) -> DataFrame:
        return payloads.trade_payload_ingest(self.raw.trade_payloads)

    @functools.cached_property
    def trade_records_clean(self) -> DataFrame:
        return silver.trade_records_clean(self.trade_records)

    @functools.cached_property
    def series_observations(self) -> DataFrame:
        return payloads.series_payload_ingest(self.raw.series_payloads, self.raw.index_series)

    @functools.cached_property
    def price_index_clean(self) -> DataFrame:
        return silver.price_index_clean(self.series_observations)

    @functools.cached_property
    def monthly_series_densify(self) -> DataFrame:
        return silver.monthly_series_densify(self.monthly_sales_clean)

    # gold, second generation
    @functools.cached_property
    def market_summary(self) -> DataFrame:
        return gold.market_summary(self.unified_sales)

    @functools.cached_property
    def seasonal_demand(self) -> DataFrame:
        return gold.seasonal_demand(self.annual_sales_enriched, self.season_profile)

    @functools.cached_property
    def segment_trend(self) -> DataFrame:
        return gold.segment_trend(self.segment_shares)

    @functools.cached_property
    def price_vs_sales(self) -> DataFrame:
        return gold.price_vs_sales(self.annual_sales_enriched, self.annual_indices)

    @functools.cached_property
    def top_exporters(self) -> DataFrame:
        return gold.top_exporters(self.trade_flows_enriched)

    @functools.cached_property
    def brand_pareto(self) -> DataFrame:
        return gold.brand_pareto(self.brand_ranking)

    # gold, first generation
    @functools.cached_property
    def country_growth(self) -> DataFrame:
        return gold.country_growth(self.annual_sales_clean, self.monthly_sales_clean)

    @functools.cached_property
    def monthly_profile(self) -> DataFrame:
        return gold.monthly_profile(self.monthly_estimates)

    @functools.cached_property
    def segment_mix(self) -> DataFrame:
        return gold.segment_mix(self.monthly_sales_clean)

    @functools.cached_property
    def january_price_vs_units(self) -> DataFrame:
        return gold.january_price_vs_units(self.price_index_clean, self.raw.index_series, self.monthly_sales_clean)

    @functools.cached_property
    def price_correlation_summary(self) -> DataFrame:
        return gold.price_correlation_summary(self.january_price_vs_units)

    @functools.cached_property
    def latest_top_exporters(self) -> DataFrame:
        return gold.latest_top_exporters(self.trade_records_clean)


def _job(build):
    """Wrap ``build(tables) -> DataFrame`` as a ``(spark, folder)`` job."""
    @functools.wraps(build)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return build(Tables(spark, folder))
    return run


# --- cleaned tables ----------------------------------------------------------------

annual_sales_enriched = _job(lambda t: t.annual_sales_enriched)


def season_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profile per market; warns if a market's shares miss 100 by 0.5."""
    profile = Tables(spark, folder).season_profile
    gold.warn_on(quality.checked(profile, "season_profile", [quality.sums_to(
        "season_profile", "avg_share_pct", ["country_code"], 100.0, 0.5, warn_only=True)]), "season_profile")
    return profile


def brand_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Brands ranked per market; warns if a market's normalised shares miss 100 by 1."""
    ranking = Tables(spark, folder).brand_ranking
    gold.warn_on(quality.checked(ranking, "brand_ranking", [quality.sums_to(
        "brand_ranking", "market_share_2023_pct_norm", ["market_code"], 100.0, 1.0, warn_only=True)]), "brand_ranking")
    return ranking


segment_shares = _job(lambda t: t.segment_shares)
production_ratios = _job(lambda t: t.production_ratios)
trade_flows_enriched = _job(lambda t: t.trade_flows_enriched)
annual_indices = _job(lambda t: t.annual_indices)
land_area_clean = _job(lambda t: t.land_area_clean)
unified_sales = _job(lambda t: t.unified_sales)
monthly_sales_clean = _job(lambda t: t.monthly_sales_clean)
annual_sales_clean = _job(lambda t: t.annual_sales_clean)
monthly_estimates = _job(lambda t: t.monthly_estimates)
trade_records_clean = _job(lambda t: t.trade_records_clean)
price_index_clean = _job(lambda t: t.price_index_clean)
monthly_series_densify = _job(lambda t: t.monthly_series_densify)


def _landed(spark: SparkSession, responses: DataFrame, records: DataFrame, name: str) -> DataFrame:
    """Write flattened records to bronze and the payloads that gave none to a
    table beside them, ``<name>_failed``; the records as read back.  Bodies are
    parsed once: a payload failed if no landed record has its id."""
    lake = Lake(spark, lake_dir(spark))
    lake.write(records, "bronze", name)
    landed = lake.read("bronze", name)
    lake.write(responses.select("payload_id").join(landed.select("payload_id").distinct(), "payload_id", "left_anti"),
               "bronze", f"{name}_failed")
    lake.flush_audit()
    return landed


def trade_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the records of all trade responses, and the ids of those without any."""
    t = Tables(spark, folder)
    return _landed(spark, t.raw.trade_payloads, t.trade_records, "trade_records")


def series_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the observations of all series responses, and the ids of those without any."""
    t = Tables(spark, folder)
    return _landed(spark, t.raw.series_payloads, t.series_observations, "series_observations")


annual_point_sample = _job(lambda t: silver.annual_point_sample(t.raw.index_observations, t.raw.index_series))


# --- KPI tables --------------------------------------------------------------------

def _materialised(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute a small result once into the shared checkpoint folder, so a
    check and the caller both read it instead of recomputing its lineage."""
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship KPI table; also runs the warn-only World reconciliation."""
    summary = _materialised(spark, Tables(spark, folder).market_summary)
    gold.warn_on(gold.world_total_reconcile(summary), "world_total_reconcile")
    return summary


def top_exporters(spark: SparkSession, folder: str) -> DataFrame:
    """Exporter ranking; also runs the warn-only grain reconciliation."""
    exporters = _materialised(spark, Tables(spark, folder).top_exporters)
    gold.warn_on(gold.exporter_grain_reconcile(exporters), "exporter_grain_reconcile")
    return exporters


yearly_top_exporters = _job(lambda t: gold.yearly_top_exporters(t.top_exporters))
seasonal_demand = _job(lambda t: t.seasonal_demand)
segment_trend = _job(lambda t: t.segment_trend)
price_vs_sales = _job(lambda t: t.price_vs_sales)
brand_pareto = _job(lambda t: t.brand_pareto)
headline_kpis = _job(lambda t: gold.headline_kpis(t.market_summary, t.season_profile, t.top_exporters))
country_growth = _job(lambda t: t.country_growth)
monthly_profile = _job(lambda t: t.monthly_profile)
segment_mix = _job(lambda t: t.segment_mix)
january_price_vs_units = _job(lambda t: t.january_price_vs_units)
price_correlation_summary = _job(lambda t: t.price_correlation_summary)
latest_top_exporters = _job(lambda t: t.latest_top_exporters)

# --- measures and reports -------------------------------------------------------------

market_measures = _job(lambda t: insights.market_measures(t.market_summary))
seasonality_measures = _job(lambda t: insights.seasonality_measures(t.monthly_profile))
segment_measures = _job(lambda t: insights.segment_measures(t.segment_trend))
price_measures = _job(lambda t: insights.price_measures(t.price_vs_sales))
exporter_measures = _job(lambda t: insights.exporter_measures(t.top_exporters))
driver_correlations = _job(lambda t: insights.driver_correlations(t.dated_sales, t.annual_indices))
sales_price_correlations = _job(lambda t: insights.sales_price_correlations(t.price_vs_sales))
mechanisation_correlation = _job(lambda t: insights.mechanisation_correlation(
    t.land_area_clean, t.dated_sales, t.raw.country_codes))
coverage_profile = _job(lambda t: insights.coverage_profile(t.unified_sales))
trade_profile = _job(lambda t: insights.trade_profile(t.raw.trade_flows))
season_group_summary = _job(lambda t: insights.season_group_summary(t.seasonal_demand))
dominant_frequency = _job(lambda t: insights.dominant_frequency(t.segment_shares))
origin_split = _job(lambda t: insights.origin_split(t.brand_ranking))
market_slice_latest = _job(lambda t: insights.market_slice_latest(t.market_summary))

leading_drivers = _job(lambda t: insights.leading_drivers(
    t.annual_sales_enriched, t.raw.index_observations, t.raw.index_series))

trade_mirror_gaps = _job(lambda t: reports.trade_mirror_gaps(t.trade_flows_enriched))
export_reach = _job(lambda t: reports.export_reach(t.trade_flows_enriched))
dealer_coverage = _job(lambda t: reports.dealer_coverage(t.annual_sales_clean, t.monthly_sales_clean))
brand_share_trend = _job(lambda t: reports.brand_share_trend(t.monthly_sales_clean, t.raw.brand_shares))
leading_states = _job(lambda t: reports.leading_states(t.annual_sales_clean, t.monthly_sales_clean))
market_seasonality_report = _job(lambda t: reports.market_seasonality_report(t.country_growth, t.monthly_estimates))

# --- checks --------------------------------------------------------------------------

world_total_reconcile = _job(lambda t: gold.world_total_reconcile(t.market_summary))
exporter_grain_reconcile = _job(lambda t: gold.exporter_grain_reconcile(t.top_exporters))
key_null_checks = _job(lambda t: quality.key_null_checks(
    {n: t.raw[n] for n in ("dealer_sales", "trade_flows", "annual_sales")}))
value_range_checks = _job(lambda t: quality.value_range_checks(
    {n: t.raw[n] for n in ("dealer_sales", "annual_sales", "season_weights", "brand_shares")}))
share_sum_checks = _job(lambda t: quality.share_sum_checks(t.raw.season_weights, t.raw.brand_shares))

# --- forecasts -----------------------------------------------------------------------

linear_trend_forecast = _job(lambda t: fc.linear_trend_forecast(t.dated_sales))
quadratic_trend_forecast = _job(lambda t: fc.quadratic_trend_forecast(t.dated_sales))
holt_fixed_forecast = _job(lambda t: fc.holt_fixed_forecast(t.dated_sales))
flat_growth_forecast = _job(lambda t: fc.flat_growth_forecast(t.dated_sales))
holdout_mape = _job(lambda t: fc.holdout_mape(t.dated_sales))
forecast_bands = _job(lambda t: fc.forecast_bands(t.dated_sales))
forecast_scenarios = _job(lambda t: fc.forecast_scenarios(t.dated_sales))
drift_forecast = _job(lambda t: fc.drift_forecast(t.dated_sales))
growth_rate_forecast = _job(lambda t: fc.growth_rate_forecast(t.dated_sales))
trend_table = _job(lambda t: fc.trend_table(t.dated_sales))
weighted_mix_forecast = _job(lambda t: fc.weighted_mix_forecast(t.dated_sales, t.segment_shares))
fixed_mix_forecast = _job(lambda t: fc.fixed_mix_forecast(t.dated_sales, t.segment_shares))
demand_forecast_backtest = _job(lambda t: fc.demand_forecast_backtest(t.monthly_series_densify))
dealer_trend_forecast = _job(lambda t: fc.dealer_trend_forecast(t.monthly_sales_clean))
regional_headroom = _job(lambda t: fc.regional_headroom(t.raw.annual_sales, t.raw.state_land))
holt_forecast = _job(lambda t: fc.holt_forecast(t.dated_sales))
arima_forecast = _job(lambda t: fc.arima_forecast(t.dated_sales))
auto_arima_order = _job(lambda t: fc.auto_arima_order(t.dated_sales))
adf_stationarity = _job(lambda t: fc.adf_stationarity(t.dated_sales))
ensemble_forecast = _job(lambda t: fc.ensemble_forecast(t.dated_sales))

rolling_forecast_bands = _job(lambda t: outlook.rolling_forecast_bands(t.dated_sales))
reconciled_forecasts = _job(lambda t: outlook.reconciled_forecasts(t.dated_sales, t.segment_shares))
missing_year_estimates = _job(lambda t: outlook.missing_year_estimates(t.dated_sales))
late_report_nowcast = _job(lambda t: outlook.late_report_nowcast(t.raw.dealer_sales))
seasonally_adjusted_demand = _job(lambda t: outlook.seasonally_adjusted_demand(t.monthly_series_densify))

# --- stored tables -------------------------------------------------------------------


def trade_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The trade table by year, built from early releases and refreshed with later ones."""
    raw = RawTables(spark, folder)
    return upkeep.trade_table_refresh(Lake(spark, lake_dir(spark)), raw.trade_flows, raw.country_codes)


def trade_flow_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions of declared trade by country and year; stores the settled flows."""
    return upkeep.trade_flow_revisions(Lake(spark, lake_dir(spark)), RawTables(spark, folder).trade_flows)


def active_dealers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different dealers per country and span of years, from stored yearly summaries."""
    lake = Lake(spark, lake_dir(spark))
    upkeep.store_dealer_summaries(lake, RawTables(spark, folder).dealer_sales)
    return upkeep.active_dealers_by_period(lake)


def failed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload ids of both landed APIs that gave no rows."""
    raw = RawTables(spark, folder)
    trade = payloads.failed_trade_payloads(raw.trade_payloads).select(F.lit("trade").alias("api"), "payload_id")
    series = payloads.failed_series_payloads(raw.series_payloads).select(F.lit("series").alias("api"), "payload_id")
    return trade.unionByName(series)
