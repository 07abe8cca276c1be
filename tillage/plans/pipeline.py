"""The layered refresh pipelines and file exports.

bronze: every raw table landed unchanged with lineage columns.
silver: the cleaned tables rebuilt from bronze, then the silver gate.
gold:   the KPI tables rebuilt from silver, then the gold gate.

Every write replaces its table, so a rerun on the same input gives the same
rows.  Tables are checked while they are written; a layer's gate raises after all
its writes if any check failed.  Layer tables live under the lake root
(``tillage.session.lake_dir``).
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.operators import quality
from tillage.plans import forecasts as fc
from tillage.plans import gold
from tillage.plans.jobs import Tables
from tillage.session import checkpoint_dir, lake_dir
from tillage.sources import layers
from tillage.sources.layers import Lake, drop_lineage, lineage_stamp
from tillage.sources.tables import RAW_TABLES, RawTables

COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
BRONZE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])

SILVER_V2 = ("annual_sales_enriched", "season_profile", "brand_ranking", "segment_shares", "production_ratios",
             "trade_flows_enriched", "annual_indices", "land_area_clean", "unified_sales")
GOLD_V2 = ("market_summary", "seasonal_demand", "segment_trend", "price_vs_sales", "top_exporters", "brand_pareto")
SILVER_V1 = ("annual_sales_clean", "monthly_sales_clean", "monthly_estimates", "trade_records_clean",
             "price_index_clean")
GOLD_V1 = ("country_growth", "monthly_profile", "segment_mix", "january_price_vs_units",
           "price_correlation_summary", "latest_top_exporters")


class LayerSource:
    """Tables of one layer read back from the lake without lineage columns."""

    def __init__(self, lake: Lake, layer: str):
        self.lake = lake
        self.layer = layer

    def __getitem__(self, name: str) -> DataFrame:
        return drop_lineage(self.lake.read(self.layer, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("lake", "layer"):
            raise AttributeError(name)
        return self[name]


class SilverTables(Tables):
    """KPI tables computed from the silver tables stored in the lake."""

    def __init__(self, spark: SparkSession, lake: Lake, raw):
        super().__init__(spark, raw=raw)
        self.silver = LayerSource(lake, "silver")

    for _name in SILVER_V2:
        locals()[_name] = functools.cached_property(lambda self, n=_name: self.silver[n])
    del _name


def _lake(spark: SparkSession) -> Lake:
    return Lake(spark, lake_dir(spark))


def _counts(spark: SparkSession, counts: list[tuple]) -> DataFrame:
    return spark.createDataFrame(counts, COUNT_SCHEMA)


# --- bronze ---------------------------------------------------------------------

def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw table in bronze with lineage; report rows and columns.
    A missing raw table is reported with null counts."""
    lake = _lake(spark)
    raw = RawTables(spark, folder)
    run_ts = layers.run_timestamp()
    report = []
    for name in RAW_TABLES:
        if not raw.exists(name):
            report.append((name, None, None))
            continue
        stamped = lineage_stamp(raw[name], "bronze", run_ts, source=name)
        rows = lake.write(stamped, "bronze", name)
        report.append((name, rows, len(stamped.columns)))
    lake.flush_audit()
    return spark.createDataFrame(report, BRONZE_SCHEMA)


# --- silver ---------------------------------------------------------------------

SILVER_MIN_ROWS = 1
SILVER_KEYS = {
    "annual_sales_enriched": ("country_code", "year_start"),
    "season_profile": ("country_code", "month"),
    "brand_ranking": ("market_code",),
    "segment_shares": ("country_code", "year"),
    "production_ratios": ("country_code", "year"),
    "trade_flows_enriched": ("year", "reporter_m49", "flow_code", "partner_m49"),
    "annual_indices": ("series_id", "year"),
    "land_area_clean": ("m49_code", "year"),
    "unified_sales": ("year", "country_code", "data_type", "hp_category"),
}


# Key columns copied from raw input, which may be null there: their nulls are
# reported as warnings.  Keys the cleaning itself derives must never be null.
INPUT_KEYS = ("country_code", "market_code", "reporter_iso2")
# Years read from labels, which may be unreadable in raw input.
LABEL_KEYS = (("annual_sales_enriched", "year_start"), ("unified_sales", "year"), ("market_summary", "year"),
              ("seasonal_demand", "year_start"))


def _key_checks(name: str, keys: tuple[str, ...]) -> list[quality.Check]:
    copied = [c for c in keys if c in INPUT_KEYS or (name, c) in LABEL_KEYS]
    derived = [c for c in keys if c not in copied]
    return [quality.not_null(name, derived), quality.not_null(name, copied, warn_only=True)]


def _report(spark: SparkSession, tables, checks: dict[str, list[quality.Check]]) -> DataFrame:
    """The report of all tables, each read once."""
    return quality.dq_report([quality.checked(tables.get(n), n, own, spark) for n, own in checks.items()])


def silver_checks() -> dict[str, list[quality.Check]]:
    """Row minimums, key nulls, value ranges and share sums of the silver tables."""
    checks = {n: [quality.min_rows(n, SILVER_MIN_ROWS), *_key_checks(n, SILVER_KEYS[n])] for n in SILVER_V2}
    checks["annual_sales_enriched"].append(quality.value_range("annual_sales_enriched", "total_units_sold", 0, lo_strict=True))
    checks["season_profile"] += [
        quality.value_range("season_profile", "avg_share_pct", 0, 100),
        quality.sums_to("season_profile", "avg_share_pct", ["country_code"], 100.0, 0.5, warn_only=True)]
    checks["brand_ranking"] += [
        quality.value_range("brand_ranking", "market_share_2023_pct_norm", 0, 100),
        quality.sums_to("brand_ranking", "market_share_2023_pct_norm", ["market_code"], 100.0, 1.0)]
    return checks


def silver_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The silver gate over the cleaned tables built from raw input: its report,
    or an error once all checks have run if any of them failed."""
    t = Tables(spark, folder)
    return quality.gated(spark, _report(spark, {n: getattr(t, n) for n in SILVER_V2}, silver_checks()), "silver gate")


def silver_refresh_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, then the nine silver tables from bronze, then the silver gate."""
    lake = _lake(spark)
    bronze_ingest(spark, folder)
    t = Tables(spark, raw=LayerSource(lake, "bronze"))
    run_ts = layers.run_timestamp()
    counts = [(name, lake.write(lineage_stamp(getattr(t, name), "silver", run_ts), "silver", name, checks=checks))
              for name, checks in silver_checks().items()]
    lake.flush_audit()
    quality.enforce_gate(lake.report, "silver gate")
    return _counts(spark, counts)


# --- gold ---------------------------------------------------------------------

GOLD_KEYS = {
    "market_summary": ("year", "country_code", "units_sold", "global_units"),
    "seasonal_demand": ("country_code", "year_start", "fiscal_month"),
    "segment_trend": ("country_code", "year", "hp_category"),
    "price_vs_sales": ("country_code", "year"),
    "top_exporters": ("summary_type", "reporter_iso2", "export_rank"),
    "brand_pareto": ("market_code", "brand_tier"),
}


def gold_checks() -> dict[str, list[quality.Check]]:
    """Row minimums, key nulls, ranges and two warn-only reconciliations of the KPI tables."""
    checks = {n: [quality.min_rows(n, 1), *_key_checks(n, GOLD_KEYS[n])] for n in GOLD_V2}
    checks["market_summary"] += [
        quality.value_range("market_summary", "units_sold", 0, lo_strict=True),
        quality.value_range("market_summary", "country_share_pct", 0, 100), gold.world_total_check()]
    checks["top_exporters"] += [quality.value_range("top_exporters", "value_share_pct", 0, 100), gold.exporter_grain_check()]
    return checks


def gold_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gold gate over the KPI tables built from raw input: its report, or an
    error once all checks have run if any of them failed."""
    t = Tables(spark, folder)
    return quality.gated(spark, _report(spark, {n: getattr(t, n) for n in GOLD_V2}, gold_checks()), "gold gate")


def gold_refresh_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Silver refresh, then the six KPI tables from silver, the gold gate and
    the headline KPIs."""
    lake = _lake(spark)
    silver_refresh_v2(spark, folder)
    t = SilverTables(spark, lake, raw=LayerSource(lake, "bronze"))
    run_ts = layers.run_timestamp()
    counts = [(name, lake.write(lineage_stamp(getattr(t, name), "gold", run_ts), "gold", name, checks=checks))
              for name, checks in gold_checks().items()]
    lake.flush_audit()
    quality.enforce_gate(lake.report, "gold gate")
    written, profile = LayerSource(lake, "gold"), LayerSource(lake, "silver").season_profile
    for row in gold.headline_kpis(written.market_summary, profile, written.top_exporters).collect():
        print(f"{row['kpi']:<20} {row['label']!s:<24} {row['value']}")
    return _counts(spark, counts)


# --- first generation -------------------------------------------------------------

def silver_refresh_v1(spark: SparkSession, folder: str) -> DataFrame:
    """The five first-generation cleaned tables from raw sales and payloads."""
    lake = _lake(spark)
    t = Tables(spark, folder)
    counts = [(n, lake.write(getattr(t, n), "silver_v1", n)) for n in SILVER_V1]
    lake.flush_audit()
    return _counts(spark, counts)


class SilverV1Tables(Tables):
    def __init__(self, spark: SparkSession, lake: Lake, folder: str):
        super().__init__(spark, folder)
        self.silver_v1 = LayerSource(lake, "silver_v1")

    for _name in SILVER_V1:
        locals()[_name] = functools.cached_property(lambda self, n=_name: self.silver_v1[n])
    del _name


def gold_refresh_v1(spark: SparkSession, folder: str) -> DataFrame:
    """The six first-generation KPI tables from the first-generation cleaned tables."""
    lake = _lake(spark)
    silver_refresh_v1(spark, folder)
    t = SilverV1Tables(spark, lake, folder)
    counts = [(n, lake.write(getattr(t, n), "gold_v1", n)) for n in GOLD_V1]
    lake.flush_audit()
    return _counts(spark, counts)


# --- inventory and audit ------------------------------------------------------------

MISSING_EXAMPLE = "value_chain"


def layer_inventory(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Rows and columns of each named raw table; missing ones are reported."""
    raw = RawTables(spark, folder)
    names = list(names) if names is not None else list(RAW_TABLES) + [MISSING_EXAMPLE]
    return layers.table_inventory(spark, [(n, raw[n] if raw.exists(n) else None) for n in names])


def write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Last write per layer table after a bronze and silver refresh."""
    silver_refresh_v2(spark, folder)
    return layers.write_audit(_lake(spark).audit())


# --- exports --------------------------------------------------------------------------

# Header of the delimited brand export: readable names with spaces and
# parentheses, unlike the schema's column names.
BRAND_EXPORT_HEADER = ("Market Code", "Brand", "Parent Company", "Country of Origin", "Market Share 2023 (%)",
                       "HP Range Focus", "Key Models", "Notes")
BRAND_SCHEMA = T.StructType([
    T.StructField("market_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("parent_company", T.StringType()),
    T.StructField("country_of_origin", T.StringType()),
    T.StructField("market_share_2023_pct", T.DoubleType()),
    T.StructField("hp_range_focus", T.StringType()),
    T.StructField("key_models", T.StringType()),
    T.StructField("notes", T.StringType()),
])


def _export_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(lake_dir(spark), "exports", name)


def write_delimited(df: DataFrame, path: str, header: tuple[str, ...]) -> None:
    """Comma-delimited UTF-8 text with a header row, quotes doubled, white
    space kept, nulls as empty unquoted fields."""
    renamed = df.toDF(*header)
    (renamed.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by ``write_delimited`` back by position through ``schema``.

    An empty unquoted field is null and a quoted empty field ``""`` is the
    empty string; the null marker is set to NUL so that the reader does not
    also turn quoted empty fields into nulls.
    """
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("nullValue", "\u0000")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").csv(path))


def csv_typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Brand shares written as delimited text with a readable header, read
    back through the declared schema by position."""
    path = _export_dir(spark, "brand_shares_csv")
    write_delimited(RawTables(spark, folder).brand_shares.select(*BRAND_SCHEMA.fieldNames()), path,
                    BRAND_EXPORT_HEADER)
    return read_delimited(spark, path, BRAND_SCHEMA)


def gold_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """The market summary without lineage as JSON lines, read back."""
    summary = Tables(spark, folder).market_summary
    path = _export_dir(spark, "market_summary_json")
    layers.json_export(summary, path)
    return layers.json_read(spark, path, drop_lineage(summary).schema)


TOTALS_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("year_start", T.IntegerType()),
    T.StructField("forecast_units", T.LongType()),
])


def forecast_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Total and segment forecasts as CSV with headers; totals read back."""
    t = Tables(spark, folder)
    totals = fc.linear_trend_forecast(t.dated_sales).select(
        "country_code", "year_start", F.col("forecast").cast("long").alias("forecast_units"))
    segments = fc.weighted_mix_forecast(t.dated_sales, t.segment_shares)
    totals_path = _export_dir(spark, "forecast_totals_csv")
    layers.csv_export(totals, totals_path)
    layers.csv_export(segments, _export_dir(spark, "forecast_segments_csv"))
    return layers.csv_scan_typed(spark, totals_path, TOTALS_SCHEMA)


def forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every country's annual demand with all models, backtest,
    band, split into segments, add regional headroom, and export CSV.
    Returns the banded forecasts of every model."""
    t = Tables(spark, folder)
    checkpoint_dir(spark)
    products = fc.forecast_run(t.dated_sales, t.segment_shares, t.raw.annual_sales, t.raw.state_land,
                               materialise=lambda df: df.checkpoint(eager=True))
    forecasts = products["forecasts"].checkpoint(eager=True)
    layers.csv_export(fc.preferred_totals(forecasts), _export_dir(spark, "forecast_run_totals_csv"))
    layers.csv_export(products["backtest"], _export_dir(spark, "forecast_run_backtest_csv"))
    layers.csv_export(products["segments"], _export_dir(spark, "forecast_run_segments_csv"))
    layers.csv_export(products["headroom"], _export_dir(spark, "forecast_run_headroom_csv"))
    return forecasts
