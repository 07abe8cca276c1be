"""Cleaned (silver) tables of the layered pipeline.

Each function takes raw or already-cleaned DataFrames and returns one
cleaned table.  Repeated rows are resolved with aggregations (partial,
map-side combine before the shuffle) instead of sorts, and small
dimensions are joined without hints so adaptive execution can broadcast
them after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.columns import (
    calendar_month_of_fiscal,
    clean_fiscal_label,
    dominant_label,
    fiscal_year_label,
    fiscal_year_parse,
    growth_pct,
    guarded_ratio,
    marker_flag,
    month_name,
    range_bounds,
    season_bucket,
)
from tillage.operators.series import centered_average, period_growth, rank_within, running_total

NATIONAL_STATE = "total"
# The vehicle type whose registrations the tables count.
MACHINE = "tractor"

# Canonical horsepower bands of dealer reports, keyed by the band text with
# all white space removed and upper-cased.
HP_BANDS = {
    "<20HP": "<20 HP",
    "21-30HP": "21-30 HP",
    "31-40HP": "31-40 HP",
    "41-50HP": "41-50 HP",
    ">50HP": ">50 HP",
}
# Segment groups of the bands: up to 30 HP, 31 to 50 HP, above 50 HP.
SEGMENTS = (
    ("<=30HP", ("<20 HP", "21-30 HP")),
    ("31-50HP", ("31-40 HP", "41-50 HP")),
    (">50HP", (">50 HP",)),
)
SEGMENT_COLUMNS = (("<=30HP", "under_30hp_units"), ("31-50HP", "hp31_to_50_units"), (">50HP", "over_50hp_units"))
# Notes that mark a figure as provisional (case-sensitive).
PROVISIONAL_MARKERS = ("Provisional", "provisional")


def _trim_fold(c: str):
    return F.lower(F.trim(F.col(c)))


def country_names(country_codes: DataFrame) -> DataFrame:
    """One name per two-letter code (the EU aggregate has two numeric codes)."""
    return (country_codes.where(F.col("iso2_code").isNotNull())
            .groupBy("iso2_code").agg(F.min("country_name").alias("country_name")))


# --- national annual sales ---------------------------------------------------

def annual_sales_enriched(annual_sales: DataFrame) -> DataFrame:
    """National registrations per country and fiscal year with growth, a centred
    three-year average and the provisional flag.  Rows whose label gives no year
    keep their units, but have no place in the series: no growth, no average."""
    label = clean_fiscal_label("fiscal_year")
    national = (
        annual_sales.distinct()
        .where((_trim_fold("state") == NATIONAL_STATE) & (_trim_fold("vehicle_type") == MACHINE))
        .select(
            "country_code",
            label.alias("fiscal_year"),
            fiscal_year_parse(label).alias("year_start"),
            (F.col("value").cast("long") * 1000).alias("units"),
            marker_flag("notes", PROVISIONAL_MARKERS).alias("prov"),
            "source",
        )
    )
    per_year = national.groupBy("country_code", "fiscal_year", "year_start").agg(
        F.sum("units").alias("total_units_sold"),
        F.max("prov").alias("is_provisional"),
        F.min("source").alias("source"),
    )
    out = per_year.withColumns({
        "year_end": F.col("year_start") + 1,
        "calendar_year": F.col("year_start") + 1,
    })
    out = out.withColumn("_dated", F.col("year_start").isNotNull())
    series = ["country_code", "_dated"]
    out = period_growth(out, series, "year_start", "total_units_sold", "yoy_growth_pct")
    out = centered_average(out, series, "year_start", "total_units_sold", "rolling_avg_3yr")
    return out.select(
        "country_code", "fiscal_year", "year_start", "year_end", "calendar_year", "total_units_sold",
        *[F.when(F.col("_dated"), F.col(c)).alias(c) for c in ("yoy_growth_pct", "rolling_avg_3yr")],
        "is_provisional", "source",
    )


def dated_sales(enriched: DataFrame) -> DataFrame:
    """The enriched rows with a known year, which tables by year are built from."""
    return enriched.where(F.col("year_start").isNotNull())


# --- seasonality -------------------------------------------------------------

def season_profile(season_weights: DataFrame) -> DataFrame:
    """Each market's fiscal-month weights with calendar month, running share
    and demand season."""
    cal = calendar_month_of_fiscal("month")
    return season_weights.select(
        "country_code",
        "month",
        cal.alias("calendar_month"),
        "month_name",
        "avg_share_pct",
        running_total("avg_share_pct", ["country_code"], [F.col("month")]).alias("cumulative_share_pct"),
        "season_label",
        season_bucket(cal, "demand").alias("season_group"),
        "notes",
    )


# --- brands ------------------------------------------------------------------

def brand_ranking(brand_shares: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Brands ranked by 2023 share within each market, shares normalised to
    100, horsepower range parsed, domestic brands flagged."""
    brands = brand_shares.distinct()
    market_total = F.sum("market_share_2023_pct").over(Window.partitionBy("market_code"))
    lo, hi = range_bounds("hp_range_focus")
    names = (country_codes.select(F.col("iso2_code").alias("_iso"), F.col("country_name").alias("_origin"))
             .where(F.col("_iso").isNotNull() & F.col("_origin").isNotNull()).distinct()
             .withColumn("_home", F.lit(True)))
    flagged = brands.join(
        names,
        (brands.market_code == names._iso) & (brands.country_of_origin == names._origin),
        "left",
    )
    return flagged.select(
        "market_code", "brand", "parent_company", "country_of_origin", "market_share_2023_pct",
        "hp_range_focus", "key_models", "notes",
        rank_within(["market_code"], "market_share_2023_pct").alias("market_share_rank"),
        F.round(F.try_divide(F.col("market_share_2023_pct"), market_total) * 100.0, 2)
        .alias("market_share_2023_pct_norm"),
        lo.alias("hp_min"),
        hi.alias("hp_max"),
        F.when(F.col("country_of_origin").isNotNull(), F.coalesce(F.col("_home"), F.lit(False)))
        .alias("is_domestic_brand"),
    )


# --- dealer reports ----------------------------------------------------------

def canonical_hp(col: str = "hp_category"):
    squeezed = F.upper(F.regexp_replace(F.col(col), "\\s", ""))
    mapping = F.create_map(*[F.lit(x) for kv in HP_BANDS.items() for x in kv])
    return F.coalesce(mapping[squeezed], F.trim(F.col(col)))


def clean_dealer_reports(dealer_sales: DataFrame) -> DataFrame:
    """Dealer report lines with canonical band and drive text (no dedupe)."""
    return dealer_sales.withColumns({
        "hp_category": canonical_hp(),
        "drive_type": F.upper(F.trim(F.col("drive_type"))),
        "state": F.trim(F.col("state")),
    })


MONTHLY_KEY = ("dealer_id", "year", "month", "hp_category", "drive_type", "brand")
MONTHLY_COLUMNS = ("dealer_id", "country_code", "state", "year", "month", "date", "hp_category",
                   "drive_type", "brand", "units_sold")


def latest_report_per_key(reports: DataFrame) -> DataFrame:
    """Resolve resubmissions: per monthly key the latest ``reported_at`` wins,
    ties to the larger ``report_id``.  A hash aggregate with a partial
    (map-side) step, so a hot dealer is combined before the shuffle."""
    winner = F.max_by(
        F.struct("country_code", "state", "units_sold", "reported_at", "report_id"),
        F.struct("reported_at", "report_id"),
    )
    return (reports.groupBy(*MONTHLY_KEY).agg(winner.alias("_w"))
            .select(*MONTHLY_KEY, "_w.*"))


def monthly_sales_clean(dealer_sales: DataFrame) -> DataFrame:
    """Cleaned monthly dealer sales, one row per dealer, month, band, drive and brand."""
    resolved = latest_report_per_key(clean_dealer_reports(dealer_sales))
    return resolved.withColumn("date", F.make_date("year", "month", F.lit(1))).select(*MONTHLY_COLUMNS)


def segment_shares(monthly: DataFrame) -> DataFrame:
    """Yearly dealer sales per country split into horsepower segments."""
    units = F.coalesce(F.col("units_sold").cast("long"), F.lit(0))
    aggs = [F.sum(F.when(F.col("hp_category").isin(*bands), units).otherwise(F.lit(0))).alias(name)
            for (seg, bands), (_, name) in zip(SEGMENTS, SEGMENT_COLUMNS)]
    aggs.append(F.sum(F.when(F.col("drive_type") == "4WD", units).otherwise(F.lit(0))).alias("hp_4wd_units"))
    yearly = monthly.groupBy("country_code", "year").agg(*aggs)
    total = F.col("under_30hp_units") + F.col("hp31_to_50_units") + F.col("over_50hp_units")
    yearly = yearly.withColumn("total_units", total)
    shares = {
        f"{name[:-len('_units')]}_share_pct": F.round(guarded_share(name), 1)
        for _, name in SEGMENT_COLUMNS
    }
    out = yearly.withColumns(shares)
    out = period_growth(out, ["country_code"], "year", "total_units", "yoy_growth_pct")
    out = out.withColumn("dominant_segment", dominant_label(list(SEGMENT_COLUMNS)))
    return out.select(
        "country_code", "year", "under_30hp_units", "hp31_to_50_units", "over_50hp_units", "hp_4wd_units",
        "total_units", "under_30hp_share_pct", "hp31_to_50_share_pct", "over_50hp_share_pct",
        "yoy_growth_pct", "dominant_segment",
    )


def guarded_share(part: str, total: str = "total_units"):
    return F.when(F.col(total) != 0, F.col(part).cast("double") / F.col(total) * 100.0)


# --- production --------------------------------------------------------------

# Columns of the raw table: units produced and exported.
PRODUCED, EXPORTED = "tractors_produced_units", "tractors_exported_units"


def production_ratios(production: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Production per country and year with export intensity, domestic
    retention (percent of production, 1 dp) and the production rank per year."""
    names = country_names(country_codes)
    rows = production.distinct().join(names, production.country_code == names.iso2_code, "left")
    return rows.select(
        F.coalesce(F.col("country_name"), F.initcap(F.trim(F.col("country")))).alias("country_name"),
        production.country_code,
        "year",
        F.col(PRODUCED).alias("units_produced"),
        F.col(EXPORTED).alias("units_exported"),
        "domestic_sales_estimate",
        guarded_ratio(EXPORTED, PRODUCED, 100.0, 1).alias("export_intensity_pct"),
        guarded_ratio("domestic_sales_estimate", PRODUCED, 100.0, 1)
        .alias("domestic_retention_pct"),
        rank_within(["year"], PRODUCED).alias("production_rank"),
    )


# --- trade -------------------------------------------------------------------

TRADE_FLOW_KEY = ("year", "reporter_code", "flow_code", "partner_code", "fob_value_usd", "qty")
# Flow codes of the trade statistics: X export, M import.
FLOW_LABELS = {"X": "Export", "M": "Import"}


def trade_flows_enriched(trade_flows: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Trade flows deduplicated on their declared values, with reporter and
    partner names, flow label and unit value.  Of rows that agree on the key,
    the latest published one supplies weight and primary value."""
    survivor = F.max_by(F.struct("net_wgt_kg", "primary_value_usd"), F.struct("released_at", "net_wgt_kg"))
    flows = trade_flows.groupBy(*TRADE_FLOW_KEY).agg(survivor.alias("_s")).select(*TRADE_FLOW_KEY, "_s.*")
    rep = country_codes.select(F.col("m49_code").alias("_rc"), F.col("iso2_code").alias("reporter_iso2"),
                               F.col("country_name").alias("reporter_name"))
    par = country_codes.select(F.col("m49_code").alias("_pc"), F.col("iso2_code").alias("partner_iso2"),
                               F.col("country_name").alias("partner_name"))
    joined = (flows.join(rep, flows.reporter_code == rep._rc, "left")
              .join(par, flows.partner_code == par._pc, "left"))
    labels = F.create_map(*[F.lit(x) for kv in FLOW_LABELS.items() for x in kv])
    return joined.select(
        "year",
        F.col("reporter_code").alias("reporter_m49"),
        "reporter_iso2",
        "reporter_name",
        "flow_code",
        F.coalesce(labels[F.col("flow_code")], F.col("flow_code")).alias("flow_label"),
        F.col("partner_code").alias("partner_m49"),
        "partner_iso2",
        "partner_name",
        F.col("qty").alias("quantity_units"),
        F.col("net_wgt_kg").alias("net_weight_kg"),
        "fob_value_usd",
        "primary_value_usd",
        guarded_ratio("fob_value_usd", "qty", 1.0, 0).alias("usd_per_unit"),
    )


# --- index series ------------------------------------------------------------

SPINE_FIRST, SPINE_LAST = 2000, 2025


def index_values(index_observations: DataFrame) -> DataFrame:
    """Observations with their text value read as a number ('.', empty or
    unreadable text is null); exact repeats count once."""
    return index_observations.distinct().select(
        "series_id", "observation_date", F.trim(F.col("value")).try_cast("double").alias("value"))


def annual_indices(index_observations: DataFrame, index_series: DataFrame, first: int = SPINE_FIRST,
                   last: int = SPINE_LAST) -> DataFrame:
    """Annual means of every observed series on a dense year spine, with the
    change of the rounded means."""
    obs = index_values(index_observations)
    in_range = obs.where((F.col("observation_date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))
                         & (F.col("observation_date") < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1))))
    means = (in_range.groupBy("series_id", F.year("observation_date").alias("year"))
             .agg(F.round(F.avg("value"), 2).alias("annual_mean")))
    spine = obs.select("series_id").distinct().select(
        "series_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    dense = spine.join(means, ["series_id", "year"], "left")
    prev = F.lag("annual_mean").over(Window.partitionBy("series_id").orderBy("year"))
    dense = dense.withColumn("yoy_pct", growth_pct(F.col("annual_mean"), prev, 2))
    catalogue = index_series.select("series_id", "category", "country_code")
    return dense.join(catalogue, "series_id", "left").select(
        "series_id", "category", "country_code", "year", "annual_mean", "yoy_pct")


def annual_point_sample(index_observations: DataFrame, index_series: DataFrame, first_year: int = 2000,
                        month: int = 1) -> DataFrame:
    """The observation dated on the first of ``month`` stands for its year."""
    obs = index_values(index_observations)
    picked = obs.where((F.col("observation_date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
                       & (F.month("observation_date") == month) & (F.dayofmonth("observation_date") == 1))
    per_year = picked.groupBy("series_id", F.year("observation_date").alias("year")).agg(
        F.round(F.avg("value"), 2).alias("value"))
    return per_year.join(index_series.select("series_id", "frequency"), "series_id", "left").select(
        "series_id", "frequency", "year", "value")


# --- land --------------------------------------------------------------------

ARABLE_ITEM = "Arable land"
AREA_ELEMENT = "area"


def land_area_clean(land_use: DataFrame, country_codes: DataFrame, since: int = 1990) -> DataFrame:
    """Arable land area per known country and year, thousand and million ha."""
    m49 = F.regexp_replace(F.col("area_code_m49"), "^'", "").try_cast("int")
    rows = land_use.where((_trim_fold("element") == AREA_ELEMENT) & (F.col("item") == ARABLE_ITEM)
                          & (F.col("year") >= since) & F.col("value").isNotNull()).withColumn("_m49", m49)
    codes = country_codes.select(F.col("m49_code"), F.col("country_name"))
    joined = rows.join(codes, rows._m49 == codes.m49_code, "inner")
    return joined.select(
        "country_name", "m49_code", "year",
        F.col("value").alias("arable_land_1000_ha"),
        F.round(F.col("value") / 1000.0, 3).alias("arable_land_mha"),
        "unit", "flag",
    )


# --- unified sales -----------------------------------------------------------

def unified_sales(enriched: DataFrame, segments: DataFrame, production: DataFrame,
                  country_codes: DataFrame) -> DataFrame:
    """National totals, dealer segments and production-based estimates in one
    long table by country, year, data type and segment."""
    national = enriched.select(
        F.col("calendar_year").alias("year"), "country_code", F.lit("annual_total").alias("data_type"),
        F.lit("all").alias("hp_category"), F.col("total_units_sold").alias("units_sold"), "source")
    seg = segments.unpivot(
        ["country_code", "year"],
        [F.col(name).alias(label) for label, name in SEGMENT_COLUMNS],
        "hp_category", "units_sold",
    ).select("year", "country_code", F.lit("hp_segment").alias("data_type"), "hp_category",
             F.col("units_sold").cast("long"), F.lit("dealer_reports").alias("source"))
    covered = national.select("country_code", "year").distinct()
    estimates = (production.where(F.col("domestic_sales_estimate").isNotNull()).distinct()
                 .groupBy("country_code", "year")
                 .agg(F.sum(F.col("domestic_sales_estimate").cast("long")).alias("units_sold"))
                 .join(covered, ["country_code", "year"], "left_anti")
                 .select("year", "country_code", F.lit("production_domestic").alias("data_type"),
                         F.lit("all").alias("hp_category"), "units_sold", F.lit("production").alias("source")))
    parts = national.unionByName(seg).unionByName(estimates)
    names = country_names(country_codes)
    return parts.join(names, parts.country_code == names.iso2_code, "left").select(
        "year", F.col("country_name").alias("country"), "country_code", "data_type", "hp_category",
        "units_sold", "source")


# --- first-generation cleaned tables -------------------------------------------

def annual_sales_clean(annual_sales: DataFrame) -> DataFrame:
    """Registrations by state with start-year calendar year, FY label and units."""
    label = clean_fiscal_label("fiscal_year")
    start = fiscal_year_parse(label)
    return (annual_sales.distinct().where(_trim_fold("vehicle_type") == MACHINE)
            .select(
                "country_code",
                F.trim(F.col("state")).alias("state"),
                start.alias("calendar_year"),
                fiscal_year_label(start).alias("fiscal_year_label"),
                (F.col("value").cast("long") * 1000).alias("units_sold"),
                F.col("value").alias("units_sold_thousands"),
                "notes",
            ))


def national_annual_v1(clean: DataFrame) -> DataFrame:
    """National rows of the first-generation annual table per country and year."""
    return (clean.where(F.lower(F.col("state")) == NATIONAL_STATE)
            .groupBy("country_code", "calendar_year")
            .agg(F.sum("units_sold").alias("units_sold"), F.min("fiscal_year_label").alias("fiscal_year_label")))


def monthly_estimates(clean: DataFrame, season_weights: DataFrame) -> DataFrame:
    """National annual sales split into calendar months by seasonal weights,
    truncated to whole units (the months need not add up to the year)."""
    annual = national_annual_v1(clean)
    weights = season_weights.select(
        "country_code", calendar_month_of_fiscal("month").alias("month_num"), "avg_share_pct")
    joined = annual.join(weights, "country_code", "inner")
    est = (F.col("units_sold").cast("double") * F.col("avg_share_pct") / 100.0).cast("long")
    return joined.select(
        "country_code", "calendar_year", "fiscal_year_label", "month_num",
        month_name("month_num").alias("month_name"),
        season_bucket("month_num", "kharif").alias("season"),
        est.alias("estimated_units"),
        F.col("avg_share_pct").alias("pct_share"),
    )


def trade_records_clean(records: DataFrame) -> DataFrame:
    """Typed, renamed landed trade records with a positive trade value."""
    return records.where(F.col("primary_value") > 0).select(
        "payload_id", "record_index",
        F.col("period").alias("year"),
        F.col("reporter_desc").alias("exporter_country"),
        F.col("reporter_code").alias("exporter_code"),
        F.col("partner_desc").alias("partner_country"),
        F.col("primary_value").alias("trade_value_usd"),
        F.col("net_wgt").alias("net_weight_kg"),
        F.col("qty").alias("quantity_units"),
        F.col("cmd_code").alias("hs_code"),
        F.col("flow_code").alias("flow_type"),
    )


def price_index_clean(observations: DataFrame) -> DataFrame:
    """Numeric, positive landed index observations; for one series and date
    the latest fetch wins, ties to the larger payload id."""
    valued = observations.withColumn("index_val", F.trim(F.col("index_value")).try_cast("double")).where(
        F.col("index_val") > 0)
    winner = F.max_by(F.struct("series_name", "index_val"), F.struct("fetched_at", "payload_id"))
    return (valued.groupBy("series_id", F.col("observation_date").alias("obs_date"))
            .agg(winner.alias("_w"))
            .select("series_id", "_w.series_name", "obs_date", F.year("obs_date").alias("year"),
                    F.month("obs_date").alias("month"), "_w.index_val"))


def monthly_series_densify(monthly: DataFrame) -> DataFrame:
    """Dense monthly demand per country from its first to last month."""
    per_month = (monthly.groupBy("country_code", F.col("date").alias("month_start"))
                 .agg(F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).alias("units")))
    country = Window.partitionBy("country_code")
    # Each observed month also stands for the unobserved ones up to the next.
    until = F.coalesce(F.add_months(F.lead("month_start").over(country.orderBy("month_start")), -1), F.col("month_start"))
    spans = per_month.where(F.col("month_start").isNotNull()).select(
        "country_code", "units", F.col("month_start").alias("seen"), until.alias("until"),
        F.min("month_start").over(country).alias("first"))
    dense = spans.select("*", F.explode(F.sequence("seen", "until", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    observed = F.col("month_start") == F.col("seen")
    return dense.select(
        "country_code", "month_start", (F.months_between("month_start", "first") + 1).cast("int").alias("t"),
        F.when(observed, F.col("units")).otherwise(0).alias("units"), observed.alias("observed"))
