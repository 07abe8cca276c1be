"""Reports that set the cleaned tables against each other: trade partners,
dealer coverage, brands, leading states and the season pattern of each market.

Fact rows are aggregated first; windows then run over what is left, at most one
row per country, year and state, brand or trade partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.columns import format_lakh, format_signed_pct, format_thousands
from tillage.plans.silver import NATIONAL_STATE

# Reporters and partners that stand for groups of countries.
AGGREGATES = ("WLD", "EU")
OTHER_STATES = "others"
FISCAL_FIRST_MONTH = 4


def bilateral(flows: DataFrame) -> DataFrame:
    """Flows between two known countries, without World and EU rows."""
    return flows.where(~F.col("reporter_iso2").isin(*AGGREGATES) & ~F.col("partner_iso2").isin(*AGGREGATES))


def trade_mirror_gaps(flows: DataFrame) -> DataFrame:
    """Exports as declared by the exporter beside the same trade as declared by
    the importer, per year and pair of countries."""
    exported = F.col("flow_code") == "X"
    pairs = bilateral(flows).where(F.col("flow_code").isin("X", "M")).groupBy(
        "year",
        F.when(exported, F.col("reporter_m49")).otherwise(F.col("partner_m49")).alias("exporter_m49"),
        F.when(exported, F.col("partner_m49")).otherwise(F.col("reporter_m49")).alias("importer_m49"),
    ).agg(F.sum(F.when(exported, F.col("fob_value_usd"))).alias("export_declared_usd"),
          F.sum(F.when(~exported, F.col("fob_value_usd"))).alias("import_declared_usd"))
    out, back = F.col("export_declared_usd"), F.col("import_declared_usd")
    status = (F.when(out.isNotNull() & back.isNotNull(), "both").when(out.isNotNull(), "export_only")
              .when(back.isNotNull(), "import_only").otherwise("no_value"))
    return pairs.select("*", (back - out).alias("gap_usd"),
                        F.when(out != 0, (back - out) / out * 100.0).alias("gap_pct"), status.alias("status"))


def export_reach(flows: DataFrame) -> DataFrame:
    """Destinations of every exporter by year: how many it served, served for the
    first time and lost since its previous year, and the largest one's share.
    The sets of partners are bounded by the number of countries."""
    served = (bilateral(flows).where((F.col("flow_code") == "X") & (F.col("reporter_m49") != F.col("partner_m49")))
              .groupBy("reporter_m49", "reporter_name", "year", "partner_m49").agg(F.sum("fob_value_usd").alias("value")))
    first_year = F.min("year").over(Window.partitionBy("reporter_m49", "partner_m49"))
    yearly = served.withColumn("is_new", F.col("year") == first_year).groupBy("reporter_m49", "reporter_name", "year").agg(
        F.count(F.lit(1)).alias("partner_count"), F.count_if("is_new").alias("new_partners"),
        F.collect_set("partner_m49").alias("partners"), F.max("value").alias("largest"), F.sum("value").alias("total"))
    years = Window.partitionBy("reporter_m49").orderBy("year")
    lost = F.size(F.array_except(F.lag("partners").over(years), F.col("partners")))
    return yearly.select(
        "reporter_m49", "reporter_name", "year", "partner_count", "new_partners",
        F.when(F.lag("year").over(years).isNull(), 0).otherwise(lost).cast("long").alias("lost_partners"),
        F.sum("new_partners").over(years).alias("ever_partners"),
        F.when(F.col("total") != 0, F.round(F.col("largest") / F.col("total") * 100.0, 2)).alias("top_partner_share_pct"))


def fiscal_year_start() -> Column:
    """The year in which the fiscal year (April to March) of ``year`` and ``month`` began."""
    return F.col("year") - (F.col("month") < FISCAL_FIRST_MONTH).cast("int")


def folded_state() -> Column:
    return F.lower(F.trim("state")).alias("state")


def dealer_coverage(annual_clean: DataFrame, monthly: DataFrame) -> DataFrame:
    """Dealer units against registrations per state and fiscal year.  The rows of
    state ``total`` compare the national figure with all dealers of the country.
    A state that only one source has keeps its row."""
    registered = annual_clean.where(F.col("calendar_year").isNotNull()).select(
        "country_code", folded_state(), F.col("calendar_year").alias("year_start"),
        F.col("units_sold").alias("registered_units"), F.lit(None).cast("long").alias("dealer_units"),
        F.lit(None).cast("int").alias("month"))
    reported = monthly.groupBy("country_code", folded_state(), fiscal_year_start().alias("year_start"), "month").agg(
        F.sum(F.col("units_sold").cast("long")).alias("dealer_units"))
    counted_in = F.explode(F.array_distinct(F.array("state", F.lit(NATIONAL_STATE)))).alias("state")
    reported = reported.select("country_code", counted_in, "year_start", F.lit(None).cast("long").alias("registered_units"),
                               "dealer_units", "month")
    both = registered.unionByName(reported).groupBy("country_code", "state", "year_start").agg(
        F.sum("registered_units").alias("registered_units"), F.sum("dealer_units").alias("dealer_units"),
        F.count_distinct("month").alias("months_reported"))
    share = F.when(F.col("registered_units") > 0, F.col("dealer_units") / F.col("registered_units") * 100.0)
    return both.withColumn("coverage_pct", share)


def brand_share_trend(monthly: DataFrame, brand_shares: DataFrame, published_year: int = 2023) -> DataFrame:
    """Each brand's share of its country's dealer units by year, its rank, the
    change against the calendar year before (a brand new to a market that sold
    anything then had 0) and the published share of ``published_year``."""
    sold = monthly.groupBy("country_code", "year", F.trim("brand").alias("brand")).agg(
        F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).alias("units"))
    market = Window.partitionBy("country_code", "year")
    year_before = Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    brand_before = Window.partitionBy("country_code", "brand").orderBy("year").rangeBetween(-1, -1)
    shares = sold.withColumn("total", F.sum("units").over(market)).withColumns({
        "share_pct": F.when(F.col("total") > 0, F.round(F.col("units") / F.col("total") * 100.0, 2)),
        "share_rank": F.rank().over(market.orderBy(F.col("units").desc())),
        "total_before": F.max("total").over(year_before)})
    before = F.when(F.col("total_before") > 0, F.coalesce(F.max("share_pct").over(brand_before), F.lit(0.0)))
    shares = shares.withColumn("share_change_pp", F.round(F.col("share_pct") - before, 2))
    published = brand_shares.groupBy(F.col("market_code"), F.trim("brand").alias("published_brand")).agg(
        F.max("market_share_2023_pct").alias("published_share_pct"))
    same = ((F.col("country_code") == F.col("market_code")) & F.col("brand").eqNullSafe(F.col("published_brand"))
            & (F.col("year") == published_year))
    return shares.join(published, same, "left").select(
        "country_code", "year", "brand", "units", "share_pct", "share_rank", "share_change_pp", "published_share_pct")


def leading_states(annual_clean: DataFrame, monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the most registrations per country and year, with
    their share of all states and the horsepower band their dealers sold most of.
    Unnamed and collected states count in the whole, but have no place."""
    states = annual_clean.select("country_code", "calendar_year", folded_state(), "units_sold").where(
        F.col("calendar_year").isNotNull() & (F.coalesce("state", F.lit("")) != NATIONAL_STATE))
    summed = states.groupBy("country_code", "calendar_year", "state").agg(F.sum("units_sold").alias("units"))
    year = Window.partitionBy("country_code", "calendar_year")
    whole = F.sum("units").over(year)
    summed = summed.withColumn("share_pct", F.when(whole != 0, F.round(F.col("units") / whole * 100.0, 1)))
    named = summed.where((F.col("state") != OTHER_STATES) & F.col("units").isNotNull())
    place = F.row_number().over(year.orderBy(F.col("units").desc(), "state"))
    leading = named.withColumn("state_rank", place).where(F.col("state_rank") <= n)
    bands = monthly.where(F.col("hp_category").isNotNull()).groupBy(
        "country_code", fiscal_year_start().alias("calendar_year"), folded_state(), "hp_category").agg(
        F.sum(F.col("units_sold").cast("long")).alias("sold"))
    dominant = bands.where(F.col("sold") > 0).groupBy("country_code", "calendar_year", "state").agg(
        F.min_by("hp_category", F.struct(-F.col("sold"), "hp_category")).alias("dominant_hp"))
    return leading.join(dominant, ["country_code", "calendar_year", "state"], "left").select(
        "country_code", "calendar_year", "state_rank", "state", "units", "share_pct", "dominant_hp")


def market_seasonality_report(growth: DataFrame, estimates: DataFrame) -> DataFrame:
    """Yearly market rows as readable text, beside the season pattern of those
    that come from annual registrations."""
    def season_share(season: str) -> Column:
        return F.round(F.sum(F.when(F.col("season") == season, F.col("pct_share"))), 1)

    peak = F.max_by(F.struct("month_name", "pct_share"), F.struct("pct_share", -F.col("month_num")))
    pattern = estimates.groupBy("country_code", F.col("calendar_year").alias("year")).agg(
        peak.alias("peak"), season_share("Kharif").alias("kharif_share_pct"), season_share("Rabi").alias("rabi_share_pct"),
        season_share("Harvest/Slack").alias("slack_share_pct")).withColumn("source_kind", F.lit("annual"))
    return growth.join(pattern, ["source_kind", "country_code", "year"], "left").select(
        "source_kind", "country_code", "year", F.concat("country_code", F.lit("_"), "year").alias("market_key"),
        format_thousands("units_sold").alias("units_text"), format_lakh("units_sold").alias("lakh_text"),
        format_signed_pct("yoy_pct").alias("growth_text"), F.col("peak.month_name").alias("peak_month"),
        F.col("peak.pct_share").alias("peak_share_pct"), "kharif_share_pct", "rabi_share_pct", "slack_share_pct")
