"""Stored tables that new rows bring up to date or that answer many questions:
the trade table by year, settled trade flows and yearly summaries of dealers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillage.plans.silver import trade_flows_enriched
from tillage.sources.layers import Lake

TRADE_BY_YEAR = ("silver", "trade_flows_by_year")


def build_trade_table(lake: Lake, flows: DataFrame, country_codes: DataFrame) -> None:
    """Write the enriched trade flows as a table with one folder per year."""
    lake.write(trade_flows_enriched(flows, country_codes), *TRADE_BY_YEAR, partition_by=["year"])


def refresh_trade_table(lake: Lake, flows: DataFrame, country_codes: DataFrame, new: DataFrame) -> list[int]:
    """Replace the years that the ``new`` rows touch, from all ``flows``; the files
    of other years stay.  Returns the touched years.

    Rows that repeat or revise each other agree in their year, so a year can be
    rebuilt by itself, and rebuilding it twice gives the same."""
    touched = sorted(r["year"] for r in new.select("year").distinct().collect())
    if touched:
        lake.replace_partitions(trade_flows_enriched(flows.where(F.col("year").isin(touched)), country_codes),
                                *TRADE_BY_YEAR, partition_by=["year"])
    return touched


def trade_table_refresh(lake: Lake, flows: DataFrame, country_codes: DataFrame, since: str = "2025-01-01") -> DataFrame:
    """Build the trade table from what was released before ``since``, refresh it with
    the rest, and sum up its years: ``row_count``, ``fob_value_usd``, ``refreshed``."""
    later = F.col("released_at") >= F.lit(since).cast("timestamp")
    build_trade_table(lake, flows.where(~later), country_codes)
    touched = refresh_trade_table(lake, flows, country_codes, flows.where(later))
    lake.flush_audit()
    return lake.read(*TRADE_BY_YEAR).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("fob_value_usd").alias("fob_value_usd")).withColumn(
        "refreshed", F.col("year").isin(touched))


FLOW = ("year", "reporter_code", "flow_code", "partner_code", "cmd_code", "mot_code", "customs_code")


def settled_flows(flows: DataFrame) -> DataFrame:
    """One row per trade flow with its ``first`` and ``latest`` published value and
    the number of ``versions``; of rows published together the largest value counts."""
    versions = flows.groupBy(*FLOW, "released_at").agg(F.max("fob_value_usd").alias("value"))
    value = F.struct("value")
    return versions.groupBy(*FLOW).agg(
        F.min_by(value, "released_at")["value"].alias("first_value_usd"),
        F.max_by(value, "released_at")["value"].alias("latest_value_usd"),
        F.max("released_at").alias("released_at"), F.count(F.lit(1)).alias("versions"))


def trade_flow_revisions(lake: Lake, flows: DataFrame) -> DataFrame:
    """Store the latest version of every flow and show by how much each country's
    first figures were revised, over flows that have both."""
    lake.write(settled_flows(flows), "silver", "trade_flows_settled")
    lake.flush_audit()
    both = F.col("first_value_usd").isNotNull() & F.col("latest_value_usd").isNotNull()
    sums = lake.read("silver", "trade_flows_settled").groupBy("year", "reporter_code", "flow_code").agg(
        F.count(F.lit(1)).alias("flow_count"), F.count_if(F.col("versions") > 1).alias("revised_count"),
        F.sum(F.when(both, F.col("first_value_usd"))).alias("first_value_usd"),
        F.sum(F.when(both, F.col("latest_value_usd"))).alias("latest_value_usd"))
    first = F.col("first_value_usd")
    return sums.withColumn("revision_pct", F.when(first != 0, (F.col("latest_value_usd") - first) / first * 100))


#: Precision of the dealer summaries: 2^14 registers, a standard error of 0.8%.
SUMMARY_BITS = 14


def store_dealer_summaries(lake: Lake, reports: DataFrame) -> None:
    """One mergeable summary of the dealers per country and year."""
    lake.write(reports.groupBy("country_code", "year").agg(F.hll_sketch_agg("dealer_id", F.lit(SUMMARY_BITS)).alias("dealers")),
               "gold", "dealer_summaries")
    lake.flush_audit()


def active_dealers_by_period(lake: Lake) -> DataFrame:
    """Different dealers of every country over every span of its years, from the
    stored summaries alone: each first year's summaries are merged year by year."""
    stored = lake.read("gold", "dealer_summaries")
    starts = stored.select("country_code", F.col("year").alias("from_year"))
    onward = Window.partitionBy("country_code", "from_year").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = stored.join(starts, "country_code").where(F.col("from_year") <= F.col("year"))
    return spans.select("country_code", "from_year", F.col("year").alias("to_year"), F.hll_sketch_estimate(
        F.hll_union_agg("dealers").over(onward)).alias("dealer_count"))
