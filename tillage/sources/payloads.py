"""Landed API responses, flattened on the executors with ``from_json`` and
``inline``: trade statistics responses ``{"data": [...]}`` and index-series
responses ``{"observations": [...]}``.  A body that fails to parse or lacks
its array gives no rows; the failed payload ids are listed separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRADE_RECORD = T.StructType([
    T.StructField("period", T.IntegerType()),
    T.StructField("reporterDesc", T.StringType()),
    T.StructField("reporterCode", T.IntegerType()),
    T.StructField("partnerDesc", T.StringType()),
    T.StructField("partnerCode", T.IntegerType()),
    T.StructField("primaryValue", T.DoubleType()),
    T.StructField("netWgt", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("cmdCode", T.StringType()),
    T.StructField("flowCode", T.StringType()),
])
TRADE_BODY = T.StructType([T.StructField("data", T.ArrayType(TRADE_RECORD))])

SERIES_OBSERVATION = T.StructType([
    T.StructField("realtime_start", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])
SERIES_BODY = T.StructType([T.StructField("observations", T.ArrayType(SERIES_OBSERVATION))])


def _parsed(payloads: DataFrame, schema: T.StructType, field: str) -> DataFrame:
    return payloads.withColumn("_items", F.from_json(F.col("body"), schema, {"mode": "PERMISSIVE"})[field])


def trade_payload_ingest(trade_payloads: DataFrame) -> DataFrame:
    """One row per trade record of each response, with its 1-based position."""
    parsed = _parsed(trade_payloads, TRADE_BODY, "data")
    items = parsed.select("payload_id", F.posexplode("_items").alias("_pos", "r"))
    return items.select(
        "payload_id",
        (F.col("_pos") + 1).cast("int").alias("record_index"),
        F.col("r.period").alias("period"),
        F.col("r.reporterDesc").alias("reporter_desc"),
        F.col("r.reporterCode").alias("reporter_code"),
        F.col("r.partnerDesc").alias("partner_desc"),
        F.col("r.partnerCode").alias("partner_code"),
        F.col("r.primaryValue").alias("primary_value"),
        F.col("r.netWgt").alias("net_wgt"),
        F.col("r.qty").alias("qty"),
        F.col("r.cmdCode").alias("cmd_code"),
        F.col("r.flowCode").alias("flow_code"),
    )


def failed_trade_payloads(trade_payloads: DataFrame) -> DataFrame:
    """Payload ids whose body gave no trade record."""
    parsed = _parsed(trade_payloads, TRADE_BODY, "data")
    return parsed.where(F.coalesce(F.size("_items"), F.lit(-1)) <= 0).select("payload_id")


def series_payload_ingest(series_payloads: DataFrame, index_series: DataFrame,
                          since: str = "2000-01-01") -> DataFrame:
    """One row per observation dated on or after ``since``, tagged with the
    payload's series id and the catalogue title; values stay text."""
    parsed = _parsed(series_payloads, SERIES_BODY, "observations")
    obs = parsed.select("payload_id", "series_id", "fetched_at", F.explode("_items").alias("o"))
    dated = obs.select(
        "payload_id", "series_id", "fetched_at",
        F.try_to_date(F.col("o.date"), "yyyy-MM-dd").alias("observation_date"),
        F.col("o.value").alias("index_value"),
    ).where(F.col("observation_date") >= F.lit(since).cast("date"))
    titles = index_series.select("series_id", F.col("title").alias("series_name"))
    return dated.join(titles, "series_id", "left").select(
        "payload_id", "series_id", "series_name", "fetched_at", "observation_date", "index_value")


def failed_series_payloads(series_payloads: DataFrame, since: str = "2000-01-01") -> DataFrame:
    """Payload ids whose body gave no observation dated on or after ``since``."""
    parsed = _parsed(series_payloads, SERIES_BODY, "observations")
    dated = F.exists("_items", lambda o: F.coalesce(
        F.try_to_date(o["date"], "yyyy-MM-dd") >= F.lit(since).cast("date"), F.lit(False)))
    return parsed.where(~F.coalesce(dated, F.lit(False))).select("payload_id")
