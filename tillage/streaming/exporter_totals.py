"""Yearly exporter totals kept current from a stream of trade API responses.

A request (one year and flow code) may be fetched again; of its responses that
hold records, only the latest counts, whenever it arrives.  Responses without
records replace nothing; their ids are kept in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.sources import payloads
from tillage.sources.tables import table_path
from tillage.streaming import changes
from tillage.streaming.dealer_sales import stream_folders

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("flow_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_year", T.IntegerType()),
    T.StructField("request_flow", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("reporter_desc", T.StringType()),
    T.StructField("reporter_code", T.IntegerType()),
    T.StructField("partner_code", T.IntegerType()),
    T.StructField("primary_value", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("flow_code", T.StringType()),
])
WORLD_PARTNER = 0


def response_records(responses: DataFrame) -> DataFrame:
    """The trade records of responses, each with the request it answers."""
    requests = responses.select("payload_id", F.col("year").alias("request_year"),
                                F.col("flow_code").alias("request_flow"), "fetched_at")
    records = payloads.trade_payload_ingest(responses).join(requests, "payload_id")
    return records.select(*RECORD_SCHEMA.fieldNames())


def newest_responses(records: DataFrame) -> DataFrame:
    """The records of each request's latest response, ties to the larger id."""
    latest = records.groupBy("request_year", "request_flow").agg(
        F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))
    return records.join(latest.select("payload_id"), "payload_id", "left_semi")


def start_upkeep(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None,
                 available_now: bool = True, fold_every: int = changes.FOLD_EVERY):
    """Start the streaming upkeep from Parquet files of responses at ``source``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        payloads.failed_trade_payloads(batch).write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        changes.write_changes(response_records(batch), sink, batch_id, newest_responses, fold_every)

    return changes.start(changes.file_stream(spark, source, PAYLOAD_SCHEMA, max_files), write, checkpoint, available_now)


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Export value, units and number of partners per year and reporter.  World
    rows repeat what the partners' rows say and are left out."""
    records = newest_responses(changes.read_changes(spark, sink, RECORD_SCHEMA))
    exports = records.where((F.col("flow_code") == "X") & (F.col("primary_value") > 0)
                            & ~F.col("partner_code").eqNullSafe(F.lit(WORLD_PARTNER)))
    return exports.groupBy("period", "reporter_code", "reporter_desc").agg(
        F.sum("primary_value").alias("export_value_usd"), F.sum("qty").alias("total_units"),
        F.count_distinct("partner_code").alias("partner_count"))


def exporter_totals_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all responses under ``folder`` that have not been yet, then return
    the current totals."""
    source = table_path(folder, "trade_payloads")
    sink, checkpoint = stream_folders(spark, source, "exporter_totals")
    start_upkeep(spark, source, sink, checkpoint).awaitTermination()
    return current_totals(spark, sink)
