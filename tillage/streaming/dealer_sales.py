"""Cleaned monthly dealer sales kept current from a stream of dealer reports.

Reports are cleaned row by row (canonical band, drive and state).  Per monthly
key the report with the latest ``reported_at`` counts (ties to the larger
``report_id``), whenever it arrives, so late reports of any age still replace or
add their month, and repeated ones change nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.plans.silver import MONTHLY_COLUMNS, MONTHLY_KEY, clean_dealer_reports, latest_report_per_key
from tillage.session import checkpoint_dir, lake_dir
from tillage.sources.tables import table_path
from tillage.streaming import changes

DEALER_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hp_category", T.StringType()),
    T.StructField("drive_type", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
])
CHANGE_COLUMNS = (*MONTHLY_KEY, "country_code", "state", "units_sold", "reported_at", "report_id")
CHANGE_SCHEMA = T.StructType([DEALER_SCHEMA[c] for c in CHANGE_COLUMNS])


def start_upkeep(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None,
                 available_now: bool = True, fold_every: int = changes.FOLD_EVERY):
    """Start the streaming upkeep from Parquet report files at ``source``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        newest = latest_report_per_key(clean_dealer_reports(batch)).select(*CHANGE_COLUMNS)
        changes.write_changes(newest, sink, batch_id, latest_report_per_key, fold_every)

    return changes.start(changes.file_stream(spark, source, DEALER_SCHEMA, max_files), write, checkpoint, available_now)


def current_table(spark: SparkSession, sink: str) -> DataFrame:
    """The cleaned monthly table: the sink's changes merged on read."""
    merged = latest_report_per_key(changes.read_changes(spark, sink, CHANGE_SCHEMA))
    return merged.withColumn("date", F.make_date("year", "month", F.lit(1))).select(*MONTHLY_COLUMNS)


def stream_folders(spark: SparkSession, source: str, name: str) -> tuple[str, str]:
    """Where the table ``name`` kept from ``source`` lies, and its stream's progress."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return (os.path.join(lake_dir(spark), "silver", f"{name}_stream_{tag}"),
            os.path.join(checkpoint_dir(spark), "streams", f"{name}_{tag}"))


def dealer_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upkeep over the dealer reports under ``folder`` until all
    available reports are consumed, then return the current table.

    Progress lives in the shared checkpoint folder, keyed by the source
    path, so running again resumes where the last run stopped.
    """
    source = table_path(folder, "dealer_sales")
    sink, checkpoint = stream_folders(spark, source, "monthly_sales")
    start_upkeep(spark, source, sink, checkpoint).awaitTermination()
    return current_table(spark, sink)
