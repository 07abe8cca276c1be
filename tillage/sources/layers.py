"""Layer tables (bronze, silver, gold) stored as Parquet folders under one
lake root, with lineage columns, a write audit and file exports.

Writes replace data and schema (``overwrite``), so reruns are idempotent.
Row counts come from an ``Observation`` on the write itself, never from a
second scan.  Each refresh appends one audit row per write to the ``_audit``
table in a single small write.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillage.operators import quality

# Lineage columns each layer adds; the next layer drops them.
LINEAGE = {
    "bronze": ("_ingested_at", "_bronze_layer"),
    "silver": ("_transformed_at", "_silver_layer"),
    "gold": ("_aggregated_at", "_gold_layer"),
}
ALL_LINEAGE = ("_source_file", "_ingested_at", "_bronze_layer", "_transformed_at", "_silver_layer",
               "_aggregated_at", "_gold_layer")

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("num_files", T.LongType()),
    T.StructField("num_rows", T.LongType()),
])


def run_timestamp() -> dt.datetime:
    """One UTC timestamp for every row and table of a run."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def lineage_stamp(df: DataFrame, layer: str, run_ts: dt.datetime, source: str | None = None) -> DataFrame:
    """Drop earlier lineage and add this layer's columns."""
    ts_col, layer_col = LINEAGE[layer]
    out = drop_lineage(df)
    cols = {}
    if layer == "bronze":
        cols["_source_file"] = F.lit(source).cast("string")
    cols[ts_col] = F.lit(run_ts).cast("timestamp")
    cols[layer_col] = F.lit(layer)
    return out.withColumns(cols)


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ALL_LINEAGE if c in df.columns])


class Lake:
    """Layer tables under ``root/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.report: list[tuple] = []
        self._pending: list[tuple] = []

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, layer: str, table: str) -> bool:
        hpath, fs = self._fs(self.path(layer, table))
        return bool(fs.exists(hpath))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> int:
        """Replace only those partitions of a layer table that ``df`` has rows of."""
        return self.write(df, layer, table, partition_by, mode="dynamic")

    def write(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (), mode: str = "static",
              checks: Sequence[quality.Check] = ()) -> int:
        """Replace a layer table and return its row count.  Rows are counted, and
        ``checks`` taken, while they are written; the latter's lines join ``report``."""
        obs = Observation(f"write_{layer}_{table}")
        writer = quality.observed(df, checks, obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(layer, table)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        self.report += quality.observed_lines(obs)
        self._pending.append((layer, table, run_timestamp(), self._count_files(path), rows))
        return rows

    def _count_files(self, path: str) -> int:
        hpath, fs = self._fs(path)
        it = fs.listFiles(hpath, True)
        n = 0
        while it.hasNext():
            name = it.next().getPath().getName()
            if name.endswith(".parquet"):
                n += 1
        return n

    def flush_audit(self) -> None:
        """Append the audit rows of this run's writes in one small write;
        versions continue from the last recorded version of each table."""
        if not self._pending:
            return
        audit_path = os.path.join(self.root, "_audit")
        prior: dict[tuple[str, str], int] = {}
        if self.exists("", "_audit"):
            for r in (self.spark.read.parquet(audit_path).groupBy("layer", "table_name")
                      .agg(F.max("version").alias("v")).collect()):
                prior[(r["layer"], r["table_name"])] = int(r["v"])
        rows = []
        for layer, table, ts, files, count in self._pending:
            version = prior.get((layer, table), -1) + 1
            prior[(layer, table)] = version
            rows.append((layer, table, version, ts, "WRITE" if version == 0 else "OVERWRITE", files, count))
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path)
        self._pending = []

    def audit(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, "_audit"))


def write_audit(audit: DataFrame) -> DataFrame:
    """Last write per layer table: version, time, operation, files, rows."""
    last = F.max_by(F.struct("written_at", "operation", "num_files", "num_rows"), F.col("version"))
    return (audit.groupBy("layer", "table_name")
            .agg(F.max("version").alias("version"), last.alias("_l"))
            .select("layer", "table_name", "version", "_l.written_at", "_l.operation", "_l.num_files",
                    "_l.num_rows"))


INVENTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def table_inventory(spark: SparkSession, tables: Iterable[tuple[str, DataFrame | None]]) -> DataFrame:
    """Rows and columns per named table; a missing table (``None``) is
    reported as 'missing' with null counts instead of failing.  The counts
    of all present tables are computed in one union job."""
    parts = []
    for name, df in tables:
        if df is None:
            parts.append(spark.createDataFrame([(name, "missing", None, None)], INVENTORY_SCHEMA))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit("ok").alias("status"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def json_export(df: DataFrame, path: str) -> None:
    """Table without lineage as JSON lines, replacing the folder."""
    drop_lineage(df).write.mode("overwrite").json(path)


def json_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def csv_export(df: DataFrame, path: str) -> None:
    """Header-first CSV, quote and escape both ``"``, replacing the folder."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .csv(path))


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType | str, delimiter: str = ",",
                   multiline: bool = False) -> DataFrame:
    """Read delimited text with a header through a declared schema bound by
    position (the header's own names are ignored)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("sep", delimiter)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("mode", "PERMISSIVE")
            .csv(path))


def csv_scan_inferred(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read delimited text with a header, inferring the column types."""
    return (spark.read.option("header", True).option("inferSchema", True).option("sep", delimiter)
            .option("quote", '"').option("escape", '"').csv(path))
