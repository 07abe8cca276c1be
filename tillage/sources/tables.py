"""Raw input tables of the reporting service, stored as Parquet, one per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "country_codes",
    "trade_flows",
    "dealer_sales",
    "annual_sales",
    "season_weights",
    "brand_shares",
    "production",
    "land_use",
    "index_series",
    "index_observations",
    "series_payloads",
    "trade_payloads",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


class RawTables:
    """Lazy access to the raw tables under one folder.

    Each table is read once per instance, so a job that needs a table in
    several branches shares one scan in its plan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]

    def exists(self, name: str) -> bool:
        path = table_path(self.folder, name)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
