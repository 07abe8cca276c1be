"""Helpers the training-data operators share: tables cut off from their
lineage in the cluster's shared folder, running totals and size-checked joins."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillage.session import checkpoint_dir
from tillage.sources.tables import table_path

#: Rows of a few small columns that every executor can hold (some 10 MB).
BROADCAST_ROWS = 200_000
#: The same bound for rows that hold arrays, in numbers of eight bytes.
BROADCAST_CELLS = 1_250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder: later
    reads neither repeat the work nor depend on the executors that did it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's files under the shared checkpoint folder.
    The file system removes it when the session's JVM ends."""
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def with_columns_or_null(df: DataFrame, **types: str) -> DataFrame:
    """Just the named columns, cast to their types; a missing one is null."""
    return df.select(*[(F.col(f"`{name}`") if name in df.columns else F.lit(None)).cast(kind).alias(name)
                       for name, kind in types.items()])


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, for large tables: compressed columns in a folder of their own."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               cells: Column | None = None) -> DataFrame:
    """Join with a stored table: broadcast when what it holds, counted in rows or
    in ``cells`` per row, fits in every executor, else by shuffle."""
    held = small.agg(F.sum(F.lit(1) if cells is None else cells)).first()[0] or 0
    fits = held <= (BROADCAST_ROWS if cells is None else BROADCAST_CELLS)
    return df.join(F.broadcast(small) if fits else small, on, how)


def running_start(parts: DataFrame, size: str, part: str = "part", within: str | None = None,
                  key: str | None = None) -> DataFrame:
    """Sum of ``size`` over everything before each row, as column ``base``.

    Rows are ordered by ``part`` and, inside a part, by ``within``; with
    ``key`` each key has totals of its own.  Only one total per part (and key)
    is ordered globally.
    """
    keys = [key] if key else []
    totals = parts.groupBy(part, *keys).agg(F.sum(size).alias("_total"))
    across = W.partitionBy(*keys).orderBy(part)
    bases = totals.select(part, *keys, F.coalesce(F.sum("_total").over(across.rowsBetween(
        W.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    if within is None:
        return bases
    inside = W.partitionBy(part, *keys).orderBy(within).rowsBetween(W.unboundedPreceding, -1)
    own = parts.select(part, within, *keys, F.coalesce(F.sum(size).over(inside), F.lit(0)).alias("_own"))
    return own.join(bases, [part, *keys]).select(part, within, *keys, (F.col("base") + F.col("_own")).alias("base"))


def with_keys(docs: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """Add ``key``, a number of each row's own in the order of ``doc_id``: that
    column itself unless some rows lack it or share it.  Also tells which."""
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn(key, F.col("doc_id")), False
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(0))
    return written(ordered.withColumn(key, F.monotonically_increasing_id()), "keyed"), True
