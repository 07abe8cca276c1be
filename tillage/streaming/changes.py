"""Tables kept current by streams of files.

Every micro-batch writes the rows it brings to ``<table>/changes/batch=<id>``;
readers merge them, the newest row of a key winning.  Every ``fold_every``
batches everything so far is merged into ``<table>/folded/batch=<id>``, so a read
takes one folded table and the few batches after it, however long the stream has
run.  The stream itself holds no state.  A batch that is replayed after a failure
writes the same folders again, and a folded table counts once it is complete.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLD_EVERY = 48


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files as they arrive in the folder ``source``.  Of a table stored as
    one file, its folder is watched for that file name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, path = _file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    """Run ``write(batch, batch_id)`` for what has arrived, or from now on every minute."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _batches(spark: SparkSession, folder: str, complete: bool = False) -> list[int]:
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("batch=")]
    return [int(p.getName()[len("batch="):]) for p in found
            if not complete or fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def write_changes(changes: DataFrame, table: str, batch_id: int, newest: Callable[[DataFrame], DataFrame],
                  fold_every: int = FOLD_EVERY) -> None:
    """Store a batch's rows; ``newest`` picks the valid ones when tables are folded."""
    spark = changes.sparkSession
    changes.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")
    if (batch_id + 1) % fold_every == 0:
        merged = newest(read_changes(spark, table, changes.schema, before=batch_id))
        merged.write.mode("overwrite").parquet(f"{table}/folded/batch={batch_id}")


def read_changes(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest folded table (with ``before``, of an earlier batch) and all later changes."""
    folded = [b for b in _batches(spark, f"{table}/folded", complete=True) if before is None or b < before]
    base = max(folded, default=-1)
    paths = [f"{table}/folded/batch={base}"] if folded else []
    paths += [f"{table}/changes/batch={b}" for b in sorted(_batches(spark, f"{table}/changes")) if b > base]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
