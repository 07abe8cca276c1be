"""Token-id files: documents as Simple-8b words in blocks, in key order.

A file row is one block of whole documents: ``part`` and ``block`` (its place),
``doc_ids`` and ``counts`` (ids per document, hence every document's offset),
``n_ids`` and ``words``.  Being Parquet, the files can lie in any store Spark
reads.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import simple8b
from tillage.llm.shared import join_small, running_start, stored, with_columns_or_null
from tillage.llm.tokens import text_chunks, text_encoder

#: Bytes of text encoded at once and words remembered: some 250 MB per task, so
#: that few words are looked up and encoded anew.
CHUNK_BYTES = 8_500_000
REMEMBERED_WORDS = 800_000

BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, counts array<bigint>, n_ids bigint, words binary"

#: A block is closed once it holds this many ids.
BLOCK_IDS = 65_536


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text (null: empty), end it with ``end_id`` and write
    the ids to ``path`` in ascending ``doc_id`` order.

    Null ids come first.  Rows with one ``doc_id`` are told apart by a hash of
    their text, so that even a very frequent id spreads over many tasks.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def blocks(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, block = text_encoder(tokenizer_file, REMEMBERED_WORDS), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                ids, counts = encoder.encode(texts, end_id)
                upto = np.cumsum(counts)
                rows, row = [], 0
                while row < len(counts):
                    begin = upto[row] - counts[row]
                    last = max(row + 1, int(np.searchsorted(upto, begin + BLOCK_IDS)) + 1)
                    last = min(last, len(counts))
                    words = simple8b.encode(ids[begin:upto[last - 1]])
                    rows.append({"part": part, "block": block, "doc_ids": doc_ids[first + row:first + last],
                                 "counts": counts[row:last].tolist(), "n_ids": int(upto[last - 1] - begin),
                                 "words": words.tobytes()})
                    row, block = last, block + 1
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_blocks())

    rows = with_columns_or_null(documents, doc_id="bigint", text="string").withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def arrow_blocks():
    import pyarrow as pa

    return pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                      ("counts", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("words", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document as stored: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def documents(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), row["n_ids"]).astype("<u4")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                borders = pa.array(4 * np.append(0, ends), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "block": pa.array([row["block"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "own_start": pa.array(starts),
                    "n_tokens": pa.array(row["counts"], pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(ends), [None, borders.buffers()[1], pa.py_buffer(ids)])})

    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    bases = stored(running_start(files.select("part", "block", "n_ids"), "n_ids", within="block"))
    found = files.mapInArrow(documents, "part int, block int, doc_id bigint, own_start bigint, n_tokens bigint, "
                                        "ids binary")
    return join_small(found, bases, ["part", "block"]).select(
        "doc_id", (F.col("base") + F.col("own_start")).alias("start"), "n_tokens", "ids")
