"""Long passages that stand word for word in more than one place, by sparse
suffix arrays.

Of all suffixes only those are kept that start at minimisers: positions whose
next words hash lowest within a stretch.  Every run of ``min_words`` words has
one, and equal runs have the same.  The kept suffixes that share their first
words are sorted, each is compared with the others, and their matches are extended
word by word to both sides.  Where too many share them for that, every run of
``min_words`` words around them is hashed and equal hashes are counted instead.
Matches around successive minimisers join into spans.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillage.llm.decontaminate import FILTER_BITS, gram_filter
from tillage.llm.shared import join_small, stored, with_columns_or_null, with_keys, written
from tillage.llm.tokens import text_chunks
from tillage.llm.words import whole_windows, window_hashes, word_hashes

#: Words hashed at each position to choose minimisers and to group suffixes.
KEY_WORDS = 16
#: Suffixes that share a key are compared pair by pair up to this number.
COMPARED = 64


def minimisers(words: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with the lowest key in some run of ``min_words`` words of one
    text, and their keys."""
    keys = window_hashes(words, KEY_WORDS)
    runs = whole_windows(ends, min_words)
    if not runs.any():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # The low bits carry the position, so that minima tell where they are.
    low = (keys & ~np.uint64(0xFFFF)) | (np.arange(len(keys), dtype=np.uint64) & np.uint64(0xFFFF))
    width, stretch = 1, min_words - KEY_WORDS + 1
    while width < stretch:
        step = min(width, stretch - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    run = np.flatnonzero(runs)
    chosen = np.unique(run + ((low[run].astype(np.int64) - run) & 0xFFFF))
    return chosen, keys[chosen]


def kept_suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``at`` (word number) and ``key`` of every suffix that is kept."""
    def of_batches(batches):
        import pyarrow as pa

        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words, ends = word_hashes(texts)
                chosen, keys = minimisers(words, ends, min_words)
                doc = np.searchsorted(ends, chosen, "right")
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + doc)), pa.array((chosen - begins[doc]).astype(np.int32)),
                    pa.array(keys.view(np.int64))], ["doc_id", "at", "key"])

    return documents.mapInArrow(of_batches, "doc_id bigint, at int, key bigint")


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents joined with ``wanted`` by ``doc_id``.  Most texts of others are
    left out by a bit filter of fixed size before the shuffle, whatever the tables' sizes."""
    ids = gram_filter(wanted.select(F.xxhash64("doc_id").alias("gram")))
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(ids))

    def of_batches(batches):
        import pyarrow as pa

        ids = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            yield batch.filter(pa.array(ids[slots])).select(["doc_id", "text"])

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("slot")
    held = documents.select("doc_id", "text", slot).mapInArrow(of_batches, "doc_id bigint, text string")
    return held.join(wanted.hint("merge"), "doc_id")


def with_context(documents: DataFrame, suffixes: DataFrame, before: int, after: int) -> DataFrame:
    """Each suffix with its next ``after`` words (``right``) and, nearest first,
    the ``before`` words in front of it (``left``), four bytes a word."""
    def of_batches(batches):
        import pyarrow as pa

        for batch in batches:
            for row in range(batch.num_rows):
                words = word_hashes(batch.column("text").slice(row, 1))[0].astype(">u4")
                found = batch.column("suffixes")[row].values
                at = found.field("at").to_numpy()
                padded = np.concatenate([np.zeros(before, ">u4"), words, np.zeros(after, ">u4")])
                right = padded[at[:, None] + before + np.arange(after)]
                left = padded[at[:, None] + before - 1 - np.arange(before)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("doc_id")[row].as_py()] * len(at), pa.int64()), found.field("at"),
                    found.field("key"), pa.array(np.minimum(at, before).astype(np.int32)),
                    pa.array(np.minimum(len(words) - at, after).astype(np.int32)),
                    pa.array([x.tobytes() for x in left], pa.binary()),
                    pa.array([x.tobytes() for x in right], pa.binary())],
                    ["doc_id", "at", "key", "n_left", "n_right", "left", "right"])

    by_document = suffixes.groupBy("doc_id").agg(F.collect_list(F.struct("at", "key")).alias("suffixes"))
    return texts_of(documents, written(by_document, "places")).select("doc_id", "text", "suffixes").mapInArrow(
        of_batches, "doc_id bigint, at int, key bigint, n_left int, n_right int, left binary, right binary")


def frequent_runs(documents: DataFrame, frequent: np.ndarray, min_words: int) -> DataFrame:
    """``doc_id``, ``at`` and ``run`` (hash) of every run of ``min_words`` words
    that holds a minimiser whose key may be in the filter ``frequent``."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def of_batches(batches):
        import pyarrow as pa

        frequent = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words, ends = word_hashes(texts)
                chosen, keys = minimisers(words, ends, min_words)
                held = chosen[frequent[keys % np.uint64(FILTER_BITS)]]
                near = np.zeros(len(words) + 1, np.int64)
                np.add.at(near, np.maximum(held - (min_words - KEY_WORDS), 0), 1)
                np.add.at(near, held + 1, -1)
                runs = whole_windows(ends, min_words)
                at = np.flatnonzero(runs & (np.cumsum(near)[:len(runs)] > 0))
                doc = np.searchsorted(ends, at, "right")
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + doc)), pa.array((at - begins[doc]).astype(np.int32)),
                    pa.array(window_hashes(words, min_words)[at].view(np.int64))], ["doc_id", "at", "run"])

    return documents.mapInArrow(of_batches, "doc_id bigint, at int, run bigint")


def equal_runs(runs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``begin``, ``end`` and ``other`` of the runs that also stand
    elsewhere; runs of a document that begin close together are one row."""
    groups = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                                     F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    repeated = stored(groups.where((F.col("first_doc") < F.col("last_doc")) | (
        F.col("last_at") - F.col("first_at") >= min_words)))
    apart = F.greatest(F.col("at") - F.col("first_at"), F.col("last_at") - F.col("at")) >= min_words
    other = F.when(F.col("first_doc") < F.col("doc_id"), F.col("first_doc")).otherwise(F.col("last_doc"))
    return join_small(runs, repeated, ["run"], cells=F.lit(5)).where(
        (F.col("first_doc") < F.col("last_doc")) | apart).groupBy("doc_id", F.floor(F.col("at") / min_words)).agg(
        F.min("at").cast("bigint").alias("begin"), (F.max("at") + min_words).cast("bigint").alias("end"),
        F.min(other).alias("other")).select("doc_id", "begin", "end", "other")


def neighbour_matches(min_words: int):
    """The task that compares each sorted suffix with all others of its key."""
    def common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        differ = a != b
        return np.minimum(np.where(differ.any(1), differ.argmax(1), a.shape[1]), most)

    def compare(batches):
        import pyarrow as pa

        carried = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if carried is None else [carried, batch]).combine_chunks()
            batch = table.to_batches()[0] if table.num_rows else batch
            carried = batch.slice(max(0, batch.num_rows - COMPARED))
            n = batch.num_rows
            if not n:
                continue
            key, at, n_left, n_right = (batch.column(c).to_numpy() for c in ("key", "at", "n_left", "n_right"))
            doc = batch.column("doc_id").fill_null(-1).to_numpy()
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u4").reshape(n, -1)
                           for c in ("left", "right"))
            to_left, to_right = np.zeros(n, np.int64), np.zeros(n, np.int64)
            other = np.full(n, np.iinfo(np.int64).max)
            for step in range(1, min(COMPARED, n)):
                i = np.flatnonzero((key[step:] == key[:-step]) & (
                    (doc[step:] != doc[:-step]) | (np.abs(at[step:] - at[:-step]) >= min_words)))
                if not len(i):
                    continue
                j = i + step
                r = common(right[i], right[j], np.minimum(n_right[i], n_right[j]))
                l = common(left[i], left[j], np.minimum(n_left[i], n_left[j]))
                long = l + r >= min_words
                for a, b in ((i[long], j[long]), (j[long], i[long])):
                    to_left[a], to_right[a] = np.maximum(to_left[a], l[long]), np.maximum(to_right[a], r[long])
                    other[a] = np.minimum(other[a], doc[b])
            hit = np.flatnonzero(to_right)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(hit)), pa.array(at[hit] - to_left[hit]),
                pa.array(at[hit] + to_right[hit]), pa.array(other[hit])], ["doc_id", "begin", "end", "other"])

    return compare


def repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Spans of documents made up of passages of at least ``min_words`` words
    that also stand elsewhere, in another document or apart in the same one.

    Words are compared in lower case, whatever white space parts them.  Returns
    ``doc_id``, ``begin_word``, ``end_word`` (exclusive), ``n_words``,
    ``other_doc_id`` (the smallest document that shares a part; for that document
    itself, one of the others) and ``repeats_earlier``: whether that is an earlier
    document, so that the span can go and one copy stays.  Texts under ``min_words`` words and null texts
    have no spans; rows without ``doc_id`` are left out, as no span could name
    them.  Rows that share a ``doc_id`` are told apart: each has spans of its own.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    named, own_keys = with_keys(with_columns_or_null(documents, doc_id="bigint", text="string").where("doc_id is not null"), "row")
    documents = named.select(F.col("row").alias("doc_id"), "text")
    kept = written(kept_suffixes(documents, min_words), "suffixes")
    shared = stored(kept.groupBy("key").agg(F.count(F.lit(1)).alias("places")).where("places > 1"))
    compared = join_small(kept, shared.where(F.col("places") <= COMPARED), ["key"])
    context = written(with_context(documents, compared, min_words - KEY_WORDS, min_words), "contexts")
    sorted_suffixes = context.repartitionByRange("key").sortWithinPartitions("key", "right", "at", "doc_id")
    found = sorted_suffixes.mapInArrow(neighbour_matches(min_words), "doc_id bigint, begin bigint, end bigint, other bigint")
    frequent = gram_filter(shared.where(F.col("places") > COMPARED).select(F.col("key").alias("gram")))
    found = found.union(equal_runs(written(frequent_runs(documents, frequent, min_words), "runs"), min_words))
    in_order = W.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    opened = found.withColumn("opens", F.when(F.col("begin") <= reached, 0).otherwise(1))
    spans = opened.withColumn("span", F.sum("opens").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
    merged = spans.groupBy("doc_id", "span").agg(F.min("begin").alias("begin_word"), F.max("end").alias("end_word"),
                                                 F.min("other").alias("other_doc_id"))
    spans = merged.select("doc_id", "begin_word", "end_word", (F.col("end_word") - F.col("begin_word")).alias("n_words"),
                          "other_doc_id", (F.col("other_doc_id") < F.col("doc_id")).alias("repeats_earlier"))
    if own_keys:
        for column in ("doc_id", "other_doc_id"):
            ids = named.select(F.col("row").alias(column), F.col("doc_id").alias("_id"))
            spans = spans.join(ids, column).withColumn(column, F.col("_id")).drop("_id")
    return spans.select("doc_id", "begin_word", "end_word", "n_words", "other_doc_id", "repeats_earlier")
