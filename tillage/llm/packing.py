"""Mixture-controlled packing of documents into fixed-length token sequences.

Every source is a queue of its documents' ids.  Each window of sequences
credits every queue its target share, deals out whole ids and carries what is
left of a credit on as a deficit, so each window meets the target to within one
id per source.  What has been dealt by the end of any window follows from the
credits alone: a task can therefore start at any window with the right deficits,
and ids never leave the order in which they were tokenised.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import join_small, running_start, stored, with_columns_or_null, work_folder
from tillage.llm.tokens import text_chunks, text_encoder

#: Sequences per window: each window meets the mixture, and a document is cut
#: at window borders only once in so many sequences.
WINDOW_SEQUENCES = 64
#: Numbers a task holds at once while it works out window borders (some 8 MB an array).
BORDER_CELLS = 1_000_000
#: Text bytes encoded at once, and words each worker remembers: the larger, the fewer words are looked up and encoded anew.
CHUNK_BYTES = 2_000_000
REMEMBERED_WORDS = 400_000


def dealt(totals: np.ndarray, shares: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Ids dealt from each queue (columns) once ``upto`` ids were dealt in all.

    Deficit round-robin in closed form: all queues are credited in proportion
    to ``shares`` until the whole ids on credit come to ``upto``.  An empty
    queue gets no more; the others then share what it would have had.  Ids that
    fall due at the same credit are dealt in the order of the queues.
    """
    upto = np.minimum(np.asarray(upto, np.int64), totals.sum())[:, None]

    def due(credit):
        return np.minimum(totals, np.floor(credit * shares + 0.5).astype(np.int64))

    low = np.zeros((len(upto), 1))
    high = np.full((len(upto), 1), float((totals / shares).max(initial=0)) * 1.001 + 1 / shares.min(initial=1))
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        enough = due(middle).sum(1, keepdims=True) > upto
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    sure = due(low)
    more = due(high) - sure
    before = np.cumsum(more, 1) - more
    return sure + np.clip(upto - sure.sum(1, keepdims=True) - before, 0, more)


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Where sequences start in the dealt order, and its end.

    All are full but for the rest under ``length``: it is laid out in sequences
    whose lengths are powers of two, which need no padding."""
    rest = [1 << bit for bit in reversed(range(length.bit_length())) if (total % length) >> bit & 1]
    return np.cumsum([total - total % length, *rest])


def pack(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048,
         mixture: Mapping[str | None, float] | None = None, by: str = "source") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    ``mixture`` gives the weight of each value of column ``by``; without it (or
    for a source it leaves out) a source weighs as many ids as it has.  Null is
    a source of its own.  A null text is an empty document, which still has its
    end id.  Rows with one ``doc_id`` are packed one by one.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` in the document,
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``window``.  Per-source
    totals come to the driver and go out with every task: sources are a dimension
    of thousands of values, not a key of documents.
    """
    spark = documents.sparkSession

    def encoded(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, queued = text_encoder(tokenizer_file, REMEMBERED_WORDS), TaskContext.get().partitionId(), {}
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                sources = batch.column("source").slice(first, len(texts)).to_pylist()
                ids, counts = encoder.encode(texts, end_id)
                data, ends, places = ids.astype("<u4").tobytes(), np.cumsum(counts).tolist(), []
                for source, n in zip(sources, counts.tolist()):
                    places.append(queued.get(source, 0))
                    queued[source] = places[-1] + n
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(texts), pa.int32()),
                    "doc_id": batch.column("doc_id").slice(first, len(texts)), "source": pa.array(sources, pa.string()),
                    "place": pa.array(places, pa.int64()), "n": pa.array(counts),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip([0, *ends], ends)], pa.binary())})

    columns = with_columns_or_null(documents, doc_id="bigint", text="string", **{by: "string"})
    path = work_folder(spark, "tokens")
    schema = "part int, doc_id bigint, source string, place bigint, n bigint, ids binary"
    columns.withColumnRenamed(by, "source").mapInArrow(encoded, schema).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(schema).parquet(path)

    sizes = stored(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")))
    totals = {r["source"]: r["n"] for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    order = sorted(totals, key=lambda s: (s is not None, s))
    queue_totals = np.array([totals[s] for s in order], np.int64)
    weights = {} if mixture is None else mixture
    shares = np.array([weights.get(s, totals[s]) for s in order], float)
    shares /= shares.sum() or 1
    bases = stored(running_start(sizes.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
                                 "n", key="queue"))
    placed = join_small(tokens.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), bases,
                        ["part", "queue"]).select("doc_id", "source", (F.col("base") + F.col("place")).alias("place"),
                                                  "n", "ids")
    pieces = cutter(order, queue_totals, shares, length)
    return placed.mapInArrow(pieces, "doc_id bigint, source string, start bigint, length bigint, ids binary, "
                                     "doc_tokens bigint, sequence_id bigint, offset bigint, window bigint")


def cutter(order: list, totals: np.ndarray, shares: np.ndarray, length: int):
    """The task that cuts queued documents at the borders of windows and sequences."""
    window = length * WINDOW_SEQUENCES
    total = int(totals.sum())
    edges = sequence_starts(total, length)
    full = total // length

    rows_at_once = max(1, BORDER_CELLS // max(1, len(totals)))

    def windows_of(queues: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The window that holds an id of each queue, from what all queues have been
        dealt at the credit at which the id falls due.  It may be one off, or more
        where sources outnumber the ids of a window: see ``spare``."""
        credits = (places + 0.5) / shares[queues]
        return np.concatenate([np.minimum(totals, np.floor(credits[i:i + rows_at_once, None] * shares + 0.5)).sum(1)
                               for i in range(0, len(credits), rows_at_once)]) // window

    # Ids due at one credit, and rounding, shift an id by less than two ids per source.
    spare = 2 * len(totals) // window + 1

    def borders_of(queues: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> list[tuple]:
        """For each queue its windows ``first`` to ``last`` + 1, the ids it was dealt
        before each of them, and those that the queues before it were dealt."""
        lows = np.maximum(windows_of(queues, firsts) - spare, 0).astype(np.int64)
        highs = np.minimum(windows_of(queues, lasts) + spare, total // window).astype(np.int64)
        windows = [np.arange(low, high + 2) for low, high in zip(lows, highs)]
        numbers, owners = np.concatenate(windows), np.repeat(queues, highs - lows + 2)
        needed, row = np.unique(numbers, return_inverse=True)
        own, before = np.empty(len(numbers), np.int64), np.empty(len(numbers), np.int64)
        for i in range(0, len(needed), rows_at_once):
            given = dealt(totals, shares, needed[i:i + rows_at_once] * window)
            here = np.flatnonzero((row >= i) & (row < i + rows_at_once))
            own[here] = given[row[here] - i, owners[here]]
            before[here] = np.cumsum(given, 1)[row[here] - i, owners[here]] - own[here]
        ends = np.cumsum(highs - lows + 2)[:-1]
        return list(zip(windows, np.split(own, ends), np.split(before, ends)))

    def cut(places: np.ndarray, counts: np.ndarray, windows: np.ndarray, given: np.ndarray, before: np.ndarray):
        """(document, first id in it, number of ids, place in the dealt order, window) of each piece."""
        by_place = np.argsort(places)
        begins, ends = places[by_place], (places + counts)[by_place]
        # Where this queue's ids of each window begin: in the queue, and among all dealt ids.
        in_queue = given[:-1]
        in_order = windows[:-1] * window + np.diff(before)
        borders = [begins, in_queue]
        for a, g, n in zip(in_queue, in_order, np.diff(given)):
            borders.append(a - g + np.arange(-(-g // length) * length, min(g + n, full * length), length))
            borders.append(a - g + edges[(edges >= g) & (edges < g + n)])
        starts = np.unique(np.concatenate(borders))
        doc = np.searchsorted(begins, starts, "right") - 1
        starts, doc = starts[doc >= 0], doc[doc >= 0]
        stops = np.minimum(np.append(starts[1:], ends[-1]), ends[doc])
        starts, stops, doc = (x[stops > starts] for x in (starts, stops, doc))
        w = np.searchsorted(in_queue, starts, "right") - 1
        return by_place[doc], starts - begins[doc], stops - starts, in_order[w] + starts - in_queue[w], windows[w]

    def pieces(batches):
        import pyarrow as pa

        numbers = {source: i for i, source in enumerate(order)}
        for batch in batches:
            queues = np.array([numbers[s] for s in batch.column("source").to_pylist()])
            places, counts = batch.column("place").to_numpy(), batch.column("n").to_numpy()
            doc_ids, ids = batch.column("doc_id"), batch.column("ids")
            if not len(queues):
                continue
            by_queue = np.argsort(queues, kind="stable")
            present, begins = np.unique(queues[by_queue], return_index=True)
            groups = np.split(by_queue, begins[1:])
            borders = borders_of(present, np.array([places[rows].min() for rows in groups]),
                                 np.array([(places[rows] + counts[rows]).max() - 1 for rows in groups]))
            for queue, rows, border in zip(present, groups, borders):
                doc, start, size, at, number = cut(places[rows], counts[rows], *border)
                doc = rows[doc]
                tail = np.searchsorted(edges, at, "right") - 1
                in_tail = tail >= 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.take(pa.array(doc)), "source": pa.array([order[queue]] * len(doc), pa.string()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()),
                    "ids": pa.array([ids[d].as_buffer().slice(4 * a, 4 * n).to_pybytes()
                                     for d, a, n in zip(doc.tolist(), start.tolist(), size.tolist())], pa.binary()),
                    "doc_tokens": pa.array(counts[doc], pa.int64()),
                    "sequence_id": pa.array(np.where(in_tail, full + tail, at // length), pa.int64()),
                    "offset": pa.array(np.where(in_tail, at - edges[tail], at % length), pa.int64()),
                    "window": pa.array(number, pa.int64())})

    return pieces
