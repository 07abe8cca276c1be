"""Benchmark decontamination: find test items that stand, copied, edited or
paraphrased in part, inside training documents.

A passage that aligns well enough with an item keeps a known number of the item's
pairs of neighbouring words, wherever words were changed, left out or put in.  So
of an item's rarest pairs, counted over all documents, as many are seeds as it takes
for some to survive in every such passage.  Passages with enough seeds close
together are compared with the item by Smith-Waterman alignment.  Common phrases
are thus no seeds unless an item has nothing else, yet no copy is lost.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import stored, with_columns_or_null
from tillage.llm.tokens import text_chunks
from tillage.llm.words import whole_windows, window_hashes, word_hashes

SEED_WORDS = 2
#: Seeds that a passage must have close together, where the threshold leaves so many.
SEEDS_MET = 3
#: Bits of the filter that drops n-grams no item has before they are counted.
FILTER_BITS = 1 << 23
#: Alignment scores of two equal words, two different ones, and a word left out.
MATCH, MISMATCH, GAP = 1, -1, -1
#: Words of the items looked for at once, about; one such block goes to every executor.
BLOCK_WORDS = 1_000_000
#: Numbers in one table of alignments.
ALIGNED_CELLS = 1_000_000


def split_items(items: DataFrame) -> DataFrame:
    """``item_id``, ``words`` and ``grams`` (hashes) of each different item that has a pair of words."""
    def of_batches(batches):
        import pyarrow as pa

        for batch in batches:
            words, ends = word_hashes(batch.column("text"))
            own = [words[begin:end] for begin, end in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *[pa.array(
                [x.view(np.int64) for x in hashes], pa.list_(pa.int64()))
                for hashes in (own, [window_hashes(x, SEED_WORDS) for x in own])]], ["item_id", "words", "grams"])

    split = with_columns_or_null(items, item_id="bigint", text="string").distinct().mapInArrow(
        of_batches, "item_id bigint, words array<bigint>, grams array<bigint>")
    return split.where(F.size("words") > SEED_WORDS).distinct()


def gram_filter(grams: DataFrame) -> np.ndarray:
    """Bit table of the grams: a fixed size, however many there are."""
    slot = F.pmod("gram", F.lit(FILTER_BITS))
    bits = grams.groupBy((slot / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(gram, {FILTER_BITS}) % 64 as int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for row in bits.collect():
        table[row["word"]] = row["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def gram_counts(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """``gram`` and its ``count`` over all documents, for grams that pass the filter."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(known))

    def of_batches(batches):
        import pyarrow as pa

        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                words, ends = word_hashes(texts)
                grams = window_hashes(words, SEED_WORDS)
                found, counts = np.unique(grams[known[grams % np.uint64(FILTER_BITS)] & whole_windows(ends, SEED_WORDS)],
                                          return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["gram", "count"])

    counted = documents.select("text").mapInArrow(of_batches, "gram bigint, count bigint")
    return counted.groupBy("gram").agg(F.sum("count").alias("count"))


def with_seeds(items: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """Add ``met``, the seeds that a passage must have close together, and ``seeds``.

    A score of s with n words needs at least s words in common and no more than
    (those - s) errors, hence at least s - 1 pairs of neighbours in common.
    """
    surviving = F.ceil(threshold * F.size("words")) - 1
    met = F.greatest(F.lit(1), F.least(F.lit(SEEDS_MET), surviving))
    chosen = F.size("words") - 1 - F.greatest(F.lit(1), surviving) + met
    keyed = items.withColumn("item", F.xxhash64("item_id", "words"))
    each = keyed.select("item", F.posexplode("grams").alias("at", "gram")).join(counts, "gram", "left")
    rarest = each.groupBy("item").agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "at", "gram"))).alias("rarest"))
    return keyed.join(rarest, "item").select("item_id", "words", met.cast("int").alias("met"), F.transform(F.slice(
        "rarest", F.lit(1), chosen.cast("int")), lambda g: g["gram"]).alias("seeds"))


class Seeds:
    """The seeds of a block of items, in order, with the items they belong to."""

    def __init__(self, items: list, threshold: float):
        self.items = [np.array(r["words"], np.int64).view(np.uint64) for r in items]
        self.met = np.array([r["met"] for r in items])
        # An alignment can be longer than its item by the errors that the threshold allows.
        self.span = np.array([ceil((2 - threshold) * len(w)) for w in self.items])
        grams = np.concatenate([np.array(r["seeds"], np.int64).view(np.uint64) for r in items])
        owner = np.repeat(np.arange(len(items)), [len(r["seeds"]) for r in items])
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner = grams[order], owner[order]

    def passages(self, words: np.ndarray, ends: np.ndarray):
        """(text, item, begin, end) of every passage of a flat array of texts that
        has enough of an item's seeds close together."""
        grams = window_hashes(words, SEED_WORDS)
        first = np.searchsorted(self.grams, grams)
        at = np.flatnonzero((self.grams[np.minimum(first, len(self.grams) - 1)] == grams) & whole_windows(ends, SEED_WORDS))
        first = first[at]
        owners = np.searchsorted(self.grams, grams[at], "right") - first
        at, item = np.repeat(at, owners), self.owner[np.repeat(first - np.cumsum(owners) + owners, owners) + np.arange(owners.sum())]
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        text = np.searchsorted(ends, at, "right")
        enough = np.zeros(len(at), bool)
        for met in range(1, SEEDS_MET + 1):
            i = np.flatnonzero(self.met[item[:len(item) - met + 1]] == met)
            j = i + met - 1
            i = i[(item[i] == item[j]) & (text[i] == text[j]) & (at[j] - at[i] <= self.span[item[i]])]
            for step in range(met):
                enough[i + step] = True
        at, item, text = at[enough], item[enough], text[enough]
        if not len(at):
            return []
        opens = np.ones(len(at), bool)
        opens[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (at[1:] - at[:-1] > self.span[item[1:]])
        first, last = np.flatnonzero(opens), np.append(np.flatnonzero(opens)[1:], len(at)) - 1
        begins = np.concatenate([[0], ends[:-1]])
        text, item = text[first], item[first]
        return list(zip(text.tolist(), item.tolist(), np.maximum(begins[text], at[first] - self.span[item]).tolist(),
                   np.minimum(ends[text], at[last] + self.span[item] + 1).tolist()))


def shared_words(item: np.ndarray, passage: np.ndarray) -> int:
    """How many of the item's words the passage has: no alignment matches more."""
    known = set(passage.tolist())
    return sum(word in known for word in item.tolist())


def best_alignments(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman score of each (item, passage) and the passage word it ends with."""
    rows, columns = max(len(a) for a, _ in pairs), max(len(b) for _, b in pairs)
    items, passages = np.zeros((len(pairs), rows), np.uint64), np.ones((len(pairs), columns), np.uint64)
    inside = np.zeros((len(pairs), rows), bool)
    for i, (a, b) in enumerate(pairs):
        items[i, :len(a)], passages[i, :len(b)], inside[i, :len(a)] = a, b, True
        passages[i, len(b):] = ~a[0]
    ramp = -GAP * np.arange(columns + 1)
    score = np.zeros((len(pairs), columns + 1), np.int32)
    best, end = np.zeros(len(pairs), np.int32), np.zeros(len(pairs), np.int64)
    for k in range(rows):
        step = np.where(passages == items[:, k, None], MATCH, MISMATCH)
        new = np.maximum(score + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + step)
        # A run of left-out passage words costs one gap each: a running maximum on a slope.
        new = np.maximum.accumulate(new + ramp, 1) - ramp
        score = np.where(inside[:, k, None], new, score)
        top = score.argmax(1)
        value = score[np.arange(len(pairs)), top]
        end, best = np.where(value > best, top, end), np.maximum(best, value)
    return best, end


def aligned(documents: DataFrame, items: list, threshold: float) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` of the best alignment of
    each document with each of a block of items, where it reaches the threshold."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def of_batches(batches):
        import pyarrow as pa

        seeds = Seeds(shared.value, threshold)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words, ends = word_hashes(texts)
                cases = [(text, item, begin, seeds.items[item], words[begin:end]) for text, item, begin, end in seeds.passages(words, ends)]
                cases = sorted([c for c in cases if shared_words(*c[3:]) >= threshold * len(c[3])], key=lambda c: len(c[4]))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                while cases:
                    # The longest passages first: they set the size of the table.
                    size = max(1, ALIGNED_CELLS // len(cases[-1][4]))
                    block, cases = cases[-size:], cases[:-size]
                    for (text, item, begin, *_), score, end in zip(block, *(x.tolist() for x in best_alignments([c[3:] for c in block]))):
                        found = (score / (MATCH * len(seeds.items[item])), begin + end - 1 - (int(ends[text - 1]) if text else 0))
                        best[text, item] = max(found, best.get((text, item), found))
                kept = [(text, item, *found) for (text, item), found in best.items() if found[0] >= threshold]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([first + k[0] for k in kept], pa.int64())),
                    pa.array([shared.value[k[1]]["item_id"] for k in kept], pa.int64()),
                    pa.array([k[2] for k in kept], pa.float64()), pa.array([k[3] for k in kept], pa.int64())],
                    ["doc_id", "item_id", "score", "end_word"])

    return documents.mapInArrow(of_batches, "doc_id bigint, item_id bigint, score double, end_word bigint")


def contaminated(documents: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document and item whose alignment scores at least
    ``threshold`` of what a full copy of the item would.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``score`` (share of a full copy,
    up to 1) and ``end_word``, the passage's last word in the document.  Items of
    under three words are no evidence and match nothing, nor do null texts.
    Repeated documents are each reported, repeated items once.  Items are looked
    for in blocks of about ``BLOCK_WORDS`` words, each in one pass over all texts.
    """
    documents = with_columns_or_null(documents, doc_id="bigint", text="string")
    split = stored(split_items(items))
    counts = gram_counts(documents, gram_filter(split.select(F.explode("grams").alias("gram"))))
    seeded = stored(with_seeds(split, counts, threshold))
    blocks = ceil((seeded.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_WORDS)
    found = None
    for block in range(blocks):
        rows = seeded.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        if rows:
            of_block = aligned(documents, rows, threshold)
            found = of_block if found is None else found.union(of_block)
    return found if found is not None else documents.sparkSession.createDataFrame(
        [], "doc_id bigint, item_id bigint, score double, end_word bigint")
