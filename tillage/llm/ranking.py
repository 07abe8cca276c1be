"""Ranked lexical search: the best documents for each of many items, by a
dual-tree search over both.

Terms are runs of ASCII letters and digits and of any other characters beyond
ASCII, with A-Z in lower case.  A document's coordinate for a term grows with the
term's frequency in it and falls with the document's length; an item's is the
term's weight times its occurrences in the item.  The score is the sum of their
products.  Documents and items are grouped into hierarchies whose nodes hold the
maxima of their members' coordinates, so the product of two nodes bounds all
scores between them: where it lies below the weakest of the scores that the
node's items have kept so far, the whole batch is passed over.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillage.llm.decontaminate import FILTER_BITS, gram_filter
from tillage.llm.shared import stored, with_columns_or_null, written
from tillage.llm.tokens import text_chunks
from tillage.llm.words import word_hashes

#: What each byte becomes before texts are split: separators blanks, A-Z lower case.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: Items searched for at once, and the different terms that they have in all, about;
#: one such block goes to every executor.
BLOCK_ITEMS, BLOCK_TERMS = 256, 16_384
#: Numbers in the matrix of one hierarchy of documents, and the sizes of its nodes and of those of items.
TREE_CELLS = 4_000_000
DOCUMENT_NODES, ITEM_NODES = (256, 32), (64, 8)
#: One document in so many is searched first, for scores that the rest must beat.
FIRST_SHARE = 32
#: No coordinate of a document is larger.
MOST = 1_000_000


def terms_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """One hash per term of an Arrow array of texts, and for each text the number of terms up to its end."""
    import pyarrow as pa

    texts = texts.cast(pa.large_string()).fill_null("")
    start, data = texts.offset, texts.buffers()
    bounds = np.frombuffer(data[1], np.int64)[start:start + len(texts) + 1]
    plain = data[2].to_pybytes()[bounds[0]:bounds[-1]].translate(TERM_BYTES) if data[2] else b""
    return word_hashes(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer((bounds - bounds[0]).tobytes()),
                                                        pa.py_buffer(plain)))


def counted_terms(texts, known: np.ndarray | None = None):
    """For an Arrow array of texts: the terms in each text, then for every
    different term of a text (in the filter ``known``) the text's number, the
    term and its occurrences."""
    terms, ends = terms_of(texts)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if known is not None:
        wanted = known[terms % np.uint64(FILTER_BITS)]
        terms, text = terms[wanted], text[wanted]
    order = np.lexsort((terms, text))
    terms, text = terms[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[:len(terms)])
    return np.diff(ends, prepend=0), text[first], terms[first].view(np.int64), np.diff(first, append=len(terms))


def term_lists(table: DataFrame, key: str, known: np.ndarray | None = None) -> DataFrame:
    """``key``, ``n`` (terms in the text), and the text's different ``terms`` with
    their ``counts``; with ``known``, a bit filter, only those that pass it."""
    shared = None if known is None else table.sparkSession.sparkContext.broadcast(np.packbits(known))

    def of_batches(batches):
        import pyarrow as pa

        known = None if shared is None else np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                n, text, terms, counts = counted_terms(texts, known)
                bounds = pa.array(np.searchsorted(text, np.arange(len(n) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).slice(first, len(n)), pa.array(n),
                    pa.ListArray.from_arrays(bounds, pa.array(terms)),
                    pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))], [key, "n", "terms", "counts"])

    return table.select(key, "text").mapInArrow(of_batches, f"{key} bigint, n bigint, terms array<bigint>, counts array<int>")


class ItemTree:
    """A block of items as a matrix over their terms, in an order that puts items
    with the same weightiest term side by side, with the maxima of each node."""

    def __init__(self, rows: list):
        """``rows`` have ``item_id``, ``terms`` and ``gains``: weight times occurrences."""
        self.terms = np.unique(np.concatenate([np.asarray(r["terms"], np.int64) for r in rows]))
        exact = max(sum(r["gains"]) for r in rows) * MOST < 1 << 53
        gains = np.zeros((len(rows), len(self.terms)), np.float64 if exact else np.int64)
        for i, row in enumerate(rows):
            gains[i, np.searchsorted(self.terms, row["terms"])] = row["gains"]
        order = np.argsort(gains.argmax(1), kind="stable")
        self.ids, self.gains = np.array([rows[i]["item_id"] for i in order]), gains[order]
        self.levels = [np.maximum.reduceat(self.gains, np.arange(0, len(rows), size), axis=0) for size in ITEM_NODES]


class Best:
    """The ``k`` best documents found so far for each item of a block."""

    def __init__(self, items: int, k: int, floors: np.ndarray):
        self.k, self.weakest = k, floors
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        """Take in scores; of equal ones the smaller document numbers are better."""
        item, doc, score = (np.concatenate(x) for x in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.weakest[item[last]] = np.maximum(self.weakest[item[last]], score[last])
        self.item, self.doc, self.score = (x[place < self.k] for x in (item, doc, score))


def search(tree: ItemTree, coordinates: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Compare the documents whose ``coordinates`` (one row each) are given with
    all items of the tree, from the largest pairs of nodes down."""
    order = np.argsort((coordinates * tree.gains.max(0)).argmax(1), kind="stable")
    coordinates, ids = coordinates[order], ids[order]
    alive = np.ones((1, 1), bool)
    up_items, up_documents = len(tree.ids), len(ids)
    for of_items, item_size, document_size in zip(tree.levels, ITEM_NODES, DOCUMENT_NODES):
        tops = np.maximum.reduceat(coordinates, np.arange(0, len(ids), document_size), axis=0)
        weakest = np.minimum.reduceat(best.weakest, np.arange(0, len(tree.ids), item_size))
        parents = alive[np.arange(len(of_items)) * item_size // up_items][:, np.arange(len(tops)) * document_size // up_documents]
        rows, columns = np.flatnonzero(parents.any(1)), np.flatnonzero(parents.any(0))
        alive = np.zeros_like(parents)
        bounds = of_items[rows] @ tops[columns].T
        alive[np.ix_(rows, columns)] = (bounds >= weakest[rows, None]) & (bounds > 0)
        alive &= parents
        up_items, up_documents = item_size, document_size
    for node in np.flatnonzero(alive.any(0)):
        documents = slice(node * up_documents, (node + 1) * up_documents)
        items = np.flatnonzero(np.repeat(alive[:, node], up_items)[:len(tree.ids)])
        scores = tree.gains[items] @ coordinates[documents].T
        i, j = np.nonzero((scores >= best.weakest[items, None]) & (scores > 0))
        best.add(items[i], ids[documents][j], scores[i, j].astype(np.int64))


def best_documents(vectors: DataFrame, items: list, k: int, length_ratio: tuple[int, int],
                   floors: dict[int, int]) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the ``k`` best documents of every
    partition for a block of items, but for scores below an item's floor."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, floors))
    n_documents, n_terms = length_ratio

    def of_batches(batches):
        import pyarrow as pa

        tree = ItemTree(shared.value[0])
        best = Best(len(tree.ids), k, np.array([shared.value[1].get(i, 0) for i in tree.ids.tolist()], np.int64))
        for whole in batches:
            size = max(DOCUMENT_NODES[-1], TREE_CELLS // len(tree.terms))
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                # Numbers stay whole: 75 and a quarter by relative length, in hundredths.
                lengths = np.array([75 + 25 * n * n_documents // n_terms for n in batch.column("n").to_pylist()])
                row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
                terms = batch.column("terms").flatten().to_numpy()
                counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
                place = np.minimum(np.searchsorted(tree.terms, terms), len(tree.terms) - 1)
                known = tree.terms[place] == terms
                row, place, counts = row[known], place[known], counts[known]
                coordinates = np.zeros((batch.num_rows, len(tree.terms)), tree.gains.dtype)
                coordinates[row, place] = 1_000_000_000 * counts // (1000 * counts + 12 * lengths[row])
                search(tree, coordinates, batch.column("doc_id").to_numpy(), best)
        yield pa.RecordBatch.from_arrays([pa.array(tree.ids[best.item]), pa.array(best.doc),
                                          pa.array(best.score)], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(of_batches, "item_id bigint, doc_id bigint, score bigint")


def top(found: DataFrame, k: int) -> DataFrame:
    """Number each item's documents from the best down and keep ``k``."""
    in_order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for every item: ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    Only documents with a score above 0 appear, so an item may have fewer than
    ``k`` or none.  Null and empty texts have no terms: such documents count for
    nothing, such items find nothing.  Rows without ``doc_id`` count in the
    statistics but aren't found, as no result could name them; items without
    ``item_id`` are left out.  The texts of items that share an id are taken
    together, exact repeats once.  Documents that share an id are ranked each by itself.  Columns other than ids and ``text`` are ignored.
    """
    documents = with_columns_or_null(documents, doc_id="bigint", text="string")
    texts = with_columns_or_null(items, item_id="bigint", text="string").where("item_id is not null").distinct()
    asked = stored(term_lists(texts, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                   .groupBy("item_id", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")))
    vectors = written(term_lists(documents, "doc_id", gram_filter(asked.select(F.col("term").alias("gram")))), "terms")
    n_documents, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_documents) + 2) / (2 * F.col("df") + 1)))
    weighed = stored(asked.join(holding, "term").select("item_id", "term", (weight * F.col("times")).alias("gain"))
                     .groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("gain").alias("gains")))
    n_items, n_asked = weighed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    blocks = max(ceil(n_items / BLOCK_ITEMS), ceil(n_asked / BLOCK_TERMS))
    named, found = vectors.where("doc_id is not null"), None
    first = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    sizes = (n_documents, n_terms)
    for block in range(blocks):
        rows = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        floors = {r["item_id"]: r["score"] for r in top(best_documents(first, rows, k, sizes, {}), k).where(
            F.col("rank") == k).collect()}
        of_block = best_documents(named, rows, k, sizes, floors)
        found = of_block if found is None else found.union(of_block)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    return top(found, k)
