"""Language-model scores from a probabilistic suffix tree over words.

States are contexts of up to two words.  A context is kept only if its own
next-word distribution predicts its occurrences, each left out in turn, better
than its suffix does.  A word's probability comes from the longest kept suffix
of what stands before it, mixed with those of shorter ones down to single words: a
suffix gets the share that words seen once after the context had (Good-Turing).

The tree grows with the corpus, so it is never gathered in one place.  Texts lie
in blocks; a block sends each n-gram it has once, with its count, to the task
that adds up a range of n-grams, and gets the totals back for its own.  However
frequent an n-gram is, it costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import with_columns_or_null
from tillage.llm.words import BASE, SPREAD, word_hashes

#: Text bytes of a block.
BLOCK_BYTES = 12_000_000
#: Share of a state's probability that comes from the next shorter suffix while
#: it is tested, and the least share in scores.
TEST_SHARE = 0.5
LEAST_SHARE = 0.05
#: Bits by which a context must predict its occurrences better to be kept; some
#: among so many contexts gain a little by chance.
LEAST_GAIN = 8
#: Gains are summed in steps of this part of a bit.
GAIN_STEPS = 8
#: The token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Asks a range for the number of its tokens in training texts, and of different ones among them.
SIZES = 3
MESSAGE = "range int, block int, kind int, keys binary, numbers binary"


def in_order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order.  Sorting their first bits with the
    place behind them is faster; keys that only later bits tell apart are sorted whole."""
    bits = np.uint64(len(keys).bit_length())
    order = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    order = order.astype(np.int64)
    found = keys[order]
    return np.argsort(keys) if (found[1:] < found[:-1]).any() else order


class Block:
    """The tokens of a block's texts, and its n-grams up to each token."""

    def __init__(self, texts: pd.Series, trains: pd.Series):
        import pyarrow as pa

        words, ends = word_hashes(pa.array(texts, pa.string(), from_pandas=True))
        self.counts = np.diff(ends, prepend=0) + 1
        self.tokens = np.insert(words, ends, END)
        self.ends = np.cumsum(self.counts)
        self.doc = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        at = np.arange(len(self.tokens)) - (self.ends - self.counts)[self.doc]
        self.trains = trains.to_numpy(dtype=bool)[self.doc]
        self.has = [at >= n for n in range(3)]
        self.found: dict[int, tuple] = {}
        self.grams = [self.tokens]
        for _ in range(2):
            joined = np.zeros_like(self.tokens)
            joined[1:] = self.grams[-1][:-1] * np.uint64(BASE) + self.tokens[1:]
            joined ^= joined >> np.uint64(31)
            self.grams.append(joined * np.uint64(SPREAD))
        pa.default_memory_pool().release_unused()

    def distinct(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The different n-grams (``n`` words before the last) in order, and which
        of them stands at each token that has one."""
        if n not in self.found:
            grams, self.grams[n] = self.grams[n][self.has[n]], None
            order = in_order(grams)
            grams = grams[order]
            first = np.diff(grams, prepend=~grams[:1]) != 0
            which = np.empty(len(grams), np.int32)
            which[order] = np.cumsum(first, dtype=np.int32) - 1
            self.found[n] = grams[first], which
        return self.found[n]

    def spread(self, n: int, which: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Numbers of the different n-grams, at each token (0 where there is none)."""
        out = np.zeros(len(self.tokens), numbers.dtype)
        out[self.has[n]] = numbers[which]
        return out


def packed(numbers: np.ndarray) -> bytes:
    """Small whole numbers as compressed bytes, first bytes first."""
    from zstandard import ZstdCompressor

    by_byte = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    return ZstdCompressor(level=1).compress(by_byte.tobytes())


def unpacked(data: bytes, kind) -> np.ndarray:
    from zstandard import ZstdDecompressor

    by_byte = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(by_byte.T).reshape(-1).view(kind)


def key_type(kind: int):
    return np.uint64 if kind == 0 else np.uint32


def messages(block: int, kind: int, keys: np.ndarray, numbers: list[np.ndarray], ranges: int) -> list[tuple]:
    """Sorted keys with their numbers, cut at fixed borders.  Within a range 32
    bits tell n-grams apart; single words keep all of their hash."""
    borders = [(i << 64) // ranges for i in range(ranges)]
    cuts = [*np.searchsorted(keys, np.array(borders, np.uint64)).tolist(), len(keys)]
    out = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            own = keys[a:b] - np.uint64(borders[i])
            if kind:
                own = (own >> np.uint64(33 - ranges.bit_length())).astype(np.uint32)
            steps = np.diff(own, prepend=own.dtype.type(0))
            out.append((i, block, kind, packed(steps), packed(np.concatenate([x[a:b].astype(np.int32) for x in numbers]))))
    return out


def totals(answer_of):
    """The task that adds up the numbers of equal keys and answers every block
    with ``answer_of`` their sums."""
    def add_up(sent: pd.DataFrame) -> pd.DataFrame:
        answers, sizes = [], np.zeros(2, np.int64)
        for kind, rows in sent.groupby("kind"):
            if kind == SIZES:
                answers.append(rows.assign(numbers=packed(sizes)))
                continue
            keys = [np.cumsum(unpacked(k, key_type(kind)), dtype=key_type(kind)) for k in rows["keys"]]
            numbers = [unpacked(x, np.int32).reshape(-1, len(k)) for x, k in zip(rows["numbers"], keys)]
            distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
            sums = [np.bincount(which, np.concatenate(column), len(distinct)) for column in zip(*numbers)]
            if kind == 0:
                sizes = np.array([sums[0].sum(), np.count_nonzero(sums[0])], np.int64)
            cuts = np.cumsum([len(k) for k in keys])[:-1]
            found = answer_of(*sums).astype(np.int32)[which]
            answers.append(rows.assign(keys=b"", numbers=[packed(x) for x in np.split(found, cuts)]))
        return pd.concat(answers)

    return add_up


def answer(rows: pd.DataFrame, kind: int) -> np.ndarray:
    own = rows[rows["kind"] == kind].sort_values("range")
    return np.concatenate([np.zeros(0, np.int32), *[unpacked(x, np.int32) for x in own["numbers"]]])


def training_sizes(rows: pd.DataFrame) -> tuple[int, int]:
    """Number of tokens in training texts, and of different ones among them."""
    found = [unpacked(x, np.int64) for x in rows.loc[rows["kind"] == SIZES, "numbers"]]
    return tuple(np.sum(found, axis=0).tolist())


def score(documents: DataFrame, trains: Column) -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the rows
    for which ``trains`` holds.

    Tokens are words (white space of ASCII parts them, A-Z count as lower case)
    and one end per text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (single words with
    add-one smoothing) and ``score`` (the tree) for every row.  A null text is
    empty: it has just its end.  Repeated rows get equal scores.  Columns other
    than ``doc_id``, ``text`` and those of ``trains`` are ignored.
    """
    rows = with_columns_or_null(documents.withColumn("_trains", F.coalesce(trains, F.lit(False))), doc_id="bigint",
                                text="string", _trains="boolean").withColumnRenamed("_trains", "trains")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES + 1)

    def probabilities(block: Block, counts: pd.DataFrame, left_out: int) -> tuple[list, list, list]:
        """At each token: the single-word probability and that of each context
        length on its own; how often each n-gram and each context was seen."""
        seen = [block.spread(n, block.distinct(n)[1], answer(counts, n)).astype(float) for n in range(3)]
        root = (seen[0] + 1) / (sum(training_sizes(counts)) + 1)
        before = [np.concatenate([[0.0], s[:-1]]) * block.has[n + 1] for n, s in enumerate(seen[:2])]
        own = [np.maximum(seen[n + 1] - left_out, 0) / np.maximum(before[n] - left_out, 1) for n in range(2)]
        return [root, *own], seen, before

    def counts_of(rows: pd.DataFrame) -> pd.DataFrame:
        block, number = Block(rows["text"], rows["trains"]), int(rows["block"].iat[0])
        sent = [(i, number, SIZES, b"", b"") for i in range(blocks)]
        for n in range(3):
            keys, which = block.distinct(n)
            numbers = np.bincount(which, block.trains[block.has[n]], len(keys))
            sent += messages(number, n, keys, [numbers], blocks)
        return pd.DataFrame(sent, columns=["range", "block", "kind", "keys", "numbers"])

    def contexts(block: Block, before: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts of ``n`` words seen twice or more, at the tokens that follow them."""
        after = np.flatnonzero(before >= 2)
        keys, which = block.distinct(n - 1)
        which = which[(np.cumsum(block.has[n - 1]) - 1)[after - 1]]
        used = np.zeros(len(keys), bool)
        used[which] = True
        return after, keys[used], (np.cumsum(used) - 1)[which]

    def gains_of(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        block, sent = Block(rows["text"], rows["trains"]), []
        (suffix, *own), seen, before = probabilities(block, counts, left_out=1)
        for n in (1, 2):
            mixed = (1 - TEST_SHARE) * own[n - 1] + TEST_SHARE * suffix
            after, keys, which = contexts(block, before[n - 1], n)
            gain = np.where(block.trains, np.log2(mixed / suffix), 0)[after]
            once = (block.trains & (seen[n] == 1))[after]
            sums = [np.bincount(which, numbers, len(keys)) for numbers in (gain * GAIN_STEPS, once)]
            sent += messages(int(rows["block"].iat[0]), n - 1, keys, [sums[0].round(), sums[1]], blocks)
            suffix = np.maximum(suffix, mixed)
        return pd.DataFrame(sent, columns=["range", "block", "kind", "keys", "numbers"])

    def scores_of(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows["text"], rows["trains"])
        counts, gains = answers[~answers["gain"]], answers[answers["gain"]]
        (root, *own), seen, before = probabilities(block, counts, left_out=0)
        chance = root
        for n in (1, 2):
            after, _, which = contexts(block, before[n - 1], n)
            once = answer(gains, n - 1)[which]
            at, once = after[once >= 0], once[once >= 0]
            share = np.clip(once / before[n - 1][at], LEAST_SHARE, 1)
            chance = chance.copy()
            chance[at] = (1 - share) * own[n - 1][at] + share * chance[at]
        docs = len(rows)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "n_tokens": block.counts,
            "n_known": np.bincount(block.doc, seen[0] > 0, docs).astype(np.int64), "train_tokens": training_sizes(counts)[0],
            "base_score": np.bincount(block.doc, np.log10(root), docs),
            "score": np.bincount(block.doc, np.log10(chance), docs)})

    # Ids travel as text: beside a null, pandas would round large numbers.
    dealt = rows.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    texts = dealt.repartition("block")
    counts = texts.groupBy("block").applyInPandas(counts_of, MESSAGE).groupBy("range").applyInPandas(
        totals(lambda seen: seen), MESSAGE)
    gains = texts.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(gains_of, MESSAGE).groupBy(
        "range").applyInPandas(totals(lambda gain, once: np.where(gain > LEAST_GAIN * GAIN_STEPS, once, -1)), MESSAGE)
    answers = counts.withColumn("gain", F.lit(False)).union(gains.withColumn("gain", F.lit(True)))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        scores_of, "doc_id string, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ).withColumn("doc_id", F.col("doc_id").cast("bigint"))
