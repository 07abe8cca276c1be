"""Periodic runs of words: stretches of a text that say the same thing over and
over, found by a suffix automaton with link-cut access.

Every suffix of the words read so far lies on one path of the automaton's link
tree, from the state of the whole prefix up to the root.  Reading a word colours
that path with the word's number; before that, each stretch of the path in one
colour tells where its suffixes last ended.  If that lies no farther back than the
suffixes are long, two equal blocks stand side by side.  Such squares at
successive words join into a run.  Paths are kept in splay trees, as in link-cut
trees, so recolouring one takes logarithmic time on average.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import with_columns_or_null
from tillage.llm.tokens import text_chunks
from tillage.llm.words import SPREAD, whole_windows, window_hashes, word_hashes

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def repeating_stretches(words: np.ndarray, ends: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """(begin, end) of all stretches of a flat array of texts that can hold a run
    of ``min_words`` words or more; ``ends`` are the texts' ends.

    In such a run every word lies in a block of half that many words that stands in
    the run twice.  Words outside such blocks split texts into stretches, in which
    fewer blocks occur twice, and so on until nothing changes.
    """
    size = -(-min_words // 2)
    blocks = window_hashes(words, size)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    left = len(words) + 1
    while len(begins) and ends[-1] - begins[0] >= min_words:
        lengths = ends - begins
        long = lengths >= min_words
        begins, ends, lengths = begins[long], ends[long], lengths[long]
        if lengths.sum() >= left:
            break
        left = lengths.sum()
        upto = np.cumsum(lengths - size + 1)
        stretch = np.repeat(np.arange(len(begins)), lengths - size + 1)
        at = np.arange(upto[-1] if len(upto) else 0) + np.repeat(begins - upto + lengths - size + 1, lengths - size + 1)
        named = blocks[at] ^ (stretch.astype(np.uint64) * np.uint64(SPREAD))
        order = np.argsort(named, kind="stable")
        same = named[order[1:]] == named[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at[twice], 1)
        np.add.at(change, at[twice] + size, -1)
        covered = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]).astype(np.int8)
        # Stretches of two texts that touch stay apart.
        inner = begins[1:][ends[:-1] == begins[1:]]
        step = np.diff(covered)
        both = inner[(covered[inner] > 0) & (covered[inner + 1] > 0)]
        begins = np.sort(np.concatenate([np.flatnonzero(step == 1), both]))
        ends = np.sort(np.concatenate([np.flatnonzero(step == -1), both]))
    return list(zip(begins.tolist(), ends.tolist()))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: the link and the greatest suffix length
    of each state, and the state of each prefix.  State 1 is the root, 0 is none."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length, prefixes, last = [0, 0], [0, 0], [], 1
    for word in words:
        state = len(link)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        at, last = last, state
        while at and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at:
            target = follow[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(link)
                follow.append(follow[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at and follow[at].get(word) == target:
                    follow[at][word] = copy
                    at = link[at]
        prefixes.append(state)
    return link, length, prefixes


def runs_of(words: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of at least ``min_words``
    words and two periods in ``words``."""
    parent, length, prefixes = suffix_links(words)
    less, more, colour = [0] * len(parent), [0] * len(parent), [-1] * len(parent)

    def raise_once(x: int) -> None:
        """One rotation; the top of a splay tree has the colour of its path."""
        p = parent[x]
        g = parent[p]
        if less[p] == x:
            inner = less[p] = more[x]
            more[x] = p
        else:
            inner = more[p] = less[x]
            less[x] = p
        if inner:
            parent[inner] = p
        if less[g] == p:
            less[g] = x
        elif more[g] == p:
            more[g] = x
        parent[p], parent[x], colour[x] = x, g, colour[p]

    running: dict[int, list[int]] = {}
    found = []
    for end, node in enumerate(prefixes):
        below = 0
        while node:
            p = parent[node]
            while p and (less[p] == node or more[p] == node):
                g = parent[p]
                if g and (less[g] == p or more[g] == p):
                    raise_once(p if (less[g] == p) == (less[p] == node) else node)
                raise_once(node)
                p = parent[node]
            before = colour[node]
            if more[node]:
                colour[more[node]] = before
            period = end - before
            if before >= 0 and period <= length[node]:
                run = running.get(period)
                if run and run[1] == end - 1:
                    run[1] = end
                else:
                    running[period] = run = [end - 2 * period + 1, end]
                    found.append((period, run))
            more[node] = below
            below, node = node, parent[node]
        colour[below] = end
    return sorted((start, last - start + 1, period) for period, (start, last) in found if last - start + 1 >= min_words)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words in one line, of every run only the first period."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    if runs:
        words = [w for w, dropped in zip(words, np.cumsum(drop).tolist()) if not dropped]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Every stretch of at least ``min_words`` words, and two periods, in which
    words a period apart are equal and which no neighbouring word continues.

    Returns, for each row of ``documents``, ``doc_id``, ``runs`` (``start``, the
    number of the first word, ``length`` and smallest ``period``, in this order) and
    ``collapsed``: the text with single blanks between words and only the first
    period of each run.  Words are what white space of ASCII separates, case told
    apart.  Null and empty texts have no runs and an empty ``collapsed``.  Memory
    follows the longest periodic stretch of a single text.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    def of_batches(batches):
        import pyarrow as pa

        kinds = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                hashes, ends = word_hashes(texts, fold=False)
                begins = np.concatenate([[0], ends[:-1]])
                runs: list[list[tuple[int, int, int]]] = [[] for _ in ends]
                for begin, end in repeating_stretches(hashes, ends, min_words):
                    text = int(np.searchsorted(ends, begin, "right"))
                    codes = np.unique(hashes[begin:end], return_inverse=True)[1].tolist()
                    runs[text] += [(int(begin - begins[text]) + start, length, period)
                                   for start, length, period in runs_of(codes, min_words)]
                split = [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], kinds),
                    pa.array([collapsed(words, own) for words, own in zip(split, runs)], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return with_columns_or_null(documents, doc_id="bigint", text="string").mapInArrow(
        of_batches, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: the number of runs, the longest
    one (the earliest, then that of the smallest period, if several are), and
    digests of all runs and of the collapsed text, by which results compare."""
    longest = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
                          lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
