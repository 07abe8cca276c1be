"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import words
from tillage.llm import ranking


def terms(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def all_ranked(texts: list, items: dict, k: int) -> list[tuple]:
    """Every item against every text, without any pruning."""
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    n_texts, total = sum(1 for c in counts.values() if c), sum(map(Counter.total, counts.values()))
    holding = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n_texts // total if total else 0
            scores.append((-sum(n * math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                                for t, n in Counter(terms(text)).items() if c[t]), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(rows)


def test_ranks_equal_scoring_every_pair(spark, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(ranking, "TREE_CELLS", 1)
    drawn = [words(i, 40) for i in range(30)]
    texts = odd_texts + [" ".join(drawn[i % 30][:5 + i % 36] + drawn[i * 7 % 30][:i % 9]) for i in range(300)]
    items = {i: ", ".join(drawn[i][i:i + 12]).upper() for i in range(25)} | {100: None, 101: "", 102: "one ONE two", 103: texts[50]}
    table = spark.createDataFrame([(i, t, "x") for i, t in items.items()] * 2, "item_id bigint, text string, score string")
    found = ranking.ranked_documents(documents(texts), table, k=10)
    assert sorted(map(tuple, found.collect())) == all_ranked(texts, items, 10)


def test_no_documents_or_no_items_give_no_ranks(spark, documents):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert ranking.ranked_documents(documents([]), items).isEmpty()
    assert ranking.ranked_documents(documents(["one"]), items.limit(0)).isEmpty()
    assert ranking.ranked_documents(documents([None, ""]), items).isEmpty()


def test_far_nodes_are_passed_over():
    rows = [{"item_id": i, "terms": [i], "gains": [1000]} for i in range(64)]
    tree = ranking.ItemTree(rows)
    best = ranking.Best(64, 1, np.zeros(64, np.int64))
    coordinates = np.repeat(np.eye(64), 8, axis=0) * np.tile(np.arange(1, 9), 64)[:, None]
    seen = []
    best.add, add = lambda *x: (seen.append(len(x[0])), add(*x)), best.add
    ranking.search(tree, coordinates, np.arange(512), best)
    assert (best.doc % 8 == 7).all() and len(best.doc) == 64
    assert sum(seen) <= 512  # of 64 * 512 pairs
