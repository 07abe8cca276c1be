"""Runs of words against a search over all periods."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import words
from tillage.llm import periodic


def all_runs(codes: list, min_words: int) -> list[tuple[int, int, int]]:
    """Try every period on every stretch; multiples of a smaller period don't count."""
    found = []
    for period in range(1, len(codes) // 2 + 1):
        at = 0
        while at + period < len(codes):
            start = at
            while at + period < len(codes) and codes[at] == codes[at + period]:
                at += 1
            length = at - start + period
            run = codes[start:start + length]
            if at > start and length >= max(min_words, 2 * period) and not any(
                    period % p == 0 and run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            at = max(at, start + 1)
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_equal_trying_every_period(letters):
    draw = random.Random(letters)
    for _ in range(300):
        codes = [draw.randrange(letters) for _ in range(draw.randint(0, 50))]
        assert periodic.runs_of(codes, 2) == all_runs(codes, 2)


def test_runs_and_collapsed_texts(documents, odd_texts):
    drawn = words(3, 4000)
    texts = odd_texts + [
        " ".join(drawn[:50]), "\t".join(drawn[:20] + drawn[20:27] * 5 + drawn[27:40]), "spam " * 40 + "end", "Spam spam " * 9,
        " ".join(drawn[:900] * 3), " ".join(drawn[:6] * 2), " ".join(drawn[:5] * 2)]
    found = periodic.periodic_runs(documents(texts), min_words=12).collect()
    assert len(found) == len(texts)
    for row in found:
        own = (texts[row.doc_id] or "").encode().split()
        runs = [tuple(run) for run in row.runs]
        if len(own) < 5000:
            assert runs == all_runs(own, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(own) if i not in dropped)


def test_report_names_the_longest_run(spark):
    found = spark.createDataFrame([(1, [(0, 12, 3), (20, 30, 4), (60, 30, 2)], "x"), (2, [], "")],
                                  f"doc_id bigint, runs {periodic.RUNS}, collapsed string")
    rows = {r.doc_id: r for r in periodic.run_report(found).collect()}
    assert tuple(rows[1])[1:6] == (3, 20, 30, 4, 7500)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert periodic.run_report(found.limit(0)).isEmpty()
