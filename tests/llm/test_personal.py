"""Personal data in standard form against plain patterns, in other forms against
made-up labels.  All addresses and numbers are invented for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.conftest import words
from tillage.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_pattern(text: str | None) -> list[tuple]:
    def valid(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    found = [(m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return [(personal.KINDS[k], start, end) for start, k, end in sorted(found)]


def test_standard_values_equal_plain_patterns():
    draw = random.Random(4)
    parts = ["@", ".", "+", "-", " ", "(", ")", "a", "b.c", "x@y.z", "1", "25", "300", "10.0.0.1", "4111 1111 1111 1111",
             "+1 (212) 555-0100", "é", "_", "%", "@@", "1.2.3"]
    for _ in range(5000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        assert [(personal.KINDS[k], a, b) for a, b, k in personal.standard_values(text)] == by_pattern(text), text


def test_long_runs_of_one_kind_of_character_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "+1" + " " * 300_000, "999." * 100_000 + "@" * 100_000, "a@" * 100_000):
        assert not [span for span in personal.standard_values(text) if span[2] != 1]
        assert len(personal.proposed_values(text)) < 2 * len(text)


def invented_texts(seed: int, n: int, forms: dict) -> list[tuple[str, str, bool]]:
    """(text, value, whether it is personal) with one value each among invented words."""
    draw, made = random.Random(seed), []
    for i in range(n):
        form, personal_data = draw.choice(list(forms.items()))
        value = re.sub("#", lambda _: str(draw.randint(2, 9)), form)
        own = words(seed * n + i, 12)
        made.append((" ".join(own[:6] + [value] + own[6:]), value, personal_data))
    return made


STANDARD = {"+1 (###) 555-####": True, "ann.##@mail.example.com": True, "10.#.1#.##": True,
            "20##-0#-1# 1#:##": False, "EUR ###.###.###": False, "order ########-###": False, "news at www.example.com": False}
OTHER = {"(###) 555-####": True, "### 555 ####": True, "bob.# at mail dot example dot com": True, "eve##(at)example.com": True,
         "20##-0#-1#": False, "EUR ### ### ###": False, "order ####-####": False, "seen at www.example.org": False}


def test_other_forms_are_found_by_form_and_context(documents, odd_texts):
    learnt, judged = invented_texts(1, 600, STANDARD), invented_texts(2, 200, OTHER)
    texts = [t for t, _, _ in learnt + judged] + odd_texts
    found = {r.doc_id: r.spans for r in personal.find_personal_data(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.standard] == by_pattern(text)
    hits = [any(value[-8:] in text[s.start:s.end] for s in found[600 + i]) for i, (text, value, _) in enumerate(judged)]
    right = sum(hit for hit, (_, _, is_personal) in zip(hits, judged) if is_personal)
    assert right >= 0.9 * sum(is_personal for _, _, is_personal in judged)
    assert right >= 0.9 * sum(bool(found[600 + i]) for i in range(200))


def test_labelled_findings_replace_own_examples(spark, documents):
    # Here, contrary to the defaults, numbers such as "ref 555 1234" are what to find.
    rows = [(f"abc ref 555 {i} abc", 8, 16, "phone", 1) for i in range(1000, 1200)] + [
        (f"abc 1{i} 555 12 777 abc", 4, 20, "phone", 0) for i in range(1000, 1200)]
    findings = spark.createDataFrame(rows, "text string, start int, end int, kind string, is_personal int")
    found = personal.find_personal_data(documents(["see ref 555 9999 there"]), findings).collect()
    assert [(s.kind, s.start, s.end) for s in found[0].spans] == [("phone", 8, 16)]


def test_every_example_counts(spark):
    # Made-up features: 30,000 plain cases of each label, and fewer of a kind of their own on both sides.
    def example(kind, digits):
        return [float(kind), float(digits)] + [0.0] * (len(personal.FEATURES) - 2)

    counts = [(example(3, 10), 1.0, 30_000), (example(3, 5), 0.0, 30_000), (example(2, 16), 1.0, 400), (example(2, 15), 0.0, 400)]
    table = spark.createDataFrame(counts, "features array<double>, label double, n int")
    examples = table.selectExpr("features", "label", "explode(sequence(1, n)) as i").withColumnRenamed("i", "drawn")
    seen = []
    judge, personal.threshold = personal.threshold, lambda *own: seen.append([int(x.sum()) for x in own[1:]]) or judge(*own)
    try:
        trees, thresholds = personal.fitted(examples)
    finally:
        personal.threshold = judge
    assert seen[:2] == [[0, 0], [0, 0]]
    assert 150 < seen[2][0] < 250 and 14_500 < seen[3][0] < 15_500 and 7_200 < seen[3][1] < 7_800
    scores = trees.scores([example(3, 10), example(3, 5), example(2, 16), example(2, 15)] @ np.eye(len(personal.FEATURES)))
    assert list(scores >= [thresholds[k] for k in (3, 3, 2, 2)]) == [True, False, True, False]


def test_texts_without_examples(documents):
    assert personal.find_personal_data(documents([])).isEmpty()
    found = personal.find_personal_data(documents([None, "no data", "jo@example.com"])).collect()
    assert sorted(len(r.spans) for r in found) == [0, 0, 1]


def test_redacted_text_names_the_kinds(documents):
    texts = ["Ärger: jo@example.com, +1 212 555 0100.", "plain", None, "+4111 1111 1111 1111 x"]
    table = documents(texts)
    found = personal.find_personal_data(table).join(table.select("doc_id", "text"), "doc_id")
    shown = {r.doc_id: r[1] for r in found.select("doc_id", personal.redacted("text", F.col("spans"))).collect()}
    assert shown == {0: "Ärger: [email], [phone].", 1: "plain", 2: None, 3: "+[card] x"}
