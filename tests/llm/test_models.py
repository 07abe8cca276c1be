"""Language ID, language-model scores, secret scans and shards."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import words
from tillage.llm import languages, secrets, sharding, suffix_tree


def test_language_on_held_out_texts(documents, odd_texts):
    english = "the quick brown fox jumps over the lazy dog and then it runs back to the other side of the field"
    german = "der schnelle braune Fuchs springt über den faulen Hund und läuft dann wieder auf die andere Seite zurück"
    cut = [" ".join(text.split()[i % 7:i % 7 + 9]) for i in range(40) for text in (english, german)]
    table = documents([*odd_texts, *cut]).withColumn(
        "lang", F.when(F.col("doc_id") >= len(odd_texts), F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de")))
    found = {r.doc_id: r for r in languages.identify(table, trains=F.col("doc_id") % 5 != 0).collect()}
    assert len(found) == table.count() and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3
    held_out = [r for i, r in found.items() if i >= len(odd_texts) and i % 5 == 0]
    assert all(r.lang_pred == r.lang for r in held_out)
    unlabelled = languages.identify(table, trains=F.lit(False))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_suffix_tree_scores(documents, odd_texts):
    line = words(11, 30)
    texts = [*odd_texts[:8], *[" ".join([*words(500 + i, 20), *line]) for i in range(30)]]
    trains = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in suffix_tree.score(documents(texts), trains).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, text in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in text)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (
            len(text), sum(w in counts for w in text), total)
    held_out = [found[i] for i in range(9, len(texts), 4)]
    assert all(r.base_score + 20 < r.score < 0 for r in held_out)
    assert suffix_tree.score(documents(texts).limit(0), trains).count() == 0


def test_keys_that_only_later_bits_tell_apart_are_sorted():
    for keys in ([], [5], [3, 2, 3, 1, 2, 0], [2**64 - 1, 7, 2**63, 2**63 + 1, 2**63, 7]):
        keys = np.array(keys, np.uint64)
        assert keys[suffix_tree.in_order(keys)].tolist() == sorted(keys.tolist())


def test_secrets_are_found_and_struck_out(documents, odd_texts):
    # All keys here are made up for the test.
    keys = [f"{i * 7919:04x}9c1e5f2a7b3d4860{i * 104729:06x}e1d2c3b4a5f6" for i in range(1, 31)]
    texts = [*odd_texts, *[f'set token = "{k}" and go on' for k in keys],
             *[f"card {4000123412340000 + i} see https://example.org/data/file{i}/report2024 end" for i in range(30)]]
    table = documents(texts)
    found = secrets.scan(table)
    assert {r.value for r in found.where("is_secret").collect()} == set(keys)
    assert found.where("not is_secret").count() >= 60
    cleaned = {r.doc_id: r.text for r in secrets.redact(table, found).collect()}
    n = len(odd_texts)
    assert [cleaned[i] for i in range(n)] == odd_texts
    assert cleaned[n] == 'set token = "[secret]" and go on' and cleaned[n + 30] == texts[n + 30]
    assert secrets.scan(table.limit(0)).count() == 0


@pytest.mark.parametrize("others", [0, 30])
def test_secrets_without_quotes_and_short_ones_are_found(documents, others):
    # All keys and passwords here are made up for the test.
    keys = [f"{i * 7919:05x}9c1e5f2a7b3d4860{i * 104729:06x}e1d2c3b4a5f6" for i in range(1, 31)]
    short = [f"q{i}Zr7w{i}K" for i in range(10, 40)]
    forms = ["token: {}", "Authorization: Bearer {}", "api_key={}", "AWS_SECRET_ACCESS_KEY={}"]
    texts = [*["so " + forms[i % 4].format(k) + " and on" for i, k in enumerate(keys)],
             *[("password = '{}' here", 'the {{"pwd":"{}","n":1}} here')[i % 2].format(k) for i, k in enumerate(short)],
             *[f"card {4000123412340000 + i} see https://example.org/data/file{i}/report2024 end" for i in range(others)]]
    found = secrets.scan(documents(texts))
    assert {r.value for r in found.where("is_secret").collect()} == {*keys, *short}


def test_shards_are_even_and_keep_copies_together(documents, odd_texts):
    texts = [*odd_texts[:8], *[" ".join(words(i % 300, 20 + i % 90)) for i in range(900)]]
    rows = sharding.shard_documents(documents(texts), 5).collect()
    sizes, slots, places = Counter(), {}, {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and set(sizes) == set(range(5))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) > 1 for p in places.values()) <= 4


def test_one_heavy_group_is_divided(documents):
    rows = sharding.shard_documents(documents(["the same text"] * 600), 4).collect()
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 4 and max(counts.values()) <= 1.1 * min(counts.values())
    assert sharding.shard_documents(documents(["x"]).limit(0), 4).count() == 0


def test_pipeline_keeps_texts_in_tables_without_any_language(spark, documents, odd_texts):
    docs = documents([*odd_texts, "123 456"])
    kept = corpus_pipeline.language_id(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [3, 4, 5, 6, 7, 8, 9]


def test_repeated_rows_are_dealt_one_by_one(spark):
    table = spark.createDataFrame([(7, "the same row")] * 600, "doc_id bigint, text string")
    counts = Counter(r.shard for r in sharding.shard_documents(table, 4).collect())
    assert len(counts) == 4 and max(counts.values()) <= 1.1 * min(counts.values())


def test_large_ids_stay_beside_a_null_one(spark):
    ids = [2 ** 60 + 1, 2 ** 60 + 2, None, 3]
    table = spark.createDataFrame([(i, "some words") for i in ids], "doc_id bigint, text string")
    assert {r.doc_id for r in suffix_tree.score(table, F.lit(True)).collect()} == set(ids)
