"""Near-duplicate operators against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import words
from tillage.llm import decontaminate, embeddings, links, repeats, simhash


def groups(n, pairs):
    roots = list(range(n))
    for _ in range(n):
        for a, b in pairs:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_simhash_groups_equal_those_of_all_pairs(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    base = words(5, 400)
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(0, 400, 10)]
    texts = [*odd_texts, *near, *[" ".join(words(s, 60)) for s in range(40)]]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(texts), 4, 4).collect()}
    prints = [simhash.fingerprint(None if t is None else t.encode(), 4) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert [found[i].component_id for i in range(len(texts))] == groups(len(texts), pairs)
    assert len({found[i].component_id for i in range(len(odd_texts), len(odd_texts) + 40)}) < 10


@pytest.mark.parametrize("n", [10, 10**5, 10**8, 10**11])
def test_masks_share_one_for_every_near_pair(n):
    draw, masks = np.random.default_rng(0), simhash.tile_masks(n, 4)
    for _ in range(200):
        flips = sum(1 << int(b) for b in draw.choice(64, 4, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_simhash_of_an_empty_table(documents):
    assert simhash.near_duplicates(documents(["x"]).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 101L"))
    found = {r.node: r.root for r in links.components(chain).collect()}
    assert len({found[i] for i in range(61)}) == 1 and found[100] == found[101] != found[0]


def test_embedding_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 40))
    vectors = [(centres[i % 12] + draw.normal(size=40) * 0.25).tolist() for i in range(120)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf"), *[1.0] * 39], [None, 1.0], [1.0, 2.0]]
    labels = [i % 2 if i % 17 else None for i in range(len(vectors))]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, node string").repartition(4)
    found = {r.vec_id: r for r in embeddings.near_duplicates(table, 0.93).collect()}
    pairs = []
    for a in range(125):
        for b in range(a):
            x, y = np.float32(vectors[a]).astype(float), np.float32(vectors[b]).astype(float)
            if labels[a] is not None and labels[a] == labels[b] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                pairs.append((a, b))
    assert len(pairs) > 100
    assert [found[i].n_links for i in range(len(rows))] == [sum(i in p for p in pairs) for i in range(len(rows))]
    assert [found[i].component_id for i in range(len(rows))] == groups(len(rows), pairs)
    assert embeddings.near_duplicates(table.limit(0), 0.93).count() == 0


def test_repeats_find_shared_passages_and_leave_the_rest(documents, odd_texts):
    passage = words(9, 70)
    texts = [*odd_texts, *[" ".join([*words(100 + i, 80 + i), *(passage if i % 2 else passage[:45]), *words(200 + i, 30)])
                           for i in range(6)]]
    found = {(r.doc_id, r.begin_word, r.end_word) for r in repeats.repeated_spans(documents(texts)).collect()}
    n = len(odd_texts)
    assert found == {(8, 0, 30_000), (9, 0, 30_000), *[(n + i, 80 + i, 150 + i) for i in (1, 3, 5)]}
    assert repeats.repeated_spans(documents(["x"]).limit(0)).count() == 0


def test_decontamination_finds_whole_and_edited_items(spark, documents, odd_texts):
    item = words(7, 40)
    edited = [w if i % 6 else "other" for i, w in enumerate(item)]
    shortened = item[:10] + item[13:25] + item[27:]
    texts = [*odd_texts, *[" ".join([*words(300 + i, 200), *part, *words(400 + i, 50)])
                           for i, part in enumerate([item, edited, shortened, item[:8], []])], " ".join(item).upper()]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "one"), (5, " ".join(words(8, 30)))],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(documents(texts), items).collect()}
    n = len(odd_texts)
    assert set(found) == {(n, 1), (n + 1, 1), (n + 2, 1), (n + 5, 1)}
    assert found[n, 1] == found[n + 5, 1] == 1
    assert decontaminate.contaminated(documents(texts).limit(0), items).count() == 0
    assert decontaminate.contaminated(documents(texts), items.limit(0)).count() == 0


def test_decontamination_finds_an_edited_copy_that_many_documents_hold(spark, documents):
    item = words(7, 38)
    edited = [w if i % 5 else "other" for i, w in enumerate(item)]
    texts = [" ".join([*words(600 + i, 60), *(edited if i > 1 else item)]) for i in range(60)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    assert {r.doc_id for r in decontaminate.contaminated(documents(texts), items).collect()} == set(range(60))


def test_decontamination_equals_aligning_every_document_with_every_item(spark, documents):
    """Items are edited at random, also by a word put in after every second one."""
    draw = random.Random(5)
    common = words(50, 12)
    items = [words(900 + i, draw.randint(3, 45)) + draw.sample(common, 3) for i in range(12)] + [common]

    def edited(item):
        kind = draw.randint(0, 3)
        if kind == 0:
            return [x for i, w in enumerate(item) for x in ([w, "more"] if i % 2 else [w])]
        return [w if draw.random() > kind / 8 else draw.choice(["", "so", "so much"]) for w in item]

    texts = [" ".join([*words(1000 + i, 30), *draw.choices(common, k=8), *edited(draw.choice(items)), *words(2000 + i, 9)])
             for i in range(150)]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] * 2, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(documents(texts), table).collect()}
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            row, best = [0] * (len(text.split()) + 1), 0
            for word in item:
                new = [0]
                for k, other in enumerate(text.split(), 1):
                    new.append(max(0, row[k] - 1, new[-1] - 1, row[k - 1] + (1 if word == other else -1)))
                row, best = new, max(best, *new)
            if best / len(item) >= 0.5:
                expected[i, j] = best / len(item)
    assert len(expected) > 100 and found == expected


def test_repeats_next_to_a_frequent_text_are_found(documents):
    frequent, before = words(31, 40), words(32, 10)
    texts = [" ".join([*words(5000 + i, 20 + i % 37), *(before if i in (150, 320) else words(6000 + i, 10)),
                       *frequent, *words(7000 + i, 20)]) for i in range(400)]
    found = {(r.doc_id, r.begin_word, r.n_words) for r in repeats.repeated_spans(documents(texts)).collect()}
    assert found == {(i, 20 + i % 37, 50) for i in (150, 320)}


def test_repeats_in_rows_that_share_an_id(spark):
    passage = words(35, 60)
    rows = [(1, " ".join(words(36, 10))), (1, " ".join(words(37, 300) + passage)), (1, " ".join(passage)), (2, " ".join(passage))]
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.begin_word, r.n_words, r.other_doc_id) for r in found) == [
        (1, 0, 60, 1), (1, 300, 60, 1), (2, 0, 60, 1)]
    assert sum(not r.repeats_earlier for r in found) == 1


def test_one_copy_of_a_frequent_passage_stays(documents):
    passage = words(33, 60)
    texts = [" ".join([*words(5000 + i, 20 + i % 37), *passage, *words(7000 + i, 20)]) for i in range(400)]
    found = {r.doc_id: r for r in repeats.repeated_spans(documents(texts)).collect()}
    assert [i for i in range(400) if not found[i].repeats_earlier] == [0]
    assert {found[i].other_doc_id for i in range(1, 400)} == {0}


def test_pipeline_drops_copies_and_leaks_whatever_their_ids(spark, tmp_path):
    copy, leak = " ".join(words(41, 80)), " ".join(words(42, 40))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, copy), (3, copy), (3, copy), (5, copy), (None, leak), (None, " ".join(words(43, 60))), (7, leak)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.near_dedup(spark, docs, str(tmp_path))
    assert sorted(r.doc_id or 0 for r in kept.where(kept.text == copy).collect()) == [3]
    clean = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and sorted(r.text for r in clean.collect()) == sorted(
        t for _, t in rows if t != leak)
