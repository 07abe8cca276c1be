"""Token ids, their files and packing: exact round trips of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import words
from tillage.llm import packing, simple8b, token_files
from tillage.llm.shared import work_folder
from tillage.llm.tokens import TextEncoder


def direct_ids(tokenizer_file, texts):
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*x.ids, 1] for x in found]


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32, 2**63])
def test_simple8b_round_trip(top):
    draw = np.random.default_rng(top)
    for n in (0, 1, 59, 60, 61, 2_000):
        values = draw.integers(0, top, n, dtype=np.uint64)
        values[::3] %= np.uint64(5)
        assert (simple8b.decode(simple8b.encode(values), n) == values).all()


def test_encoder_gives_the_ids_of_whole_texts(tokenizer_file, odd_texts):
    ids, counts = TextEncoder(tokenizer_file).encode(pa.array(odd_texts), 1)
    expected = direct_ids(tokenizer_file, odd_texts)
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_frequent_words_are_encoded_once(tokenizer_file):
    encoder, plain, learnt = TextEncoder(tokenizer_file, remembered=60), TextEncoder(tokenizer_file), []
    learn = encoder._learn
    encoder._learn = lambda new: learnt.extend(new) or learn(new)
    for i in range(40):
        texts = pa.array(["every batch has these words " + " ".join(words(i, 20)), None, f"and {i}."])
        for own, expected in zip(encoder.encode(texts, 1), plain.encode(texts, 1)):
            assert own.tolist() == expected.tolist()
        assert len(encoder.slots) <= 60
    assert all(learnt.count(word) == 1 for word in "every batch has these words and".split())


def test_words_with_the_same_letters_are_encoded_once(tokenizer_file):
    encoder, learnt = TextEncoder(tokenizer_file), []
    learn = encoder._learn
    encoder._learn = lambda new: learnt.extend(new) or learn(new)
    texts = ["Éclair (ÉCLAIR) éclair, Sun's sun. <SUN>", "SUN éclair. it's"]
    for text in texts:
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == direct_ids(tokenizer_file, [text])[0]
    assert sorted(learnt) == sorted(["éclair", "(", ")", ",", "sun", "'s", ".", "<SUN>", "it"])


def test_token_files_hold_all_documents_in_order(spark, documents, odd_texts, tokenizer_file):
    path = work_folder(spark, "test-token-files")
    token_files.write_token_files(documents(odd_texts), path, tokenizer_file, 1)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    start = 0
    for row, (doc_id, ids) in zip(rows, enumerate(direct_ids(tokenizer_file, odd_texts)), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_files_of_an_empty_table(spark, documents, tokenizer_file):
    path = work_folder(spark, "test-token-files")
    token_files.write_token_files(documents(["x"]).limit(0), path, tokenizer_file, 1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_each_id_once(documents, odd_texts, tokenizer_file):
    expected = direct_ids(tokenizer_file, odd_texts)
    pieces = packing.pack(documents(odd_texts), tokenizer_file, 1, length=256).collect()
    found = {i: {} for i in range(len(odd_texts))}
    sequences: dict[int, dict[int, int]] = {}
    for p in pieces:
        assert p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, {})[p.offset] = p.length
    for doc_id, parts in found.items():
        assert [i for _, ids in sorted(parts.items()) for i in ids] == expected[doc_id]
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        upto = 0
        for offset, length in sorted(parts.items()):
            assert offset == upto
            upto += length
        assert upto == 256 or upto & (upto - 1) == 0


def test_packing_an_empty_table(documents, tokenizer_file):
    assert packing.pack(documents(["x"]).limit(0), tokenizer_file, 1).count() == 0


def test_windows_meet_the_mixture_until_a_queue_is_empty():
    totals, shares = np.array([10_000, 50_000, 3]), np.array([0.5, 0.4999, 0.0001])
    given = packing.dealt(totals, shares, np.arange(0, 70_000, 1000))
    steps = np.diff(given, axis=0)
    assert (steps >= 0).all() and (given.sum(1) == np.minimum(np.arange(0, 70_000, 1000), totals.sum())).all()
    assert np.abs(steps[:19, 0] - 500).max() <= 1
    assert given[-1].tolist() == totals.tolist()


def test_cutting_many_queues_lays_out_every_id_once():
    draw = np.random.default_rng(5)
    queues, counts = draw.zipf(1.3, 3_000) % 150, draw.integers(1, 400, 3_000)
    totals, places = np.zeros(150, np.int64), []
    for queue, n in zip(queues, counts):
        places.append(totals[queue])
        totals[queue] += n
    totals += totals == 0
    rows = pa.RecordBatch.from_pydict({
        "doc_id": pa.array(range(3_000)), "source": pa.array([f"{q:03}" for q in queues]), "place": pa.array(places),
        "n": pa.array(counts), "ids": pa.array([b"\0" * (4 * n) for n in counts.tolist()], pa.binary())})
    pieces = packing.cutter([f"{q:03}" for q in range(150)], totals, totals / totals.sum(), 64)
    batches = [rows.slice(i, 700) for i in range(0, 3_000, 700)]
    found = pa.Table.from_batches(pieces(iter([*batches, rows.slice(0, 0)]))).to_pandas()
    assert found["length"].sum() == counts.sum() and (found.groupby("doc_id")["length"].sum() == counts).all()
    ends = found.sequence_id * 64 + found.offset + found.length
    full = found[found.sequence_id < totals.sum() // 64]
    assert not (full.sequence_id * 64 + full.offset).duplicated().any() and (full.offset + full.length <= 64).all()
    assert ends.max() <= (found.sequence_id.max() + 1) * 64


def test_mixture_given_by_weights(documents, tokenizer_file):
    texts = [" ".join(words(i, 900)) for i in range(90)]
    pieces = packing.pack(documents(texts), tokenizer_file, 1, length=64, mixture={"a": 1, None: 1})
    first = {r["source"]: r["n"] for r in pieces.where("window = 0").groupBy("source").agg({"length": "sum"}).withColumnRenamed(
        "sum(length)", "n").collect()}
    assert abs(first["a"] - first[None]) <= 2
