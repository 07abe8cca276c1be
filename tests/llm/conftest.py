"""Small made-up texts, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id bigint, text string, lang string, source string, component_id string, score string, part string"


def words(seed: int, n: int) -> list[str]:
    """Words invented for the tests; equal seeds give equal words."""
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(draw.randint(2, 6)))
            for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table; it has columns whose names operators use themselves."""
    def build(texts, lang=None, source="a"):
        rows = [Row(i, t, lang, source if i % 3 else None, "x", "x", "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very short, odd characters and very long."""
    long = " ".join(words(1, 30_000))
    return [None, "", " \n\t ", "one", "one", "two words", "Ünï ΣΑΣ ß½ ²x don't \"'s <|endoftext|>", "12 3a4 \x1c é", long, long]


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")
