"""Near-duplicate texts by SimHash: fingerprints of word shingles, compared
exactly in tiles by exclusive-or and bit counts.

Two fingerprints within ``radius`` bits agree in at least ``p - radius`` of any
``p`` blocks of their bits.  So every such pair meets in a tile that shares some
choice of ``p - radius`` blocks; the number of blocks follows the number of
fingerprints, which keeps tiles, and with them the work per text, at one size.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.links import components, roots_of, tile_pairs
from tillage.llm.shared import join_small, stored, with_columns_or_null

SEED = 42
TILE_ROWS = 2048
#: Rows compared at once within a tile, in order of their bit counts.
STRIP_ROWS = 256


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bit by bit the majority over the hashes of all shingles, as an unsigned
    number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(line, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - shingle_words + 1]
    hashes = np.array([xxh64_intdigest(line[a:b], SEED)
                       for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""
    def of_batches(batches):
        import pyarrow as pa

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return with_columns_or_null(documents, doc_id="bigint", text="string").mapInArrow(
        of_batches, "doc_id bigint, fingerprint bigint")


def tile_masks(n: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within the radius share one,
    wide enough that ``n`` fingerprints fall into tiles of ``TILE_ROWS``."""
    bits = ceil(log2(max(1, n / TILE_ROWS)))
    if bits == 0 or radius >= 63:
        return [0]
    blocks = next((p for p in range(radius + 1, 65) if (p - radius) * (64 // p) >= bits), radius + 1)
    width, own = 64 // blocks, ceil(bits / (blocks - radius))
    part = (1 << min(own, width)) - 1
    return [sum(part << width * block for block in chosen) for chosen in combinations(range(blocks), blocks - radius)]


def links_within(radius: int):
    """The task that compares the fingerprints of one pair of tiles."""
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        prints = tile["fingerprint"].to_numpy().view(np.uint64)
        by_count = np.argsort(np.bitwise_count(prints), kind="stable")
        prints, sides = prints[by_count], tile["tile"].to_numpy()[by_count]
        counts = np.bitwise_count(prints).astype(int)
        across = tile["tile_low"].iat[0] != tile["tile_high"].iat[0]
        ends_a, ends_b = [], []
        for i in range(0, len(prints), STRIP_ROWS):
            top = counts[min(i + STRIP_ROWS, len(prints)) - 1]
            for j in range(i, len(prints), STRIP_ROWS):
                if counts[j] - top > radius:
                    break
                near = np.bitwise_count(prints[i:i + STRIP_ROWS, None] ^ prints[None, j:j + STRIP_ROWS]) <= radius
                a, b = np.nonzero(near)
                fresh = a + i < b + j
                if across:
                    fresh &= sides[a + i] != sides[b + j]
                ends_a.append(a[fresh] + i)
                ends_b.append(b[fresh] + j)
        roots = roots_of(len(prints), np.concatenate(ends_a), np.concatenate(ends_b))
        linked = np.flatnonzero(roots != np.arange(len(prints)))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[roots[linked]].view(np.int64)})

    return compare


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents that fingerprints within ``radius`` bits link.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row.  Texts without words share
    fingerprint 0.  Repeated rows get equal results; a null ``doc_id`` stays and
    names no group unless it is alone in it (then the group's id is null).
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    prints = stored(fingerprints(documents, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    masks = tile_masks(distinct.count(), radius)
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("shared"))
        for i, m in enumerate(masks)])).alias("key")).select("fingerprint", "key.*")
    tiles = tile_pairs(keyed, ["choice", "shared"], "fingerprint", TILE_ROWS)
    links = tiles.groupBy("choice", "shared", "tile_low", "tile_high").applyInPandas(links_within(radius),
                                                                                      "a bigint, b bigint")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    grouped = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")))
    named = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"))
    return join_small(prints, named, ["fingerprint"]).select("doc_id", "fingerprint", "component_id")
