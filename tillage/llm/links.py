"""Pairwise comparison in tiles, and the groups that links between rows form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import join_small, stored


def tile_pairs(rows: DataFrame, keys: list[str], spread_by: str, tile_rows: int) -> DataFrame:
    """Deal the rows of each key into tiles of about ``tile_rows`` rows, and
    repeat each row for every pair of tiles it takes part in.

    Rows that agree in ``keys``, ``tile_low`` and ``tile_high`` are one task's
    work: every two rows of a key meet in exactly one pair of tiles, as rows of
    different ``tile`` or, where ``tile_low = tile_high``, of the same.  However
    many rows a key has, no group exceeds two tiles.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > tile_rows)
    tiles = stored(sizes.select(*keys, F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    dealt = join_small(rows, tiles, keys, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64(spread_by), "tiles").cast("int"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return met.withColumns({"tile_low": F.least("tile", "met"), "tile_high": F.greatest("tile", "met")}).drop(
        "met", "tiles")


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points, the smallest point that links a-b connect it to."""
    roots = np.arange(n)
    while len(a):
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        roots = roots[roots]
        if (roots == before).all() and (roots[a] == roots[b]).all():
            break
    return roots


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``-``b``: nodes that
    links connect, over any number of steps, share one root.

    Randomised contraction: in every round each node joins the neighbour (or
    itself) that comes first in a random order, and the links between joined
    nodes are drawn anew.  A constant share of the nodes goes each round.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    roots, turn = None, 0
    while roots is None or not links.isEmpty():
        def ranked(node: str, turn=turn):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        joined = stored(first.select(F.col("a").alias("node"), F.least("first", ranked("a"))["node"].alias("root")))
        if roots is None:
            roots = joined
        else:
            moved = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(joined.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end)
        drawn = links.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
        links = stored(drawn.where("a <> b").distinct())
        turn += 1
    return roots
