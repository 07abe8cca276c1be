"""Near-duplicate vectors by exact cosine, compared in tiles.

Unit vectors are rotated to the principal axes of all vectors, so that a few
leading dimensions carry most of a product.  A tile sums products axis by axis
in blocks; what the remaining axes can still add is bounded by the product of
the vectors' suffix norms, and a pair is left as soon as it can't reach the
threshold.  The pairs that remain are decided on the vectors as given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillage.llm.links import components, roots_of, tile_pairs
from tillage.llm.shared import join_small, stored

TILE_ROWS = 2048
#: Axes summed between two looks at the bound.
AXES = 16
#: Slack for rounding in rotated products; the final decision has none.
SLACK = 1e-9


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the principal axes (columns) of all unit vectors,
    strongest first.  The driver gets one sum per pair of dimensions."""
    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                unit = unit_rows(np.stack(rows["vector"]))
                sums[size] = sums.get(size, 0) + unit.T @ unit
        for size, total in sums.items():
            for i, row in enumerate(total):
                yield pd.DataFrame({"size": size, "i": i, "j": np.arange(size), "moment": row})

    found = vectors.select("vector").mapInPandas(moments, "size int, i int, j int, moment double")
    axes = {}
    for size, part in found.groupBy("size", "i", "j").agg(F.sum("moment").alias("moment")).toPandas().groupby("size"):
        square = np.zeros((size, size))
        square[part["i"], part["j"]] = part["moment"]
        axes[int(size)] = np.linalg.eigh((square + square.T) / 2)[1][:, ::-1]
    return axes


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; large values can't overflow."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with cosine at or over the threshold."""
    turned_a, turned_b = a @ axes, b @ axes
    size = axes.shape[1]
    rest_a = np.sqrt(np.cumsum((turned_a ** 2)[:, ::-1], 1)[:, ::-1])
    rest_b = np.sqrt(np.cumsum((turned_b ** 2)[:, ::-1], 1)[:, ::-1])
    done = min(AXES, size)
    products = turned_a[:, :done] @ turned_b[:, :done].T
    bound = np.outer(rest_a[:, done], rest_b[:, done]) if done < size else 0
    i, j = np.nonzero(products + bound >= threshold - SLACK)
    products = products[i, j]
    while done < size and len(i):
        upto = min(done + AXES, size)
        products = products + np.einsum("ij,ij->i", turned_a[i, done:upto], turned_b[j, done:upto])
        done = upto
        bound = rest_a[i, done] * rest_b[j, done] if done < size else 0
        alive = products + bound >= threshold - SLACK
        i, j, products = i[alive], j[alive], products[alive]
    reached = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[reached], j[reached]


def near_duplicates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine reaches ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable, itself included) and ``kept`` for every row.
    Null or zero vectors, and those with null or non-finite components, link
    with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once, with their number as weight.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                                    & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), doubles.alias("vector"))
    rows = stored(rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))))
    distinct = stored(rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector")))
    axes = principal_axes(distinct)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        unit, sides = unit_rows(np.stack(tile["vector"])), tile["tile"].to_numpy()
        low, high = tile["tile_low"].iat[0], tile["tile_high"].iat[0]
        left, right = np.flatnonzero(sides == low), np.flatnonzero(sides == high)
        a, b = close_pairs(unit[left], unit[right], axes[unit.shape[1]], threshold)
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        copies = tile["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        node, linked = tile["node"].to_numpy(), np.flatnonzero(links)
        roots = roots_of(len(tile), a, b)
        return pd.DataFrame({"a": node[linked], "b": node[roots[linked]], "links": links[linked].astype(np.int64)})

    tiles = tile_pairs(distinct.drop("first"), ["label", "size"], "node", TILE_ROWS)
    found = stored(tiles.groupBy("label", "size", "tile_low", "tile_high").applyInPandas(
        compare, "a bigint, b bigint, links bigint"))
    roots = components(found)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = stored(distinct.select("node", "copies", "first").join(links, "node", "left").join(roots, "node", "left")
                     .withColumn("root", F.coalesce("root", "node")))
    smallest = stored(grouped.groupBy("root").agg(F.min("first").alias("component_id")))
    named = stored(grouped.join(smallest, "root").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    joined = join_small(rows.select("vec_id", "node"), named, ["node"], "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
