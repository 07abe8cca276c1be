"""Shards of near-equal size and alike content, by a k-d tree over metadata.

Each cell of the tree is cut at the weighted median of its widest dimension
until it holds one shard.  Medians come from sums per digit of a coordinate,
digit by digit, for all cells of a level at once: every pass is one small
aggregation, and no row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillage.llm.shared import join_small, running_start, stored

#: A coordinate is a 16-bit value, then 23 bits that all rows of a group share,
#: then 23 bits of each row.  It is read in digits of these widths.
DIGITS = (8, 8, 12, 11, 12, 11)
GROUP_BITS = 23
#: A cut may miss its goal by this share of a shard; a group of equal texts is
#: cut in two only if it weighs more than ``WHOLE_GROUP`` of a shard.
TOLERANCE = 0.002
WHOLE_GROUP = 0.02
#: Rows numbered by one task.
SLOT_ROWS = 50_000


def pick(values: list, index: Column) -> Column:
    """The value at a (zero-based) index that differs from row to row."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def assign_shards(rows: DataFrame, dimensions: list[str], size: str, group: str, row: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) so that sums of ``size`` are near equal.

    ``dimensions`` hold whole numbers from 0 to 65,535; ``group`` and ``row`` hold
    64-bit hashes.  Rows with equal dimensions and group stay in one shard
    unless they are too heavy for it.  ``rows`` is read many times: pass a stored
    table.
    """
    tail = F.shiftleft(F.pmod(group, F.lit(1 << GROUP_BITS)), GROUP_BITS) + F.pmod(row, F.lit(1 << GROUP_BITS))
    rows = rows.withColumn("_axes", F.array(*[F.shiftleft(F.col(d).cast("bigint"), 2 * GROUP_BITS) + tail
                                              for d in dimensions])).withColumn("shard", F.lit(0))
    total = rows.agg(F.sum(size)).first()[0] or 0
    held = {0: shards}
    while any(n > 1 for n in held.values()):
        split = {cell: n for cell, n in held.items() if n > 1}
        cells = rows.where(F.col("shard").isin(*split))
        spans = cells.groupBy("shard").agg(F.sum(size).alias("size"), *[
            (F.max(d) - F.min(d)).alias(f"span_{i}") for i, d in enumerate(dimensions)]).collect()
        widest = {r["shard"]: max(range(len(dimensions)), key=lambda i: r[f"span_{i}"]) for r in spans}
        goals = {r["shard"]: r["size"] * (split[r["shard"]] // 2) / split[r["shard"]] for r in spans}
        axis = F.element_at("_axes", pick([widest.get(c, 0) for c in range(shards)], F.col("shard")) + 1)
        cuts = medians(cells.select("shard", axis.alias("at"), F.col(size).alias("size")), goals, total / shards, shards)
        cut = pick([cuts.get(c, 1 << 62) for c in range(shards)], F.col("shard"))
        step = pick([held.get(c, 1) // 2 for c in range(shards)], F.col("shard"))
        rows = stored(rows.withColumn("shard", F.col("shard") + F.when(axis >= cut, step).otherwise(0)))
        held = {c: n for cell, count in held.items() for c, n in (
            [(cell, count // 2), (cell + count // 2, count - count // 2)] if count > 1 else [(cell, 1)])}
    return rows.drop("_axes")


def medians(cells: DataFrame, goals: dict[int, float], target: float, shards: int) -> dict[int, int]:
    """For each cell the coordinate below which the sizes come to its goal."""
    found, prefix, left, shift = {}, dict.fromkeys(goals, 0), dict(goals), sum(DIGITS)
    for number, width in enumerate(DIGITS):
        above, shift = shift, shift - width
        open_cells = [c for c in goals if c not in found]
        if not open_cells:
            break
        same = F.shiftright("at", above) == pick([prefix.get(c, 0) for c in range(shards)], F.col("shard"))
        sums: dict[int, list] = {c: [] for c in open_cells}
        for r in cells.where(F.col("shard").isin(*open_cells) & same).groupBy(
                "shard", F.shiftright("at", shift).alias("digit")).agg(F.sum("size").alias("size")).collect():
            sums[r["shard"]].append((r["digit"], r["size"]))
        for cell, digits in sums.items():
            for digit, size in sorted(digits):
                if size >= left[cell]:
                    break
                left[cell] -= size
            prefix[cell] = digit
            one_group = number >= 3
            if number == len(DIGITS) - 1 or size <= (WHOLE_GROUP if one_group else TOLERANCE) * target:
                # The nearer edge of the last digit.
                found[cell] = (digit + (left[cell] * 2 > size)) << shift
    return found


def numbered(rows: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Add ``slot``: a row's number within its shard, without gaps from 0.

    Rows are numbered in parts of about ``SLOT_ROWS`` rows, each from where the
    parts before it end."""
    parts = max(1, rows.count() // SLOT_ROWS)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    bases = stored(running_start(dealt.groupBy(shard, "part").agg(F.count(F.lit(1)).alias("n")), "n", key=shard))
    own = F.row_number().over(W.partitionBy(shard, "part").orderBy(*order)) - 1
    return join_small(dealt.withColumn("own", own), bases, [shard, "part"]).withColumn(
        "slot", F.col("base") + F.col("own")).drop("part", "own", "base")


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Deal all documents into shards of near-equal bytes and like texts.

    The dimensions are taken from the text: its length, how many bytes a
    character takes (which tells scripts apart) and how long its lines are.
    Equal texts therefore stay together.  Returns ``doc_id``, ``size`` (bytes of
    the text and 1), ``text_crc32``, ``shard`` and ``slot``.  A null text counts as
    empty; repeated rows are dealt one by one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size, lines = F.octet_length(text), F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    scaled = {"length": F.log2(size + 1.0) * 2_000, "script": (size / F.greatest(F.char_length(text), F.lit(1)) - 1) * 20_000,
              "line": F.log2(size / (lines + 1.0) + 1) * 2_000}
    rows = stored(documents.select(
        "doc_id", (size + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("same"), *[F.least(v, F.lit(65_535)).cast("int").alias(k) for k, v in scaled.items()]))
    # The number of a stored row never changes, and it tells repeated rows apart.
    own = F.xxhash64("doc_id", "same", F.monotonically_increasing_id())
    placed = assign_shards(rows.withColumn("row", own), list(scaled), "size", "same", "row", shards)
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", ["doc_id", "text_crc32"])
