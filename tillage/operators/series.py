"""Keyed time-series operators over long tables ``(keys..., t, y)``.

Every window is partitioned by the series keys, so the work spreads over
as many tasks as there are series and never funnels one table through a
single partition.  Lags count rows: a missing period makes a change span two
periods unless the series was densified first (``dense_periods``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.functions.columns import growth_pct


def series_window(keys: Sequence[str], t: str):
    """A series in order of time; rows without a time come last, so that no change is taken from them."""
    return Window.partitionBy(*keys).orderBy(F.col(t).asc_nulls_last())


def period_growth(df: DataFrame, keys: Sequence[str], t: str, y: str, out: str, dp: int | None = 2) -> DataFrame:
    """Change over the previous row of the series, in percent."""
    prev = F.lag(y).over(series_window(keys, t))
    return df.withColumn(out, growth_pct(F.col(y), prev, dp))


def period_delta(df: DataFrame, keys: Sequence[str], t: str, y: str, out: str) -> DataFrame:
    """First difference against the previous row of the series."""
    return df.withColumn(out, F.col(y) - F.lag(y).over(series_window(keys, t)))


def rolling_cagr(df: DataFrame, keys: Sequence[str], t: str, y: str, out: str, n: int = 5,
                 dp: int = 2) -> DataFrame:
    """``((y / y[-n]) ^ (1/n) - 1) x 100``; null unless the base is positive."""
    base = F.lag(y, n).over(series_window(keys, t)).cast("double")
    cur = F.col(y).cast("double")
    cagr = F.when(base > 0, (F.pow(cur / base, F.lit(1.0 / n)) - 1.0) * 100.0)
    return df.withColumn(out, F.round(cagr, dp))


def centered_average(df: DataFrame, keys: Sequence[str], t: str, y: str, out: str, dp: int = 0) -> DataFrame:
    """Mean of the previous, current and next rows (two at the edges)."""
    w = series_window(keys, t).rowsBetween(-1, 1)
    return df.withColumn(out, F.round(F.avg(F.col(y).cast("double")).over(w), dp))


def trailing_average(df: DataFrame, keys: Sequence[str], t: str, y: str, out: str, n: int,
                     dp: int | None = 0) -> DataFrame:
    """Mean of the current and up to ``n - 1`` previous rows."""
    w = series_window(keys, t).rowsBetween(1 - n, 0)
    avg = F.avg(F.col(y).cast("double")).over(w)
    return df.withColumn(out, F.round(avg, dp) if dp is not None else avg)


def running_total(value: str, keys: Sequence[str], order: Sequence[Column], dp: int | None = 2,
                  null_as_zero: bool = True) -> Column:
    """Running sum within the keys in the given order, current row included."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(F.col(value), F.lit(0.0)) if null_as_zero else F.col(value)
    s = F.sum(v).over(w)
    return F.round(s, dp) if dp is not None else s


def rank_within(by: Sequence[str], value: str) -> Column:
    """Descending rank with gaps; nulls rank last."""
    return F.rank().over(Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()))


def share_of_partition(value: str, by: Sequence[str], dp: int | None = 1) -> tuple[Column, Column]:
    """The partition total and each row's percentage of it (null on a zero total)."""
    total = F.sum(value).over(Window.partitionBy(*by))
    pct = F.when(total != 0, F.col(value).cast("double") / total * 100.0)
    return total, (F.round(pct, dp) if dp is not None else pct)


def dense_periods(df: DataFrame, keys: Sequence[str], t: str, values: Sequence[str], lo: int, hi: int) -> DataFrame:
    """One row per key and every integer period from ``lo`` to ``hi``, with the
    ``values`` of its row in ``df`` or nulls.  ``df`` has at most one row per key and
    period.  A key with rows outside the range only has nulls throughout.

    Each key's periods are gathered in one small map, so ``df`` is read once."""
    held = F.when(F.col(t).between(lo, hi), F.struct(F.col(t), F.struct(*values)))
    by_key = df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(held)).alias("_held"))
    rows = by_key.select(*keys, "_held", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(t))
    return rows.select(*keys, t, *[F.col("_held")[F.col(t)][v].alias(v) for v in values])


def latest_change(df: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Per key: the last period, its value and growth over the previous row;
    a one-row series gives 0%."""
    w = series_window(keys, t)
    prev = F.coalesce(F.lag(y).over(w), F.col(y))
    staged = df.withColumn("_growth", growth_pct(F.col(y), prev, 2))
    latest = F.max_by(F.struct(F.col(t).alias("t"), F.col(y).alias("y"), F.col("_growth").alias("g")), F.col(t))
    return staged.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys,
        F.col("_l.t").alias("latest_year"),
        F.col("_l.y").alias("latest_units"),
        F.col("_l.g").alias("latest_growth_pct"),
    )


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
               columns: Sequence[str]) -> DataFrame:
    """Add to each row of ``left`` the ``columns`` of the latest ``right`` row of its
    keys up to its time, equal times included; null if there is none.

    Both sides are laid in one row of time per key and the last right row is carried
    forward, so no pairs of rows are formed.  Of right rows with equal times, the one
    with the greatest columns counts."""
    at, side = "_at", "_is_left"
    carried = F.struct(*columns)
    seen = right.where(F.col(right_time).isNotNull()).select(
        *keys, F.col(right_time).alias(at), F.lit(False).alias(side), carried.alias("_seen"),
        F.lit(None).cast(left.schema).alias("_row"))
    rows = left.select(*keys, F.col(left_time).alias(at), F.lit(True).alias(side), F.lit(None).cast(
        right.select(carried.alias("s")).schema["s"].dataType).alias("_seen"), F.struct(*left.columns).alias("_row"))
    order = Window.partitionBy(*keys).orderBy(F.col(at).asc_nulls_first(), side, "_seen").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = rows.unionByName(seen).withColumn("_last", F.last("_seen", ignorenulls=True).over(order)).where(side)
    return joined.select("_row.*", *[F.col(f"_last.{c}").alias(c) for c in columns])
