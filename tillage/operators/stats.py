"""Statistics as one aggregation pass: Pearson correlation on complete pairs,
exact lower medians and recency-weighted means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column, min_pairs: int = 2) -> tuple[Column, Column]:
    """Sample Pearson r and the number of complete pairs, as aggregates.

    Rows with a null on either side are left out (never read as zero).  r is
    null below ``min_pairs`` pairs or when either side is constant; it is
    computed from centred co-moments, so constant sides never divide by zero.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xv = F.when(both, xc.cast("double"))
    yv = F.when(both, yc.cast("double"))
    n = F.count(xv)
    cov = F.covar_samp(xv, yv)
    sx = F.stddev_samp(xv)
    sy = F.stddev_samp(yv)
    # Clamp rounding noise just outside [-1, 1]; the clamp sits inside the
    # condition because greatest/least skip nulls.
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / (sx * sy)))
    r = F.when((n >= min_pairs) & (sx > 0) & (sy > 0), clamped)
    return r, n


def pearson_pairs(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]], dp: int = 4,
                  min_pairs: int = 2, name_sep: str = "__") -> DataFrame:
    """r for each named column pair per key: one ``agg`` computes every pair,
    then the pairs are unpivoted to ``(keys..., pair, n_pairs, r)``."""
    aggs = []
    for x, y in pairs:
        r, n = pearson(x, y, min_pairs)
        aggs.append(F.struct(F.lit(f"{x}{name_sep}{y}").alias("pair"), n.alias("n_pairs"),
                             F.round(r, dp).alias("r")))
    wide = df.groupBy(*keys).agg(F.array(*aggs).alias("_pairs"))
    return wide.select(*keys, F.inline("_pairs"))


def lower_median(value: str) -> Column:
    """Exact lower median of the non-null values: the ceil(n/2)-th smallest."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """``sum(w x) / sum(w)`` over rows with a value."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    wv = F.when(v.isNotNull(), w)
    return F.try_divide(F.sum(wv * v), F.sum(wv))
