"""Data-quality checks.  A check is an aggregate over its table that yields report
lines ``(check, status, observed, detail)``.  All checks of a table run in one pass:
as metrics observed while the table is written, or as one aggregation over a stored
one.  ``enforce_gate`` raises once the whole report is there if any check failed."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("detail", T.StringType()),
])


#: How the report lines among an observation's metrics are named.
LINE = "line_"


class QualityGateError(RuntimeError):
    """Raised when a gate has at least one failed check."""


@dataclass(frozen=True)
class Check:
    """Lines of a report as one aggregate over a table, and the columns that it
    needs beside the table's own."""
    lines: tuple[Column, ...]
    needs: dict[str, Column] = field(default_factory=dict)


def line(check: str, passed: Column, observed: Column, detail: str, warn_only: bool = False) -> Column:
    status = F.when(passed, F.lit("PASS")).otherwise(F.lit("WARN" if warn_only else "FAIL"))
    return F.struct(F.lit(check).alias("check"), status.alias("status"),
                    observed.cast("double").alias("observed"), F.lit(detail).alias("detail"))


def min_rows(name: str, n: int) -> Check:
    """Row count at least ``n``."""
    count = F.count(F.lit(1))
    return Check((line(f"min_rows:{name}", count >= n, count, f">= {n} rows"),))


def not_null(name: str, cols: Sequence[str], warn_only: bool = False) -> Check:
    """No nulls in key columns."""
    nulls = [F.count_if(F.col(c).isNull()) for c in cols]
    return Check(tuple(line(f"not_null:{name}.{c}", n == 0, n, "null count", warn_only) for c, n in zip(cols, nulls)))


def value_range(name: str, col: str, lo: float | None = None, hi: float | None = None, lo_strict: bool = False,
                warn_only: bool = False) -> Check:
    """Values inside ``[lo, hi]`` (``lo`` exclusive when strict); nulls pass."""
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c > lo) if lo_strict else (c >= lo))
    if hi is not None:
        ok = ok & (c <= hi)
    bad = F.count_if(c.isNotNull() & ~ok)
    return Check((line(f"range:{name}.{col}", bad == 0, bad, f"outside [{lo}, {hi}]", warn_only),))


def groups_where(check: str, by: Sequence[str], wrong: Column, detail: str, warn_only: bool = False) -> Check:
    """No group with ``wrong``, a condition on sums over the group (windows by ``by``).
    The first row of each group stands for it."""
    first = F.row_number().over(Window.partitionBy(*by).orderBy(*by)) == 1
    flag = "_wrong_" + re.sub(r"\W", "_", f"{check} {detail}")
    off = F.count_if(F.col(flag))
    return Check((line(check, off == 0, off, detail, warn_only),), {flag: first & F.coalesce(wrong, F.lit(True))})


def sums_to(name: str, col: str, by: Sequence[str], target: float, tol: float, warn_only: bool = False) -> Check:
    """Per group, ``|sum - target| < tol``; reports the number of groups off."""
    total = F.coalesce(F.sum(col).over(Window.partitionBy(*by)), F.lit(0.0))
    return groups_where(f"sums_to:{name}.{col}", by, F.abs(total - target) >= tol, f"groups off {target} by >= {tol}", warn_only)


def checked(df: DataFrame | None, name: str, checks: Sequence[Check], spark: SparkSession | None = None) -> DataFrame:
    """The report of all checks of one table in one aggregation; a missing table fails."""
    if df is None:
        return spark.createDataFrame([(f"min_rows:{name}", "FAIL", None, "table missing")], REPORT_SCHEMA)
    needs = {k: v for check in checks for k, v in check.needs.items()}
    return df.withColumns(needs).agg(F.array(*[x for check in checks for x in check.lines]).alias("r")).select(F.inline("r"))


def observed(df: DataFrame, checks: Sequence[Check], observation: Observation, *metrics: Column) -> DataFrame:
    """The same rows, whose checks and other ``metrics`` are taken while they pass by."""
    needs = {k: v for check in checks for k, v in check.needs.items()}
    lines = [x for check in checks for x in check.lines]
    named = [x.alias(f"{LINE}{i}") for i, x in enumerate(lines)]
    return df.withColumns(needs).observe(observation, *metrics, *named).drop(*needs)


def observed_lines(observation: Observation) -> list[tuple]:
    """The report lines of a finished observation."""
    return [tuple(v) for k, v in observation.get.items() if k.startswith(LINE)]


def dq_report(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_gate(lines: Sequence[tuple], name: str) -> None:
    """Raise if any line ``(check, status, observed, detail)`` of a whole report failed."""
    failed = [x for x in lines if x[1] == "FAIL"]
    if failed:
        raise QualityGateError(f"{name}: {len(failed)} failed check(s): {failed}")


def gated(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """The (small) report, computed once, if it passes the gate."""
    lines = [tuple(r) for r in report.collect()]
    enforce_gate(lines, name)
    return spark.createDataFrame(lines, REPORT_SCHEMA)


# --- raw-table checks ---------------------------------------------------------

KEY_NULL_COLUMNS = (
    ("dealer_sales", ("units_sold", "drive_type")),
    ("trade_flows", ("qty", "fob_value_usd", "net_wgt_kg")),
    ("annual_sales", ("value", "year_start")),
)


def key_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per key raw column (repeats count), PASS when 0."""
    parts = []
    for table, cols in KEY_NULL_COLUMNS:
        structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                            F.count_if(F.col(c).isNull()).alias("null_count")) for c in cols]
        parts.append(tables[table].agg(F.array(*structs).alias("r")).select(F.inline("r")))
    out = dq_report(parts)
    return out.withColumn("status", F.when(F.col("null_count") == 0, "PASS").otherwise("FAIL"))


RANGE_CHECKS = (
    ("dealer_units_positive", "dealer_sales", "units_sold", 0.0, None, True),
    ("annual_value_positive", "annual_sales", "value", 0.0, None, True),
    ("season_share_pct_range", "season_weights", "avg_share_pct", 0.0, 100.0, False),
    ("brand_share_pct_range", "brand_shares", "market_share_2023_pct", 0.0, 100.0, False),
)


def value_range_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a non-null value outside its allowed range (nulls pass)."""
    parts = []
    for check, table, col, lo, hi, strict in RANGE_CHECKS:
        c = F.col(col)
        ok = (c > lo) if strict else (c >= lo)
        if hi is not None:
            ok = ok & (c <= hi)
        parts.append(tables[table].agg(F.count_if(c.isNotNull() & ~ok).alias("violations")).select(
            F.lit(check).alias("check"), "violations"))
    out = dq_report(parts)
    return out.withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))


def share_sum_checks(season_weights: DataFrame, brand_shares: DataFrame) -> DataFrame:
    """Month shares per market within 0.5 of 100, brand shares within 1.0."""
    seasons = season_weights.groupBy(F.col("country_code").alias("group_key")).agg(
        F.sum("avg_share_pct").alias("observed")).select(
        F.lit("season_weights_sum").alias("check"), "group_key", "observed", F.lit(0.5).alias("_tol"))
    brands = brand_shares.distinct().groupBy(F.col("market_code").alias("group_key")).agg(
        F.sum("market_share_2023_pct").alias("observed")).select(
        F.lit("brand_shares_sum").alias("check"), "group_key", "observed", F.lit(1.0).alias("_tol"))
    both = seasons.unionByName(brands)
    ok = F.abs(F.coalesce(F.col("observed"), F.lit(0.0)) - 100.0) < F.col("_tol")
    return both.select("check", "group_key", "observed", F.when(ok, "PASS").otherwise("FAIL").alias("status"))
