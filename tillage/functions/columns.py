"""Column expressions shared by the cleaned and KPI tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- fiscal calendar (April-March years, written "2023-24") -----------------

def clean_fiscal_label(label: ColumnOrName) -> Column:
    """Strip a byte-order mark and all white space from a fiscal-year label."""
    return F.regexp_replace(_col(label), "[\\x{FEFF}\\s]", "")


def fiscal_year_parse(label: ColumnOrName, anchor: str = "start") -> Column:
    """Year of a cleaned ``2023-24`` label: its start year, or its end year
    (start + 1) with ``anchor='end'``.  Unreadable labels give null."""
    start = F.substring(_col(label), 1, 4).try_cast("int")
    return start if anchor == "start" else start + F.lit(1)


def fiscal_year_label(start_year: ColumnOrName, style: str = "short") -> Column:
    """``FY23-24`` (style 'short') or ``2023-24`` (style 'long') for a start year."""
    start = _col(start_year)
    end2 = F.lpad(F.pmod(start + 1, F.lit(100)).cast("string"), 2, "0")
    if style == "short":
        start2 = F.lpad(F.pmod(start, F.lit(100)).cast("string"), 2, "0")
        return F.concat(F.lit("FY"), start2, F.lit("-"), end2)
    return F.concat(start.cast("string"), F.lit("-"), end2)


def calendar_month_of_fiscal(fiscal_month: ColumnOrName, start_month: int = 4) -> Column:
    """Calendar month of a fiscal month number; with April as month 1 this is
    ``((m + 2) mod 12) + 1``."""
    offset = start_month - 2
    return F.pmod(_col(fiscal_month) + F.lit(offset), F.lit(12)) + F.lit(1)


def month_name(month: ColumnOrName) -> Column:
    """English month name (``January``) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def month_abbrev(month: ColumnOrName) -> Column:
    """Three-letter English month (``Jan``) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


# --- seasons and bands -----------------------------------------------------

# Season schemes by calendar month.  'kharif': monsoon crop season June to
# September, winter (rabi) season October to February, the rest harvest/slack.
# 'demand': high demand June to August, low December to February, else medium.
SEASON_SCHEMES: dict[str, tuple[tuple[str, tuple[int, ...]], ...]] = {
    "kharif": (("Kharif", (6, 7, 8, 9)), ("Rabi", (10, 11, 12, 1, 2))),
    "demand": (("HIGH", (6, 7, 8)), ("LOW", (12, 1, 2))),
}
SEASON_FALLBACK = {"kharif": "Harvest/Slack", "demand": "MEDIUM"}


def season_bucket(calendar_month: ColumnOrName, scheme: str = "demand") -> Column:
    """Season label of a calendar month under a named scheme."""
    m = _col(calendar_month)
    expr = None
    for label, months in SEASON_SCHEMES[scheme]:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEASON_FALLBACK[scheme]))


def threshold_band(value: ColumnOrName, cuts: Sequence[tuple[str, float, str]], default: str) -> Column:
    """First matching band wins; null values take the default.

    ``cuts`` holds ``(op, bound, label)`` with op one of ``>=``, ``>``, ``<``, ``<=``.
    """
    v = _col(value)
    ops = {">=": v.__ge__, ">": v.__gt__, "<": v.__lt__, "<=": v.__le__}
    expr = None
    for op, bound, label in cuts:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def dominant_label(columns: Sequence[tuple[str, ColumnOrName]]) -> Column:
    """Label of the largest of several columns; ties go to the earlier one."""
    values = [_col(c) for _, c in columns]
    top = F.greatest(*values)
    expr = None
    for label, v in zip((lbl for lbl, _ in columns), values):
        cond = v == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# --- text -----------------------------------------------------

def marker_flag(text: ColumnOrName, markers: Sequence[str]) -> Column:
    """Case-sensitive substring flag; null text gives null."""
    t = _col(text)
    cond = None
    for m in markers:
        c = t.contains(m)
        cond = c if cond is None else (cond | c)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(cond)


def range_bounds(text: ColumnOrName) -> tuple[Column, Column]:
    """Integers of the first ``digits - digits`` match (ASCII hyphen, optional
    spaces); both null without a match."""
    pattern = "([0-9]+) *- *([0-9]+)"
    t = _col(text)
    lo = F.regexp_extract(t, pattern, 1)
    hi = F.regexp_extract(t, pattern, 2)
    return (
        F.when(lo != "", lo.try_cast("int")),
        F.when(hi != "", hi.try_cast("int")),
    )


# --- arithmetic ------------------------------------------------------------

def guarded_ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0, dp: int | None = None) -> Column:
    """``num / den * scale`` when the denominator is positive, else null."""
    n, d = _col(num), _col(den)
    r = F.when(d > 0, n.cast("double") / d.cast("double") * F.lit(scale))
    return F.round(r, dp) if dp is not None else r


def growth_pct(current: ColumnOrName, previous: ColumnOrName, dp: int | None = 2) -> Column:
    """``(current - previous) / previous x 100``; null on a null or zero base."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    g = F.when(prev != 0, (cur - prev) / prev * F.lit(100.0))
    return F.round(g, dp) if dp is not None else g


# --- report strings (rounded half away from zero on the decimal value) ------

def _decimal(value: ColumnOrName, dp: int) -> Column:
    return F.round(_col(value).cast("decimal(28,10)"), dp)


def format_lakh(value: ColumnOrName, dp: int = 2) -> Column:
    """``912000`` as ``9.12L``."""
    return F.concat(_decimal(_col(value).cast("decimal(20,2)") / F.lit(100_000), dp).cast("string"), F.lit("L"))


def format_signed_pct(value: ColumnOrName, dp: int = 1) -> Column:
    """``2.5`` as ``+2.5%`` and ``-1`` as ``-1.0%``; what rounds to zero has no sign."""
    rounded = _decimal(value, dp)
    return F.concat(F.when(rounded > 0, "+").otherwise(""), rounded.cast("string"), F.lit("%"))


def format_thousands(value: ColumnOrName) -> Column:
    """``912000`` as ``912,000``."""
    return F.format_number(_col(value), 0)
