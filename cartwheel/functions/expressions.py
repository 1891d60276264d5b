"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative allowed)."""
    # Zone-less timestamps are subtracted as they are, so the session's time zone
    # and its daylight-saving gaps don't matter.
    passed = col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), passed)
    return (days - F.when(passed < F.make_dt_interval(days), 1).otherwise(0)).cast("int")


def month_key(ts: str | Column) -> Column:
    """Timestamp to its ``yyyy-MM`` label."""
    return F.date_format(col(ts), "yyyy-MM")


def month_start(label: str | Column) -> Column:
    """``yyyy-MM`` label to the month's first day."""
    return F.to_date(col(label), "yyyy-MM")


def month_diff(start_month: str | Column, end_month: str | Column) -> Column:
    """Calendar months from one month to another (12 * years + months)."""
    s, e = col(start_month), col(end_month)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")


def round_half_even(x: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals by scaling and rounding halves to even.

    The value is scaled as a double first, so 0.15 -> 0.2 and 0.545 -> 0.55
    as with numpy's round, unlike Spark's ``round``/``bround`` on decimals.
    """
    scale = float(10**places)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Double quotient, null when the denominator is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def flag(pred: Column) -> Column:
    """0/1 integer of a predicate; a null predicate counts as 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("int")


def right_closed_bins(x: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``x`` by right-closed intervals (edges[i], edges[i+1]].

    Values outside every interval, and nulls, give null.  ``edges`` may start
    with ``-inf`` and end with ``inf``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = col(x).cast("double")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (v > F.lit(float(lo))) & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def money_label(x: str | Column, prefix: str = "R$") -> Column:
    """``R$1,234``: whole units, halves to even, comma thousands, sign after prefix."""
    whole = F.rint(col(x).cast("double"))
    digits = F.format_number(F.abs(whole), 0)
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(whole.isNotNull(), F.concat(F.lit(prefix), sign, digits))


def whole_percent_label(x: str | Column) -> Column:
    """``37%`` from 37.0: whole number, halves to even."""
    whole = F.rint(col(x).cast("double")).cast("long")
    return F.when(whole.isNotNull(), F.concat(whole.cast("string"), F.lit("%")))


def month_label(d: str | Column) -> Column:
    """``Jul 2024`` label of a date."""
    return F.date_format(col(d), "MMM yyyy")


def short_id(c: str | Column, n: int = 8) -> Column:
    """First ``n`` characters followed by ``...``."""
    return F.concat(F.substring(col(c), 1, n), F.lit("..."))


# RFM segment rules, first match wins: (label, min r, max r, min f, max f).
SEGMENT_RULES = (
    ("Champions", 4, 5, 4, 5),
    ("Loyal", 3, 5, 3, 5),
    ("Potential Loyalists", 3, 5, 1, 2),
    ("At-Risk", 1, 2, 3, 5),
    ("Lost", 1, 1, 1, 1),
)


def rfm_segment(r: str | Column, f: str | Column, default: str = "Others") -> Column:
    rc, fc = col(r), col(f)
    expr = None
    for label, rlo, rhi, flo, fhi in SEGMENT_RULES:
        cond = rc.between(rlo, rhi) & fc.between(flo, fhi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
