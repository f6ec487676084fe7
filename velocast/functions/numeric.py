"""Rounding and ratios with decimal-style arithmetic.

Numeric rounding sends halves away from zero. Spark's ``round`` does the same
(``bround`` would not), so these helpers only choose between double and exact
decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_up(x: Column | str, scale: int = 0) -> Column:
    """Round halves away from zero; the result stays a double."""
    return F.round(_c(x), scale).cast("double")


def pct(num: Column | str, den: Column | str, scale: int) -> Column:
    """100 * num / den in exact decimal, rounded to ``scale`` places.

    NULL when the denominator is 0 or either side is NULL, instead of the
    division error a database would raise.
    """
    n = _c(num).cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    d = _c(den).cast("decimal(20,0)")
    q = F.try_divide(n, F.when(d != 0, d))
    return F.round(q, scale).cast("double")
