"""String clean-up used when reading landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Characters stripped from both ends of landed cells: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(x: Column | str) -> Column:
    """Remove surrounding white space, tabs included (``trim`` keeps tabs)."""
    return F.btrim(_c(x), F.lit(WHITESPACE))


def blank_to_null(x: Column | str) -> Column:
    """Empty text becomes NULL."""
    c = _c(x)
    return F.when(c != "", c)
