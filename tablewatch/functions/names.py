"""Name normalisation: models and columns are compared trimmed and in lower case."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


# Characters stripped from both ends of names and codes: space, tab, newline, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(c) -> Column:
    """Removes leading and trailing whitespace of every kind, not only spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c, F.lit(WHITESPACE))


def norm_name(c) -> Column:
    return F.lower(strip_ws(c))


def last_segment(c) -> Column:
    """The part of a dotted id after its last dot, lower-cased: model.dwh.fact_orders -> fact_orders."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.substring_index(c, ".", -1))
