"""Missing-value expressions.

A missing number is SQL ``NULL`` or NaN; a missing category is ``NULL`` or the
empty string.  Categories are otherwise compared as exact text: case, blanks
and Unicode composition all make distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_CATEGORY = "missing"


def as_double(col: Column | str) -> Column:
    """The column as a double with NaN turned into ``NULL``."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast(T.DoubleType())
    return F.when(~F.isnan(d), d)


def fill_category(col: Column | str, fill: str = MISSING_CATEGORY) -> Column:
    """The column as text with ``NULL`` and ``''`` replaced by ``fill``."""
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast(T.StringType())
    return F.when(s.isNull() | (s == F.lit("")), F.lit(fill)).otherwise(s)
