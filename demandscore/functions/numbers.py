"""Numeric helpers: NaN removal, lenient parsing and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.  Spark's own cast
# would also accept '1d', 'NaN' or 'Infinity', which the grid treats as missing.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def clean_double(c: Column | str) -> Column:
    """NaN becomes NULL, so that NULL is the only missing value downstream."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def lenient_double(text: Column) -> Column:
    """Parse text as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0; -0.0 is reported as 0.0."""
    return F.try_divide(numerator, denominator) + F.lit(0.0)
