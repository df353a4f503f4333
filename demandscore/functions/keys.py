"""Key cleaning: white-space stripping, upper-casing and business-unit aliasing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandscore.rules import Rules

# White space removed from both ends of keys: ASCII tab to carriage return, the file, group,
# record and unit separators, space, next line, no-break space, and the Unicode space
# separators, line and paragraph separators.  Spark's trim() alone removes only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def norm(c: Column | str) -> Column:
    """Join-key form of a text value: stripped and upper-cased; NULL stays NULL."""
    return F.upper(strip(_col(c)))


def alias_bu(key: Column, rules: Rules) -> Column:
    """Map the normalised retired business unit to its replacement code."""
    return F.when(key == F.lit(rules.bu_alias_key), F.lit(rules.bu_alias_to)).otherwise(key)


def null_safe_text(c: Column | str) -> Column:
    """Text form of a key part, with NULL written as '<null>'."""
    return F.coalesce(_col(c).cast("string"), F.lit("<null>"))


def pack_key(*cols: Column | str) -> Column:
    """Join key parts with '|', NULL parts written as '<null>'."""
    return F.concat_ws("|", *[null_safe_text(c) for c in cols])
