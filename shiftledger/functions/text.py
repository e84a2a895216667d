"""Column functions for text cleaning and number parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._util import as_col

# Text values that a timekeeping export uses for "no value".
MISSING_MARKERS = ("", "NA")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# Characters trimmed from both ends of text: blank, tab, carriage return, line feed.
TRIM_CHARS = " \t\r\n"
# White space other than the blank, as Unicode defines it.
OTHER_SPACES = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trim_ws(c) -> Column:
    """Remove blanks, tabs and line breaks at both ends (a native trim, no regular expression)."""
    return F.trim(as_col(c), F.lit(TRIM_CHARS))


def squish(c) -> Column:
    """Trim both ends and collapse every inner run of white space to one blank.

    The regular expression runs only on values that hold a run of blanks or
    another white-space character; the rest only need trimming.
    """
    col = as_col(c)
    needs = col.contains("  ") | (F.translate(col, OTHER_SPACES, "") != col)
    return F.when(needs, F.trim(F.regexp_replace(col, r"(?U)\s+", " "))).otherwise(F.trim(col))


def clean_text(c) -> Column:
    """Trimmed text, with empty text and the ``NA`` marker read as missing."""
    t = trim_ws(c)
    return F.when(~t.isin(*MISSING_MARKERS), t)


def parse_number(c) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def parse_count(c) -> Column:
    """A forecast cell as a whole number: trimmed, commas removed, digits only, else null."""
    t = F.regexp_replace(trim_ws(c), ",", "")
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def whole_non_negative(c) -> Column:
    """A numeric cell kept only when it is a whole, non-negative number."""
    v = as_col(c)
    return F.when((v >= 0) & (v == F.floor(v)) & ~F.isnan(v), v.try_cast("bigint"))


def sorted_join(c, sep: str = ",") -> Column:
    """Distinct non-null values of an aggregate group, sorted ascending and joined."""
    return F.array_join(F.array_sort(F.collect_set(as_col(c))), sep)
