"""Column expressions that clean text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: U+0009..U+000D, space,
# U+0085, no-break space U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and ideographic space U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spellings of the diabetes-medication field that mean "prescribed"; matching
# is exact, so other case, padding or "1.0" mean "not prescribed".
TRUTHY = ("Yes", "true", "True", "1")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spaces."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def clean_categorical(c: str | Column, default: str = "Unknown") -> Column:
    """Trim a category; NULL or blank becomes ``default``. Case is kept."""
    return F.coalesce(F.nullif(strip_whitespace(c), F.lit("")), F.lit(default))


def normalize_yes_no(c: str | Column, truthy: tuple[str, ...] = TRUTHY) -> Column:
    """``'Yes'`` when the value's text is exactly one of ``truthy``, else ``'No'``.

    The value is not trimmed; booleans count through their text form
    (``true``), and NULL gives ``'No'``.
    """
    return F.when(_col(c).cast("string").isin(*truthy), F.lit("Yes")).otherwise(F.lit("No"))


def fill_code(c: str | Column, default: str = "UNK") -> Column:
    """A diagnosis code as landed, or ``default`` when it is missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(default))


def code_prefix(c: str | Column, length: int = 3) -> Column:
    """The first ``length`` characters (code points) of a code, taken literally."""
    return F.substring(_col(c).cast("string"), 1, length)
