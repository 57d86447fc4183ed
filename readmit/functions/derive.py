"""Column expressions for the derived readmission features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten-year age bands and the midpoint each one maps to; any other label maps
# to NULL, so labels are matched whole and never parsed.
AGE_MIDPOINTS = {
    "[0-10)": 5,
    "[10-20)": 15,
    "[20-30)": 25,
    "[30-40)": 35,
    "[40-50)": 45,
    "[50-60)": 55,
    "[60-70)": 65,
    "[70-80)": 75,
    "[80-90)": 85,
    "[90-100)": 95,
}

# Insulin trends that mean insulin was used.
INSULIN_USED = ("Up", "Down", "Steady")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(*cols: str | Column) -> Column:
    """Sum of the given columns (NULL if any is NULL)."""
    total = _col(cols[0])
    for c in cols[1:]:
        total = total + _col(c)
    return total


def fill_numeric(c: str | Column, value: int = 0) -> Column:
    """The value, or ``value`` (as a bigint) where it is NULL; negatives are kept."""
    return F.coalesce(_col(c), F.lit(value).cast("bigint"))


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """``num / den`` as a double when ``den > 0``, else ``default``."""
    d = _col(den)
    return F.when(d > 0, _col(num).cast("double") / d).otherwise(F.lit(float(default)))


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, 0 otherwise (NULL conditions give 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def map_values(c: str | Column, mapping: dict, dtype: str = "bigint") -> Column:
    """Exact lookup of whole values; anything not in ``mapping`` is NULL."""
    col = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(value)) if expr is None
                else expr.when(col == F.lit(key), F.lit(value)))
    return expr.cast(dtype)


def age_midpoint(c: str | Column) -> Column:
    """Numeric midpoint of a ten-year age band such as ``[70-80)``."""
    return map_values(c, AGE_MIDPOINTS)
