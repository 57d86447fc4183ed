"""Column expressions for cleaning and feature derivation."""

from readmit.functions.derive import (
    AGE_MIDPOINTS,
    INSULIN_USED,
    age_midpoint,
    fill_numeric,
    flag,
    map_values,
    row_total,
    safe_ratio,
)
from readmit.functions.text import (
    TRUTHY,
    UNICODE_WHITESPACE,
    clean_categorical,
    code_prefix,
    fill_code,
    normalize_yes_no,
    strip_whitespace,
)

__all__ = [
    "AGE_MIDPOINTS", "INSULIN_USED", "TRUTHY", "UNICODE_WHITESPACE", "age_midpoint",
    "code_prefix", "fill_code", "flag", "map_values",
    "row_total", "safe_ratio", "strip_whitespace",
]
