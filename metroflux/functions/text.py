"""Text expressions: spreadsheet-safe CSV values, point text parsing and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is risky in a spreadsheet when it starts with one of these characters, optionally after
# two double quotes or leading white space.
_FORMULA_START = r'^(""|\s+)?[-@+|=%]'
# Negative numbers such as -12.5 are left alone.
_NEGATIVE_NUMBER = r"^-[0-9.]+$"

# 'POINT (lon lat)' with decimal degrees.
_POINT = r"^POINT \(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def escape_formula(value) -> Column:
    """Neutralise text a spreadsheet would run as a formula: escape ``|`` and prefix a single quote."""
    v = _c(value)
    risky = v.rlike(_FORMULA_START) & ~v.rlike(_NEGATIVE_NUMBER)
    return F.when(risky, F.concat(F.lit("'"), F.replace(v, F.lit("|"), F.lit("\\|")))).otherwise(v)


def escape_formula_text(value: str) -> str:
    """The same rule for a header name (plain Python, applied to column names only)."""
    import re
    if re.match(_FORMULA_START, value) and not re.match(_NEGATIVE_NUMBER, value):
        return "'" + value.replace("|", "\\|")
    return value


def parse_point(text) -> tuple[Column, Column]:
    """(latitude, longitude) from ``POINT (lon lat)`` text; NULL when it does not match."""
    t = _c(text)
    ok = t.rlike(_POINT)
    lon = F.regexp_extract(t, _POINT, 1).try_cast("double")
    lat = F.regexp_extract(t, _POINT, 2).try_cast("double")
    return F.when(ok, lat), F.when(ok, lon)


def money_text(value) -> Column:
    """Half-up rounding to 2 decimals with comma thousands separators, e.g. 12,345.60."""
    return F.format_number(F.round(_c(value), 2), 2)
