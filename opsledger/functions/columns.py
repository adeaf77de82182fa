"""Column expressions shared by the jobs: periods, number parsing, SKU cleaning.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction,
# optional exponent.  Guards casts so that Java-only forms such as '5d' or 'NaN' are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(date_col) -> Column:
    """Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(col(date_col), "week")


def month_start(date_col) -> Column:
    return F.trunc(col(date_col), "month")


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Collapse runs of Unicode white space to one space and trim."""
    return strip_ws(F.regexp_replace(col(c), r"(?U)\s+", " "))


def clean_sku(c) -> Column:
    """Trim a SKU and drop one trailing '.0' when the rest is all digits ('110.0' -> '110')."""
    trimmed = strip_ws(c)
    return F.regexp_replace(trimmed, r"^([0-9]+)\.0$", "$1")


def parse_iso_date(c) -> Column:
    """A yyyy-MM-dd text as a date; anything else (wrong shape, impossible date) gives null."""
    s = col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_double(c) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    s = col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def parse_quantity(c) -> Column:
    """Warehouse quantity text: commas and white space removed, then a number; 0 if unparseable."""
    cleaned = F.regexp_replace(col(c), r"(?U)[,\s]", "")
    return F.coalesce(parse_double(cleaned), F.lit(0.0))


def parse_sheet_number(c) -> Column:
    """Office sheet number: keep digits, '.' and '-', parse, round half to even; 0 if unparseable.

    '1,234' -> 1234, '2.5' -> 2, '(5)' -> 5, '-' -> 0, '1.2.3' -> 0.
    """
    kept = F.regexp_replace(F.coalesce(col(c), F.lit("")), r"[^0-9.\-]", "")
    return F.coalesce(F.bround(parse_double(kept), 0).cast("bigint"), F.lit(0).cast("bigint"))


def first_valid_date_in(c) -> Column:
    """The first yyyy-MM-dd in a text that is a real calendar date, else null."""
    candidates = F.regexp_extract_all(col(c), F.lit(r"([0-9]{4}-[0-9]{2}-[0-9]{2})"), 1)
    parsed = F.transform(candidates, lambda x: F.try_to_date(x, "yyyy-MM-dd"))
    return F.get(F.filter(parsed, lambda d: d.isNotNull()), 0)


def pct_change(cur, prev) -> Column:
    """(cur - prev) / prev * 100 as double; null when prev is null or 0."""
    c, p = col(cur).cast("double"), col(prev).cast("double")
    return F.when(p != 0, (c - p) / p * 100.0)


def safe_ratio(num, den) -> Column:
    """num / den as double; null when den is null or 0."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)
