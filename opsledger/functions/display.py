"""Display text for exported reports, and parsing such text back into numbers.

Formatting uses ``format_number`` (thousands separators, half-even to the
given decimals) rather than ``to_char``, which prints '#' for values with
cents and drops minus signs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.functions.columns import col, parse_double, strip_ws

PLACEHOLDER = "N/A"


def currency(c, decimals: int = 0) -> Column:
    """'$1,234' or '-$1,234.50'; null gives the placeholder."""
    v = col(c)
    text = F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), F.format_number(F.abs(v), decimals))
    return F.coalesce(text, F.lit(PLACEHOLDER))


def count(c) -> Column:
    return F.coalesce(F.format_number(col(c), 0), F.lit(PLACEHOLDER))


def percent(c, decimals: int = 1, signed: bool = False) -> Column:
    """'12.5%', or '+12.5%' / '-3.0%' when signed; null gives the placeholder."""
    v = col(c)
    sign = F.when(v > 0, F.lit("+")).otherwise(F.lit("")) if signed else F.lit("")
    text = F.concat(sign, F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(F.abs(v), decimals),
                    F.lit("%"))
    return F.coalesce(text, F.lit(PLACEHOLDER))


def points(c, decimals: int = 1) -> Column:
    """'+1.2 pts' / '-0.5 pts'."""
    v = col(c)
    text = F.concat(F.when(v > 0, F.lit("+")).when(v < 0, F.lit("-")).otherwise(F.lit("")),
                    F.format_number(F.abs(v), decimals), F.lit(" pts"))
    return F.coalesce(text, F.lit(PLACEHOLDER))


def weeks(c) -> Column:
    return F.coalesce(F.concat(F.format_number(col(c), 1), F.lit(" weeks")), F.lit(PLACEHOLDER))


FORMATTERS = {
    "currency0": lambda c: currency(c, 0),
    "currency2": lambda c: currency(c, 2),
    "count": count,
    "percent": lambda c: percent(c, 1),
    "signed_percent": lambda c: percent(c, 1, signed=True),
    "points": points,
    "weeks": weeks,
}


def format_columns(df: DataFrame, spec: dict[str, str], suffix: str = "_text") -> DataFrame:
    """Add a display column ``<name><suffix>`` for each ``name: kind`` of ``spec``."""
    return df.select("*", *[FORMATTERS[kind](name).alias(f"{name}{suffix}") for name, kind in spec.items()])


def parse_display_number(c) -> Column:
    """Display text back to a number: '$', ',' and '%' and surrounding space removed; else null."""
    stripped = strip_ws(F.translate(col(c), "$,%", ""))
    return parse_double(stripped)
