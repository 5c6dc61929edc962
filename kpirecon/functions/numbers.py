"""Exact rounding and ratio rules as native column expressions.

Rates are computed in whole-number arithmetic, so half-up and half-even
rounding stay exact for any group size: no intermediate double or scale-6
decimal can move a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(num: Column, den: Column) -> Column:
    """Floor of num / den for non-negative whole numbers and den > 0, exact."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def _scaled(units: Column, scale: int) -> Column:
    return units / F.lit(10**scale)


def pct_half_up(hits: Column, total: Column, scale: int = 1) -> Column:
    """100 * hits / total rounded half-up to ``scale`` places, as
    decimal(13, scale); NULL when total is 0 or NULL."""
    num = hits.cast("decimal(38,0)") * F.lit(2 * 100 * 10**scale)
    den = total.cast("decimal(38,0)")
    units = _idiv(num + den, den * 2)
    return F.when(den > 0, _scaled(units, scale).cast(f"decimal(13,{scale})"))


def pct_half_even(hits: Column, total: Column, scale: int = 1) -> Column:
    """100 * hits / total rounded half-even to ``scale`` places, as a double;
    0 when total is 0 or NULL (nothing to average)."""
    num = hits.cast("decimal(38,0)") * F.lit(100 * 10**scale)
    den = F.when(total > 0, total).otherwise(F.lit(1)).cast("decimal(38,0)")
    q = _idiv(num, den)
    twice_rem = (num - q * den) * 2
    rounded = (
        F.when(twice_rem > den, q + 1)
        .when((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    value = _scaled(rounded, scale).cast("double")
    return F.when(total > 0, value).otherwise(F.lit(0.0))


def ratio_half_up(num: Column, den: Column, scale: int = 1) -> Column:
    """100 * num / den for non-negative decimal sums, rounded half-up to
    ``scale`` places exactly, as a double; NULL when den is NULL or 0."""
    n = num.cast("decimal(38,6)") * F.lit(2 * 100 * 10**scale)
    d = den.cast("decimal(38,6)")
    # Scale both sides to whole numbers (six places) before the exact floor.
    n_units = (n * F.lit(10**6)).cast("decimal(38,0)")
    d_units = (d * F.lit(10**6)).cast("decimal(38,0)")
    units = _idiv(n_units + d_units, d_units * 2)
    return F.when(d > 0, _scaled(units, scale).cast("double"))


def safe_quotient(n: Column, d: Column) -> Column:
    """n / d, and 0 when d is 0; NULL when either is NULL. Unrounded."""
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.lit(0.0))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def safe_percentage(n: Column, d: Column) -> Column:
    """100 * n / d with 0/0 = 100 and n/0 = 0; NULL when either is NULL."""
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n == 0), F.lit(100.0))
        .when(d == 0, F.lit(0.0))
        .otherwise((n.cast("double") * F.lit(100.0)) / d.cast("double"))
    )


def percent_text(value: Column) -> Column:
    """Scorecard rendering with one decimal: ``66.7%``."""
    return F.format_string("%.1f%%", value)


def plain_number_text(value: Column) -> Column:
    """A number rounded half-up to six decimals, trailing zeros dropped but
    at least one decimal kept: ``95.5``, ``100.0``, ``66.666667``."""
    text = value.cast("decimal(38,6)").cast("string")
    stripped = F.regexp_replace(text, "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
