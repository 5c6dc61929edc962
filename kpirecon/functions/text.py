"""Label and code normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_trim(col: Column) -> Column:
    """Trim spaces (U+0020 only) and upper-case."""
    return F.upper(F.trim(col))


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of Unicode white space (tabs and no-break spaces
    included) with one space and trim the ends."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def normalize_sku(material_number: Column) -> Column:
    """SKU key: NULL reads as ``-1``; keep ASCII letters and digits only,
    upper-case, then strip leading zeros. ``00-12a.b`` -> ``12AB``."""
    raw = F.coalesce(material_number, F.lit("-1"))
    alnum = F.upper(F.regexp_replace(raw, "[^A-Za-z0-9]", ""))
    return F.regexp_replace(alnum, "^0+", "")


def is_flag_set(flag: Column) -> Column:
    """A cancel flag counts as set when, trimmed and upper-cased, it reads TRUE."""
    return upper_trim(flag) == F.lit("TRUE")


def live_row(on_hold: Column, plan_cancelled: Column) -> Column:
    """A launch row stays only when both cancel flags are present and neither
    is set; a NULL flag removes the row."""
    return (
        on_hold.isNotNull()
        & plan_cancelled.isNotNull()
        & ~is_flag_set(on_hold)
        & ~is_flag_set(plan_cancelled)
    )


def on_time(status: Column) -> Column:
    """A status is a hit when, trimmed and upper-cased, it equals ON-TIME."""
    return F.coalesce(upper_trim(status) == F.lit("ON-TIME"), F.lit(False))
