"""Lookups against the fixed reference tables (brand map, site master)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpirecon.functions.text import collapse_whitespace
from kpirecon.session import checked_broadcast


def brand_platform_map(brand_lookup: DataFrame) -> DataFrame:
    """Brand key (lower-cased, not trimmed) to platform code and platform.

    When a key occurs more than once, the row with the highest ``line_no``
    wins, as the last line of the delivered mapping file would.
    """
    best = F.max(F.struct("line_no", "platform_code", "platform"))
    return (
        brand_lookup.groupBy(F.lower("brand").alias("brand_key"))
        .agg(best.alias("m"))
        .select("brand_key", F.col("m.platform_code").alias("platform_code"), F.col("m.platform").alias("platform"))
    )


def attach_brand_platform(df: DataFrame, brand_lookup: DataFrame, brand_col: str = "brand") -> DataFrame:
    """Left-join platform code and platform onto ``df`` by its lower-cased,
    untrimmed brand; no match gives NULLs."""
    mapping = checked_broadcast(brand_platform_map(brand_lookup))
    return df.join(mapping, F.lower(df[brand_col]) == mapping["brand_key"], "left").drop("brand_key")


def site_recode(labels: DataFrame, sites: DataFrame, site_col: str = "site") -> DataFrame:
    """Clean raw site labels (white space collapsed, ends trimmed) and attach
    platform and display name from the site whose name equals the cleaned
    label exactly; no match gives NULLs."""
    master = checked_broadcast(
        sites.select(F.col("site_name").alias("_site_name"), "platform", "display_name")
    )
    cleaned = labels.withColumn("clean_site", collapse_whitespace(F.col(site_col)))
    return cleaned.join(master, cleaned["clean_site"] == master["_site_name"], "left").drop("_site_name")
