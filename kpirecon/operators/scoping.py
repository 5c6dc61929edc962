"""Site scoping: labels to site and property lists, facts to labels, and
hierarchy walks over the site master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpirecon.session import checked_broadcast

# Every scope holds this site id and this property code; a missing property reads as the latter.
UNASSIGNED_SITE = "0000-0000"
UNASSIGNED_PROPERTY = "0000"
TO_BE_CONFIRMED = "TBC"
WORLDWIDE = "WW"

HIERARCHY_LEVELS = ["region", "sub_region", "site_cluster", "sub_cluster", "country"]
NOT_A_MEMBER = ["", "none"]


def _label_site_matches(labels: DataFrame, sites: DataFrame, match_case: bool = True) -> DataFrame:
    """(label, site row) pairs where the site's cluster, name or region
    contains the label as a substring; ``WW`` takes every site. Labels without
    a site keep one row of NULLs.

    Both sides are small reference sets (scorecard labels and the site
    master); the smaller checked side is broadcast for the substring join.
    """
    s = sites.select("site_id", "property_code", "site_name", "site_cluster", "region")

    def same_case(text: Column) -> Column:
        return text if match_case else F.lower(text)

    cond = labels["label"] == F.lit(WORLDWIDE)
    for name in ("site_cluster", "site_name", "region"):
        cond |= F.coalesce(same_case(s[name]).contains(same_case(labels["label"])), F.lit(False))
    return labels.join(checked_broadcast(s), cond, "left")


def _site_code() -> Column:
    return F.when(F.col("site_id") != TO_BE_CONFIRMED, F.col("site_id"))


def _property_code() -> Column:
    code = F.coalesce(F.col("property_code"), F.lit(UNASSIGNED_PROPERTY))
    return F.when(F.col("site_id").isNotNull() & (code != TO_BE_CONFIRMED), code)


def scope_sites(labels: DataFrame, sites: DataFrame, match_case: bool = True) -> DataFrame:
    """One row per label with its sorted, distinct site ids and property
    codes. ``TBC`` is dropped from both and a NULL property reads ``0000``. The
    site ids always hold ``0000-0000``, the property codes ``0000``."""
    matched = _label_site_matches(labels.select("label").distinct(), sites, match_case)

    def members(code: Column, fixed: str) -> Column:
        return F.array_sort(F.array_union(F.collect_set(code), F.array(F.lit(fixed))))

    return matched.groupBy("label").agg(
        members(_site_code(), UNASSIGNED_SITE).alias("site_ids"),
        members(_property_code(), UNASSIGNED_PROPERTY).alias("property_codes"),
    )


def scope_site_ids(labels: DataFrame, sites: DataFrame) -> DataFrame:
    """(label, site_id) of the sites a label stands for whatever the case of its
    letters, unconfirmed ids included, and ``0000-0000`` for every label.
    ``same_case`` tells which pairs a search that respects case finds, too."""
    matched = _label_site_matches(labels.select("label").distinct(), sites, match_case=False)
    exact = F.col("label") == F.lit(WORLDWIDE)
    for name in ("site_cluster", "site_name", "region"):
        exact |= F.coalesce(F.col(name).contains(F.col("label")), F.lit(False))
    pairs = F.array(F.struct(F.col("site_id").alias("site_id"), exact.alias("exact")),
                    F.struct(F.lit(UNASSIGNED_SITE).alias("site_id"), F.lit(True).alias("exact")))
    found = matched.select("label", F.inline(pairs)).filter(F.col("site_id").isNotNull())
    return found.groupBy("label", "site_id").agg(F.bool_or("exact").alias("same_case"))


def scope_lists(labels: DataFrame, sites: DataFrame, match_case: bool = True) -> tuple[DataFrame, DataFrame]:
    """The scope of each label as two flat pair sets: (label, site_id) and
    (label, property_code), with the members ``scope_sites`` lists."""
    matched = _label_site_matches(labels.select("label").distinct(), sites, match_case)

    def pairs(code: Column, name: str, fixed: str) -> DataFrame:
        codes = F.explode(F.array(code, F.lit(fixed))).alias(name)
        return matched.select("label", codes).filter(F.col(name).isNotNull()).distinct()

    return pairs(_site_code(), "site_id", UNASSIGNED_SITE), pairs(_property_code(), "property_code", UNASSIGNED_PROPERTY)


def scope_facts(facts: DataFrame, label_sites: DataFrame, label_props: DataFrame) -> DataFrame:
    """Attach to each fact every label whose site list holds its site_id and
    whose property list holds its property_code. The two lists are
    independent, so the site and property may come from different sites. A
    NULL property never matches. Spark picks the joins by the pairs' size."""
    by_site = facts.join(label_sites, on="site_id", how="inner")
    return by_site.join(label_props, on=["label", "property_code"], how="left_semi")


def sites_by_level(sites: DataFrame, level: str, labels: list[str]) -> DataFrame:
    """Distinct (label, site_id) for sites whose ``level`` column equals one
    of ``labels`` exactly."""
    if level not in ("region", "site_cluster"):
        raise ValueError("level must be 'region' or 'site_cluster'")
    return (
        sites.filter(F.col(level).isin(*labels))
        .select(F.col(level).alias("label"), "site_id")
        .distinct()
    )


def hierarchy_children(sites: DataFrame, parent_level: str = "region", start_level: str = "sub_region") -> DataFrame:
    """For each parent value, the distinct members of the first level at or
    below ``start_level`` that has any member. NULL, '' and 'none' are not
    members; a parent with no members anywhere below gives no rows."""
    if parent_level not in HIERARCHY_LEVELS or start_level not in HIERARCHY_LEVELS:
        raise ValueError(f"levels must be among {HIERARCHY_LEVELS}")
    p, s = HIERARCHY_LEVELS.index(parent_level), HIERARCHY_LEVELS.index(start_level)
    if s <= p:
        raise ValueError("start_level must lie below parent_level")
    below = HIERARCHY_LEVELS[s:]
    stacked = sites.filter(F.col(parent_level).isNotNull()).select(
        F.col(parent_level).alias("parent"),
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("depth"), F.lit(name).alias("level"), F.col(name).alias("child"))
                for i, name in enumerate(below)
            ])
        ).alias("x"),
    ).select("parent", "x.depth", "x.level", "x.child")
    members = stacked.filter(F.col("child").isNotNull() & ~F.col("child").isin(*NOT_A_MEMBER)).distinct()
    first = members.groupBy("parent").agg(F.min("depth").alias("depth"))
    return members.join(first, on=["parent", "depth"], how="left_semi").select("parent", "level", "child")
