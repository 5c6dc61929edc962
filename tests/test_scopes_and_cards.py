"""Site scopes and the stored incident query, and the on-time launch card."""

from pyspark.sql import functions as F

from kpirecon.jobs import checks, launch, safety
from kpirecon.operators.scoping import scope_lists, scope_site_ids, scope_sites

SITES = "site_id string, property_code string, site_name string, site_cluster string, region string"


def _sites(spark):
    return spark.createDataFrame([
        ("S1", "P1", "Alpha", "North", "EMEA"), ("TBC", "P2", "Beta north", "", "EMEA"),
        ("S3", None, "Gamma", None, "APAC"), (None, "P4", "North gate", None, None), ("S1", "TBC", "Delta", "North", None),
    ], SITES)


def _labels(spark):
    return spark.createDataFrame([("North",), ("WW",), ("north",), ("Nowhere",), ("North",)], "label string")


def test_pairs_hold_what_the_lists_hold(spark):
    lists = {r["label"]: (r["site_ids"], r["property_codes"]) for r in scope_sites(_labels(spark), _sites(spark)).collect()}
    assert lists["North"] == (["0000-0000", "S1"], ["0000", "P1"])
    assert lists["Nowhere"] == (["0000-0000"], ["0000"])
    sites, properties = scope_lists(_labels(spark), _sites(spark))
    for pairs, at in ((sites, 0), (properties, 1)):
        assert sorted(map(tuple, pairs.collect())) == sorted((k, x) for k, v in lists.items() for x in v[at])


def test_site_ids_keep_unconfirmed_sites(spark):
    found = {(r["label"], r["site_id"]): r["same_case"] for r in scope_site_ids(_labels(spark), _sites(spark)).collect()}
    assert {k[1]: v for k, v in found.items() if k[0] == "north"} == {"0000-0000": True, "S1": False, "TBC": True}
    assert {k[1]: v for k, v in found.items() if k[0] == "WW"} == {"0000-0000": True, "S1": True, "S3": True, "TBC": True}
    assert found["Nowhere", "0000-0000"]


def test_stored_incident_query_equals_the_computed_kpi(spark, small_dir):
    stored = {r["horizon"]: r["value"] for r in safety.period_query(spark, small_dir).collect()}
    computed = {r["horizon"]: r["value"] for r in safety.safety_incidents(spark, small_dir, categories=["WW"]).collect()}
    assert stored == computed and stored["YTD"] > 0


def test_launch_card_is_compared_with_the_worldwide_rate(spark, small_dir, tmp_path):
    rows = checks.validate_on_time_launch(spark, small_dir, out_dir=str(tmp_path)).filter(F.col("category") == "LM & SM").collect()
    got = {r["horizon"]: r["source_raw"] for r in rows if r["scope"] == ""}
    month = launch.otl_worldwide_monthly(spark, small_dir).filter("metric = 'OTL-DC-WW' AND fiscal_month = '202410'").first()
    year = launch.otl_worldwide_ytd(spark, small_dir).filter("metric = 'OTL-DC-WW' AND fiscal_month = '202410'").first()
    assert got == {"MTD": str(month["rate"]), "YTD": str(year["rate"])}
