"""The scorecard built for many periods at once, and KPIs that a caller defines."""

import pytest
from pyspark.sql import functions as F

from kpirecon.functions.months import months_before
from kpirecon.jobs import checks, safety, scorecard, supply
from kpirecon.operators.trailing import trailing_months
from kpirecon.plans.kpis import KpiDefinition, captured


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scorecard"))
    return path, scorecard.scorecard_build(spark, small_dir, out_dir=path).persist()


def test_scorecard_holds_what_the_single_kpi_jobs_give(spark, small_dir, built):
    clusters = [r[0] for r in spark.read.parquet(f"{small_dir}/sites.parquet").select("site_cluster").distinct().collect()]
    period = "202405"
    rows = {}
    for r in built[1].filter(F.col("period") == period).collect():
        rows.setdefault(r["kpi"], {})[r["category"], r["horizon"]] = r["value"]
    jobs = {
        "schedule_attainment": supply.schedule_attainment, "batch_performance": supply.batch_performance, "issue_count": supply.issue_count,
        "supplier_reliability": supply.supplier_otif, "stockouts": supply.stockout_count,
    }
    labels = sorted({"WW", *clusters})
    for kpi, job in {"sif_incidents": safety.safety_incidents, "sif_controls": safety.safety_controls_pct,
                     "sif_reporting": safety.safety_reporting_ratio}.items():
        jobs[kpi] = lambda s, d, period, job=job: job(s, d, period, labels)
    for kpi, job in jobs.items():
        assert rows[kpi] == {(r["category"], r["horizon"]): r["value"] for r in job(spark, small_dir, period=period).collect()}, kpi
    launches = checks.validate_on_time_launch(spark, small_dir, period).filter(F.col("source_raw").isNotNull()).collect()
    assert rows["on_time_launch"] == {(r["category"], r["horizon"]): float(r["source_raw"]) for r in launches}


def test_earlier_months_stand_beside_each_month(built):
    rows = {(r["kpi"], r["category"], r["horizon"], r["period"]): r for r in built[1].collect()}
    for (kpi, category, horizon, period), r in rows.items():
        for k, month in enumerate(months_before(period, 5), 1):
            there = rows.get((kpi, category, horizon, month))
            assert r[f"prev{k}"] == (there["value"] if there else 0)
    assert any(r["value"] is None for r in rows.values()) and any(r["prev1"] is None for r in rows.values())


def test_a_period_does_not_depend_on_the_others(spark, small_dir, built, tmp_path):
    path, whole = built
    want = _rows(whole.filter("period IN ('202403', '202101')"))
    assert _rows(scorecard.scorecard_build(spark, small_dir, ["202403", "202101"], str(tmp_path / "own"))) == want
    before = _rows(whole)
    assert _rows(scorecard.scorecard_build(spark, small_dir, ["202403", "202101"], path)) == want
    assert _rows(spark.read.schema(scorecard.SCORECARD_TABLE).parquet(path).select(*whole.columns)) == before


def test_trailing_months_tell_null_from_no_row(spark):
    df = spark.createDataFrame([("202401", None), ("202403", 3.0)], "month string, value double")
    row = trailing_months(df, [], "month", "value").filter("month = '202403'").first()
    assert row["prev1"] == 0 and row["prev2"] is None


def test_defined_kpis_join_or_replace_the_built_in_ones(spark, small_dir, tmp_path):
    def texts(*rows):
        return lambda inputs, scores, periods: periods.select("period", F.inline(F.array(*(
            F.struct(*(F.lit(v).alias(n) for n, v in zip(("scope", "category", "horizon", "raw"), r))) for r in rows))))

    period = "202410"
    new = KpiDefinition("returns", texts(("", "EU", "MTD", "4.0"), ("", "US", "MTD", "7.0")), texts(("", "EU", "MTD", "4.4"), ("", "APAC", "MTD", "1.0")))
    spec = spark.read.parquet(f"{small_dir}/kpi_specs.parquet").filter(f"period = '{period}' AND lower(enabled) = 'true'")
    replaced = spec.filter("nested_by IS NULL").first()["kpi"]
    own = KpiDefinition(replaced, captured(replaced), texts(("", "only", "YTD", "1")))
    plain = checks.validate_all_kpis(spark, small_dir, period, out_dir=str(tmp_path / "plain"))
    for definitions in ([new, own], [own, new]):
        got = checks.custom_kpi_validation(spark, small_dir, period, definitions, str(tmp_path / "own")).persist()
        assert {(r["category"], r["status"]) for r in got.filter("kpi = 'returns'").collect()} == {
            ("EU", "match"), ("US", "missing_source"), ("APAC", "missing_reported")}
        assert {r["category"] for r in got.filter(f"kpi = '{replaced}' AND source_raw IS NOT NULL").collect()} == {"only"}
        others = f"kpi NOT IN ('returns', '{replaced}')"
        assert _rows(got.filter(others)) == _rows(plain.filter(others))


def test_default_definitions_hold_cards_against_their_sources(spark, small_dir, tmp_path):
    scores = scorecard.compare_scores(spark, small_dir).persist()
    period = scores.filter("source_raw IS NOT NULL").agg(F.max("period")).first()[0]
    got = checks.custom_kpi_validation(spark, small_dir, period, out_dir=str(tmp_path / "defaults")).persist()
    pairs = _rows(scores.filter(F.col("period") == period))
    assert _rows(got.filter("kpi = 'otif_delivery'")) == pairs and pairs
    card = checks.validate_on_time_launch(spark, small_dir, period, out_dir=str(tmp_path / "card"))
    enabled = spark.read.parquet(f"{small_dir}/kpi_specs.parquet").filter(
        f"kpi = 'on_time_launch' AND period = '{period}' AND lower(enabled) = 'true'").count()
    assert _rows(got.filter("kpi = 'on_time_launch'")) == (_rows(card) if enabled else [])
