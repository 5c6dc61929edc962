"""Publishing into catalog tables that are read and written by name."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpirecon.jobs import launch
from kpirecon.plans import publish as P
from kpirecon.sources.sinks import read_partitioned


@pytest.fixture(scope="module")
def database(spark, small_dir, tmp_path_factory):
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path_factory.mktemp('published')}'")
    for name in ("launches", "close_calendar"):
        spark.sql(f"CREATE TABLE published.{name} USING parquet OPTIONS (path '{small_dir}/{name}.parquet')")
    yield "published"
    spark.sql("DROP DATABASE published CASCADE")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_each_close_day_writes_its_own_period(spark, small_dir, database, tmp_path):
    rows = launch.otl_catalog_publish(spark, database).persist()
    months = ["202312"] + [f"2024{m:02d}" for m in range(1, 12)]
    assert {r[0] for r in rows.select("target").distinct().collect()} == set(P.TARGETS)
    assert sorted(r[0] for r in rows.select("fiscal_month").distinct().collect()) == months
    late = rows.filter(F.date_format(F.add_months("snapshot_date", -1), "yyyyMM") != F.col("fiscal_month"))
    assert late.count() == 0

    # One run over files gives the same period rows.
    day = rows.filter("fiscal_month = '202405'").first()["snapshot_date"]
    launch.otl_publish_run(spark, small_dir, day, str(tmp_path))
    for target in P.TARGETS:
        table = spark.table(f"{database}.{target}")
        stored = read_partitioned(spark, str(tmp_path / target), table.schema).filter("period = '202405'")
        shared = [c for c in table.columns if c != "snapshot_date"]
        assert _rows(stored.select(*shared)) == _rows(table.filter("period = '202405'").select(*shared))

    # Running a day again, or all of them, changes nothing.
    before = _rows(rows)
    P.publish_to_catalog(spark, database, [day])
    assert _rows(P.published_rates(spark, database)) == before
    spark.sql(f"DROP TABLE {database}.brand_ytd")  # as in a session whose catalog forgot it
    assert _rows(launch.otl_catalog_publish(spark, database)) == before


def test_shut_gate_and_missing_date(spark, database):
    P.publish_to_catalog(spark, database, [dt.date(2024, 6, 30)])
    with pytest.raises(LookupError):
        P.publish_to_catalog(spark, database, [dt.date(1999, 1, 1)])
