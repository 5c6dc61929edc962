"""Jobs over captured scorecard and dashboard widgets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpirecon.functions.months import check_period, months_before, periods_frame
from kpirecon.operators import captures as C
from kpirecon.operators.trailing import trailing_months
from kpirecon.plans import scorecard as S
from kpirecon.plans.kpis import KpiInputs, scorecard_values
from kpirecon.session import reliable_checkpoint, work_path
from kpirecon.sources.sinks import read_partitioned, read_report_csv, write_partitions, write_report_csv
from kpirecon.sources.tables import Extracts

SCORES_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("kpi", T.StringType()),
    T.StructField("period", T.StringType()),
])

DEFAULT_RUN_TS = _dt.datetime(2024, 11, 14, 6, 0, 0)


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_captures(Extracts(spark, base_dir)("scorecard_captures"))


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.capture_scores(Extracts(spark, base_dir)("scorecard_captures"))


def extract_marker_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category scores from scorecard marker cards."""
    return C.extract_marker_cards(_latest(spark, base_dir)).select(*C.SCORE_COLUMNS)


def extract_offset_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional and failure-mode scores from dashboard offset cards."""
    return C.extract_offset_cards(_latest(spark, base_dir)).select(*C.SCORE_COLUMNS)


def extract_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-value dashboard tiles."""
    return C.extract_tiles(_latest(spark, base_dir)).select(*C.SCORE_COLUMNS)


def flatten_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested JSON score sets flattened to scope, category and horizon rows."""
    return C.flatten_payloads(_latest(spark, base_dir)).select(*C.SCORE_COLUMNS)


def capture_ingest_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical long score rows from every widget, stored partitioned by kpi
    and period (a rerun replaces the partitions it rewrites). The rows are
    computed once into the checkpoint folder, the table is written from
    them, and they are returned; ``read_scores`` reads the table back."""
    path = out_dir or work_path(spark, "scores", base_dir)
    rows = reliable_checkpoint(_scores(spark, base_dir))
    write_partitions(rows, path, ["kpi", "period"])
    return rows


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each displayed score text with the time it stood, from all captures."""
    return C.score_history(Extracts(spark, base_dir)("scorecard_captures"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The stored score table with its partition columns as text."""
    return read_partitioned(spark, path, SCORES_SCHEMA).select(*C.SCORE_COLUMNS)


def parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct captured score text classified and read."""
    return S.parse_score_table(_scores(spark, base_dir))


def align_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard OTIF scores beside the dashboard's, over the union of keys."""
    return S.otif_pairs(_scores(spark, base_dir)).select(*S.PAIR_KEY, "reported_raw", "source_raw")


def compare_scores(spark: SparkSession, base_dir: str, tolerance: float = 0.5) -> DataFrame:
    """Scorecard against dashboard OTIF scores within a tolerance."""
    return S.compare_otif(_scores(spark, base_dir), tolerance)


def compare_scores_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard against dashboard OTIF scores by aligned text."""
    return S.compare_otif_strict(_scores(spark, base_dir))


def score_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide OTIF report: each source's YTD and month text per category."""
    return S.score_matrix(_scores(spark, base_dir)).select(*S.MATRIX_COLUMNS)


REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in S.MATRIX_COLUMNS] + [T.StructField("RUN_TS", T.TimestampType())]
)


def report_csv_sink(spark: SparkSession, base_dir: str, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Write the wide OTIF report as a CSV folder with a header row and a run
    stamp, replacing the folder; returns the folder read back."""
    path = out_dir or work_path(spark, "otif_report", base_dir)
    rows = S.score_matrix(_scores(spark, base_dir)).select(*S.MATRIX_COLUMNS).withColumn(
        "RUN_TS", F.lit(run_ts).cast("timestamp")
    )
    write_report_csv(rows.orderBy("DATE", "SCOPE", "CATEGORY"), path)
    return read_report_csv(spark, path, REPORT_SCHEMA)


def reconcile_sources(spark: SparkSession, base_dir: str, tolerance: float = 0.5) -> DataFrame:
    """The scorecard against every other captured source."""
    scores = C.materialized_scores(Extracts(spark, base_dir)("scorecard_captures"))
    return S.reconcile_sources(scores, tolerance)


def otif_dashboard_reconciliation(spark: SparkSession, base_dir: str, period: str = "202410",
                                  tolerance: float = 0.5, run_ts=DEFAULT_RUN_TS,
                                  out_dir: str | None = None) -> DataFrame:
    """The period's OTIF card scores beside the dashboard tiles with a status
    per horizon; the report is also written as CSV with a run stamp."""
    check_period(period)
    captures = Extracts(spark, base_dir)("scorecard_captures").filter(F.col("period") == period)
    rows = reliable_checkpoint(S.otif_reconciliation(C.materialized_scores(captures), period, tolerance))
    path = out_dir or work_path(spark, "otif_reconciliation", base_dir, period)
    write_report_csv(rows.withColumn("RUN_TS", F.lit(run_ts).cast("timestamp")).orderBy("SCOPE", "CATEGORY"), path)
    return rows


def propagate_no_data(spark: SparkSession, base_dir: str, period: str = "202410") -> DataFrame:
    """Safety scorecard rows showing No Data, with the recomputed side set to
    No Data as well so the pair matches."""
    check_period(period)
    scores = _scores(spark, base_dir)
    rows = scores.filter(
        (F.col("source") == "scorecard") & (F.col("period") == period)
        & F.col("kpi").isin("sif_incidents", "sif_controls", "sif_reporting")
        & (F.col("raw") == "No Data")
    )
    return rows.select(
        "kpi", "scope", "category", "horizon",
        F.col("raw").alias("reported_raw"), F.lit("No Data").alias("source_raw"), F.lit("match").alias("status"),
    )


SCORECARD_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("kpi", "category", "horizon")]
    + [T.StructField(c, T.DoubleType()) for c in ("value", "prev1", "prev2", "prev3", "prev4", "prev5")]
    + [T.StructField("period", T.StringType())]
)


def scorecard_build(spark: SparkSession, base_dir: str, periods: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """The whole scorecard from the facts: every KPI, category and horizon of
    ``periods`` (default: all that have a KPI spec) with its values of the five
    previous months. All periods are worked out in one job, those before the
    asked ones included, and stored by period; a rerun replaces its periods."""
    inputs = KpiInputs.from_folder(spark, base_dir)
    known = {r["period"] for r in inputs.specs.select("period").distinct().collect()}
    wanted = sorted(known) if periods is None else sorted(map(check_period, set(periods)))
    schema = ["kpi", "period", "category", "horizon", *SCORECARD_TABLE.names[3:-1]]
    if not wanted:
        return spark.createDataFrame([], SCORECARD_TABLE).select(*schema)
    earlier = {m for p in wanted for m in months_before(p, 5)} & known
    values = scorecard_values(inputs, periods_frame(spark, [*wanted, *earlier]))
    rows = trailing_months(values, ["kpi", "category", "horizon"], "period", "value")
    path = out_dir or work_path(spark, "scorecard", base_dir)
    write_partitions(rows.filter(F.col("period").isin(wanted)), path, ["period"])
    return read_partitioned(spark, path, SCORECARD_TABLE).filter(F.col("period").isin(wanted)).select(*schema)
