"""On-time launch counts that follow late revisions without counting history again.

Two tables are kept: the current revision of every launch with the counts it
enters, in ranges of launch ids, and the counts by metric, month, brand and
country, in years. A batch of revisions takes the old entries of its launches off
the counts and adds the new ones; only the ranges and years concerned are replaced.

Batches that wait together are worked out in one pass, however many they are. Each
stored row tells since which commit it is in force. The first batch counts with the
commit that stores the rows, every later one with a small commit of its own, so a
stop leaves the counts as they were after one of the batches. The next pass drops
what newer rows replaced and what never came into force.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpirecon.functions.months import yyyymm
from kpirecon.functions.text import live_row, upper_trim
from kpirecon.operators.revisions import latest_per_key
from kpirecon.plans.launches import launch_metrics
from kpirecon.session import persisted
from kpirecon.sources.versions import VersionedTables

# Launch ids a part of the revisions table spans.
ID_RANGE = 1_000_000

_CELL = ["metric", "fiscal_month", "brand", "country_code"]
SCHEMAS = {
    "revisions": "launch_id long, modified_at timestamp_ntz, since long, "
                 "entries array<struct<metric:string,fiscal_month:string,brand:string,country_code:string,hits:long>>",
    "counts": "metric string, fiscal_month string, brand string, country_code string, hits long, total long, last_changed string, since long",
}


def open_counts(spark: SparkSession, path: str) -> VersionedTables:
    return VersionedTables(spark, path, SCHEMAS)


def _entries() -> Column:
    """The counts a launch revision enters: none if it is cancelled, on hold or no original record."""
    counts = F.coalesce(live_row(F.col("on_hold"), F.col("plan_cancelled")) & (F.col("original_record") == 1), F.lit(False))
    entered = F.filter(launch_metrics(), lambda m: m["counted"] & m["plan_month"].isNotNull() & counts)
    return F.transform(entered, lambda m: F.struct(
        m["metric"].alias("metric"), yyyymm(m["plan_month"]).alias("fiscal_month"), upper_trim(F.col("brand")).alias("brand"),
        F.coalesce(upper_trim(F.col("country_code")), F.lit("")).alias("country_code"), m["hits"].alias("hits")))


def _values(df: DataFrame, column: str) -> list[str]:
    """Distinct batches, id ranges or years: bounded lists."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def _in_force(tables: VersionedTables, name: str, parts: list[str] | None = None) -> DataFrame:
    return tables.read(name, parts).withColumn("since", F.coalesce("since", F.lit(0))).filter(F.col("since") <= tables.commit_number)


def _concerned(tables: VersionedTables, name: str, new: DataFrame) -> list[str]:
    """Parts that get new rows, or hold rows which a stopped run left before they came into force."""
    left = tables.read(name).filter(F.col("since") > tables.commit_number)
    return _values(new.select("part").unionByName(left.select("part")), "part")


def apply_revisions(tables: VersionedTables, revisions: DataFrame, label: str, stamp: str | None) -> None:
    """Apply one batch of launch rows. Copies, rows applied before and rows older
    than a launch's current revision change nothing. ``stamp`` marks the counts that
    change; ``label`` records that the batch is done."""
    apply_batches(tables, revisions.withColumn("batch", F.lit(label)), {label: stamp})


def apply_batches(tables: VersionedTables, revisions: DataFrame,
                  stamps: dict[str, str | None] | Callable[[list[str]], dict[str, str | None]]) -> None:
    """Apply batches one after the other, each as ``apply_revisions`` does. ``stamps``
    holds their labels in order; the column ``batch`` names the one a row belongs to.
    Where the labels are not known beforehand, ``stamps`` is a function that is given
    those found, so that the revisions are read only once."""
    arrived = revisions.select("launch_id", "modified_at", "batch", _entries().alias("entries"))
    with persisted(latest_per_key(arrived, ["launch_id", "batch"], [F.col("modified_at").desc()])) as latest:
        if callable(stamps):
            stamps = stamps(_values(latest, "batch"))
        if not stamps:
            return
        steps = {label: tables.commit_number + 1 + k for k, label in enumerate(stamps)}
        since = F.create_map(*[F.lit(x) for pair in steps.items() for x in pair])[F.col("batch")].cast("long")
        stamp = F.create_map(*[x for label, step in steps.items() for x in (F.lit(step), F.lit(stamps[label]).cast("string"))])[F.col("since").cast("int")]
        id_range = F.floor(F.col("launch_id") / ID_RANGE).cast("string")
        newest = latest.select("launch_id", "modified_at", since.alias("since"), "entries", id_range.alias("part"))
        ranges = _concerned(tables, "revisions", newest)
        known = latest_per_key(_in_force(tables, "revisions", ranges), ["launch_id"], [F.col("since").desc()]).withColumn("since", F.lit(0).cast("long"))
        with persisted(_history(known, newest)) as history, persisted(_moves(history)) as moves:
            years = _concerned(tables, "counts", moves)
            counts = _summed(_in_force(tables, "counts", years)).withColumn("since", F.lit(0).cast("long"))
            counts = counts.unionByName(moves.withColumn("last_changed", stamp))
            tables.commit({"revisions": (history, ranges), "counts": (counts, years)}, next(iter(steps)))
    for label in list(steps)[1:]:
        tables.commit({}, label)


def _history(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Every revision that becomes a launch's current one, with the entries it had ``before``."""
    in_order = Window.partitionBy("launch_id", "part").orderBy("since")
    # Of equal times the revision applied first stays.
    revision = F.struct("modified_at", (-F.col("since")).alias("age"), "entries")
    running = known.unionByName(arrived).withColumn("now", F.max(revision).over(in_order))
    running = running.withColumn("before", F.lag("now").over(in_order)["entries"])
    return running.filter(F.col("now.age") == -F.col("since")).drop("now")


def _moves(history: DataFrame) -> DataFrame:
    """What each count gains or loses in each batch by the launches that have a new revision."""
    def signed(entries: str, sign: int) -> DataFrame:
        rows = history.filter("since > 0").select("since", F.inline(entries))
        return rows.select("since", *_CELL, (F.col("hits") * sign).alias("hits"), F.lit(sign).cast("long").alias("total"))

    moves = signed("before", -1).unionByName(signed("entries", 1)).groupBy("since", *_CELL).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    return moves.filter("hits <> 0 OR total <> 0").withColumn("part", F.substring("fiscal_month", 1, 4))


def _summed(counts: DataFrame) -> DataFrame:
    """The counts with all their moves, without those that fell to zero."""
    return counts.groupBy(*_CELL, "part").agg(
        F.sum("hits").alias("hits"), F.sum("total").alias("total"), F.max_by("last_changed", "since").alias("last_changed")).filter("total > 0")


def current_counts(tables: VersionedTables) -> DataFrame:
    return _summed(_in_force(tables, "counts")).drop("part")
