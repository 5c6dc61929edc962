"""Session helpers: building a session, finding the shared work folder and
guarding broadcasts with a size check."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference dimensions (site master, calendar, brand map, KPI specs, label
# lists) are broadcast only below this many rows; above it the join falls
# back to a shuffle.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", app: str = "kpirecon", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    AQE re-plans joins and coalesces shuffle partitions at runtime, and skew
    join splitting handles hot keys (one brand or region can hold a large
    share of rows).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; it
    is required there. Only a local-mode session without the setting gets a
    fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="kpirecon-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for a job's tables under the shared checkpoint folder.

    ``parts`` (usually the input folder) are hashed into the name so runs over
    different inputs never share a table, while reruns over the same input
    reuse and replace it.
    """
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return os.path.join(checkpoint_root(spark), "kpirecon", job, tag)


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a reference table read from storage (site master, brand map,
    calendar) for broadcast only when it holds at most ``limit`` rows.

    The count scans only that small table; above the limit the plain
    DataFrame is returned and Spark (with AQE) picks the join at runtime.
    """
    key = (id(df.sparkSession), df.semanticHash())
    n = _REFERENCE_ROWS.get(key)
    if n is None:
        n = _REFERENCE_ROWS[key] = df.count()
    return F.broadcast(df) if n <= limit else df


# Row counts of reference tables already checked in this process, by plan.
_REFERENCE_ROWS: dict[tuple[int, int], int] = {}


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a frame whose size is bounded by construction rather than
    by the data: reporting periods (months), hash buckets, scorecard labels
    and their pairs with the site master. Callers name the bound."""
    return F.broadcast(df)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The plan runs once, and a lost executor re-reads the files afterwards. The
    rows are not persisted on the way: a persisted frame keeps every shuffle
    partition, however small, and each of its tasks reports the metrics of the
    whole plan to the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep the rows of ``df`` for the length of a ``with`` block. For frames whose
    sources do not change meanwhile: what a lost executor held is computed again."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
