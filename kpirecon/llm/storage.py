"""Intermediate results as tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kpirecon.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    read it back, so later steps neither repeat its work nor depend on the
    executors that did it."""
    path = f"{checkpoint_root(df.sparkSession)}/kpirecon/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
