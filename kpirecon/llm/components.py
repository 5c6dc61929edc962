"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpirecon.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it,
    then every node and its smaller neighbours at the smallest of them."""
    both = links.select(F.col("node").alias("at"), F.col("root").alias("other")).union(links.select("root", "node"))
    least = both.groupBy("at").agg(F.min("other").alias("least"))
    links = both.filter("other > at").join(least, "at").select(F.col("other").alias("node"), F.least("at", "least").alias("root")).distinct()
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    with_least = links.join(least, "node")
    return (
        with_least.filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        .union(least.select("node", F.col("least").alias("root"))).distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns) but the
    smallest of each component, which is the root."""
    a, b = links.columns
    links = stored(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if state == seen or not state[0]:
            return links
        seen, links = state, stored(_to_smallest(links))
