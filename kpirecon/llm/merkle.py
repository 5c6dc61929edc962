"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves. Each tree (one a source) orders its leaves, and every
``FANOUT`` consecutive nodes become one, until one is left. The trees' roots are
the leaves of one more tree, whose root stands for the dataset.

The leaves of a tree are cut into blocks that are whole subtrees. Blocks work
out their own root and then swap nodes in rounds, as in a butterfly network: in
each round a block gets the nodes beside its own from one partner in each
neighbouring group, and hashes the node above them, as its partners do too. So
after the last round every block holds all that its leaves' proofs need, and
nothing is passed down the tree. A block sends and gets at most ``FANOUT - 1``
digests a round (the last, incomplete group sends more), and rounds grow with
the logarithm of the blocks.

A digest is the lowercase hexadecimal SHA-256 of its inputs one after the other.

Defined results: a missing value is told from an empty one. Rows without an id
come first in their tree; rows that share an id follow each other by digest, and
equal rows are leaves of their own. Columns not named are not covered. An empty
table has an empty manifest.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpirecon.llm.storage import stored
from kpirecon.sources.tables import read_table

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT**BLOCK_LEVELS
# Leaves sorted in one task.
PART_ROWS = 100_000
COVERED = ["doc_id", "source", "lang", "n_chars", "text"]

_TEXTS = pa.list_(pa.string())
_NODE_DDL = "tree string, block long, size long, node string"
_PROVED = pa.schema([("tree", pa.string()), ("doc_id", pa.int64()), ("name", pa.string()), ("leaf", pa.string()), ("shown", pa.string()),
                     ("before", _TEXTS), ("after", _TEXTS), ("subroot", pa.string()), ("root", pa.string())])
_PROVED_DDL = "tree string, doc_id long, name string, leaf string, shown string, before array<string>, after array<string>, subroot string, root string"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of a row: each value with its length in bytes, so that no two
    rows of different values read alike."""
    texts = [value.cast("string") for value in values.values()]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, level by level. ``size`` is the number of leaves of
    the whole tree: a tree of one block ends as soon as one node is left."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and (size > BLOCK or len(levels[-1]) > 1):
        levels.append([_hash(levels[-1][k : k + FANOUT]) for k in range(0, len(levels[-1]), FANOUT)])
    return levels


def _in_order(leaves: pa.Table) -> pa.Table:
    return leaves.sort_by("place")


def _block_root(leaves: pa.Table) -> pa.Table:
    first = leaves.slice(0, 1)
    levels = _levels(_in_order(leaves).column("leaf").to_pylist(), first.column("size")[0].as_py())
    return first.select(["tree", "block", "size"]).append_column("node", pa.array([levels[-1][0]], pa.string()))


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every leaf: what stands before and after its node in each run
    of siblings up to the root."""
    leaves, upper = _in_order(leaves), above.to_pylist()[0]
    levels = _levels(leaves.column("leaf").to_pylist(), leaves.column("size")[0].as_py())
    before, after = [], []
    for k in range(leaves.num_rows):
        left, right, at = [], [], k
        for nodes in levels[:-1]:
            run = at - at % FANOUT
            left.append("".join(nodes[run:at]))
            right.append("".join(nodes[at + 1 : run + FANOUT]))
            at //= FANOUT
        before.append(left + upper["before"])
        after.append(right + upper["after"])
    n = leaves.num_rows
    return pa.table([*(leaves.column(c) for c in ("tree", "doc_id", "name", "leaf", "shown")), pa.array(before, _TEXTS), pa.array(after, _TEXTS),
                     pa.array([upper["node"]] * n, pa.string()), pa.array([upper["root"]] * n, pa.string())], schema=_PROVED)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in their tree, its ``size`` and their
    ``block``, stored. Leaves are sorted in ranges; a range is numbered on from
    what earlier ranges hold, so no tree is ever sorted in one task."""
    leaves = stored(leaves.withColumn("row", F.monotonically_increasing_id()))
    order = ["doc_id", "name", "leaf", "row"]
    n = math.ceil(leaves.count() / PART_ROWS) or 1
    ranged = stored(leaves.repartitionByRange(n, "tree", *order).withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("tree")
    runs = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(whole).alias("size"), (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("earlier"))
    numbered = ranged.withColumn("nth", F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)))
    placed = numbered.join(runs, ["tree", "part"]).withColumn("place", F.col("earlier") + F.col("nth") - 1)
    return stored(placed.select("tree", "doc_id", "name", "leaf", "shown", "size", "place", F.floor(F.col("place") / BLOCK).alias("block")))


def _swap(blocks: DataFrame, reach: int) -> DataFrame:
    """One round: blocks whose nodes span ``reach`` blocks get the nodes beside
    theirs and hash the one above.

    A group of blocks that hold the same node serves a neighbouring group one to
    one. Only the last group of a tree can be short; its blocks then serve
    several each.
    """
    def whole(x: Column) -> Column:
        return x.cast("long")

    n = whole(F.ceil(F.col("size") / BLOCK))
    group = whole(F.floor(F.col("block") / reach))
    own_size = F.least(F.lit(reach), n - group * reach)

    def served(k: int) -> Column:
        start = (group - group % FANOUT + k) * reach
        first, last = start + F.col("block") % reach, F.least(start + reach, n) - 1
        return (F.when(start == group * reach, F.array("block"))
                .when(first <= last, F.sequence(first, last, own_size)).otherwise(F.array().cast("array<long>")))

    sent = blocks.select("*", group.alias("group"), F.explode(F.concat(*map(served, range(FANOUT)))).alias("to")).select(
        "tree", "size", "to", "group", "node", *(F.when(F.col("to") == F.col("block"), F.col(c)).alias(c) for c in ("before", "after")))
    met = sent.groupBy("tree", F.col("to").alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("group", "node"))).alias("run"),
        *(F.first(c, ignorenulls=True).alias(c) for c in ("before", "after")))

    def nodes(kept) -> Column:
        return F.array_join(F.transform(F.filter("run", kept), lambda x: x["node"]), "")

    left, right = nodes(lambda x: x["group"] < group), nodes(lambda x: x["group"] > group)
    is_open = n > reach
    return met.select(
        "tree", "block", "size", F.when(is_open, digest(nodes(lambda x: F.lit(True)))).otherwise(F.col("run")[0]["node"]).alias("node"),
        F.when(is_open, F.concat("before", F.array(left))).otherwise(F.col("before")).alias("before"),
        F.when(is_open, F.concat("after", F.array(right))).otherwise(F.col("after")).alias("after"))


def _meet(placed: DataFrame) -> DataFrame:
    """Every block with the root of its tree and the proof of its own root."""
    none = F.array().cast("array<string>")
    blocks = placed.groupBy("tree", "block").applyInArrow(_block_root, _NODE_DDL).select("*", none.alias("before"), none.alias("after"))
    most = math.ceil((placed.agg(F.max("size")).first()[0] or 0) / BLOCK)
    reach = 1
    while reach < most:
        blocks = _swap(blocks, reach)
        reach *= FANOUT
    return stored(blocks)


def _finish(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every leaf with its whole proof: the part within its block and what its block holds."""
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_prove, _PROVED_DDL)


def prove(leaves: DataFrame) -> DataFrame:
    """Every leaf with its proof, the root of its tree and the root of all.

    ``leaves`` holds ``tree`` (a text that orders the trees), ``doc_id`` (orders a
    tree's leaves), ``leaf`` (its digest) and ``shown`` (a digest to be checked
    against the proof). The result adds ``before`` and ``after`` (the siblings on
    either side, a text for each level), ``subroot`` and ``root``.
    """
    placed = _placed(leaves.select("tree", "doc_id", F.lit(None).cast("string").alias("name"), "leaf", "shown"))
    blocks = _meet(placed)
    # The trees' roots are the leaves of one more tree, in the trees' order.
    trees = _placed(blocks.filter("block = 0").select(
        F.lit("").alias("tree"), F.lit(None).cast("long").alias("doc_id"), F.col("tree").alias("name"), F.col("node").alias("leaf"), F.col("node").alias("shown")))
    above = _finish(trees, _meet(trees).withColumn("root", F.col("node"))).select(
        F.col("name").alias("tree"), "root", F.col("before").alias("more_before"), F.col("after").alias("more_after"))
    whole = blocks.join(above, "tree").select(
        "tree", "block", "node", "root", F.concat("before", "more_before").alias("before"), F.concat("after", "more_after").alias("after"))
    return _finish(placed, whole)


def manifest(documents: DataFrame, shown: Column | None = None) -> DataFrame:
    """The digests and the checked proof of every document, a tree for each ``source``.

    ``shown`` is the text to be checked, the document's own by default. The
    result has ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` (the root that follows from what is shown) and ``verified``.
    """
    own = {name: F.col(name) for name in COVERED}
    leaf = leaf_digest(own)
    # A missing source comes first, then sources by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    proved = prove(documents.select(
        tree.alias("tree"), "doc_id", leaf.alias("leaf"), (leaf if shown is None else leaf_digest(own | {"text": shown})).alias("shown")))
    runs = F.arrays_zip("before", "after")
    folded = F.aggregate(runs, F.col("shown"), lambda node, run: digest(run["before"], node, run["after"]))
    siblings = F.array_join(F.transform(runs, lambda run: F.concat(run["before"], run["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of ``documents``, checked against a copy in which half of them
    have lost their line breaks."""
    documents = read_table(spark, base_dir, "documents")
    joined_lines = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    return manifest(documents, F.when(joined_lines, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
