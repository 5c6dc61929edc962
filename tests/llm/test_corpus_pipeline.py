"""Stages of the corpus pipeline on rows whose ids are missing or repeat."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages
from kpirecon.llm import mixing
from kpirecon.llm.mixing import mix_sources
from kpirecon.llm.storage import stored

SCHEMA = "doc_id long, text string, source string"


def words(name):
    return " ".join(f"{name}{k}" for k in range(40))


def test_one_row_of_each_group_stays(spark):
    rows = [(1, words("a")), (1, words("a")), (None, words("b")), (None, words("b")), (5, words("c")), (7, words("c")), (7, words("d")), (None, words("c")), (8, ""), (8, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA)
    left = stages.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, words("a")), (None, words("b")), (5, words("c")), (7, words("d")), (8, ""), (8, "")])


def test_each_row_keeps_its_own_copies(spark):
    rows = [(None if k % 2 else 3, words("a"), "ab"[k % 4 // 2]) for k in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = stages.mix_to_weights(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies"]
    taken, target = Counter(), {r.source: r.target for r in mix_sources(docs).collect()}
    for r in mixed.collect():
        taken[r.source] += r.copies * 40
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())


def test_leftovers_of_many_blocks_settle_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCK_DOCUMENTS", 8)
    docs = spark.createDataFrame([(None, words("a") + " x" * (k % 7), "ab"[k % 5 == 0]) for k in range(600)], SCHEMA)
    taken, target = Counter(), {}
    for r in mix_sources(docs).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 2 * 46 for s, t in target.items())


@pytest.mark.parametrize("ids", ["NULL", "7", "doc_id"])
def test_all_stages_take_odd_ids_and_clashing_names(spark, small_dir, ids):
    """Also a table without rows, and columns named like the stages' own."""
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).withColumn("doc_id", F.expr(f"CAST({ids} AS LONG)"))
    names = ["row_key", "copies", "n_copies", "component_id", "spans", "score", "chunk", "n_docs", "size"]
    docs = docs.select("*", *(F.lit(x).alias(x) for x in names))
    for rows in (docs, docs.limit(0)):
        left = rows
        for name, stage in stages.STAGES:
            left = stored(stage(spark, left, small_dir))
            assert set(docs.columns) <= set(left.columns), name
        assert left.columns == [*docs.columns, "copies_"]
        kept = left.collect()
        assert all(r[x] == x for r in kept for x in names)
        assert bool(kept) == (rows is docs)
