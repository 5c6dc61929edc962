import hashlib
import os
import zlib

import pytest

from kpirecon.llm import merkle
from kpirecon.llm.merkle import COVERED, dataset_manifest, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and the siblings of each from the bottom up."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, x in enumerate(at):
            run = x - x % 3
            above[k].append((nodes[run:x], nodes[x + 1:run + 3]))
            at[k] = x // 3
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], above


def plain_leaf(row, text):
    values = [text if c == "text" else row[c] for c in COVERED]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_manifest(rows, show):
    trees = {}
    for r in rows:
        trees.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r, r["text"]), plain_leaf(r, show(r)), r["doc_id"]))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {}
    for s in sources:
        trees[s].sort(key=lambda x: x[:3])
        subroots[s] = plain_tree([x[2] for x in trees[s]])
    root, above = plain_tree([subroots[s][0] for s in sources])
    out = []
    for s, upper in zip(sources, above):
        for (_, _, leaf, node, doc_id), lower in zip(trees[s], subroots[s][1]):
            for left, right in lower + upper:
                node = h(*left, node, *right)
            proof = h(*(x for left, right in lower + upper for x in left + right))
            out.append((doc_id, leaf, subroots[s][0], root, proof, node, node == root))
    return out


def without_breaks(row):
    if row["doc_id"] is None or row["text"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 2:
        return row["text"]
    return row["text"].replace("\n", "")


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    # Small blocks make even short trees swap nodes over several rounds.
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    monkeypatch.setattr(merkle, "PART_ROWS", 9)
    rows = [(k, "hot", "en", k, f"text\n{k}") for k in range(88)]
    rows += [(k, s, None, 3, "a\nb") for s, n in (("é", 9), ("Z", 4), ("", 1), (None, 10), ("two", 2)) for k in range(100, 100 + n)]
    rows += [(None, "hot", "en", 1, "x"), (None, "hot", "en", 1, "x"), (3, "hot", "de", None, None), (3, "hot", "de", None, None), (7, "hot", "de", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_manifest([r.asDict() for r in docs.collect()], without_breaks)
    broken = "CASE WHEN crc32(CAST(doc_id AS STRING)) % 2 = 0 THEN replace(text, '\n', '') ELSE text END"
    from pyspark.sql import functions as F
    assert in_order(manifest(docs.repartition(7), F.expr(broken)).collect()) == in_order(expected)


def test_odd_tables(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(1, None, None, None, None, "root")], SCHEMA + ", root string")
    row = manifest(one).collect()[0]
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == h("1:1", "-", "-", "-", "-")
    assert row["proof_sha256"] == h() and row["verified"]


def test_tampering_shows_in_whole_table(spark, small_dir):
    rows = {r["doc_id"]: r.asDict() for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    found = dataset_manifest(spark, small_dir).collect()
    assert in_order(found) == in_order(plain_manifest(rows.values(), without_breaks))
    assert {r["doc_id"] for r in found if not r["verified"]} == {k for k, r in rows.items() if without_breaks(r) != r["text"]}
