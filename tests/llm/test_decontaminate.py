"""Benchmark search against a plain reading of the rule."""

import hashlib
import os
import re

from pyspark.sql import functions as F

from kpirecon.llm.decontaminate import benchmark_overlap, drop_contaminated, matches


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(rows, items, length):
    windows = {}
    for name, text in items:
        w = words(text)
        size = min(length, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(name)
    out = {}
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                names = windows.get(tuple(w[k:k + size]))
                if names:
                    hit.update(range(k, k + size))
                    found |= names
        out[i] = (len(w), len(hit), sorted(found - {None}))
    return out


ROWS = [(1, "One two THREE four five six"), (2, None), (3, ""), (4, "one-two. Three; four"), (5, "two two two two"), (6, "été à Paris, two"),
        (7, "five six one two three"), (8, "a b c d e f g h " * 300), (9, "zzz")]
ITEMS = [("a", "two three four five"), ("b", "two"), ("c", "two"), (None, "five six"), ("d", None), ("e", "--"), ("f", "h a b c d e f g h a b x"), ("a", "paris")]


def test_small_rows_in_one_or_more_parts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id string, text string")
    for length in (1, 3, 10):
        for part_bytes in (10**6, 20):
            got = docs.select("doc_id", matches(docs["text"], bench, length, part_bytes).alias("m")).collect()
            assert {r.doc_id: (r.m.n_words, r.m.n_hit, r.m["items"]) for r in got} == plain(ROWS, ITEMS, length)
    longest = {r.doc_id: r.m for r in docs.select("doc_id", matches(docs["text"], bench)["longest"].alias("m")).collect()}
    assert longest[1] == 4 and longest[4] == 3 and longest[8] == 11 and longest[9] == 0


def test_removal_keeps_other_columns(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in ROWS], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(ITEMS[:1], "item_id string, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert drop_contaminated(docs, bench.limit(0)).count() == 9
    assert drop_contaminated(docs.limit(0), bench).count() == 0


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(F.col("doc_id" if name == "documents" else "item_id"), "text").collect()]
    want = plain(read("documents"), [(str(i), t) for i, t in read("benchmark")], 10)
    got = {r.doc_id: r for r in benchmark_overlap(spark, folder).collect()}
    assert got.keys() == want.keys() and any(x[1] for x in want.values())
    for i, (n, hit, names) in want.items():
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(names), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
