"""Passage removal against a plain reading of the rule."""

import hashlib
import os
import re

from kpirecon.llm.repeats import drop_repeated_passages, repeated_passages

SCHEMA = "doc_id long, text string, note string"


def plain(rows, length):
    """(doc_id, words, removed, kept text) of each row, window by window."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - length + 1):
            key = tuple(words[k:k + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_small_rows(spark):
    a = " ".join(f"w{k}" for k in range(40))
    b = " ".join(f"w{k}" for k in range(10, 30))
    loop = "na " * 200
    rows = [(5, a), (3, f"x {b} y"), (9, f"{b} z\t\n{a}"), (1, None), (2, ""), (7, loop), (8, loop + "end"), (4, " \n "), (11, a), (12, "w1 w2 ß")]
    for length in (2, 5, 13):
        got = drop_repeated_passages(spark.createDataFrame([(*r, "kept apart") for r in rows], SCHEMA), length).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == plain(rows, length)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = [(i, n, r, hashlib.sha256(t.encode()).hexdigest()) for i, n, r, t in plain(rows, 13)]
    assert sorted(tuple(r) for r in repeated_passages(spark, folder).collect()) == want
