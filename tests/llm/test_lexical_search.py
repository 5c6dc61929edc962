import math
import os
import re
from collections import Counter

import pytest

from kpirecon.llm import lexical_search
from kpirecon.llm.lexical_search import benchmark_sources, best_documents

LAST = 2**63


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, best=20):
    """Every document scored for every item by the formula."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    all_terms = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        wanted, rows = Counter(terms(text)), []
        for doc_id, c in counts:
            m = 75 + (25 * c.total() * n_docs) // max(all_terms, 1)
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t, k in wanted.items() if t in c)
            if score > 0:
                rows.append((-score, LAST if doc_id is None else doc_id))
        out += [(item_id, k + 1, None if d == LAST else d, -s) for k, (s, d) in enumerate(sorted(rows)[:best])]
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("part_bytes", [60, 1_000_000])
def test_finds_what_scoring_every_document_finds(spark, monkeypatch, part_bytes):
    # Small buckets and few first rows, so that most vectors meet a bound.
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 7)
    monkeypatch.setattr(lexical_search, "TASK_ROWS", 40)
    monkeypatch.setattr(lexical_search, "FIRST_ROWS", 10)
    words = ["alpha", "Beta", "gamma", "été", "x1", "the", "of", "Zeta", "漢字", "q"]
    docs = [(k, " ".join(words[(k * j) % (3 + k % 8)] for j in range(1, 4 + k % 37))) for k in range(300)]
    docs += [(1000 + k, "the of the of alpha") for k in range(30)]
    docs += [(None, "gamma gamma été"), (None, None), (5, "gamma-GAMMA_été"), (5, "gamma-GAMMA_été"), (7, ""), (8, "-- __")]
    items = [(1, "Alpha beta, the THE gamma"), (2, "été 漢字"), (3, ""), (4, None), (5, "nowhere"), (6, "x1 q of the")]
    got = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                         spark.createDataFrame(items, "item_id long, text string"), part_bytes=part_bytes)
    assert rows_of(got) == plain_search(docs, items)


def test_odd_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "b c", "y")], "doc_id long, text string, score string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "item_id long, text string")
    assert rows_of(best_documents(docs, items)) == plain_search([(1, "a b"), (2, "b c")], [(1, "a b"), (None, "c")])
    assert best_documents(docs, items.limit(0)).collect() == []
    assert best_documents(docs.limit(0), items).collect() == []


def test_whole_table(spark, small_dir):
    docs, items = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert rows_of(benchmark_sources(spark, small_dir)) == expected
