"""Near-duplicate groups against comparing all pairs."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kpirecon.llm.components import components
from kpirecon.llm.near_duplicates import may_link, near_duplicate_groups, near_duplicates, parity_sketches
from kpirecon.llm.words import shingle_sets, sorted_distinct


def plain(rows, length, percent):
    def shingles(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        return frozenset(tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))) if w else frozenset()

    sets = [(i, shingles(t)) for i, t in rows]
    by_set = defaultdict(list)
    for i, s in sets:
        by_set[s].append(i)
    root = {s: s for s in by_set}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    holders = defaultdict(list)
    for s in by_set:
        for x in s:
            holders[x].append(s)
    for s in by_set:
        common = defaultdict(int)
        for x in s:
            for other in holders[x]:
                common[other] += 1
        for other, both in common.items():
            if 100 * both >= percent * len(s | other):
                root[find(s)] = find(other)
    least = {}
    for s, ids in by_set.items():
        least[find(s)] = min(least.get(find(s), min(ids)), *ids)
    return sorted((i, len(s), least[find(s)] if s else i) for i, s in sets)


def rows_with_copies(seed, n_groups=25):
    """Invented word lists with edited copies near the threshold."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "One", "one two", "one two three four five", "a a a a a a a a"]
    for g in range(n_groups):
        base = [f"g{g}w{rng.randrange(1000)}" for _ in range(rng.choice([6, 7, 9, 14, 30, 80, 300]))]
        for _ in range(rng.randrange(1, 12)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 25 + 1)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts * 2))


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80), (1, 80), (2, 100)])
def test_all_links_are_found(spark, length, percent):
    rows = rows_with_copies(percent)
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, set_id string")
    assert sorted(tuple(r) for r in near_duplicates(docs, length, percent).collect()) == plain(rows, length, percent)


def test_split_homes_lose_no_link(spark, monkeypatch):
    import kpirecon.llm.near_duplicates as module

    monkeypatch.setattr(module, "TILE_SHINGLES", 400)
    rows = rows_with_copies(5, 10)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(docs, 4, 85).collect()) == plain(rows, 4, 85)


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_bit_sketches_keep_all_similar_sets_and_few_others(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for n in rng.integers(1, 900, 60):
        base = rng.integers(0, 1 << 48, n, dtype=np.uint64)
        keep = n - rng.integers(0, n // 3 + 1)
        sets += [np.unique(base), np.unique(np.concatenate([base[:keep], rng.integers(0, 1 << 48, n // 20, dtype=np.uint64)]))]
    size = np.array([len(x) for x in sets])
    near = may_link(parity_sketches(np.concatenate(sets), size), size, percent)
    linked = [any(k != j and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)) for j, b in enumerate(sets)) for k, a in enumerate(sets)]
    assert near[linked].all()
    assert not near.all()


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], [2**64 - 1, 0, 5, 0, 2**63, 5]])
def test_distinct_values_are_in_order(values):
    assert sorted_distinct(np.array(values, np.uint64)).tolist() == sorted(set(values))


def test_shingles_of_a_text_are_distinct_and_in_order():
    shingles, size, ids = shingle_sets(pa.array(["a b a b a b", None, "", "A B a b", "a b a b a b"]), 2)
    assert size.tolist() == [2, 0, 0, 2, 2]
    assert shingles[:2].tolist() == sorted(set(shingles.tolist())) == shingles[2:4].tolist()
    assert ids[0] == ids[3] == ids[4] and ids[1] == ids[2] == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100 + k, 100) for k in range(50)] + [(200, 300), (300, 250), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 61)}, **{k: 100 for k in range(101, 150)}, 250: 200, 300: 200}


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in near_duplicate_groups(spark, folder).collect()) == plain(rows, 4, 85)
