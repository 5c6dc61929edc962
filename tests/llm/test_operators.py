"""Language model, mixing, language identification, URL filter and fingerprints:
small odd rows, plain readings of the rules and held-out accuracy."""

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpirecon.llm import fingerprints as prints
from kpirecon.llm import language_model
from kpirecon.llm.context_tree import DEPTH, GRAM, Trees, log_gamma
from kpirecon.llm.language_id import document_languages, identify, train
from kpirecon.llm.language_model import language_model_scores, score_documents
from kpirecon.llm.mixing import count_words, mix_sources, source_mix, source_targets
from kpirecon.llm.url_filter import judge_urls, labelled_by_rules, page_verdicts


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


# Language model

def test_a_chunk_of_text_takes_little_memory(folder):
    texts = pq.read_table(f"{folder}/documents.parquet", columns=["text"]).column("text").combine_chunks()
    docs = pa.concat_tables([pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})] * 5)
    docs = docs.append_column("held_out", pa.array([False] * len(docs))).append_column("chunk", pa.array([0] * len(docs), pa.int32())).combine_chunks()
    asked = language_model._ask(docs, 1)
    size = [len(asked.column(c)[0].as_py()) // 8 for c in ("grams", "words")]
    answers = pa.table({"chunk": [0], "shard": [0], "scores": [np.zeros(size[0], np.float32).tobytes()], "word_counts": [np.ones(size[1], np.int64).tobytes()]})
    for step in (lambda: language_model._ask(docs, 1), lambda: language_model._score(docs, answers, 1, 1, 1)):
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 20 * docs.nbytes



def plain_code_length(text, train_counts):
    """Log10 probability of one text by the recursive rule, context by context."""

    def node(context, prefix):
        zeros, ones = train_counts.get((context, prefix), (0, 0))
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == DEPTH:
            return own, own
        below = sum(node(bytes([b]) + context, prefix)[1] for b in children.get((context, prefix), ()))
        return own, np.logaddexp(own, below) - math.log(2)

    children = defaultdict(set)
    for context, prefix in train_counts:
        if context:
            children[context[1:], prefix].add(context[0])
    total = 0.0
    data = b"\n" * DEPTH + text
    for k in range(DEPTH, len(data)):
        prefix = 1
        for j in range(7, -1, -1):
            bit = data[k] >> j & 1
            chance = None
            for depth in range(DEPTH, -1, -1):
                context = data[k - depth:k]
                seen = train_counts.get((context, prefix))
                if not seen:
                    continue
                own = (seen[bit] + 0.5) / (sum(seen) + 1)
                if chance is None:
                    chance = own
                else:
                    alone, both = node(context, prefix)
                    weight = math.exp(alone - math.log(2) - both)
                    chance = weight * own + (1 - weight) * chance
            total += math.log10(chance if chance is not None else 0.5)
            prefix = prefix * 2 + bit
    return total


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 3, 10.5, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-9, atol=1e-8)


def test_scores_follow_the_rules(spark):
    rows = [(1, "Abra  cadabra abra"), (2, None), (3, "abra new\twörd"), (4, ""), (5, "cadabra abra abra"), (None, "abra"), (5, "cadabra abra abra")]
    held = {3, 4}
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double")
    got = score_documents(docs, F.col("doc_id").isin(*held)).collect()
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for k, (_, t) in enumerate(rows)}
    known = Counter(w for k, (i, _) in enumerate(rows) if i not in held for w in words[k])
    counts = defaultdict(lambda: [0, 0])
    joined = lambda k: " ".join(words[k][:-1]).encode() + b"\n"
    for k, (i, _) in enumerate(rows):
        data = b"\n" * DEPTH + joined(k)
        for at in range(DEPTH, len(data)) if i not in held else ():
            for j in range(8):
                for depth in range(DEPTH + 1):
                    counts[data[at - depth:at], (1 << j) | data[at] >> (8 - j)][data[at] >> (7 - j) & 1] += 1
    total = known.total()
    want = sorted((i or -1, len(words[k]), sum(w in known for w in words[k]), total,
                   sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words[k]), plain_code_length(joined(k), dict(counts)))
                  for k, (i, _) in enumerate(rows))
    have = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got)
    assert np.allclose(np.array(have, float), np.array(want, float), rtol=1e-4)
    assert GRAM == DEPTH + 1 and Trees(np.zeros(0, np.uint64), np.zeros(0)).n == 0


def test_scores_of_whole_table(spark, folder):
    rows = language_model_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


# Mixing


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("b", 10), ("a", 1000), ("c", 100), (None, 5), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    weights, words = {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, {"a": 1000, "b": 10, "c": 100, "d": 0, None: 5}
    want, full = {}, set()
    while True:
        left = 1115 - sum(3 * words[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        want = {s: 3 * words[s] if s in full else level * w for s, w in weights.items()}
        above = {s for s in want if s not in full and want[s] > 3 * words[s]}
        if not above:
            break
        full |= above
    assert got == pytest.approx(want)


def test_mix_comes_near_its_targets(spark, data_root):
    rows = source_mix(spark, os.path.join(data_root, "sf0.1")).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())


@pytest.mark.parametrize("n_docs", [20, 120])
def test_mix_takes_short_and_long_documents_alike(spark, n_docs):
    n_sources = 4000 // n_docs
    rows = [(s * n_docs + k, "w " * (1 + k % 20) ** 2, f"s{s:03}") for s in range(n_sources) for k in range(n_docs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lower = [r for r in mix_sources(docs, weights=(1, 2)).collect() if r.target < r.source_size]
    share = lower[0].target / lower[0].source_size
    for sizes in ({k * k for k in range(1, 8)}, {k * k for k in range(14, 21)}):
        own = [r.copies for r in lower if r.size in sizes]
        assert abs(sum(own) / len(own) - share) < 0.06
    taken = Counter()
    for r in lower:
        taken[r.source] += r.copies
    assert all(abs(n - share * n_docs) <= 1.5 for n in taken.values())


def test_mix_of_odd_rows(spark):
    rows = [(k % 7, " ".join("w" * (k % 5)), None if k % 3 else "s", 1) for k in range(40)] + [(None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    runs = [sorted(map(str, mix_sources(docs).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == len(rows)
    assert mix_sources(docs.limit(0)).collect() == []
    assert [r[0] for r in spark.createDataFrame([("a  b\tc",), (None,), (" ",)], "t string").select(count_words("t")).collect()] == [3, 0, 0]


# Language identification


def test_held_out_accuracy(spark, folder):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_texts_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None), (5, "12 + 3", "en"), (6, "", "de")]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, lang string")
    guess = lambda model: {r.doc_id: r.g for r in docs.select("doc_id", identify("text", model).alias("g")).collect()}
    got = guess(train(docs))
    assert (got[1].lang, got[2].lang) == ("en", "de")
    assert all(tuple(got[k]) == ("und", 0.0) for k in (3, 5, 6))
    assert {tuple(x) for x in guess(train(docs.limit(0))).values()} == {("und", 0.0)}


# URL filter


def test_rules_and_parts(spark):
    urls = {
        1: ("HTTPS://A.Example.COM/de/X?q=/fr/", "a.example.com", "/de/X", "example.com/de/", "block"),
        2: ("http://net/", "net", "/", "net/", "block"), 3: ("http://x.example.net/en/a", "x.example.net", "/en/a", "example.net/en/", "allow"),
        4: ("http://q.net", "q.net", "", None, None), 5: (None, "", "", None, None), 6: ("a.org/fr/", "", "", None, None),
        7: ("x://w.org/fr/#a", "w.org", "/fr/", "org/fr/", "allow"), 8: ("x://notexample.com/de/", "notexample.com", "/de/", None, None),
        9: ("a://b://c/d", "b:", "//c/d", None, None), 10: ("http://exämple.net/É\n/x", "exämple.net", "/É\n/x", "net/", "block"),
    }
    pages = spark.createDataFrame([(k, v[0], "own") for k, v in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, labelled_by_rules(pages)).collect()}
    for k, (_, host, path, rule, verdict) in urls.items():
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == verdict if verdict else got[k].verdict in ("allow", "block")
    assert {r.verdict for r in judge_urls(pages.filter("rule IS NULL") if "rule" in pages.columns else pages.filter("page_id = 8"), labelled_by_rules(pages.limit(0))).collect()} == {"allow"}


def test_classifier_agrees_with_rules(spark, folder):
    rows = [r for r in page_verdicts(spark, folder).collect() if r.rule]
    assert sum((r.block_score >= 0.5) == (r.verdict == "block") for r in rows) > 0.9 * len(rows)


# Fingerprints


def test_edited_texts_follow_the_order(spark):
    texts = {7: "eins zwei drei vier fünf sechs sieben", 2: None, 30: "one two three four five six seven 😀", 31: "x", 40: "one two three four five six seven 😀"}
    docs = spark.createDataFrame([(k, t, "own") for k, t in texts.items()], "doc_id long, text string, run string")
    got = {r.doc_id: r for r in prints.compare_with_edits(docs).collect()}
    order = sorted(texts)
    for own, after in zip(order, [*order[1:], order[0]]):
        text, follows = texts[own] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + follows[:half]
        assert (got[own].n_chars, got[own].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[30].fingerprint == got[40].fingerprint != got[7].fingerprint and got[2].fingerprint == ""
    assert prints.compare_with_edits(docs.limit(0)).collect() == []


def test_many_runs_give_the_same_rows(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = sorted(prints.compare_with_edits(docs).collect())
    monkeypatch.setattr(prints, "count_chunks", lambda texts: 9)
    assert sorted(prints.compare_with_edits(docs).collect()) == whole


def test_estimates():
    words = [f"w{k}" for k in range(30_000)]
    a, b, both = prints.sketches(pa.array([" ".join(words[:20_000]), " ".join(words[10_000:]), " ".join(words)]), 1)
    assert abs(prints.resemblance(a, b) - 1 / 3) < 0.15 and abs(prints.containment(a, both) - 1) < 0.3
    assert abs(prints.distinct_shingles(a) / 20_000 - 1) < 0.3
    assert (prints.merge(a, b) == both).all() and prints.merge_all([prints.to_text(a), prints.to_text(b)]) == prints.to_text(both)
    assert (prints.from_text(prints.to_text(a)) == a).all()
