"""Allowing and blocking URLs by rules and, where none fits, by a classifier.

A rule names a host and the start of a path, such as ``example.com/de/``. It
fits the host and all its subdomains; the longest fitting rule decides. The
classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.

Defined results: a URL that is null or has no ``://`` has an empty host and
path, which no rule fits. Without examples of both verdicts, every URL that no
rule decides gets the verdict of the examples there are, or is allowed.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.words import mix, text_bytes
from kpirecon.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Labelled URLs of each verdict that the classifier learns from, or so.
PER_VERDICT = 2000
_N_FEATURES = 1 << 18
_LENGTHS = (3, 4, 5)


def host_of(url: str) -> Column:
    """What follows the first ``://``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    choices = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices) if choices else F.lit(None).cast("string")


def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all URLs, and the URL of each. Host and path n-grams
    have features of their own; both ends of a part count as a character."""
    features, rows = [], []
    for part, column in enumerate((hosts, paths)):
        data, offsets = text_bytes(column)
        size = np.diff(offsets)
        text = np.zeros(len(data) + 2 * len(size), np.uint64)
        row = np.repeat(np.arange(len(size)), size + 2)
        at = np.arange(len(data)) + 2 * np.repeat(np.arange(len(size)), size) + 1
        text[at] = data.astype(np.uint64) + np.uint64(1)
        for length in _LENGTHS:
            n = max(0, len(text) - length + 1)
            gram = np.full(n, part * 8 + length, np.uint64)
            for k in range(length):
                gram = (gram << np.uint64(9)) + text[k : k + n]
            inside = row[:n] == row[length - 1 :][:n]
            features.append((mix(gram[inside]) % np.uint64(_N_FEATURES)).astype(np.int64))
            rows.append(row[:n][inside])
    return np.concatenate(features), np.concatenate(rows)


def train(labelled: DataFrame, turns: int = 60, rate: float = 0.5, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of the chance that a URL is to be blocked, learned
    from the columns ``host``, ``path`` and ``verdict`` of a small table."""
    rows = labelled.select("host", "path", "verdict").toArrow().sort_by([("host", "ascending"), ("path", "ascending")]).combine_chunks()
    wanted = np.array([x == "block" for x in rows.column("verdict").to_pylist()], float)
    weights = np.zeros(_N_FEATURES)
    if wanted.min(initial=1) == wanted.max(initial=0):
        return weights, 10.0 if len(wanted) and wanted[0] else -10.0
    if not len(wanted):
        return weights, -10.0
    feature, row = _features(rows.column("host").combine_chunks(), rows.column("path").combine_chunks())
    value = 1 / np.sqrt(np.bincount(row, minlength=len(wanted)))[row]
    squares, offset = np.full(_N_FEATURES, 1e-8), 0.0
    # Both verdicts count alike, however many examples each has.
    importance = np.where(wanted == 1, 0.5 / wanted.mean(), 0.5 / (1 - wanted.mean())) / len(wanted)
    for _ in range(turns):
        error = (1 / (1 + np.exp(-np.bincount(row, weights[feature] * value, len(wanted)) - offset)) - wanted) * importance
        gradient = np.bincount(feature, error[row] * value, _N_FEATURES) + ridge * weights
        squares += gradient * gradient
        weights -= rate * gradient / np.sqrt(squares)
        offset -= rate * error.sum()
    return weights, offset


def block_chance(host: str, path: str, model: tuple[np.ndarray, float]) -> Column:
    """The classifier's probability that a URL is to be blocked."""
    weights, offset = model[0].astype(np.float32), model[1]

    def chance(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        feature, row = _features(hosts, paths)
        count = np.bincount(row, minlength=len(hosts))
        total = np.bincount(row, weights[feature], len(hosts)) / np.sqrt(np.maximum(count, 1))
        return pa.array(1 / (1 + np.exp(-total - offset)))

    return F.arrow_udf(chance, "double")(host, path)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``
    of every ``url`` in ``pages``."""
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    scored = parts.select("*", fitting_rule("host", "path", rules).alias("rule"), block_chance("host", "path", train(labelled)).alias("block_score"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    by_score = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_score).alias("verdict"), "block_score")


def labelled_by_rules(pages: DataFrame, rules: dict[str, str] = RULES, per_verdict: int = PER_VERDICT) -> DataFrame:
    """A sample of the URLs that rules decide, with their verdicts."""
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("rule", fitting_rule("host", "path", rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    decided = parts.filter("rule IS NOT NULL").withColumn("verdict", verdict)
    sizes = decided.groupBy("verdict").agg(F.count("*").alias("n_urls"))
    return decided.join(F.broadcast(sizes), "verdict").filter(F.pmod(F.xxhash64("page_id", "host", "path"), "n_urls") < per_verdict).select("host", "path", "verdict")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's verdict. The classifier learns from pages that rules decide."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    return judge_urls(pages, labelled_by_rules(pages))
