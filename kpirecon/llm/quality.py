"""Quality scores by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root to a node
is a rule: a few statistics that must lie within bounds. A logistic regression
with a lasso penalty weighs the rules and drops most of them. What is left is
compiled into one column expression, so scoring needs neither a model file nor
Python workers.

The rules are learned from ``SAMPLE_ROWS`` labelled documents or so; every
document is measured and scored.

Defined results: a null text is an empty one, and an empty text is scored like
any other. A label counts for every row with its ``doc_id``; of labels that
disagree the more frequent one counts, and a tie teaches nothing. Rows without
an id have no label. If the labels are all alike or missing, every document gets
the same score. Extra columns are ignored.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.storage import stored
from kpirecon.sources.tables import read_table

SAMPLE_ROWS = 50_000
GOOD_ENOUGH = 0.7

Rule = tuple[tuple[str, float, float], ...]  # (statistic, above, up to) of each condition


class RuleModel(NamedTuple):
    offset: float
    weights: dict[Rule, float]


def text_statistics(text: Column | str) -> dict[str, Column]:
    """What the rules may ask about a text, by name."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def only(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("double")

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    n_chars, n_words, distinct = F.length(text).cast("double"), F.size(words).cast("double"), F.size(F.array_distinct(words)).cast("double")
    letters, digits, spaces = only(r"\p{L}"), only("0-9"), only(r"\x20\x09-\x0D")
    some_words, some_chars, some_letters = (F.greatest(x, F.lit(1.0)) for x in (n_words, n_chars, letters))
    return {
        "words": n_words,
        "word_length": (n_chars - spaces) / some_words,
        "letters": letters / some_chars,
        "capitals": only(r"\p{Lu}") / some_letters,
        "digits": digits / some_chars,
        "signs_a_word": (n_chars - letters - digits - spaces) / some_words,
        "distinct_words": distinct / some_words,
        # Longer texts repeat more words; this hardly depends on the length.
        "variety": distinct / F.sqrt(some_words),
        "lines_a_word": only(r"\n") / some_words,
    }


def paths(tree: str, names: list[str]) -> list[Rule]:
    """The rule of every node below the root, from a tree's printed form."""
    found, conditions = [], []
    for depth, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree, re.M):
        del conditions[len(depth) - 2:]
        conditions.append((names[int(feature)], sign, float(bound)))
        limits: dict[str, tuple[float, float]] = {}
        for name, sign_, value in conditions:
            low, high = limits.get(name, (float("-inf"), float("inf")))
            limits[name] = (low, min(high, value)) if sign_ == "<=" else (max(low, value), high)
        found.append(tuple((name, *limits[name]) for name in sorted(limits)))
    return found


def holds(rule: Rule) -> Column:
    """Whether a row's statistics meet all conditions of a rule."""
    parts = [F.col(name) > low for name, low, _ in rule if low > float("-inf")]
    parts += [F.col(name) <= high for name, _, high in rule if high < float("inf")]
    return reduce(Column.__and__, parts)


def train(labelled: DataFrame, names: list[str], sample_rows: int = SAMPLE_ROWS, trees: int = 24, depth: int = 3,
          penalty: float = 0.002) -> RuleModel:
    """Learn from the statistics ``names`` and ``label`` (0 or 1) of stored rows."""
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_good, n_bad = sizes.get(1, 0), sizes.get(0, 0)
    if not n_good or not n_bad:
        # Nothing tells good from bad: the odds of the labels, half a label of each kind added.
        return RuleModel(log((n_good + 0.5) / (n_bad + 0.5)), {})
    sample = labelled.sample(min(1.0, sample_rows / (n_good + n_bad)), seed=11)
    rows = sample.select(F.col("label").cast("double").alias("label"), *names).persist()
    try:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=11)
        grown = forest.fit(rows.select("label", array_to_vector(F.array(*names)).alias("features")))
        rules = sorted({rule for tree in grown.trees for rule in paths(tree.toDebugString, names)})
        if not rules:
            return RuleModel(log(n_good / n_bad), {})
        met = rows.select("label", array_to_vector(F.array(*(holds(x).cast("double") for x in rules))).alias("features"))
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(met)
    finally:
        rows.unpersist()
    return RuleModel(float(fitted.intercept), {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w})


def chance(model: RuleModel) -> Column:
    """The model as an expression over the columns of ``text_statistics``."""
    total = reduce(Column.__add__, (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in model.weights.items()), F.lit(model.offset))
    return 1 / (1 + F.exp(-total))


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and its more frequent ``label``."""
    share = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.avg(F.col(label).cast("double")).alias("share"))
    return share.filter("share <> 0.5").select("doc_id", (F.col("share") > 0.5).cast("int").alias("label"))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.
    Labels (``doc_id``, ``quality``) of held-out documents are not used."""
    statistics = text_statistics("text")
    measured = stored(documents.select("doc_id", held_out.alias("held_out"), *(x.alias(name) for name, x in statistics.items())))
    labelled = stored(measured.filter(~F.col("held_out")).join(one_label_each(labels, "quality"), "doc_id").select("label", *statistics))
    score = chance(train(labelled, list(statistics)))
    scored = measured.select("doc_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents by their id, kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, judged from its text alone."""
    documents, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    return score_quality(documents, labels, in_test_fold())
