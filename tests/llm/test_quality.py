import math
import os
import zlib

from pyspark.sql import functions as F

from kpirecon.llm import quality
from kpirecon.llm.quality import RuleModel, chance, document_quality, paths, score_quality, text_statistics

DOCS = "doc_id long, text string"


def test_statistics(spark):
    row = spark.createDataFrame([("Ab ab 12\nab!",)], "text string").select(*(x.alias(n) for n, x in text_statistics("text").items())).first()
    assert row["words"] == 4 and row["word_length"] == 9 / 4 and row["letters"] == 6 / 12 and row["capitals"] == 1 / 6
    assert row["digits"] == 2 / 12 and row["signs_a_word"] == 1 / 4 and row["distinct_words"] == 1 and row["variety"] == 2 and row["lines_a_word"] == 1 / 4


def test_paths_of_a_tree():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=2
  If (feature 1 <= 0.5)
   If (feature 1 <= 0.25)
    Predict: 0.0
   Else (feature 1 > 0.25)
    Predict: 1.0
  Else (feature 1 > 0.5)
   Predict: 1.0
"""
    low, high = float("-inf"), float("inf")
    assert paths(tree, ["a", "b"]) == [(("b", low, 0.5),), (("b", low, 0.25),), (("b", 0.25, 0.5),), (("b", 0.5, high),)]


def test_score_is_the_sum_of_the_rules_that_hold(spark):
    model = RuleModel(-1.0, {(("a", 0.0, 2.0),): 3.0, (("a", float("-inf"), 1.0), ("b", 5.0, float("inf"))): -0.5})
    rows = [(0.0, 9.0), (1.0, 5.0), (1.0, 6.0), (2.0, 9.0), (3.0, 9.0)]
    got = [r[0] for r in spark.createDataFrame(rows, "a double, b double").select(chance(model)).collect()]
    totals = [-1 + 3 * (0 < a <= 2) - 0.5 * (a <= 1 and b > 5) for a, b in rows]
    assert all(math.isclose(x, 1 / (1 + math.exp(-t))) for x, t in zip(got, totals))


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 1.0), (1, "a b", 1.0), (2, "word " * 50_000, 1.0)], DOCS + ", score double")
    never = F.lit(False)
    none = score_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), never).collect()
    assert len(none) == 4 and all(r.score == 0.5 and r.predicted == 0 for r in none)
    # Labels that tie, and labels without a document, teach nothing.
    alike = spark.createDataFrame([(1, 1), (2, 1), (2, 0), (None, 0), (9, 0)], "doc_id long, quality int")
    assert {round(r.score, 6) for r in score_quality(docs, alike, never).collect()} == {round(2.5 / 3, 6)}
    assert score_quality(docs.limit(0), alike, never).collect() == []


def test_held_out_labels_are_told(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= quality.GOOD_ENOUGH) for r in rows)
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    bad = [p for p, q in judged if not q]
    assert sum(p == q for p, q in judged) >= 0.95 * len(judged) and sum(bad) <= 0.2 * len(bad)
