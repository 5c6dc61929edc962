"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (1 to 3 characters).
Document frequencies are counted over all labelled documents. The regression is
trained on a sample of ``PER_LANGUAGE`` documents of each language or so, with
the follow-the-regularised-leader rule and elastic-net penalties, which leaves
most weights at 0. The temperature that makes the scores probabilities is set on
examples held out fold by fold.

Defined results: a text that is null or has no letter is ``und`` with score 0,
as is every text if nothing was learned. Documents without text or label teach
nothing. Repeated rows count as often as they occur, and the sample is drawn by id
and text together, so that missing or repeated ids don't change its size. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import ddl, unpack
from kpirecon.llm.words import blocks
from kpirecon.sources.tables import read_table

UNKNOWN = "und"
PER_LANGUAGE = 500
N_FEATURES = 1 << 16
_SLICES = 16
_FOLDS = 5

_COUNTS = pa.schema([("slice", pa.int32()), ("counts", pa.binary()), ("texts", pa.int64())])
_EXAMPLES = pa.schema([("lang", pa.string()), ("features", pa.binary()), ("shares", pa.binary())])
_GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64())])

# ASCII characters other than letters count as a space.
_SHOWN = np.arange(128, dtype=np.uint32)
_SHOWN[[not chr(k).isalpha() for k in range(128)]] = 32


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # [language, feature], inverse document frequencies included
    temperature: float


def _features(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For n = 1, 2, 3 the feature of the n-gram that starts at each character;
    then the first character and the length of each text. Two spaces follow a
    text; they have the feature ``N_FEATURES``, which weighs nothing."""
    lowered = [(x or "").lower() for x in texts.to_pylist()]
    length = np.array([len(x) for x in lowered], np.int64)
    codes = np.frombuffer("".join(f"{x}  " for x in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, _SHOWN[np.minimum(codes, 127)], codes)
    start = np.cumsum(length + 2) - length - 2
    out = []
    gram = np.zeros(len(codes), np.uint32)
    for n in range(3):
        gram = gram * np.uint32(0x01000193)
        gram[: len(codes) - n] += codes[n:]
        mixed = (gram + np.uint32(n)) * np.uint32(0x9E3779B1)
        feature = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16)).astype(np.int32)
        feature[start + length] = N_FEATURES
        feature[start + length + 1] = N_FEATURES
        out.append(feature)
    return out, start, length


def _tally(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, times) of every feature a text has."""
    features, start, length = _features(texts)
    row = np.repeat(np.arange(len(length)), length + 2)
    keys, times = np.unique(np.concatenate([row * (N_FEATURES + 1) + f for f in features]), return_counts=True)
    row, feature = np.divmod(keys, N_FEATURES + 1)
    kept = feature < N_FEATURES
    return row[kept], feature[kept], times[kept] / np.maximum(length, 1)[row[kept]]


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(N_FEATURES, np.int64), 0
    for block in blocks(batches):
        counts += np.bincount(_tally(block.column("text"))[1], minlength=N_FEATURES)
        texts += block.num_rows
    if texts:
        parts = np.split(counts, _SLICES)
        yield pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary()), pa.array([texts] * _SLICES, pa.int64())], schema=_COUNTS)


def _add_counts(parts: pa.Table) -> pa.Table:
    counts = unpack(parts, "counts", np.int64).reshape(parts.num_rows, -1).sum(0)
    return pa.table([parts.column("slice")[:1], pa.array([counts.tobytes()], pa.binary()), pa.array([sum(parts.column("texts").to_pylist())], pa.int64())], schema=_COUNTS)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        row, feature, share = _tally(block.column("text"))
        ends = np.searchsorted(row, np.arange(block.num_rows + 1))
        parts = list(zip(ends[:-1], ends[1:]))
        yield pa.record_batch([
            block.column("lang"),
            pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in parts], pa.binary()),
            pa.array([share[a:b].astype(np.float32).tobytes() for a, b in parts], pa.binary()),
        ], schema=_EXAMPLES)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, rate: float = 1.0, beta: float = 1.0,
                      lasso: float = 0.002, ridge: float = 0.001, turns: int = 4) -> np.ndarray:
    """Weights [feature, class] of a multinomial regression on sparse examples
    (features, values, class)."""
    pull, squares = np.zeros((N_FEATURES, n_classes)), np.zeros((N_FEATURES, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((beta + np.sqrt(n)) / rate + ridge))

    order = np.random.default_rng(7)
    for _ in range(turns):
        for k in order.permutation(len(examples)):
            at, value, label = examples[k]
            z, n = pull[at], squares[at]
            w = weights(z, n)
            error = _softmax(value @ w)
            error[label] -= 1
            gradient = value[:, None] * error
            more = n + gradient * gradient
            pull[at] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * w
            squares[at] = more
    return weights(pull, squares)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are most likely."""
    choices = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Learn from ``doc_id`` (for sampling only), ``text`` and ``lang``."""
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    counted = labelled.select("text").mapInArrow(_count_texts, ddl(_COUNTS)).groupBy("slice").applyInArrow(_add_counts, ddl(_COUNTS)).toArrow().sort_by("slice")
    if not counted.num_rows:
        return Model([], np.zeros((0, N_FEATURES + 1), np.float32), 1.0)
    rarity = np.log((1 + counted.column("texts")[0].as_py()) / (1 + unpack(counted, "counts", np.int64))) + 1

    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n_texts"))
    # One row for each language: small enough to go to every task.
    sample = labelled.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("doc_id", "text"), "n_texts") < per_language)
    sample = sample.select("lang", "text").mapInArrow(_examples, ddl(_EXAMPLES)).toArrow()
    # Tasks may end in any order; the same order each time gives the same model.
    rows = sorted(zip(*(sample.column(c).to_pylist() for c in _EXAMPLES.names)))
    languages = sorted({x[0] for x in rows})
    examples = []
    for lang, feature, share in rows:
        at = np.frombuffer(feature, np.int32)
        examples.append((at, np.frombuffer(share, np.float32) * rarity[at], languages.index(lang)))
    # Each fold is judged by weights that the other folds give, and has its share of every language.
    logits = np.zeros((len(examples), len(languages)))
    for fold in range(_FOLDS):
        own = follow_the_leader([x for k, x in enumerate(examples) if k % _FOLDS != fold], len(languages))
        for k in range(fold, len(examples), _FOLDS):
            at, value, _ = examples[k]
            logits[k] = value @ own[at]
    temperature = _temperature(logits, np.array([x[2] for x in examples]))
    weights = follow_the_leader(examples, len(languages))
    table = np.zeros((len(languages), N_FEATURES + 1), np.float32)
    table[:, :N_FEATURES] = (weights * rarity[:, None]).T
    return Model(languages, table, temperature)


def identify(text: Column | str, model: Model) -> Column:
    """A struct of the most likely language and its probability."""
    languages, weights, temperature = model

    def guess(texts: pa.Array) -> pa.Array:
        out = []
        for block in blocks([pa.record_batch([texts], ["text"])]):
            column = block.column("text")
            features, start, length = _features(column)
            logits = np.zeros((block.num_rows, max(1, len(languages))))
            for k, own in enumerate(weights):
                logits[:, k] = np.add.reduceat(own[features[0]] + own[features[1]] + own[features[2]], start, dtype=np.float64)
            chance = _softmax(logits / np.maximum(length, 1)[:, None] / temperature)
            for x, best, score in zip(column.to_pylist(), chance.argmax(1).tolist(), chance.max(1).tolist()):
                known = languages and x is not None and any(map(str.isalpha, x))
                out.append({"lang": languages[best] if known else UNKNOWN, "score": score if known else 0.0})
        return pa.array(out, _GUESS)

    return F.arrow_udf(guess, "lang string, score double")(text)


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """A third of all documents by their id, kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, predicted from its text alone."""
    documents = read_table(spark, base_dir, "documents")
    model = train(documents.filter(~in_test_fold()))
    guessed = documents.select("doc_id", in_test_fold().alias("held_out"), identify("text", model).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
