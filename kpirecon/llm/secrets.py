"""Finding secrets by patterns and by how random a string looks.

Three patterns give the spans that are always reported. Beyond those, every
long run of key characters is scored by two first-order Markov models of its
characters, one of random strings and one of ordinary identifiers. The score is
the log-likelihood ratio per character pair; a run above ``THRESHOLD`` is
reported as ``random``. Pattern spans end a run, and what stands beside them is
scored by itself.

Everything is a SQL expression on the text column. A pattern's matches and the
pieces between them are taken apart once each, and their lengths add up to the
places in the text.

Defined results: a null text is an empty one and has no spans. Places count code
points, the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.sources.tables import read_table

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Longest runs first to last; shorter ones are no secrets.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")
_LEAST_ASSIGNED = 8

# Characters the models tell apart; others stand for one more.
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_N = len(_ALPHABET) + 1
_LEAN = 10
THRESHOLD = 0.5
# Documents of which the secrets label samples of random strings, or so; a
# tenth of them give ordinary identifiers, of which a text has many more.
SAMPLE_DOCUMENTS = 20_000

_SPAN = "struct<start:bigint,kind:int,end:bigint>"


def _spans(text: Column, pattern: str, kind: int, wanted=None) -> Column:
    """Spans of the matches of ``pattern``; ``wanted`` judges a match by its text."""
    pieces = F.arrays_zip(F.split(text, pattern).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        keep = piece["match"].isNotNull() if wanted is None else piece["match"].isNotNull() & wanted(piece["match"])
        span = F.struct(begin.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"))
        return F.struct(end.cast("long").alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns."""
    assigned = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= _LEAST_ASSIGNED
    return F.concat(_spans(text, ASSIGN, 0, assigned), _spans(text, ACCESS, 1), _spans(text, HEX, 2))


def _pairs(word: Column) -> Column:
    """Number of each pair of neighbouring characters."""
    place = lambda at: (F.instr(F.lit(_ALPHABET), F.substring(word, at, F.lit(1))) + _N - 1) % _N
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda k: place(k) * _N + place(k + 1))


def train(samples: DataFrame) -> list[float]:
    """For every character pair the log-likelihood ratio of its second character
    after its first, learned from ``text`` and ``is_random``."""
    counts = (
        samples.filter(F.length("text") > 1).select("is_random", F.explode(_pairs(F.col("text"))).alias("pair"))
        .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    )
    # One row for each pair of the alphabet's characters at most.
    rows = counts.collect()
    random, ordinary = (_log_chances({r.pair: r[kind] for r in rows}) for kind in ("random", "ordinary"))
    return [a - b for a, b in zip(random, ordinary)]


def _log_chances(counts: dict[int, int]) -> list[float]:
    """Log probability of each pair's second character after its first. Rare
    first characters lean on how common the second is by itself."""
    total, firsts, seconds = 0, [0] * _N, [0] * _N
    for pair, n in counts.items():
        total += n
        firsts[pair // _N] += n
        seconds[pair % _N] += n
    alone = [(n + 0.5) / (total + 0.5 * _N) for n in seconds]
    return [math.log((counts.get(pair, 0) + _LEAN * alone[pair % _N]) / (firsts[pair // _N] + _LEAN)) for pair in range(_N * _N)]


def looks_random(word: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """Whether the mean log-likelihood ratio of a string's pairs is above the threshold."""
    table = F.lit(ratios)
    total = F.aggregate(_pairs(word), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
    return total / (F.length(word) - 1) > threshold


def find_secrets(text: Column, ratios: list[float]) -> Column:
    """All spans of a text as an array of (start, kind, end) in order; ``kind``
    is a place in ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    more = lambda base: _spans(_blank_out(text, base), RANDOM, 3, lambda word: looks_random(word, ratios))
    # Named once, so that the patterns are not searched again for each use.
    return F.transform(F.array(F.array_sort(pattern_spans(text))), lambda base: F.array_sort(F.concat(base, more(base))))[0]


def spans_as_text(spans: Column) -> Column:
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def _replace(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with every span replaced by ``new`` of the place where the spans before it end and the span."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], between, new(state["at"], span)).alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; overlapping spans are one."""
    return _replace(text, spans, lambda at, span: F.when(span["start"] >= at, F.lit(mask)).otherwise(""))


def _blank_out(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all places stay."""
    return _replace(text, spans, lambda at, span: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(at, span["start"]), F.lit(0)).cast("int")))


def labelled_samples(documents: DataFrame, n_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Random strings (what the patterns find) and ordinary identifiers (all
    other words of four letters or more) of a sample of documents."""
    every = documents.count()
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, every)))
    sample = documents.filter(place < n_documents).select("text")
    values = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    random = sample.select(F.explode(F.filter(values, lambda x: F.length(x) >= 16)).alias("text"), F.lit(True).alias("is_random"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9_])[A-Za-z_]{4,}(?![A-Za-z0-9_])"), F.lit(0))
    return random.union(documents.filter(place < n_documents // 10).select(F.explode(words).alias("text"), F.lit(False).alias("is_random")))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number and places of the secrets found."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    ratios = train(labelled_samples(documents))
    found = documents.select("doc_id", find_secrets(F.col("text"), ratios).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_as_text(base), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans"), count(3).alias("n_random"))
