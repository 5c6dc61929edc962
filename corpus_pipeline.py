"""From raw documents to a training mix.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps.
Every stage is written as a table before the next reads it, so a stopped run
can go on from the last stage written.

Document ids can be missing or repeat, so every row gets a key of its own in the
first stage. Later stages decide about rows by it, and the last one drops it. The
key's column is known by a mark that tables keep, not by its name, so an input may
have columns of any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpirecon.llm.chunks import free_name
from kpirecon.llm.decontaminate import drop_contaminated
from kpirecon.llm.language_id import UNKNOWN, identify, train
from kpirecon.llm.mixing import mix_sources
from kpirecon.llm.near_duplicates import near_duplicates
from kpirecon.llm.secrets import find_secrets, labelled_samples, mask_secrets
from kpirecon.llm.secrets import train as train_secrets
from kpirecon.llm.storage import stored
from kpirecon.sources.tables import read_table

# A language guess less likely than this is no language.
LEAST_CERTAIN = 0.5
KEY_MARK = "corpus_pipeline_row_key"


def key_of(docs: DataFrame) -> str | None:
    """Name of the column that holds the rows' keys, if they have any."""
    return next((x.name for x in docs.schema if x.metadata.get(KEY_MARK)), None)


def add_row_keys(docs: DataFrame) -> DataFrame:
    name = free_name("row_key", docs.columns)
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={KEY_MARK: True}))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row. New keys are stored, so that every read finds the same."""
    return docs if key_of(docs) else stored(add_row_keys(docs))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those no language fits. If no document
    has a language label there is nothing to judge by; those with letters stay. Rows get their keys."""
    model = train(docs)
    guess = identify("text", model)
    known = (guess["lang"] != UNKNOWN) & (guess["score"] >= LEAST_CERTAIN) if model.languages else F.col("text").rlike(r"\p{L}")
    return add_row_keys(docs.filter(known))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the row with the smallest id. Rows
    without an id come last; of rows that share the id, one stays."""
    keyed = with_row_keys(docs)
    key = key_of(keyed)
    rows = keyed.select(F.col(key).alias("row"), "doc_id", "text")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(rows.select("row", "doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"]
    # Sets of rows, not groups, are compared: a large group is never gathered.
    copies = members.join(members.groupBy("component_id").agg(first.alias("row")), "row", "left_anti").select(F.col("row").alias(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document goes."""
    ratios = train_secrets(labelled_samples(docs))
    bound = F.struct(F.col("text").alias("text"), find_secrets(F.col("text"), ratios).alias("spans"))
    text = F.transform(F.array(bound), lambda x: mask_secrets(x["text"], x["spans"]))[0]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, and in ``copies`` how often each is
    repeated (``copies_`` where the documents have such a column)."""
    keyed = with_row_keys(docs)
    key = key_of(keyed)
    copies = free_name("copies", keyed.columns)
    mixed = mix_sources(keyed.select("doc_id", "source", "text", F.col(key).alias("row_key")), key="row_key")
    taken = mixed.filter("copies > 0").select(F.col("row_key").alias(key), F.col("copies").alias(copies))
    return keyed.join(taken, key).select(*[x for x in docs.columns if x != key], copies)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_benchmark_items),
    ("secrets", hide_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
