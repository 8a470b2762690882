"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, root) and works on all that the stage before it kept. `root`
holds the tables as `<name>.parquet`. A null text counts as empty, an empty table stays empty,
and further columns pass unchanged through all stages but the last. Results are written as Parquet between stages, so a
lost executor never sends the work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, exact_dedup, quality, simhash, source_mixing
from pitwall.llm.queries import table, vocabulary
from pitwall.llm.text import free_name, word_count
from pitwall.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.drop_bad(docs, table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that sources reach their target weights. Small sources repeat."""
    words = free_name(docs, "words")
    return source_mixing.take_mix(docs.withColumn(words, word_count(F.col("text"))), words).drop(words)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    coded = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary("byte_bpe_50k.json"))
    return coded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
