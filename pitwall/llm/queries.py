"""The operators applied to the tables of a folder, with production settings.

Each function takes (spark, root), reads `<root>/<table>.parquet` and returns one row per
document, page or match, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    hard_negatives,
    nearest,
    quality,
    quality_rules,
    simhash,
    source_mixing,
    token_shards,
    warc,
)
from pitwall.llm import personal_data as pii
from pitwall.llm import repeated_passages as passages
from pitwall.llm.text import word_count
from pitwall.session import new_work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archive_captures(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    path = new_work_dir(spark, "warc")
    # The pages carry no time of capture. Their ids grow with it and stand in for it.
    warc.write_archives(table(spark, root, "pages"), path,
                        captured_at=F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31))))
    return warc.read_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured_at", "file", "record_start", "record_bytes")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, vocabulary("byte_bpe_50k.json"), decoded_col="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the documents' sources to their target weights, counted in words."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return source_mixing.mix_sources(docs, "size").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "copies")


def indexed_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to binary shards and read them through the index."""
    path = new_work_dir(spark, "token-shards")
    token_shards.write_shards(table(spark, root, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    rows = token_shards.read_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_shards.add_starts(rows, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose texts are equal apart from letter case A-Z."""
    copies = exact_dedup.find_copies(table(spark, root, "documents"))
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                         (F.col("id") == F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"), "content_file")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in 4 bits or fewer."""
    groups = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                         .alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with the co-trained quality classifiers."""
    scored = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data and credentials in every document."""
    found = pii.find_personal_data(table(spark, root, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, pii.KINDS),
        F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    found = nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 20 words or more that occurred earlier."""
    left = passages.remove_repeats(table(spark, root, "documents"), window=20)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run in."""
    failures = filter_audit.text_failures(table(spark, root, "documents"), table(spark, root, "labels"))
    return filter_audit.audit(failures, [*filter_audit.TEXT_FILTERS, filter_audit.COPY])


def text_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by fixed limits and against its own language and source."""
    judged = quality_rules.judge(table(spark, root, "documents"))
    return judged.select(F.col("id").alias("doc_id"), *quality_rules.COUNTS, "base_failed", "kept", "distance")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh vector gets a wrong label first,
    as noisy training data has them."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine(vectors, F.col("id") % 50 == 0)
