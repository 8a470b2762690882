"""Exact document de-duplication on keyed streaming state.

Arriving documents are reduced to a digest, their id and the file that holds their text.
A streaming aggregation keeps one state entry per digest, on disk (RocksDB) and without
expiry: the id that stays, where its text lies, and how many documents share it. Deliveries
that land later are compared with everything seen before. Equal digests are only candidates:
the full bytes of every group are compared before its documents count as copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text import lower_ascii
from pitwall.operators.star import maybe_broadcast
from pitwall.session import new_work_dir

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One bounded block of native memory per executor for all its state partitions.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every state partition reserves some MB of disk for logs that stay small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_groups(spark: SparkSession, landed: str, state: str) -> DataFrame:
    """Take every file that is new in the folder `landed` (columns `id`, `digest`,
    `content_file`) into the state below the folder `state`; return one row per digest ever
    seen: `digest`, `keep_id` (largest id), `content_file` (of that document), `group_size`.

    A repeated call with nothing new returns the same rows; a call after a lost run resumes
    from the state's last complete batch.
    """
    session = spark.newSession()  # the caller's settings stay as they are
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    # Deliveries may be copied with their old times: files of any age are taken.
    groups = (session.readStream.schema(spark.read.parquet(landed).schema)
              .option("maxFileAge", "36500d").parquet(landed)
              .groupBy("digest")
              .agg(F.max(F.struct("id", "content_file")).alias("stays"),
                   F.count(F.lit(1)).alias("group_size")))
    (groups.writeStream.outputMode("update").trigger(availableNow=True)
     .option("checkpointLocation", f"{state}/stream")
     .foreachBatch(lambda df, n: df.write.mode("overwrite").parquet(f"{state}/groups/batch={n}"))
     .start().awaitTermination())
    # A group that several batches touched has one row for each; it only ever grows.
    return (spark.read.parquet(f"{state}/groups").groupBy("digest")
            .agg(F.max("stays").alias("stays"), F.max("group_size").alias("group_size"))
            .select("digest", F.col("stays.id").alias("keep_id"),
                    F.col("stays.content_file").alias("content_file"), "group_size"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which documents are copies of one another, letter case A-Z aside.

    Of equal texts the document with the largest id stays. Returns one row per document:
    `id`, `digest` (of the normalised text), `keep_id`, `group_size`, `content_file` (the
    file that holds the text that stays; empty if `docs` does not come from files). Null
    texts count as empty; other columns of `docs` are ignored; an empty table gives an empty
    result. Ids must be unique and not null.

    Only texts whose digest occurs more than once are compared. The comparison is an aggregation
    (the distinct texts of a digest), so a group that holds a third of all documents is reduced
    before the shuffle. If texts that differ share a digest, those digests are grouped by the
    texts themselves.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    texts.select("id", "digest", F.input_file_name().alias("content_file")) \
        .write.parquet(f"{work}/landed")
    keys = spark.read.parquet(f"{work}/landed").select("id", "digest")
    groups = update_groups(spark, f"{work}/landed", f"{work}/state")
    found = keys.join(groups, "digest").select(
        "id", "digest", "keep_id", "group_size", "content_file")

    hits = maybe_broadcast(groups.filter("group_size > 1").select("digest").checkpoint())
    shared = (texts.join(hits, "digest", "left_semi").groupBy("digest", "text").agg(F.lit(1).alias("one"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest")
              .checkpoint(eager=True))
    if shared.isEmpty():
        return found
    clashing = texts.join(shared, "digest", "left_semi")
    exact = clashing.groupBy("text").agg(F.max("id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    files = spark.read.parquet(f"{work}/landed").select(F.col("id").alias("keep_id"), "content_file")
    return found.join(shared, "digest", "left_anti").unionByName(
        clashing.join(exact, "text").join(files, "keep_id")
        .select("id", "digest", "keep_id", "group_size", "content_file"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one document of each group of equal texts, all columns unchanged, whatever
    their names. Null texts count as empty; an empty table stays empty."""
    copies = find_copies(docs, id_col, text_col)
    gone = copies.filter(F.col("id") != F.col("keep_id")).select(F.col("id").alias(id_col)).checkpoint()
    return docs.join(maybe_broadcast(gone), id_col, "left_anti")
