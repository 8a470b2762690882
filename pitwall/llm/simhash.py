"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a document's word
shingles. Fingerprints that differ in few bits belong to similar texts. They are found with
an inverted index on byte positions: if at most 4 of 64 bits differ, at most 4 of the 8 bytes
do, so at least 4 bytes are equal in the same position. Candidates come from posting lists,
their equal bytes are counted, and only pairs that reach the guaranteed number are compared
bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrow import small_pieces
from pitwall.operators.graph import merge_stars
from pitwall.operators.star import maybe_broadcast
from pitwall.session import shared_dir

SEED = 42
BYTES = 8
# Fingerprints of one posting list that are compared in one task. Longer lists are cut into
# blocks, and every two blocks meet in a task of their own.
LIST_ROWS = 50_000


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of a text. Letters A-Z count as lower case; a text with fewer
    words than a shingle is one shingle; a text without words gives 0."""
    words = text.encode().lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [-1, *accumulate(len(w) + 1 for w in words)]
    ends[1:] = [e - 1 for e in ends[1:]]
    hashes = b"".join(xxhash.xxh64_digest(joined[i + 1:j], SEED)
                      for i, j in zip(ends, ends[min(shingle_words, len(words)):]))
    n, votes = len(hashes) // BYTES, np.zeros(64, dtype=np.int64)
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BYTES)
    for i in range(0, n, 1 << 16):  # bounded memory for very long texts
        votes += np.unpackbits(rows[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """`id`, `fingerprint` of every whole text; null counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_pieces(batches, "text"):
            found = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())],
                                             ["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(convert, "id long, fingerprint long"))


def index_positions(equal: int) -> list[tuple[int, ...]]:
    """Sets of byte positions to index, so that two fingerprints with `equal` equal bytes
    share at least one entry. For 4 of 8 these are 20 triples (Turan's construction: three
    groups of positions; triples within a group, or two of one and one of the next)."""
    if equal != 4:
        return list(combinations(range(BYTES), min(equal, 3)))
    return [t for t in combinations(range(BYTES), 3)
            if sorted(p % 3 for p in t) in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within `max_bits` differing bits, without a cycle.
    Everything linked to a value leaves the list at once, so no list of all pairs is made."""
    links, rest = [], np.unique(values)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            differing = rest ^ value
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
            found = rest[near]
            links += [(int(value), other) for other in found.tolist()]
            reached += list(found)
            rest = rest[~near]
    return links


def link_fingerprints(values: DataFrame, max_bits: int = 4, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints within `max_bits` (up to 7) differing bits.

    values: distinct long column `fingerprint`. Not every pair gets a link of its own, but any
    two near fingerprints are connected by links.
    """
    entries = F.array(*[
        F.struct(F.lit(n).alias("positions"),
                 F.col("fingerprint").bitwiseAND(F.lit(int.from_bytes(
                     bytes(255 if p in positions else 0 for p in range(BYTES)), "big", signed=True))).alias("bytes"))
        for n, positions in enumerate(index_positions(BYTES - max_bits))])
    postings = values.select("fingerprint", F.explode(entries).alias("entry"))
    long_lists = (postings.groupBy("entry").agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") > list_rows)
                  .select("entry", F.ceil(F.col("n") / list_rows).alias("blocks")).checkpoint(eager=True))
    if not long_lists.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        postings = (postings.join(long_lists, "entry", "left")
                    .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("fingerprint", F.struct("entry", F.least("own", "other").alias("low"),
                                                    F.greatest("own", "other").alias("high")).alias("entry")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for values in batch.column("list")
                     for pair in spanning_links(values.values.to_numpy(), max_bits)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (postings.groupBy("entry").agg(F.collect_list("fingerprint").alias("list"))
            .filter(F.size("list") > 1).select("list").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of similar documents: `id`, `fingerprint`, `component_id`, the smallest id that
    is reachable over fingerprints within `max_bits` differing bits.

    Copies meet in their common fingerprint and are never paired. Null texts count as empty;
    texts without words have fingerprint 0 and are linked like others. Other columns are
    ignored; an empty table gives an empty result. Ids are integers.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint(eager=True)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint(eager=True)
    roots = merge_stars(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id").checkpoint(eager=True)
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """`docs` with one document of each group, that with the smallest id; columns unchanged,
    whatever their names. Null texts count as empty; an empty table stays empty."""
    groups = near_duplicates(docs, id_col, text_col, **options)
    gone = groups.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).checkpoint()
    return docs.join(maybe_broadcast(gone), id_col, "left_anti")
