"""Removing passages that repeat across documents or within one.

A window of 20 words that occurred earlier in the corpus is removed. Hashing every window of
the corpus and bringing equal ones together would move several times the text. Instead only
short anchors are hashed, at positions whose number modulo 13 lies in the difference cover
{0, 1, 3, 9}. Any two positions reach the cover together within 12 steps, so two equal windows
always share an anchor of 8 words at the same place inside. Only windows around anchors that
occur twice are then extended to their full length and compared.

Documents are handled in blocks of neighbouring ids, cut by their number. Hashes travel as packed arrays, one for
each block and bucket, and a hash travels at most twice from a block however often it occurs
there, so neither very common passages nor large groups of copies load a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.token_shards import scramble
from pitwall.session import shared_dir

PERIOD = 13
COVER = np.array([0, 1, 3, 9])
BLOCK_DOCS = 1_000  # documents in a block, at most
SORT_BLOCKS = 50  # blocks whose ids are sorted in one task
HASHES = "bucket int, block long, hashes binary"


def block_starts(ids: DataFrame, block_docs: int = BLOCK_DOCS) -> np.ndarray:
    """The smallest id of every block, ascending. ids: one column of unique integers, however
    unevenly spaced. Blocks hold at most `block_docs` ids; the last of each sorted part may
    hold fewer."""

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = 0
        for batch in batches:
            yield batch.take(pa.array(range(skip, batch.num_rows, block_docs), pa.int64()))
            skip = (skip - batch.num_rows) % block_docs

    shared_dir(ids.sparkSession)
    ids = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).checkpoint(eager=True)
    parts = ids.count() // (SORT_BLOCKS * block_docs) + 1
    starts = ids.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(every, "id long")
    return np.sort(np.array([r["id"] for r in starts.collect()], dtype=np.int64))


def block_of(id_: Column, starts: np.ndarray) -> Column:
    """Number of the block that holds an id."""

    @F.pandas_udf("long")
    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1)

    return number(id_)


def powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """The first powers of an odd number modulo 2**64, at least n of them."""
    if len(known.get(base, ())) < n:
        steps = np.full(max(2 * n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base]


@cache
def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for every start and end, the same wherever the values lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values))[:len(values)], out=sums[1:])
    back = powers(inverse(base), len(values) + 1)
    return scramble((sums[ends] - sums[starts]) * back[starts])


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    blank = np.ones(len(data) + 2, dtype=bool)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(blank[1:] != blank[:-1])
    return range_hashes(data.astype(np.uint64) + np.uint64(1), turns[::2], turns[1::2], 0x9E3779B97F4A7C15)


def window_hashes(words: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Two hashes of 64 bits for every window of `size` words, as rows, or only for those
    that begin at `starts`."""
    if starts is None:
        starts = np.arange(max(0, len(words) - size + 1))
    out = np.empty((len(starts), 2), dtype=np.uint64)
    if len(starts):
        for i, base in enumerate((0xD1342543DE82EF95, 0xAF251AF3B0F025B5)):
            out[:, i] = range_hashes(words, starts, starts + size, base)
    return out


def anchor_starts(n_words: int, size: int) -> np.ndarray:
    """Cover positions at which an anchor of `size` words begins."""
    periods = np.arange(0, max(0, n_words - size + 1), PERIOD)
    starts = (periods[:, None] + COVER).ravel()
    return starts[:np.searchsorted(starts, n_words - size + 1)]


def pack(block: int, hashes: np.ndarray, width: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """Rows of HASHES: the first `width` bytes of each hash pair, by the bucket that the last
    bytes choose."""
    bucket = (hashes[:, 1] >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    data = np.ascontiguousarray(hashes[order]).view(np.uint8).reshape(-1, 16)[:, :width]
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), block, data[cuts[b]:cuts[b + 1]].tobytes()


def unpack(packed: list[bytes], width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, width)
    out = np.zeros((len(data), 16), dtype=np.uint8)
    out[:, :width] = data
    return out.view(np.uint64)


def rows_of(rows: list[tuple]) -> pa.RecordBatch:
    bucket, block, hashes = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(block, pa.int64()),
                                       pa.array(hashes, pa.binary())], ["bucket", "block", "hashes"])


def meet(sent: DataFrame, width: int, buckets: int, earlier: bool) -> DataFrame:
    """Bring equal hashes of all blocks together and send back to each block those that occur
    at least twice, or, with `earlier`, those that an earlier block has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("block").to_pylist(), b.column("hashes").to_pylist())]
        if not rows:
            return
        hashes = unpack([h for _, h in rows], width)
        block = np.repeat([b for b, _ in rows], [len(h) // width for _, h in rows])
        order = np.lexsort((block, hashes[:, 1], hashes[:, 0]))
        hashes, block = hashes[order], block[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]).any(axis=1)
        group = np.cumsum(new) - 1
        if earlier:
            back = block != block[np.flatnonzero(new)][group]
        else:
            back = np.bincount(group)[group] > 1
        hashes, block = hashes[back], block[back]
        order = np.argsort(block, kind="stable")
        data = np.ascontiguousarray(hashes[order]).view(np.uint8).reshape(-1, 16)[:, :width]
        blocks, starts = np.unique(block[order], return_index=True)
        if len(blocks):
            yield rows_of([(0, int(b), data[i:j].tobytes())
                           for b, i, j in zip(blocks, starts, [*starts[1:], len(data)])])

    return sent.repartition(buckets, "bucket").mapInArrow(compare, HASHES)


def each_block(docs: DataFrame, received: DataFrame, width: int, schema: str,
               work: Callable[[int, np.ndarray, list[tuple[int, str]]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Call `work` with every block, the hashes it received, and its documents in order of id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashes, texts = None, [], []
        for batch in batches:
            for block, key, text, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now:
                    if texts:
                        yield from work(now, unpack(hashes, width), texts)
                    now, hashes, texts = block, [], []
                if packed is not None:
                    hashes.append(packed)
                else:
                    texts.append((key, text))
        if texts:
            yield from work(now, unpack(hashes, width), texts)

    both = docs.select("block", "id", "text", F.lit(None).cast("binary").alias("hashes")).unionByName(
        received.select("block", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("text"), "hashes"))
    return (both.repartition("block").sortWithinPartitions("block", F.col("id").asc_nulls_first())
            .mapInArrow(run, schema))


def is_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash pair is among the known ones."""
    if not len(known) or not len(hashes):
        return np.zeros(len(hashes), dtype=bool)
    known = known[np.lexsort((known[:, 1], known[:, 0]))]
    first = np.ones(len(known), dtype=bool)
    first[1:] = known[1:, 0] != known[:-1, 0]
    at = np.searchsorted(known[:, 0], hashes[:, 0])
    found = np.zeros(len(hashes), dtype=bool)
    for step in range(np.diff(np.append(np.flatnonzero(first), len(known))).max()):
        found |= (known[np.minimum(at + step, len(known) - 1)] == hashes).all(axis=1)
    return found


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 20) -> DataFrame:
    """Remove each word that lies in a window of `window` (13 or more) words whose word
    sequence also starts earlier, in a document with a smaller id or before it in the same.

    Returns `id`, `n_words`, `n_removed` and `text`, the words that stay, joined by one space.
    Windows are judged on the input, not on what is left. Null texts have no words; texts
    shorter than a window stay whole. Other columns are ignored; an empty table gives an empty
    result. Ids are integers, unique and not null.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"a window has at least {PERIOD} words")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = block_starts(docs.select(id_col))
    texts = docs.select(block_of(F.col(id_col).cast("long"), starts).alias("block"),
                        F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list] = {}
            for block, text in zip(batch.column("block").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(text)
                found.setdefault(block, []).append(
                    window_hashes(words, anchor, anchor_starts(len(words), anchor)))
            rows = []
            for block, parts in found.items():
                _, first, count = np.unique(np.concatenate(parts)[:, 0], return_index=True, return_counts=True)
                hashes = np.concatenate(parts)[first]
                rows += pack(block, np.concatenate([hashes, hashes[count > 1]]), 6, buckets)
            if rows:
                yield rows_of(rows)

    def extend(block: int, known: np.ndarray, texts: list) -> Iterator[pa.RecordBatch]:
        found, known = [], np.unique(known[:, 0])
        for _, text in texts if len(known) else []:
            words = word_hashes(text)
            if len(words) < window:
                continue
            starts = anchor_starts(len(words), anchor)
            sent = window_hashes(words, anchor, starts)[:, 0] & np.uint64((1 << 48) - 1)
            common = np.zeros(len(words) - anchor + 2, dtype=np.int64)
            common[starts + 1] = known[np.searchsorted(known[:-1], sent)] == sent
            before = np.cumsum(common)
            around = np.flatnonzero(before[PERIOD:] > before[:-PERIOD])  # hold a common anchor
            found.append(window_hashes(words, window, around))
        if found and len(hashes := np.concatenate(found)):
            _, first = np.unique(hashes[:, 0], return_index=True)
            yield rows_of(list(pack(block, hashes[first], 10, buckets)))

    def cut(block: int, seen: np.ndarray, texts: list) -> Iterator[pa.RecordBatch]:
        windows = [window_hashes(word_hashes(text), window) for _, text in texts]
        every = np.concatenate(windows)
        every[:, 1] &= np.uint64(0xFFFF)
        repeated = is_in(every, seen)
        order = np.argsort(every[:, 0], kind="stable")
        again = (every[order][1:] == every[order][:-1]).all(axis=1)
        repeated[order[1:][again]] = True
        at, out = 0, []
        for (key, text), own in zip(texts, windows):
            words = text.encode().split()
            starts = np.flatnonzero(repeated[at:at + len(own)])
            at += len(own)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            change[starts] += 1
            change[starts + window] -= 1
            stays = np.cumsum(change)[:-1] == 0
            kept = words if stays.all() else [w for w, stay in zip(words, stays.tolist()) if stay]
            out.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["id", "n_words", "n_removed", "text"])

    common = meet(texts.select("block", "text").mapInArrow(anchors, HASHES), 6, buckets, earlier=False)
    seen = meet(each_block(texts, common, 6, HASHES, extend), 10, buckets, earlier=True)
    return each_block(texts, seen, 10, "id long, n_words long, n_removed long, text string", cut)
