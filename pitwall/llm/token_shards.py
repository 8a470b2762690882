"""Token ids as raw binary shards with constant-time access by document key.

A file holds blocks. Each block is a header, a minimal perfect hash index, and the raw ids of
its documents end to end, in ascending key order:

    magic | documents, ids, buckets, bytes per id
    pilots of the buckets | fingerprint, first id and length by slot | keys | ids

The hash function of a block sends its n keys to the slots 0..n-1 without collision. A key
picks a bucket; the bucket's pilot tells the slot, either directly (one key in the bucket) or
as the seed of a second hash (several keys). The slot's fingerprint tells whether a key is
really there.

A table beside the files lists every block with its place and range of keys, so that the ids of
one document take a few short reads, however many files there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.arrow import small_pieces
from pitwall.llm.bpe import broadcast_file
from pitwall.llm.files import read_files, write_records

MAGIC = b"IDBLOCK1"
PIECE_BYTES = 4 << 20  # text in a block
FILE_BLOCKS = 32
SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("first", "<u8")])
# Words and their ids that a Python worker remembers; beyond that it starts anew.
CACHE_BYTES = 32 << 20
# The end of a word: a letter of Latin-1 (later ones may turn into several characters), then a mark.
LETTER_AND_MARK = r"[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}][.,]$"


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slots_of(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Slot of each hashed key."""
    return slots_by_pilot(hashes, pilots[(hashes % np.uint64(len(pilots))).astype(np.int64)], n_slots)


def slots_by_pilot(hashes: np.ndarray, pilot: np.ndarray, n_slots: int) -> np.ndarray:
    """Slot of each hashed key from the pilot of its bucket."""
    seeded = (scramble(hashes ^ scramble(pilot)) % np.uint64(n_slots)).astype(np.int64)
    return np.where(pilot < 0, -pilot - 1, seeded)


def build_pilots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Pilots that send n distinct hashes to n slots without collision.

    Buckets with several keys go first, largest first, each trying pilots until all its keys
    find free slots. Keys that are alone in their bucket take the slots that remain.
    """
    n_buckets = max(1, n_slots // 2)
    pilots = np.zeros(n_buckets, dtype=np.int64)
    bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=n_buckets)
    starts = np.cumsum(sizes) - sizes
    taken = np.zeros(n_slots, dtype=bool)
    tries = np.arange(64, dtype=np.int64)
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] < 2:
            break
        keys = hashes[order[starts[b]:starts[b] + sizes[b]]]
        first = 0
        while True:
            spots = scramble(keys[None, :] ^ scramble(tries + first)[:, None]) % np.uint64(n_slots)
            spots.sort(axis=1)
            good = ~taken[spots].any(axis=1) & (spots[:, 1:] != spots[:, :-1]).all(axis=1)
            if good.any():
                pilot = int(np.argmax(good))
                pilots[b], taken[spots[pilot]] = first + pilot, True
                break
            first += len(tries)
    alone = np.flatnonzero(sizes == 1)
    pilots[alone] = -np.flatnonzero(~taken)[:len(alone)] - 1
    return pilots


def pack_block(keys: np.ndarray, ids: list[bytes], id_bytes: int) -> bytes:
    """One block from distinct ascending keys and the raw ids of their documents."""
    hashes = scramble(keys)
    pilots = build_pilots(hashes, len(keys))
    lengths = np.array([len(x) // id_bytes for x in ids], dtype=np.int64)
    table = np.zeros(len(keys), dtype=SLOT)
    at = slots_of(hashes, pilots, len(keys))
    table["fingerprint"][at] = hashes >> np.uint64(32)
    table["length"][at] = lengths
    table["first"][at] = np.cumsum(lengths) - lengths
    head = np.array([len(keys), lengths.sum(), len(pilots), id_bytes], dtype="<u8")
    return b"".join([MAGIC, head.tobytes(), pilots.astype("<i8").tobytes(), table.tobytes(),
                     keys.astype("<i8").tobytes(), *ids])


class Block:
    """A packed block, opened without copying."""

    def __init__(self, data: memoryview):
        if data[:len(MAGIC)] != MAGIC:
            raise ValueError("not a block of token ids")
        at = len(MAGIC)

        def take(dtype, n: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, dtype, n, at)
            at += values.nbytes
            return values

        n_docs, self.n_ids, n_pilots, id_bytes = map(int, take("<u8", 4))
        self.pilots, self.table = take("<i8", n_pilots), take(SLOT, n_docs)
        self.keys, self.ids = take("<i8", n_docs), take(f"<u{id_bytes}", self.n_ids)
        self.size = at

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index entry of each key, in constant time per key; length and first are those
        of another document where the fingerprint differs from the key's."""
        return self.table[slots_of(scramble(keys), self.pilots, len(self.table))]


def blocks(content: bytes) -> Iterator[Block]:
    """The blocks of a file; each is followed by one zero byte."""
    rest = memoryview(content)
    while len(rest):
        block = Block(rest)
        yield block
        rest = rest[block.size + 1:]


class WordCoder:
    """Encodes texts word by word with the tokenizers library, whose tokenizers for words never
    look across white space. Words met before are looked up in two flat Arrow columns."""

    def __init__(self, spec: str, id_type: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.id_type = id_type
        upper, lower = (self.library.encode(x, add_special_tokens=False).ids for x in "Aa")
        self.ignores_case = upper == lower
        # Which ids end a word, in vocabularies that mark it.
        mark = getattr(self.library.model, "end_of_word_suffix", None)
        ending = [i for token, i in self.library.get_vocab().items() if mark and token.endswith(mark)]
        self.ends_word = np.zeros(self.library.get_vocab_size() + 1, dtype=bool)
        self.ends_word[ending] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def raw(self, ids: Sequence[int]) -> bytes:
        return np.array(ids, dtype=self.id_type).tobytes()

    def learn(self, words: pa.Array) -> None:
        """Remember the ids of new words."""
        plain = pc.utf8_is_alpha(words)
        letters, others = words.filter(plain), words.filter(pc.invert(plain))
        for i in range(0, len(letters), 1000):
            part = letters.slice(i, 1000)
            # Words of letters have one end each, so many can be encoded as one text and cut apart.
            ids = np.array(self.library.encode(" ".join(part.to_pylist()), add_special_tokens=False).ids, dtype=self.id_type)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                offsets = np.concatenate([[0], ends]) * ids.itemsize
                self.add(part, pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]))
            else:
                self.learn_singly(part)
        for i in range(0, len(others), 1000):
            self.learn_singly(others.slice(i, 1000))

    def learn_singly(self, words: pa.Array) -> None:
        found = self.library.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
        self.add(words, pa.array([self.raw(x.ids) for x in found], pa.large_binary()))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        self.new_words.append(words)
        self.new_ids.append(ids)

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Raw ids of each text (no nulls)."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        # A comma or full stop after a letter is a word of its own.
        marked = pc.match_substring_regex(words.dictionary, LETTER_AND_MARK)
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(words.dictionary, 0, -1), words.dictionary)
        marks = pc.if_else(marked, pc.utf8_slice_codeunits(words.dictionary, -1), "")
        if self.ignores_case:
            stems = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems)
        needed = pc.unique(pa.concat_arrays([stems, pa.array(["", ".", ","], pa.large_string())]))
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            self.forget()
        self.new_words, self.new_ids = [self.words], [self.ids]
        self.learn(needed.filter(pc.invert(pc.is_in(needed, self.words))))
        self.words, self.ids = pa.concat_arrays(self.new_words), pa.concat_arrays(self.new_ids)
        both = [self.ids.take(pc.index_in(x, self.words)) for x in (stems, marks.cast(pa.large_string()))]
        ids = pc.binary_join_element_wise(*both, pa.scalar(b"", pa.large_binary())).take(words.indices)
        # The taken ids lie end to end; a text's begin where those of its first word do.
        _, offsets, data = ids.buffers()
        lengths = pc.list_value_length(split).to_numpy()
        ends = np.frombuffer(offsets, np.int64, len(ids) + 1)[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        content = memoryview(data or b"")
        return [content[i:j] for i, j in zip(ends, ends[1:])]


_coders: dict[tuple, WordCoder] = {}


def word_coder(spec, id_type: str) -> WordCoder:
    """The coder of a broadcast vocabulary, built once in each Python worker."""
    key = spec.value, id_type
    if key not in _coders:
        _coders.clear()
        _coders[key] = WordCoder(*key)
    return _coders[key]


def write_shards(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to files below `path`/ids, in ascending order of
    the integer keys in `id_col`, and the list of their blocks to `path`/index.

    vocabulary: path of a tokenizer file of the tokenizers library whose tokens never span
    white space, nor a letter and the comma or full stop after it. `end_id` follows each
    document's ids. Null texts count as empty. Rows with a null key are left out; of rows with
    the same key, the one with the smallest text is written. Ids take two bytes if the vocabulary
    allows, else four. An empty table gives no blocks.
    """
    from tokenizers import Tokenizer

    spec = broadcast_file(docs.sparkSession, vocabulary)
    most = max(Tokenizer.from_str(spec.value).get_vocab_size(with_added_tokens=True) - 1, end_id)
    id_type = "<u2" if most < 1 << 16 else "<u4"
    end = np.array([end_id], dtype=id_type).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small_pieces(batches, "text", PIECE_BYTES):
            rows = {}
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if key != last:
                    rows[key] = text or ""
                last = key
            if rows:
                texts = pa.array(rows.values(), pa.large_string())
                ids = [b"".join([x, end]) for x in word_coder(spec, id_type).encode(texts)]
                block = pack_block(np.array(list(rows), dtype=np.int64), ids, len(end))
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])
                pa.default_memory_pool().release_unused()  # the JVM beside this worker needs room too

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
               .filter("key is not null").repartitionByRange(parts, "key")
               .sortWithinPartitions("key", "text"))
    write_records(ordered.mapInArrow(pack, "block binary"), "block", f"{path}/ids", FILE_BLOCKS)
    list_blocks(docs.sparkSession, path)


def list_blocks(spark: SparkSession, path: str) -> None:
    """Write the index of the shards below `path`: per block its `file`, first byte `at`, `first_key`,
    `last_key` and `n_ids`."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                at, found = 0, []
                for b in blocks(content.as_buffer()):
                    found.append((file, at, int(b.keys[0]), int(b.keys[-1]), b.n_ids))
                    at += b.size + 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["file", "at", "first_key", "last_key", "n_ids"])

    (read_files(spark, f"{path}/ids").mapInArrow(look, "file string, at long, first_key long, last_key long, n_ids long")
     .write.parquet(f"{path}/index"))


def find_ids(spark: SparkSession, path: str, key: int) -> np.ndarray | None:
    """The ids of one document of the shards below `path`, or None if the key isn't stored. Reads
    only what the hash function points to."""
    block = (spark.read.parquet(f"{path}/index").filter((F.col("first_key") <= key) & (F.col("last_key") >= key)).first())
    if block is None:
        return None
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/ids", block["file"])
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)

    def read(at: int, dtype: str | np.dtype, n: int = 1) -> np.ndarray:
        stream.seek(at)
        return np.frombuffer(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, n * np.dtype(dtype).itemsize), dtype)

    try:
        at = block["at"] + len(MAGIC)
        n_docs, _, n_pilots, id_bytes = map(int, read(at, "<u8", 4))
        pilots = at + 4 * 8
        table = pilots + 8 * n_pilots
        ids = table + (SLOT.itemsize + 8) * n_docs
        hashed = scramble(np.array([key]))
        pilot = read(pilots + 8 * int(hashed[0] % np.uint64(n_pilots)), "<i8")
        entry = read(table + SLOT.itemsize * int(slots_by_pilot(hashed, pilot, n_docs)[0]), SLOT)[0]
        if entry["fingerprint"] != hashed[0] >> np.uint64(32):
            return None
        return read(ids + id_bytes * int(entry["first"]), f"<u{id_bytes}", int(entry["length"]))
    finally:
        stream.close()


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the shards below `path`, each looked up through its block's hash index:
    `key`, `n_ids`, `ids` (binary, little-endian unsigned 32-bit integers), and their place: `block`
    and `inside`, the ids before the document in its block (see `add_starts`)."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for block in blocks(content.as_buffer()):
                    found = block.find(block.keys)
                    ids = [block.ids[f:f + n].astype("<u4").tobytes() for f, n in
                           zip(found["first"].tolist(), found["length"].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block.keys), pa.array(np.full(len(ids), block.keys[0])),
                         pa.array(found["first"].astype(np.int64)),
                         pa.array(found["length"].astype(np.int64)), pa.array(ids, pa.binary())],
                        ["key", "block", "inside", "n_ids", "ids"])

    return read_files(spark, f"{path}/ids").mapInArrow(
        look_up, "key long, block long, inside long, n_ids long, ids binary")


def add_starts(rows: DataFrame, path: str) -> DataFrame:
    """`rows` of `read_shards(path)` with `start`, the ids of all documents before each, in
    place of `block` and `inside`. Drop long columns that are not needed before: the rows may
    be shuffled."""

    def before(window) -> Column:
        return F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # Ids before each file, then those before each block of a file.
    index = rows.sparkSession.read.parquet(f"{path}/index")
    files = (index.groupBy("file").agg(F.min("first_key").alias("first_key"), F.sum("n_ids").alias("n_ids"))
             .select("file", before(Window.orderBy("first_key")).alias("earlier")))
    starts = index.join(files, "file").select(
        F.col("first_key").alias("block"),
        (F.col("earlier") + before(Window.partitionBy("file").orderBy("first_key"))).alias("before"))
    return (rows.join(starts, "block")  # one row per block of some MB
            .withColumn("start", F.col("before") + F.col("inside")).drop("block", "inside", "before"))
