"""Byte-level BPE encoding and decoding.

The vocabulary comes from a tokenizer file in the JSON format of the `tokenizers` library.
A piece of text starts as a doubly linked list of byte symbols. A priority queue holds the
rank of every adjacent pair that the vocabulary can merge; the best pair is merged, its new
neighbours join the queue, and entries whose symbols have changed since are skipped. That
takes O(n log n) steps for a piece of n bytes, however long. Decoding concatenates the
vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pitwall.llm.arrow import small_pieces

# White space as Unicode defines it, written out because libraries differ on \s.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# The split pattern of byte-level vocabularies: contractions, words, numbers, other runs,
# white space.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A run of white space with what follows it. No piece reaches across the end of one.
CHUNKS = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Entries that a task remembers per cache; beyond that it starts anew.
CACHE_ENTRIES = 250_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others for characters from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with one vocabulary, given as the text of its JSON file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab = parsed["model"]["vocab"]
        symbols = byte_symbols()
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        strings = {i: bytes(to_byte[c] for c in token) if all(c in to_byte for c in token)
                   else token.encode() for token, i in vocab.items()}
        # By rank: the pair and the symbol that it becomes. By pair: the rank.
        pairs = [p.split(" ") if isinstance(p, str) else p for p in parsed["model"]["merges"]]
        self.pairs = [(vocab[left], vocab[right]) for left, right in pairs]
        self.merged = [vocab[left + right] for left, right in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        strings.update({i: token.encode() for token, i in self.added.items()})
        # All strings of the vocabulary end to end, and where each begins and how long it is.
        ordered = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.sizes = np.array([len(x) for x in ordered], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.split_added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece of text."""
        ids = self.byte_ids
        symbols = [ids[b] for b in piece]
        end = len(symbols)
        if end == 1:
            return symbols
        rank_of, pairs, merged_of = self.ranks.get, self.pairs, self.merged
        before, after = list(range(-1, end)), list(range(1, end + 1))
        # An entry is one number, rank x length + position: lowest rank first, then leftmost.
        queue = [rank * end + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:])))
                 if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), end)
            j = after[i]
            if j == end or pairs[rank] != (symbols[i], symbols[j]):
                continue  # stale: one of the two symbols has been merged since
            merged = symbols[i] = merged_of[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            before[k] = i
            if k < end and (rank := rank_of((merged, symbols[k]))) is not None:
                heapq.heappush(queue, rank * end + i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
                heapq.heappush(queue, rank * end + h)
        return [s for s in symbols if s >= 0]

    def encode_chunk(self, chunk: str) -> bytes:
        out = []
        for piece in PIECES.findall(chunk):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= CACHE_ENTRIES:
                    self.pieces.clear()
                ids = self.pieces[piece] = array("i", self.merge(piece.encode())).tobytes()
            out.append(ids)
        if len(self.chunks) >= CACHE_ENTRIES:
            self.chunks.clear()
        ids = self.chunks[chunk] = b"".join(out)
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as native 32-bit integers."""
        known, out = self.chunks.get, []
        for part in self.split_added.split(text) if self.added else [text]:
            if part in self.added:
                out.append(array("i", [self.added[part]]).tobytes())
            else:
                out += [known(c) or self.encode_chunk(c) for c in CHUNKS.findall(part)]
        return b"".join(out)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive id lists, given end to end with the position after each.
        Bytes that are not UTF-8 become U+FFFD."""
        sizes = self.sizes[ids]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(ids) else 0
        text = self.letters[np.repeat(self.starts[ids] - (after - sizes), sizes) + np.arange(total)].tobytes()
        cuts = [0, *np.concatenate([[0], after])[ends].tolist()]
        return [text[i:j].decode("utf-8", "replace") for i, j in zip(cuts, cuts[1:])]


_codecs: dict[str, BytePairCodec] = {}


def codec(spec) -> BytePairCodec:
    """The codec of a broadcast vocabulary, built once in each Python worker."""
    if spec.value not in _codecs:
        _codecs.clear()
        _codecs[spec.value] = BytePairCodec(spec.value)
    return _codecs[spec.value]


def broadcast_file(spark, path: str):
    """A tokenizer file as a broadcast string. Such files hold a vocabulary of fixed size."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids",
           decoded_col: str | None = None) -> DataFrame:
    """`docs` with the token ids of every whole text in the column `ids_col`, and, if
    `decoded_col` is given, the text that these ids decode to. Columns of these names that
    `docs` has already are replaced.

    vocabulary: path of the tokenizer file. Special tokens written in a text get their ids;
    none are added. Null and empty texts give an empty list. Other columns pass unchanged; an
    empty table gives an empty result.
    """
    docs = docs.drop(*{ids_col, decoded_col or ids_col} - {text_col})
    spec = broadcast_file(docs.sparkSession, vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for batch in small_pieces(batches, text_col):
            encoded = [own.encode(t or "") for t in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decoded_col:
                columns.append(pa.array(own.decode(ids, ends[1:]), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    added = {ids_col: "array<int>"} | ({decoded_col: "string"} if decoded_col else {})
    names = [*docs.columns, *added]
    return docs.mapInArrow(convert, _schema(docs, added))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids",
           text_col: str = "decoded") -> DataFrame:
    """`encoded` with the text of every id list in a new column `text_col`; null ids give
    the empty text."""
    spec = broadcast_file(encoded.sparkSession, vocabulary)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_col)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            texts = codec(spec).decode(lists.flatten().to_numpy(zero_copy_only=False), ends)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names)

    names = [*encoded.columns, text_col]
    return encoded.mapInArrow(convert, _schema(encoded, {text_col: "string"}))


def _schema(df: DataFrame, added: dict[str, str]) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
                     + [f"`{name}` {kind}" for name, kind in added.items()])
