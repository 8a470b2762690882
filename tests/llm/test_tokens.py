"""Token ids against the tokenizers library, and ids read back from shards."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitwall.llm import bpe, token_shards
from pitwall.session import new_work_dir

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_and_decoded_texts(docs, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    coded = bpe.encode(docs, path, decoded_col="decoded")
    for row in bpe.decode(coded, path, text_col="again").collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == row["again"] == text


def test_shards_keep_order_and_find_keys(spark, docs, texts):
    path, out = os.path.join(FOLDER, "word_bpe_49k.json"), new_work_dir(spark, "shards")
    library = Tokenizer.from_file(path)
    token_shards.write_shards(docs.union(docs), out, path, end_id=1)  # repeated keys are written once
    rows = {r["key"]: r for r in token_shards.add_starts(token_shards.read_shards(spark, out), out).collect()}
    start = 0
    for key, text in sorted(texts.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[key]["start"], rows[key]["n_ids"]) == (start, len(ids))
        assert np.frombuffer(rows[key]["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert len(rows) == len(texts)


def test_one_document_is_found_in_the_last_file(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(token_shards, "FILE_BLOCKS", 1)
    monkeypatch.setattr(token_shards, "PIECE_BYTES", 2000)
    path, out = os.path.join(FOLDER, "word_bpe_49k.json"), new_work_dir(spark, "shards")
    library = Tokenizer.from_file(path)
    token_shards.write_shards(docs, out, path, end_id=1)
    assert spark.read.parquet(f"{out}/index").select("file").distinct().count() > 8
    for key in (min(texts), 7, 100, max(texts)):
        assert token_shards.find_ids(spark, out, key).tolist() == \
            library.encode(texts[key] or "", add_special_tokens=False).ids + [1]
    assert token_shards.find_ids(spark, out, 99) is None
    assert token_shards.find_ids(spark, out, 5000) is None


def test_words_of_any_kind(texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coder = token_shards.WordCoder(open(path, encoding="utf-8").read(), "<u2")
    odd = ["don't, İstanbul, ß. ŉ, a\tb,c\x0bd  .", "x. y, <|endoftext|> a,b., 1, é.", "ǅ, ﬁ. K, Å. e\u0301a, ΑΣ.", ""]
    for text, raw in zip(odd, coder.encode(pa.array(odd))):
        assert np.frombuffer(raw, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, 2, 5, 3000])
def test_hash_is_minimal_and_perfect(n):
    hashes = token_shards.scramble(np.arange(n) * 7 - 3)
    slots = token_shards.slots_of(hashes, token_shards.build_pilots(hashes, n), n)
    assert sorted(slots.tolist()) == list(range(n))
