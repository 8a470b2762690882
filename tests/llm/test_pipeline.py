"""The corpus pipeline on tables with nulls, repeats and odd texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir

# Names that the stages might use inside.
NAMES = ["id", "_id", "label", "_label", "score", "_score", "words", "_words", "copies", "_copies", "digest", "ids", "keep_id",
         "_keep_id", "component_id", "fingerprint", "size", "target"]


def test_run_encodes_what_the_stages_keep(spark):
    root = data_dir("odd")
    rows = corpus_pipeline.run(spark, root).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rows and {r.doc_id for r in rows} < set(docs)
    for r in rows[::5]:
        assert r.source == docs[r.doc_id].source
        assert r.ids == library.encode(docs[r.doc_id].text or "", add_special_tokens=False).ids
    kept = {r.doc_id: (docs[r.doc_id].text or "").lower() for r in rows}
    assert len(set(kept.values())) == len(kept)  # no two documents with equal texts


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_columns_of_any_name(spark, stage):
    root = data_dir("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    named = docs.withColumns({n: F.lit(n) for n in NAMES if n not in docs.columns})
    kept = stage[1](spark, named, root)
    assert kept.columns == named.columns
    assert kept.dtypes == named.dtypes
    assert all(r[n] == n for r in kept.select(NAMES).limit(50).collect() for n in NAMES)
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(
        r[0] for r in stage[1](spark, docs, root).select("doc_id").collect())
    assert stage[1](spark, named.limit(0), root).count() == 0
