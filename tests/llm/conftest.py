"""Rows for the text operators. All texts, addresses and credentials are made up."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: null, empty, blank, very long, repeated, equal but for case, and passages
    that several share."""
    rng = random.Random(11)
    passage = " ".join(rng.choices(WORDS, k=40))
    out = {i: " ".join(rng.choices(WORDS, k=rng.randrange(1, 90))) for i in range(60)}
    out |= {i: f"{out[i - 60]} {passage}\n{out[i - 59]}" for i in range(60, 80)}
    out |= {i: out[5].upper() if i % 2 else out[5] for i in range(80, 95)}
    return out | {100: None, 101: "", 102: " \n\t ", 103: "ab " * 9000, 104: "x" * 20000,
                  105: "Ünïcode  ümlaut   b <|endoftext|> don't", 106: passage + " " + passage}


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, f"s{i % 5}" if i % 7 else None, i, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, id string, block int") \
        .repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
