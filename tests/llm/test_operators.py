"""Source mixing, web archives, personal data, quality and nearest neighbours."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import nearest, personal_data, quality, source_mixing, warc
from pitwall.session import new_work_dir


def test_targets_share_the_excess(spark):
    rows = [("b", 10), ("a", 600), ("c", 90), (None, 300)]
    found = {r["source"]: r["target"] for r in
             source_mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    # b is full at 30 and c at 270; a and null share the other 700 evenly (weight 1 each).
    assert found == {"a": 350.0, "b": 30.0, "c": 270.0, None: 350.0}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, f"s{min(i % 9, 4)}", rng.randrange(1, 50)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mix = source_mixing.mix_sources(docs, "n", block_rows=100).collect()
    assert len(mix) == 4000 and all(0 <= r["copies"] <= 3 for r in mix)
    for source in {r["source"] for r in mix}:
        own = [r for r in mix if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 50
    again = source_mixing.mix_sources(docs.repartition(7), "n", block_rows=100).collect()
    assert {(r["id"], r["copies"]) for r in mix} == {(r["id"], r["copies"]) for r in again}
    taken = source_mixing.take_mix(docs, "n", block_rows=100)
    assert taken.columns == docs.columns and taken.count() == sum(r["copies"] for r in mix)


def test_mix_of_odd_rows(docs, no_docs):
    assert source_mixing.mix_sources(docs, "size").count() == docs.count()
    assert source_mixing.mix_sources(no_docs, "size").count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://b.example/x?q=1", "<p>é</p>"), (2, "http://a.example/", None), (3, None, ""),
             (4, "http://a.example/", "<p>é</p>"), (5, "http://[bad", "a\r\n\r\nb" * 3000)]
    path = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = warc.read_index(spark, path).collect()
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in rows]
    assert order == sorted(order)
    latest = {html or "": i for i, _, html in pages}
    for i, url, html in pages:
        row, payload = next(r for r in rows if r["page_id"] == i), (html or "").encode()
        assert (row["url"], row["payload_bytes"]) == (url, len(payload))
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = latest[html or ""]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", first))


def test_loser_tree_merges():
    rng = random.Random(3)
    for k in (0, 1, 2, 5, 8):
        runs = [sorted(rng.choices(range(50), k=rng.randrange(12))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_personal_data(spark):
    # Made up for the test: addresses, numbers and credentials.
    texts = {1: "mail a.b@c.example or x@y, ip 10.0.0.300 and 10.0.0.3", 2: "card 4111 1111 1111 1111, +1 (555) 010-9999",
             3: None, 4: "a" * 100_000} | {i: f'token = "{i}f3a9c1e77b2d{i}" and wordwordword{i}' for i in range(10, 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["id"]: r for r in personal_data.find_personal_data(docs).collect()}
    found = {i: [(s["kind"], texts[i][s["first"]:s["last"]]) for s in r["spans"]] for i, r in rows.items()}
    assert found[1] == [("email", "a.b@c.example"), ("ip", "10.0.0.3")]
    assert found[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[3] == found[4] == []
    assert found[20] == [("credential", "20f3a9c1e77b2d20")]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)).capitalize() + "."
    rows = [(i, good() if i % 3 else " ".join(["BUY!!"] * 40 + [good()]), "en", "s", 100) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 601
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.98
    assert quality.drop_bad(docs, labels.limit(0)).count() == 601  # nothing to learn from


def test_nearest_neighbours_reach_recall(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:760] = vectors[0]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest(df, F.col("vec_id") % 20 == 0, k=10, block_rows=400).collect()
    hits = 0
    for i in range(0, 1500, 20):
        scores = vectors.astype(float) @ vectors[i].astype(float)
        scores[i] = -np.inf
        own = sorted((r["rank"], r["id"]) for r in found if r["query_id"] == i)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len({j for _, j in own} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert hits / 750 >= 0.9 and len(found) == 750
    assert [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 0] == list(range(700, 710))


def test_copies_of_one_vector_are_neighbours(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(30)], "vec_id long, embedding array<float>")
    found = nearest.nearest(df, F.col("vec_id") % 10 == 0, k=5).collect()
    assert {(r["query_id"], r["rank"], r["id"], r["score"]) for r in found} == {
        (q, rank, i, 5.0) for q in (0, 10, 20)
        for rank, i in enumerate([i for i in range(30) if i != q][:5], 1)}


def test_assigned_credentials_of_any_form(spark):
    # Made up for the test: credentials, and runs that are none.
    odd = {1: ("password: hunter2, then", "hunter2"), 2: ('secret = "opensesame"', "opensesame"),
           3: ("pwd=Tr0ub4dor&3!x end", "Tr0ub4dor&3!x"), 4: ("?token=ab12&next=/home", "ab12")}
    texts = {i: t for i, (t, _) in odd.items()} | {
        i: f'token = "{i}f3a9c1e77b2d{i}" and wordwordword{i}' for i in range(10, 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    found = {i: [texts[i][s["first"]:s["last"]] for s in spans] for i, spans in rows.items()}
    assert {i: found[i] for i in odd} == {i: [value] for i, (_, value) in odd.items()}
    assert found[20] == ["20f3a9c1e77b2d20"]


def test_ip_numbers_with_very_long_parts():
    zeros = "0" * 5000
    assert personal_data.pattern_spans(f"1.1.1.{'9' * 5000}") == []
    assert personal_data.pattern_spans(f"0.1.255.{zeros}7") == [("ip", 0, 5009)]
