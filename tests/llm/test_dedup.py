"""Exact copies, near copies and repeated passages against plain Python."""

from __future__ import annotations

import os
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup, repeated_passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups(texts):
    found = {}
    for i, t in texts.items():
        found.setdefault(lower(t), []).append(i)
    return {i: (max(g), len(g)) for g in found.values() for i in g}


def test_exact_copies(docs, texts):
    rows = exact_dedup.find_copies(docs).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in rows} == groups(texts)


def test_equal_digests_of_different_texts_are_told_apart(docs, texts):
    rows = exact_dedup.find_copies(docs, digest=lambda t: F.unhex(F.sha2(F.substring(t, 1, 2), 256))).collect()
    assert {r["id"]: (r["keep_id"], r["group_size"]) for r in rows} == groups(texts)


def test_state_takes_later_deliveries(spark, docs):
    from pitwall.session import new_work_dir
    work = new_work_dir(spark, "state")
    for keep_id, size in ((3, 2), (9, 3)):
        rows = [(3, b"a", "f"), (1, b"a", "f")] if size == 2 else [(9, b"a", "g")]
        spark.createDataFrame(rows, "id long, digest binary, content_file string") \
            .write.mode("append").parquet(f"{work}/landed")
        found = exact_dedup.update_groups(spark, f"{work}/landed", f"{work}/state").collect()
        assert [(r["keep_id"], r["group_size"]) for r in found] == [(keep_id, size)]


def test_state_takes_deliveries_with_old_times(spark, tmp_path):
    landed = tmp_path / "landed"
    for i in (1, 2):
        known = set(landed.glob("*.parquet"))
        spark.createDataFrame([(i, b"a", "f")], "id long, digest binary, content_file string") \
            .coalesce(1).write.mode("append").parquet(str(landed))
        if i == 2:
            for path in set(landed.glob("*.parquet")) - known:
                os.utime(path, (1_500_000_000, 1_500_000_000))
        found = exact_dedup.update_groups(spark, str(landed), str(tmp_path / "state")).collect()
        assert [(r["keep_id"], r["group_size"]) for r in found] == [(i, i)]


def test_drop_copies_keeps_columns(docs, texts):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, _ in groups(texts).values()}


def test_empty_tables(no_docs):
    assert exact_dedup.find_copies(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_fingerprint_bits():
    text = "One two  three four five six seven"
    words = lower(text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(4)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert simhash.fingerprint(text) % (1 << 64) == bits
    assert simhash.fingerprint(" ") == 0


def test_near_fingerprints_are_connected(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-2**63, 2**63 - 1, 30)
    values = np.unique([int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres
                        for a, b in rng.integers(0, 62, (20, 2))])

    def components(links):
        parent = {int(v): int(v) for v in values}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        return {v: find(v) for v in parent}

    pairs = [(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1:]
             if bin((int(a) ^ int(b)) % (1 << 64)).count("1") <= 4]
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    for list_rows in (50_000, 5):  # the second cuts posting lists into blocks
        links = [(r["a"], r["b"]) for r in simhash.link_fingerprints(df, 4, list_rows).collect()]
        assert components(links) == components(pairs)


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        stays = [True] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                stays[j:j + 20] = [False] * 20
            seen.add(window)
        kept = [w for w, s in zip(words, stays) if s]
        expected[i] = (len(words), len(words) - len(kept), " ".join(kept))
    rows = repeated_passages.remove_repeats(docs).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected


def test_blocks_are_bounded_for_uneven_ids(spark):
    ids = [*range(-50, 2950), *(p * 2**33 + n for p in range(1, 4) for n in range(700)), 10**12, 2**62, 2**62 + 1]
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(5)
    starts = repeated_passages.block_starts(df, 100)
    blocks = df.select("doc_id", repeated_passages.block_of(F.col("doc_id"), starts).alias("block")).collect()
    in_order = [r["block"] for r in sorted(blocks)]
    assert in_order == sorted(in_order) and min(in_order) == 0
    assert np.bincount(in_order).max() <= 100 and len(starts) <= len(ids) / 100 + 3


def test_repeated_passages_of_uneven_ids(spark):
    ids = [*range(2500), 10**12]
    passage = " ".join(f"p{i}" for i in range(20))
    df = spark.createDataFrame([(i, f"a{i} {passage}") for i in ids], "doc_id long, text string")
    rows = repeated_passages.remove_repeats(df).collect()
    assert {r["id"]: r["n_removed"] for r in rows} == {i: 20 if i else 0 for i in ids}
