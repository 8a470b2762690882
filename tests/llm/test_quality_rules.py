"""Text statistics against plain counting, cores against all subsets, and made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pitwall.llm import quality_rules


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_plain_counts(spark, docs, texts):
    made_up = {300: "a b c a b c", 301: "a a a a", 302: "x\ny\nx\n \n \nx", 303: "a b", 304: "one two three", 305: "é 　 # <b>|",
               306: "a b c d a b c\r\na b"}
    more = spark.createDataFrame([(i, t, None, "n_words") for i, t in made_up.items()], "doc_id long, text string, source string, id string")
    both = docs.select("doc_id", "text", "source", "id").union(more).selectExpr("*", "'en' AS lang", "1 AS kind", "2 AS v0", "3 AS kept")
    found = {r.id: r for r in quality_rules.judge(both).collect()}
    for i, text in {**texts, **made_up}.items():
        n = counted(text)
        assert tuple(found[i][c] for c in quality_rules.COUNTS) == n
        assert found[i].base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (found[i].base_failed and found[i].kept)
    assert len(found) == len(texts) + len(made_up)


def test_the_core_is_the_subset_of_smallest_determinant(spark):
    rng = random.Random(3)
    near = [[rng.randrange(-12, 13) / 4 for _ in range(5)] for _ in range(9)]
    points = np.array(near + [[20.0, 0, 0, 5, 0], [22.0, 1, 0, 5, 0], [0.0, 30, -20, 0, 9]])

    def covariance(some):
        return quality_rules.CORE_SHRINKS * np.cov(points[list(some)].T, bias=True) + np.eye(5)

    best = min(combinations(range(12), 9), key=lambda some: np.linalg.det(covariance(some)))
    rows = spark.createDataFrame([("a", *map(float, p)) for p in points] + [("alone", 1.0, 2.0, 3.0, 4.0, 5.0)],
                                 "kind string, " + ", ".join(f"v{i} double" for i in range(5)))
    cores = {r.kind: r for r in quality_rules.fit_cores(rows).collect()}
    root = np.array([[cores["a"][f"l{i}{j}"] if j <= i else 0 for j in range(5)] for i in range(5)])
    assert root @ root.T == pytest.approx(covariance(best))
    assert [cores["a"][f"m{i}"] for i in range(5)] == pytest.approx(points[list(best)].mean(axis=0))
    assert [cores["alone"][f"m{i}"] for i in range(5)] == [1, 2, 3, 4, 5]


def test_junk_is_rejected_and_plain_text_stays(spark):
    rng = random.Random(5)
    plain = {i: " ".join(rng.choice(["to", "race", "weather", "on", "circuits"]) + rng.choice("abcdefgh") * rng.randrange(4)
                         for _ in range(rng.randrange(60, 900))) for i in range(80)}
    junk = {i: plain[i - 80].replace(" ", " $$$ | ") for i in range(80, 100)}
    table = spark.createDataFrame([(i, t, "en", "web") for i, t in (plain | junk).items()], "doc_id long, text string, lang string, source string")
    kept = {r.id for r in quality_rules.judge(table).filter("kept").collect()}
    assert kept == set(plain)


def test_an_empty_table_gives_no_rows(no_docs):
    assert quality_rules.judge(no_docs, group_cols=["source"]).count() == 0
