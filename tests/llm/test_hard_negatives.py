"""Hard negatives against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import hard_negatives

ROWS = "id long, label int, vector array<double>, score int, limits string"


def brute_force(rows, anchors):
    rows = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows
            if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, y) for i, y, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, i) for n, i, y in scored if y != label and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("block, at_once", [(65_536, 1 << 22), (7, 20)])
def test_negatives_equal_brute_force(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", at_once)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0, 0.1, 0.25, 0.5, 1]) + 0.2 for _ in range(4)]) for i in range(120)]
    rows += [(i, i % 2, [0.5] * 4) for i in range(120, 150)]  # many ties
    rows += [(150, None, [1.0] * 4), (151, 1, None), (152, 1, [1.0, None, 0.0, 0.0]), (153, 1, [math.nan] * 4),
             (154, 1, [math.inf] * 4), (155, 2, [-1.0] * 4), (156, 9, [0.3] * 4), (157, 1, [0.0] * 4), (158, 1, []), (159, 0, [0.7])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS).repartition(3)
    anchors = {*range(0, 150, 7), 150, 151, 152, 155, 156, 157, 158, 159}
    found = hard_negatives.mine(table, F.col("id").isin(anchors)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, anchors)
    assert len(found) == len({tuple(r) for r in found}) > 100


def test_an_empty_table_gives_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [3e3, 2e5, 3e6])
def test_scores_of_long_vectors_are_exact(spark, size):
    rng = random.Random(2)
    rows = [(i, i % 3, [rng.uniform(0.2, 1) * (size if i % 4 else 1) for _ in range(5)]) for i in range(90)]
    rows += [(i, i % 3, rows[1][2]) for i in range(90, 96)]  # ties
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], ROWS).repartition(3)
    anchors = set(range(0, 96, 5))
    found = hard_negatives.mine(table, F.col("id").isin(anchors)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, anchors)
    assert len(found) > 100


def test_inner_products_beyond_a_long_stop_at_its_end():
    left = np.array([[1e30, 1.0, 0.0], [3.0, 2.0 ** 40 + 1, -1.0]])
    right = np.array([[1e30, 0.0, -1.0], [5.0, 2.0 ** 20 + 1, 0.0], [0.0, 7.0, 0.0]])
    exact = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in right.T] for a in left]
    most = 2 ** 63 - 1
    assert hard_negatives.inner_products(left, right).tolist() == [[max(-most, min(most, x)) for x in row] for row in exact]
