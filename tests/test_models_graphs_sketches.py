"""Queries without an exact SQL statement, checked against brute force or their stated
accuracy: sketches against exact counts, graph scores against a plain power iteration
and union-find, models against held-out AUC and calibration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.graph import pagerank
from pitwall.plans import inputs, models
from tests.conftest import duck


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels, dtype=bool)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):  # average ranks over ties
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_podium_model_quality(spark, medium):
    rows = jobs.podium_probability_model(spark, medium).collect()
    p = [r["podium_probability"] for r in rows]
    y = [bool(r["is_podium"]) for r in rows]
    assert all(0.0 <= v <= 1.0 for v in p)
    assert min(r["season"] for r in rows) >= 2016 and max(r["season"] for r in rows) <= 2025
    assert _auc(p, y) >= 0.80
    assert abs(np.mean(p) - np.mean(y)) <= 0.02


def test_retirement_model_quality(spark, medium):
    rows = jobs.retirement_risk_model(spark, medium).collect()
    p = [r["retirement_risk"] for r in rows]
    y = [bool(r["retired"]) for r in rows]
    assert _auc(p, y) >= 0.58
    assert abs(np.mean(p) - np.mean(y)) <= 0.03


def test_approx_distinct_within_five_percent(spark, medium):
    est = {r["season"]: r["drivers_estimate"]
           for r in jobs.approx_distinct_drivers_per_season(spark, medium).collect()}
    exact = dict(duck(medium).sql(
        "SELECT season, count(DISTINCT driverId) FROM race_results "
        "WHERE season IS NOT NULL AND driverId IS NOT NULL GROUP BY season").fetchall())
    assert est.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n and est[s] >= 1


def test_approx_quantiles_within_rank_error(spark, medium):
    got = {r["season"]: r for r in jobs.approx_laps_quantiles(spark, medium).collect()}
    values = defaultdict(list)
    for s, laps in duck(medium).sql(
            "SELECT season, laps FROM race_results WHERE season IS NOT NULL AND laps IS NOT NULL"
    ).fetchall():
        values[s].append(laps)
    assert got.keys() == values.keys()
    for s, v in values.items():
        v = sorted(v)
        n = len(v)
        assert got[s]["n"] == n
        for q, col in ((0.5, "laps_p50"), (0.9, "laps_p90")):
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            allowed = {v[i - 1] for i in range(1, n + 1) if lo <= i <= hi}
            assert got[s][col] in allowed or not allowed and got[s][col] in v


def test_approx_top_constructors(spark, medium):
    got = {r["constructor_id"]: r["entries_estimate"]
           for r in jobs.approx_top_constructors(spark, medium).collect()}
    counts = dict(duck(medium).sql(
        "SELECT constructorId, count(*) FROM race_results WHERE constructorId IS NOT NULL "
        "GROUP BY 1").fetchall())
    n = sum(counts.values())
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, e in got.items():
        assert abs(e - counts[c]) <= 0.001 * n


def test_pagerank_matches_power_iteration(spark, small):
    cur = inputs.current_race_results(spark, small).filter(
        F.col("finish_position_text").rlike("^[0-9]+$") & F.col("finish_position").isNotNull())
    rows = cur.select("season", "round", "driver_id", "finish_position").collect()
    races = defaultdict(list)
    for r in rows:
        races[(r["season"], r["round"])].append((r["finish_position"], r["driver_id"]))
    nodes = sorted({r["driver_id"] for r in rows})
    idx = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for cars in races.values():
        cars.sort()
        for (_, ahead), (_, behind) in zip(cars, cars[1:]):
            if ahead != behind:
                w[idx[behind], idx[ahead]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        flow = (pr[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - pr).sum() < 1e-14:
            pr = new
            break
        pr = new
    got = {r["driver_id"]: r["score"] for r in jobs.driver_strength_rank(spark, small).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in nodes:
        assert got[d] == pytest.approx(pr[idx[d]], rel=1e-6, abs=1e-10)


def test_components_match_union_find(spark, small):
    r = inputs.current_race_results(spark, small).select(
        F.lit("R").alias("s"), "season", "round", "constructor_id", "driver_id")
    s = inputs.current_sprint_results(spark, small).select(
        F.lit("S").alias("s"), "season", "round", "constructor_id", "driver_id")
    rows = r.unionByName(s).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    groups = defaultdict(list)
    for row in rows:
        parent.setdefault(row["driver_id"], row["driver_id"])
        groups[(row["s"], row["season"], row["round"], row["constructor_id"])].append(row["driver_id"])
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for d in parent:
        comp[find(d)].append(d)
    want = {d: (min(ms), len(ms)) for ms in comp.values() for d in ms}
    got = {row["driver_id"]: (row["component"], row["size"])
           for row in jobs.teammate_components(spark, small).collect()}
    assert got == want


def test_pagerank_of_slow_graphs_equals_a_linear_solve(spark):
    """A long chain, a pair that passes its rank back and forth, and a node without edges."""
    edges = [(i, i + 1, 1.0) for i in range(12)] + [(20, 21, 2.0), (21, 20, 1.0), (5, 20, 3.0)]
    ids = [*range(13), 20, 21, 30]
    flow = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        flow[ids.index(src), ids.index(dst)] += weight
    out = flow.sum(axis=1, keepdims=True)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * flow.T, np.full(len(ids), 0.15 / len(ids)))
    found = pagerank(spark.createDataFrame([(str(i),) for i in ids], "id string"),
                     spark.createDataFrame([(str(a), str(b), w) for a, b, w in edges], "src string, dst string, weight double"))
    scores = {r["id"]: r["score"] for r in found.collect()}
    assert np.abs([scores[str(i)] - w for i, w in zip(ids, want)]).max() < 1e-9


def test_model_features_read_saved_rows(spark, monkeypatch):
    """Every feature is derived from the results; computing these for each would repeat the cleaning."""
    results = spark.range(40).selectExpr("int(2010 + id % 5) AS season", "int(id) AS round", "'made up' AS constructor_id",
                                         "'ada' AS driver_id", "1 AS grid", "'R' AS finish_position_text")
    races = spark.createDataFrame([(2010, 0, "oval")], "season int, round int, circuit_id string")
    monkeypatch.setattr(models, "_fit_and_score", lambda rows, label, cols, path, out: rows.withColumn(out, F.lit(0.5)))
    for scored in (models.retirement_risk_model(results, races, ""), models.podium_probability_model(results, "")):
        assert scored.count() == 40
        assert "Range (" not in scored._jdf.queryExecution().optimizedPlan().toString()
