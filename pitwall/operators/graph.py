"""Iterative graph algorithms on DataFrames: weighted PageRank and connected components.

Each iteration is a join of the current values with the edge (or membership) list and an
aggregation by destination, so work per iteration is proportional to the number of edges
and nodes, and no node's neighbourhood is gathered beyond its aggregated value. Vertices
are numbered with longs inside the loop (hash aggregates, cheap joins) and named again at
the end. Lineage is cut with reliable checkpoints in the shared checkpoint folder, so the
plan stays small and a lost executor recomputes little.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import shared_dir

# PageRank steps between reliable checkpoints, and how many earlier checkpoints help to
# choose where the next steps start.
CHECKPOINT_EVERY = 3
HISTORY = 5


def _number(names: DataFrame) -> DataFrame:
    """Distinct names with a unique long id each (`name`, `vid`)."""
    return (names.distinct().withColumn("vid", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10) -> DataFrame:
    """PageRank of a weighted directed graph.

    nodes: column `id`. edges: columns `src`, `dst`, `weight` (positive; parallel edges are
    summed; self-edges dropped). Rank flows along out-edges in proportion to weight; nodes
    without out-edges spread their rank uniformly over all nodes; teleport is uniform.
    Scores sum to 1. Returns `id`, `score`.

    The rank that nodes without out-edges spread is the same for every node, so it only
    scales the fixed point. The loop therefore iterates x = 1/n + damping * P'x and divides
    by the sum at the end. Every step shrinks the distance to the fixed point by `damping` at
    least, so what the last steps moved bounds it; the loop ends when that bound is below `tol`.

    Plain steps need about log(tol) / log(damping) rounds. Instead, the next steps start from
    the combination of the last results whose moves cancel best (Anderson acceleration), for
    which the driver gets a few sums of products. Should such a start do worse than plain
    steps may, it is dropped and the loop goes on from the result before it.
    """
    spark = nodes.sparkSession
    shared_dir(spark)  # checkpoints go to the shared folder
    names = _number(nodes.select(F.col("id").alias("name")))
    vid = names.select(F.col("name").alias("_n"), F.col("vid").alias("_v"))
    e = (edges.filter(F.col("src") != F.col("dst"))
         .join(vid, F.col("src") == F.col("_n")).select(F.col("_v").alias("s"), "dst", "weight")
         .join(vid, F.col("dst") == F.col("_n")).select("s", F.col("_v").alias("d"), "weight")
         .groupBy("s", "d").agg(F.sum("weight").alias("w")))
    out_w = e.groupBy("s").agg(F.sum("w").alias("out_w"))
    share = e.join(out_w, "s").select("s", "d", (F.col("w") / F.col("out_w")).alias("frac")) \
        .checkpoint(eager=True)
    n = names.count()
    if n == 0:
        return spark.createDataFrame([], "id string, score double")
    base = names.select("vid", F.lit(1.0 / n).alias("c"))
    shrink = damping ** CHECKPOINT_EVERY
    state, start, held, last = names.select("vid"), F.lit(1.0 / n), [], math.inf
    for turn in count():
        state = state.withColumn("start", start)
        ranks = state.select("vid", F.col("start").alias("score"))
        for _ in range(CHECKPOINT_EVERY):
            inflow = (ranks.join(share, F.col("vid") == F.col("s"))
                      .select(F.col("d").alias("vid"), (F.col("score") * F.col("frac") * damping).alias("c")))
            ranks = base.unionByName(inflow).groupBy("vid").agg(F.sum("c").alias("score"))
        held = [*held, turn][-HISTORY - 1:]
        state = (state.join(ranks, "vid")
                 .withColumns({f"result{turn}": F.col("score"), f"move{turn}": F.col("score") - F.col("start")})
                 .select("vid", *[f"{name}{i}" for i in held for name in ("result", "move")])
                 .checkpoint(eager=True))
        move, turns = F.col(f"move{turn}"), list(pairwise(held))
        changes = [F.col(f"move{j}") - F.col(f"move{i}") for i, j in turns]
        moved, *products = state.agg(F.sum(F.abs(move)), *[F.sum(a * b) for a in changes for b in (*changes, move)]).first()
        if moved * shrink / (1 - shrink) < tol:
            break
        if moved > damping * last:
            held = held[-2:-1]
            start = F.col(f"result{held[0]}")
            continue
        last, start = moved, F.col(f"result{turn}")
        if turns:
            system = np.array(products).reshape(len(turns), -1)
            weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]
            for weight, (i, j) in zip(weights, turns):
                start = start - float(weight) * (F.col(f"result{j}") - F.col(f"result{i}"))
    ranks = state.select("vid", F.col(f"result{turn}").alias("score"))
    total = ranks.agg(F.sum("score").alias("total"))
    return (ranks.crossJoin(F.broadcast(total)).join(names, "vid")
            .select(F.col("name").alias("id"), (F.col("score") / F.col("total")).alias("score")))


def merge_stars(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list (long columns `a`, `b`; order and repeats do
    not matter; self-edges are ignored).

    Returns `vertex`, `root` for every vertex that has an edge and is not itself the
    smallest of its component: `root` is the smallest vertex of the component. Alternates
    the large-star and small-star steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
    Vassilvitskii, 2014), each a group-by and a join over the edges, O(log^2 n) rounds. It
    ends when the edges are one star per component: every vertex points at one vertex only,
    and none of those points further. The minima are checkpointed before the join, so
    adaptive execution can split the partition that holds a giant component's root.
    """
    shared_dir(edges.sparkSession)
    # Edges are kept oriented from the larger vertex `a` to the smaller `b`.
    edges = (edges.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
             .checkpoint(eager=True))
    while True:
        pointing = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        unfinished = pointing.filter(F.col("n") > 1).select("a").unionByName(
            edges.select(F.col("b").alias("a")).distinct().join(pointing, "a", "left_semi"))
        if unfinished.isEmpty():
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        # Large star: each vertex u with its smallest neighbour-or-self m(u); every larger
        # neighbour v of u is linked to m(u) instead.
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        low = (both.groupBy("u").agg(F.min("v").alias("v"))
               .select("u", F.least("u", "v").alias("m")).checkpoint(eager=True))
        large = (both.filter(F.col("v") > F.col("u")).join(low, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
                 .checkpoint(eager=True))
        # Small star: each vertex a with its smaller neighbours N(a) and their minimum m;
        # a and every member of N(a) are linked to m.
        low = large.groupBy("a").agg(F.min("b").alias("m")).checkpoint(eager=True)
        edges = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b")))
                 .filter(F.col("a") != F.col("b")).distinct().checkpoint(eager=True))


def connected_components(vertices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Connected components of the graph in which two vertices are linked when they share
    a group.

    vertices: column `id`. memberships: columns `id`, `group` (a vertex may be in many
    groups). Each group becomes a star: every member is linked to the group's smallest
    member, so linking all members never lists their pairs and there are at most as many
    edges as memberships. Returns `id`, `component` (the smallest id of its component,
    binary order) and `size`.
    """
    shared_dir(vertices.sparkSession)  # checkpoints go to the shared folder
    names = _number(vertices.select(F.col("id").alias("name")))
    m = (memberships.select("id", "group").distinct()
         .join(names, F.col("id") == F.col("name")).select("vid", "group"))
    centre = m.groupBy("group").agg(F.min("vid").alias("c"))
    roots = merge_stars(m.join(centre, "group").select(F.col("vid").alias("a"), F.col("c").alias("b")))
    named = names.join(roots, F.col("vid") == F.col("vertex"), "left").select(
        "name", F.coalesce("root", "vid").alias("label"))
    comps = named.groupBy("label").agg(F.min("name").alias("component"),
                                       F.count(F.lit(1)).alias("size"))
    return named.join(comps, "label").select(F.col("name").alias("id"), "component", "size")
