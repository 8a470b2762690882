"""Approximate nearest neighbours by inner product, on a neighbour graph.

Distinct vectors are dealt into blocks of bounded size. NN-descent builds a neighbour graph in
each: every vector starts with random neighbours, and each round a Spark join brings together
the neighbours of its neighbours, of which it keeps the closest. A query walks the graph of
every block greedily, always on from the closest vectors seen so far, and the blocks' findings
are ranked by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir

BLOCK_ROWS = 8_192  # vectors in one graph, and queries that walk it in one task


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def closest(vectors: np.ndarray, node: int, others: np.ndarray, k: int) -> np.ndarray:
    others = np.unique(others)
    others = others[others != node]
    if len(others) > k:
        others = others[np.argpartition(-(vectors[others] @ vectors[node]), k - 1)[:k]]
    return others


def matrix(rows: pd.DataFrame) -> np.ndarray:
    """Vectors of a block by node number."""
    return np.array(rows.sort_values("node")["vector"].tolist(), dtype=np.float32)


def build_graph(nodes: DataFrame, degree: int = 20, rounds: int = 4) -> DataFrame:
    """NN-descent. nodes: `block`, `node` (0-based in its block), `vector`. Returns `block`,
    `node`, `near`: about `degree` close neighbours of each node."""

    def start(rows: pd.DataFrame) -> pd.DataFrame:
        draw, n = np.random.default_rng(int(rows["block"].iloc[0])), len(rows)
        return rows[["block", "node"]].assign(
            near=[np.setdiff1d(draw.integers(0, n, degree), [node]).astype(np.int32) for node in rows["node"]])

    def improve(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if found.empty:  # the block holds a single vector
            return pd.DataFrame({"block": [], "node": [], "near": pd.Series(dtype=object)})
        vectors = matrix(rows)
        return found[["block", "node"]].assign(
            near=[closest(vectors, node, others, degree) for node, others in zip(found["node"], found["others"])])

    kind = "block long, node int, near array<int>"
    graph = nodes.groupBy("block").applyInPandas(start, kind).checkpoint(eager=True)
    for _ in range(rounds):
        out = graph.select("block", "node", F.explode("near").alias("via"))
        around = (out.unionByName(out.select("block", F.col("via").alias("node"), F.col("node").alias("via")))
                  .groupBy("block", "node").agg(F.collect_set("via").alias("others")))
        second = (out.join(around.withColumnRenamed("node", "via"), ["block", "via"])
                  .select("block", "node", "others").unionByName(around)
                  .groupBy("block", "node").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")))
        graph = (nodes.groupBy("block").cogroup(second.groupBy("block"))
                 .applyInPandas(improve, kind).checkpoint(eager=True))
    return graph


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search for many queries at once. links: neighbours by node, -1 where there are
    fewer. Each step follows every query's closest nodes that it has not followed yet, and
    keeps the `beam` closest seen; it ends when all of these have been followed. Returns node
    numbers and scores, both (queries, beam), -1 where there are fewer."""
    n, rows = len(vectors), np.arange(len(queries))[:, None]
    beam = min(beam, n)
    best = np.broadcast_to(np.linspace(0, n - 1, min(beam, 32)).astype(int), (len(queries), min(beam, 32)))
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[rows, best] = seen[:, n] = True
    scores = np.einsum("qd,qkd->qk", queries, vectors[best])
    followed = np.zeros(best.shape, dtype=bool)
    while True:
        rank = np.argsort(np.where(followed, np.inf, -scores), axis=1)[:, :8]
        open_ = ~followed[rows, rank] & (best[rows, rank] >= 0)
        if not open_.any():
            return best, scores
        followed[rows, rank] = True
        new = np.where(open_[:, :, None], links[best[rows, rank]], -1).reshape(len(queries), -1)
        new = np.sort(np.where(new < 0, n, new), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new = np.where(seen[rows, new], -1, new)
        seen[rows, np.where(new < 0, n, new)] = True
        found = np.where(new < 0, -np.inf, np.einsum("qd,qkd->qk", queries, vectors[new]))
        best, scores = np.concatenate([best, new], axis=1), np.concatenate([scores, found], axis=1)
        followed = np.concatenate([followed, new < 0], axis=1)
        keep = np.argpartition(-scores, beam - 1, axis=1)[:, :beam] if best.shape[1] > beam else slice(None)
        best, scores, followed = best[rows, keep], scores[rows, keep], followed[rows, keep]


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, beam: int = 192, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `k` rows nearest to each row for which `is_query` holds, the row itself left out.

    Returns `query_id`, `rank` (from 1), `id`, `score` (inner product in double precision);
    ties go to the smaller id. Vectors that are null, zero, or hold null or non-finite
    components take no part. Equal vectors share a node of the graph, so a large group of
    copies costs no more than one vector. All vectors have the same length; ids are integers,
    unique and not null.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(usable(F.col("vector"))))
    # Of equal vectors, only the k + 1 smallest ids can be in a result.
    first_ids = (rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
                 .filter(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                 .checkpoint(eager=True))
    blocks = -(-first_ids.count() // block_rows)
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    place = Window.partitionBy("block").orderBy(F.col("ids")[0])
    nodes = (first_ids.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(blocks)))
             .withColumn("node", (F.row_number().over(place) - 1).cast("int")).checkpoint(eager=True))
    graph = build_graph(nodes.select("block", "node", "vector"))

    queries = rows.filter("is_query").select(F.col("id").alias("query_id"), "vector")
    asked = queries.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()) \
        .checkpoint(eager=True)
    parts = max(1, -(-asked.count() // block_rows))
    asked_blocks = asked.select("query", F.col("vector").alias("asked"), F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part"),
                                F.explode(numbers(blocks)).alias("block"))
    # A vector alone in its block has no neighbours and no row in the graph.
    near = F.coalesce("near", F.array().cast("array<int>")).alias("near")
    searched = (nodes.join(graph, ["block", "node"], "left").select(
        "block", "node", "vector", near, F.explode(numbers(parts)).alias("part")))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query": [], "block": [], "node": []})
        rows = rows.sort_values("node")
        points, near = matrix(rows), rows["near"].tolist()
        # Links lead both ways. A node keeps its own and as many of those that lead to it.
        width = 2 * max(1, *map(len, near))
        links = np.full((len(rows), width), -1, dtype=np.int64)
        used = np.array([len(x) for x in near])
        for node, others in enumerate(near):
            links[node, :len(others)] = others
        for node, others in enumerate(near):
            for other in others:
                if used[other] < width:
                    links[other, used[other]] = node
                    used[other] += 1
        found = []
        wanted = np.array(queries["asked"].tolist(), dtype=np.float32)
        for i in range(0, len(wanted), 256):
            best, scores = walk(points, links, wanted[i:i + 256], beam)
            top = np.argsort(-scores, axis=1)[:, :2 * k]
            best = np.take_along_axis(best, top, axis=1)
            found.append(pd.DataFrame({"query": np.repeat(queries["query"].to_numpy()[i:i + 256], best.shape[1]),
                                       "node": best.ravel()}))
        found = pd.concat(found)
        return found[found["node"] >= 0].assign(block=rows["block"].iloc[0])

    found = (searched.groupBy("block", "part").cogroup(asked_blocks.groupBy("block", "part"))
             .applyInPandas(search, "query long, block long, node int"))
    products = F.aggregate(F.zip_with(F.col("q.vector"), F.col("v.vector"), lambda a, b: a.cast("double") * b),
                           F.lit(0.0), lambda total, x: total + x)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = (found.join(asked.alias("q"), "query").join(nodes.alias("v"), ["block", "node"])
              .select("query", F.col("q.vector").alias("vector"), products.alias("score"), F.explode("v.ids").alias("id"))
              .withColumn("n", F.row_number().over(by_score)).filter(F.col("n") <= k + 1)
              .select("vector", "id", "score"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (queries.join(ranked, "vector").filter(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
