"""Hard negatives for training an embedding model: rows of another label that score close to,
but clearly below, the rows of an anchor's own label.

Every positive of an anchor allows negatives up to a limit of its own, so the ranges overlap.
The limits cut the scores into disjoint slots. Each task keeps the best few rows of every slot,
and so does the merge of the tasks' findings. The best below a limit are then found from the
lowest slot up, each slot merged with the best of all slots below it. One pass over all rows
thus answers every positive of every anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import shared_dir

BLOCK_ROWS = 65_536  # most anchors, and most rows, that one task compares with one another
LEAST_ROWS = 4_096  # smaller parts aren't worth a task
SCORES_AT_ONCE = 1 << 22
MOST_SCORE = (1 << 63) - 1  # scores beyond a long count as the nearest one; all others are exact
NONE = -MOST_SCORE - 1  # below every score


def finite(vector: Column) -> Column:
    """Whether a vector is set and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def numbers(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros, components as floor(scale * x)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """`left @ right` of whole numbers, as longs.

    Doubles are exact while no partial sum can pass 2^53. The product of two vectors' lengths
    bounds these sums, so only pairs of long vectors need integers, and the longest ones Python's.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (left @ right).astype(np.int64)
        lengths, others = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=0)
        for kind, most in ((np.int64, 2.0 ** 52), (object, 2.0 ** 62)):
            for i in np.flatnonzero(lengths * others.max(initial=0) > most):
                long = np.flatnonzero(lengths[i] * others > most)
                exact = left[i].astype(kind) @ right[:, long].astype(kind)
                scores[i, long] = np.clip(exact, -MOST_SCORE, MOST_SCORE)
    return scores


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` highest scores of each row, of equal ones the first; `NONE` is no score."""
    n = scores.shape[1]
    last = np.partition(scores, n - k, axis=1)[:, n - k, None] if n > k else np.full((len(scores), 1), NONE)
    above = scores > last
    equal = (scores == last) & (last > NONE)
    room = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room)))


def per_cent(score: str, share: int) -> Column:
    """`share` times a score, in decimals, as a long might overflow."""
    return F.col(score).cast("decimal(20,0)") * share


def best_by_slot(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: float) -> DataFrame:
    """The `k` best rows for each anchor in each slot of scores: `anchor_id`, `slot`, `score`, `id`.

    anchors: `id`, `label`, `vector` and `limits`, the slots' upper limits, descending. A slot
    ends above the next limit. rows: `id`, `label`, `vector`. Equal scores go by smaller id. Only
    rows of the same label count, or only those of another; never those with the anchor's id.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, math.ceil(n_rows / BLOCK_ROWS), min(tasks, math.ceil(n_rows / LEAST_ROWS)))
    blocks = max(1, math.ceil(n_anchors / BLOCK_ROWS))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("id")
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        right, n = matrix(others["vector"], scale).T, len(ids)
        found = []
        step = max(1, SCORES_AT_ONCE // max(n, 1))
        for at in range(0, len(some) if n else 0, step):
            piece = some.slice(at, step)
            own, left = piece["id"].to_numpy(), matrix(piece["vector"], scale)
            width = min(left.shape[1], len(right))
            scores = inner_products(left[:, :width], right[:width])
            fits = ((piece["label"].to_numpy()[:, None] == labels) == same_label) & (own[:, None] != ids)
            limits = piece["limits"].to_pylist()
            for slot in range(max(map(len, limits))):
                upper, lower = (np.array([x[s] if s < len(x) else NONE for x in limits])[:, None]
                                for s in (slot, slot + 1))
                i, row = best_places(np.where(fits & (scores <= upper) & (scores > lower), scores, NONE), k)
                found.append((own[i], np.full(len(i), slot), scores[i, row], ids[row]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["anchor_id", "slot", "score", "id"])

    # Rows are dealt by their place in the input, so that repeated ids spread.
    place = F.monotonically_increasing_id()
    left = (anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "limits")], (place % blocks).alias("block"))
            .withColumn("part", F.explode(numbers(parts))))
    right = (rows.select("id", "label", "vector", (place % parts).alias("part"))
             .withColumn("block", F.explode(numbers(blocks))))
    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(compare, "anchor_id long, slot long, score long, id long"))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).drop("place")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: float = 256.0) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    vectors: `id` (unique), `label`, `vector`. Components count as floor(scale * x), and a row's
    score is its inner product with the anchor. An anchor's positives are the `positives` best
    other rows of its label. A negative has another label and scores between `least` and `most`
    per cent of the positive. Returns the `negatives` best: `anchor_id`, `positive_id`, `rank` (from 1),
    `negative_id`, `positive_score`, `negative_score`.

    Equal scores go by smaller id. Rows with a null id, label or vector, or a component that is
    null or not finite, take no part. Where there are fewer positives or negatives, all are
    returned. Other columns are ignored; an empty table gives an empty result.
    """
    rows = (vectors.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
            .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector", "anchor")
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))))
    anchors = rows.filter("anchor")
    everything = F.array(F.lit(MOST_SCORE))
    near = best_by_slot(anchors.withColumn("limits", everything), rows, positives, True, scale)
    shared_dir(vectors.sparkSession)
    pair = F.struct("score", (-F.col("id")).alias("minus_id"))
    # Descending, as (score, -id): the best first, and of equal scores the smaller id.
    chosen = (near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(pair), asc=False).alias("positives"))
              .checkpoint())
    limits = F.transform("positives", lambda p: F.floor(p["score"].cast("decimal(20,0)") * most / 100).cast("long"))
    asking = anchors.join(chosen.select(F.col("anchor_id").alias("id"), limits.alias("limits")), "id")
    slots = best_by_slot(asking, rows, negatives, False, scale)

    # At most `negatives` rows of each slot are left.
    best = slots.groupBy("anchor_id").agg(*[F.collect_list(F.when(F.col("slot") == s, pair)).alias(f"below_{s}")
                                            for s in range(positives)])
    for s in reversed(range(positives - 1)):
        both = F.concat(f"below_{s}", f"below_{s + 1}")
        best = best.withColumn(f"below_{s}", F.slice(F.sort_array(both, asc=False), 1, negatives))
    last = f"below_{positives - 1}"
    best = best.withColumn(last, F.sort_array(last, asc=False))
    each = (chosen.join(best, "anchor_id")
            .select("anchor_id", F.posexplode("positives").alias("at", "positive"),
                    F.array(*[f"below_{s}" for s in range(positives)]).alias("below"))
            .select("anchor_id", "positive", F.posexplode(F.get("below", "at")).alias("at", "negative")))
    return (each.filter(per_cent("negative.score", 100) >= per_cent("positive.score", least))
            .select("anchor_id", (-F.col("positive.minus_id")).alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    (-F.col("negative.minus_id")).alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    F.col("negative.score").alias("negative_score")))
