"""Document quality by co-training two classifiers on separate views.

One classifier sees the text, the other only the page's metadata. In each round each of them
labels the unlabelled documents it is sure about, and the other learns from these labels.
Both are then calibrated on labelled documents that neither has seen, and their evidence is
added up to score every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.logistic import Logistic, fit, probability
from pitwall.llm.text import free_name

BUCKETS = 32  # of hashed metadata values
METADATA = {"lang": "string", "source": "string", "n_chars": "double"}


def text_view(text: Column) -> list[Column]:
    """Features of the whole text: length, letter case, symbols, digits, repetition."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    part = lambda pattern: F.regexp_count(text, F.lit(pattern)) / length
    return [F.log1p(F.length(text)), part(r"\p{Lu}"), part(r"[^\p{L}\p{N}\s]"), part(r"\p{N}"),
            F.size(F.array_distinct(words)) / F.size(words),
            F.size(F.array_distinct(lines)) / F.size(lines), F.size(words) / length]


def metadata_view(docs: DataFrame) -> list[Column]:
    """Features of the columns in METADATA; one that is missing or null counts as empty."""
    have = {n: F.col(n) if n in docs.columns else F.lit(None) for n in METADATA}
    names = [F.pmod(F.xxhash64(F.lit(n), F.coalesce(have[n].cast("string"), F.lit(""))), F.lit(BUCKETS))
             for n in ("lang", "source")]
    return [F.log1p(F.greatest(F.coalesce(have["n_chars"].cast("double"), F.lit(0.0)), F.lit(0.0)))] + [
        (name == i).cast("double") for name in names for i in range(BUCKETS)]


def co_train(views: list[np.ndarray], y: np.ndarray, rounds: int = 3,
             sure: float = 0.98) -> list[Logistic]:
    """One calibrated model for each view. y: 1, 0, or NaN where there is no label; both
    labels must occur.

    A fifth of the labelled rows is held back for calibration. Each round, each view's model
    passes the labels it gives with a probability of `sure` or more to the other view.
    """
    labelled = np.flatnonzero(~np.isnan(y))
    held, seen = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    if len(set(y[held])) < 2 or len(set(y[seen])) < 2:  # too few labels to hold any back
        held = seen = labelled
    free = np.flatnonzero(np.isnan(y))
    given = [(seen, y[seen])] * 2
    for _ in range(rounds):
        models = [fit(v[rows], labels) for v, (rows, labels) in zip(views, given)]
        found = []
        for view, model in zip(views, models):
            p = probability(model.log_odds(view[free]))
            confident = np.maximum(p, 1 - p) >= sure
            found.append((free[confident], (p[confident] > 0.5).astype(float)))
        given = [(np.concatenate([seen, rows]), np.concatenate([y[seen], labels]))
                 for rows, labels in reversed(found)]
    calibrated = []
    for view, (rows, labels) in zip(views, given):
        model = fit(view[rows], labels)
        scale = fit(model.log_odds(view[held])[:, None], y[held])
        calibrated.append(Logistic(scale.bias + scale.weights[0] * model.bias,
                                   scale.weights[0] * model.weights))
    return calibrated


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = 10_000, score_col: str = "score") -> DataFrame:
    """`docs` with the probability that each document is good in a new column `score_col`.

    labels: `id_col`, `label_col` (1 good, 0 bad; other values and null are left out). The
    models are fitted on at most `sample_rows` labelled and as many unlabelled documents,
    drawn by a hash of their ids; every document is scored on its whole text. Null texts
    count as empty. Without labels of both kinds nothing can be learned and every document
    gets the only label's value, or 1.
    """
    drawn = F.xxhash64("id", F.lit(7))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")) \
        .filter(F.col("label").isin(0.0, 1.0)).dropDuplicates(["id"])
    ids = docs.select(F.col(id_col).alias("id"))
    sample = (ids.join(known, "id").orderBy(drawn).limit(sample_rows).unionByName(
        ids.join(known, "id", "left_anti").orderBy(drawn).limit(sample_rows)
        .withColumn("label", F.lit(None).cast("double"))))
    views = [text_view(F.col(text_col)), metadata_view(docs)]
    label = free_name(docs, "label")
    rows = (docs.join(F.broadcast(sample.select(F.col("id").alias(id_col), F.col("label").alias(label))), id_col)
            .select(F.col(id_col).alias("id"), F.col(label).alias("label"), *[F.array(*v).alias(n) for n, v in zip("ab", views)])
            .orderBy(F.xxhash64("id"), "id").collect())  # 2 x sample_rows rows at most
    y = np.array([np.nan if r["label"] is None else r["label"] for r in rows])
    kinds = set(y[~np.isnan(y)])
    if len(kinds) < 2:
        return docs.withColumn(score_col, F.lit(float(next(iter(kinds), 1.0))))
    models = co_train([np.array([r[n] for r in rows], dtype=float) for n in "ab"], y)
    # Each view's log-odds hold the prior; their sum would count it twice.
    good = np.nanmean(y)
    total = sum((m.log_odds_of(v) for m, v in zip(models, views)), F.lit(-float(np.log(good / (1 - good)))))
    return docs.withColumn(score_col, 1 / (1 + F.exp(-total)))


def drop_bad(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """`docs` whose score is at least `least`; columns unchanged, whatever their names."""
    score = free_name(docs, "score")
    return score_quality(docs, labels, score_col=score, **options).filter(F.col(score) >= least).drop(score)
