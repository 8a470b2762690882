"""Outcome models trained on past seasons and scored on later ones.

Features use only what is known before a race: grid slot, season, round, and the driver's
and constructor's record in earlier seasons (cumulative rates up to the previous season,
computed with windows over one row per driver-season and constructor-season). Training and
scoring are pyspark.ml pipelines, so both run distributed; the trained model is saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.star import maybe_broadcast
from pitwall.session import new_work_dir, shared_dir

TRAIN_LAST_SEASON = 2015
SCORE_SEASONS = (2016, 2025)


def _saved(rows: DataFrame) -> DataFrame:
    """The rows, written once: every feature reads them, and each would clean the results again."""
    path = new_work_dir(rows.sparkSession, "model-rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _prior_rate(df: DataFrame, entity: str, label: str, prefix: str) -> DataFrame:
    """Per entity and season: label rate and starts over all earlier seasons."""
    per_season = df.groupBy(entity, "season").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_k"))
    w = (Window.partitionBy(entity).orderBy("season")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior_n = F.coalesce(F.sum("_n").over(w), F.lit(0))
    prior_k = F.coalesce(F.sum("_k").over(w), F.lit(0.0))
    return per_season.select(
        entity, "season",
        prior_n.cast("double").alias(f"{prefix}_prior_starts"),
        # Smoothed towards a neutral 0 with one pseudo-start, so a newcomer is defined.
        (prior_k / (prior_n + F.lit(1.0))).alias(f"{prefix}_prior_rate"))


def _features(rows: DataFrame, label: str, extra: list[Column] | None = None) -> DataFrame:
    d = _prior_rate(rows, "driver_id", label, "driver")
    c = _prior_rate(rows, "constructor_id", label, "team")
    grid = F.coalesce(F.col("grid").cast("double"), F.lit(0.0))
    out = (rows.join(d, ["driver_id", "season"], "left")
           .join(c, ["constructor_id", "season"], "left")
           .withColumns({
               "f_grid": grid,
               "f_grid_missing": F.col("grid").isNull().cast("double"),
               "f_inv_grid": F.when(grid > 0, F.lit(1.0) / grid).otherwise(0.0),
               "f_pitlane": (grid <= 0).cast("double"),
               "f_log_grid": F.log1p(F.greatest(grid, F.lit(0.0))),
               "f_round": F.col("round").cast("double"),
           }))
    if extra:
        out = out.select("*", *extra)
    return out


def _fit_and_score(rows: DataFrame, label: str, feature_cols: list[str], model_path: str,
                   out_col: str) -> DataFrame:
    # Features are written once (reliable checkpoint) and read by both training and
    # scoring, instead of recomputing the cleaning and the prior-season windows twice.
    shared_dir(rows.sparkSession)
    rows = rows.select(*{c: None for c in
                         ["season", "round", "constructor_id", "driver_id", label, *feature_cols]}) \
        .checkpoint(eager=True)
    train = rows.filter(F.col("season") <= TRAIN_LAST_SEASON)
    score = rows.filter(F.col("season").between(*SCORE_SEASONS))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features",
                                handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="_label", maxIter=10_000, tol=1e-6,
                            regParam=1e-4, probabilityCol="_prob")
    model = Pipeline(stages=[assembler, lr]).fit(train.withColumn("_label", F.col(label).cast("double")))
    if model.stages[-1].summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError("the fit did not converge")
    model.write().overwrite().save(model_path)
    loaded = PipelineModel.load(model_path)
    scored = loaded.transform(score)
    return scored.withColumn(out_col, vector_to_array("_prob")[1])


def podium_probability_model(results: DataFrame, model_path: str) -> DataFrame:
    """Probability of a podium finish for each result of seasons 2016-2025."""
    rows = results.filter(F.col("grid").isNotNull()).select(
        "season", "round", "constructor_id", "driver_id", "grid",
        F.coalesce(F.col("finish_position_text").isin("1", "2", "3"), F.lit(False)).alias("is_podium"))
    feats = _features(_saved(rows), "is_podium").na.fill(0.0, ["driver_prior_rate", "driver_prior_starts",
                                                      "team_prior_rate", "team_prior_starts"])
    cols = ["f_grid", "f_inv_grid", "f_pitlane", "f_log_grid", "f_round", "driver_prior_rate",
            "driver_prior_starts", "team_prior_rate", "team_prior_starts"]
    scored = _fit_and_score(feats, "is_podium", cols, model_path, "podium_probability")
    return scored.select("season", "round", "constructor_id", "driver_id", "podium_probability",
                         "is_podium")


def retirement_risk_model(results: DataFrame, races: DataFrame, model_path: str) -> DataFrame:
    """Risk of retiring for each result of seasons 2016-2025, using the circuit's record in
    earlier seasons as well."""
    rows = results.select(
        "season", "round", "constructor_id", "driver_id", "grid",
        F.coalesce(F.col("finish_position_text") == "R", F.lit(False)).alias("retired"))
    calendar = races.filter(F.col("season").isNotNull()).select("season", "round", "circuit_id")
    rows = _saved(rows.join(maybe_broadcast(calendar), ["season", "round"], "left")
                  .withColumn("circuit_id", F.coalesce("circuit_id", F.lit(""))))
    circ = _prior_rate(rows, "circuit_id", "retired", "circuit")
    # The era rate is the retirement rate of the previous season, moved one season on.
    prior_era = rows.groupBy("season").agg(
        F.avg(F.col("retired").cast("double")).alias("era_prior_rate")) \
        .withColumn("season", F.col("season") + 1)
    feats = (_features(rows, "retired")
             .join(circ, ["circuit_id", "season"], "left")
             .join(maybe_broadcast(prior_era), "season", "left")
             .na.fill(0.0, ["driver_prior_rate", "driver_prior_starts", "team_prior_rate",
                            "team_prior_starts", "circuit_prior_rate", "circuit_prior_starts",
                            "era_prior_rate"]))
    cols = ["f_grid", "f_grid_missing", "f_inv_grid", "f_pitlane", "f_log_grid", "f_round",
            "driver_prior_rate", "driver_prior_starts", "team_prior_rate", "team_prior_starts",
            "circuit_prior_rate",
            "circuit_prior_starts", "era_prior_rate"]
    scored = _fit_and_score(feats, "retired", cols, model_path, "retirement_risk")
    return scored.select("season", "round", "constructor_id", "driver_id", "retirement_risk",
                         "retired")
