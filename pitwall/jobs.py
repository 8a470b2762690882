"""Runnable jobs: each takes a session and the folder holding the landing tables
(`<root>/<table>.parquet`) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the transformations themselves
live in `pitwall.plans` and take DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import sketches
from pitwall.operators.cleaning import drop_null_keys
from pitwall.plans import (
    analytics,
    history,
    inputs,
    models,
    network,
    quality,
    refresh,
    reports,
    silver,
    standings,
    strength,
    summaries,
    timing,
)
from pitwall.plans.inputs import landing
from pitwall.session import new_work_dir
from pitwall.sources.schemas import RESULT_KEY


# Silver and gold tables -----------------------------------------------------------------
#
# Each job overwrites one table of `database` and returns it read back. Without a database it
# writes to a fresh one below the shared working folder.

def _save(rows: DataFrame, layer: str, table: str, database: str | None) -> DataFrame:
    database = database or refresh.new_layer(rows.sparkSession, layer)
    return refresh.save_table(rows, f"{database}.{table}")


def silver_race_results(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Cleaned race results: one latest landed version per (season, round, constructor,
    driver)."""
    return refresh.clean_once(spark, _with_lineage(landing(spark, root, "race_results")), "results",
                              silver.silver_results, database)


def silver_sprint_results(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Cleaned sprint results, cleaned exactly as race results are."""
    return refresh.clean_once(spark, _with_lineage(landing(spark, root, "sprint_results")), "sprints",
                              silver.silver_results, database)


def silver_race_results_legacy_key(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned race results de-duplicated on (constructor, season, driver) only."""
    return silver.silver_results(_with_lineage(landing(spark, root, "race_results")),
                                 keys=silver.LEGACY_RESULT_GRAIN)


def _with_lineage(df: DataFrame) -> DataFrame:
    """Add time_stamp and file_path from the scan; file_name is already a column of the
    landing results table."""
    return df.withColumns({"time_stamp": F.current_timestamp(),
                           "file_path": F.col("_metadata.file_path")})


def dim_races(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    return _save(inputs.dim_races(spark, root), "gold", "dim_races", database)


def dim_drivers(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    return _save(inputs.dim_drivers(spark, root), "gold", "dim_drivers", database)


def dim_constructors(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    return _save(inputs.dim_constructors(spark, root), "gold", "dim_constructors", database)


def fact_season_results(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    return _save(inputs.fact_season_results(spark, root), "gold", "fact_season_results", database)


def result_version_history(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Save every version of each result with the period in which it was current."""
    return _save(inputs.result_versions(spark, root), "silver", "result_versions", database)


def standings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's standing as it was known on the morning of each of their races."""
    return history.standings_as_of(inputs.current_race_results(spark, root), inputs.result_versions(spark, root))


# Timing ---------------------------------------------------------------------------------

def lap_times(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Save lap times, sector times and top speeds of all cars' laps."""
    return _save(timing.lap_times(landing(spark, root, "telemetry")), "silver", "lap_times", database)


def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    return timing.fastest_laps(timing.lap_times(landing(spark, root, "telemetry")))


def pace_changes(spark: SparkSession, root: str) -> DataFrame:
    """The laps at which a car's pace shifted and stayed."""
    return timing.pace_changes(timing.lap_times(landing(spark, root, "telemetry")))


def race_strategy_stints(spark: SparkSession, root: str) -> DataFrame:
    """Stints between tyre changes, with length, pace and finishing position."""
    telemetry = landing(spark, root, "telemetry")
    return timing.tyre_stints(telemetry, timing.lap_times(telemetry), inputs.current_race_results(spark, root))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Who passed whom on which lap, and whether at a tyre change."""
    return timing.overtakes(landing(spark, root, "telemetry"))


# Spot queries ---------------------------------------------------------------------------

def season_winners(spark: SparkSession, root: str, season: int = 2021) -> DataFrame:
    return reports.season_winners(inputs.fact_season_results(spark, root),
                                  inputs.dim_drivers(spark, root), season)


def results_per_season(spark: SparkSession, root: str) -> DataFrame:
    return reports.results_per_season(landing(spark, root, "race_results"))


def sprint_entries_per_driver(spark: SparkSession, root: str, season: int = 2023) -> DataFrame:
    return reports.sprint_entries_per_driver(landing(spark, root, "sprint_results"), season)


def drivers_in_region(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    return reports.drivers_in_region(inputs.dim_drivers(spark, root), region)


def constructors_in_region(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    return reports.constructors_in_region(inputs.dim_constructors(spark, root), region)


def race_by_key(spark: SparkSession, root: str, season: str = "2021",
                round_: str = "10") -> DataFrame:
    return reports.race_by_key(inputs.silver_races(spark, root), season, round_)


# Standings and points ---------------------------------------------------------------------

def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return inputs.current_race_results(spark, root), inputs.current_sprint_results(spark, root)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.driver_standings(*_current(spark, root))


def championship_corrections(spark: SparkSession, root: str) -> DataFrame:
    """How corrected results changed the drivers' championship."""
    first = [silver.current_results(landing(spark, root, t), first_landing=True)
             for t in ("race_results", "sprint_results")]
    return standings.championship_corrections(standings.driver_standings(*first), driver_standings(spark, root))


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.constructor_standings(*_current(spark, root))


def constructor_running_points(spark: SparkSession, root: str) -> DataFrame:
    return standings.constructor_running_points(*_current(spark, root))


def championship_leader_by_round(spark: SparkSession, root: str) -> DataFrame:
    return standings.championship_leader_by_round(*_current(spark, root))


def title_decided_round(spark: SparkSession, root: str) -> DataFrame:
    return standings.title_decided_round(*_current(spark, root))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    r, s = _current(spark, root)
    return standings.season_champions(standings.driver_standings(r, s),
                                      standings.constructor_standings(r, s))


def top_drivers_per_season(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return standings.top_drivers_per_season(driver_standings(spark, root), k)


def points_by_continent(spark: SparkSession, root: str) -> DataFrame:
    return standings.points_by_continent(*_current(spark, root), inputs.dim_drivers(spark, root))


def points_rollup(spark: SparkSession, root: str) -> DataFrame:
    return standings.points_rollup(*_current(spark, root))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    return standings.season_summary(*_current(spark, root))


# Race analytics ---------------------------------------------------------------------------

def circuit_finish_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.circuit_finish_rate(inputs.current_race_results(spark, root),
                                         inputs.silver_races(spark, root))


def sprint_vs_race(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sprint_vs_race(*_current(spark, root))


def grid_position_impact(spark: SparkSession, root: str) -> DataFrame:
    return analytics.grid_position_impact(inputs.current_race_results(spark, root))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_career_summary(*_current(spark, root))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return analytics.teammate_head_to_head(inputs.current_race_results(spark, root))


def race_podiums(spark: SparkSession, root: str) -> DataFrame:
    return analytics.race_podiums(inputs.current_race_results(spark, root),
                                  inputs.silver_drivers(spark, root),
                                  inputs.silver_constructors(spark, root))


def retirement_causes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.retirement_causes(inputs.current_race_results(spark, root))


def driver_age_at_first_win(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_age_at_first_win(inputs.current_race_results(spark, root),
                                             inputs.silver_drivers(spark, root))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.win_streaks(inputs.current_race_results(spark, root))


def driver_constructor_stints(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_constructor_stints(inputs.current_race_results(spark, root))


def finish_position_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.finish_position_matrix(inputs.current_race_results(spark, root))


def positions_gained_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return analytics.positions_gained_leaders(inputs.current_race_results(spark, root), k)


def grid_finish_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.grid_finish_correlation(inputs.current_race_results(spark, root))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    return analytics.constructor_reliability(inputs.current_race_results(spark, root))


def rolling_driver_form(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_driver_form(inputs.current_race_results(spark, root))


def races_per_country(spark: SparkSession, root: str) -> DataFrame:
    return analytics.races_per_country(inputs.dim_races(spark, root))


def results_star_view(spark: SparkSession, root: str) -> DataFrame:
    return analytics.results_star_view(inputs.fact_season_results(spark, root),
                                       inputs.dim_races(spark, root),
                                       inputs.dim_drivers(spark, root),
                                       inputs.dim_constructors(spark, root))


# Data quality ------------------------------------------------------------------------------

LANDING_TABLES = ("circuits", "races", "constructors", "drivers", "race_results",
                  "sprint_results")
RESULT_TABLES = ("race_results", "sprint_results")


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: landing(spark, root, n) for n in names}


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_key_report(_tables(spark, root, LANDING_TABLES))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_report(_tables(spark, root, LANDING_TABLES))


def distinct_nationalities(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_nationalities(inputs.silver_drivers(spark, root),
                                          inputs.silver_constructors(spark, root),
                                          inputs.lookup(spark, root))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, LANDING_TABLES)
    return quality.referential_integrity_report(t["race_results"], t["sprint_results"],
                                                t["drivers"], t["constructors"], t["races"],
                                                t["circuits"])


def results_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split race results into a validated and a quarantine table; return the latter, rows
    with the rules they break."""
    path = new_work_dir(spark, "validation")
    quality.write_validation(landing(spark, root, "race_results"), f"{path}/validated", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, RESULT_TABLES)
    return quality.redelivered_files(t["race_results"], t["sprint_results"])


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.result_column_profile(_tables(spark, root, RESULT_TABLES))


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_file_audit(_tables(spark, root, RESULT_TABLES))


def conflicting_result_versions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, RESULT_TABLES)
    return quality.conflicting_result_versions(t["race_results"], t["sprint_results"])


# Approximate aggregates ------------------------------------------------------------------

def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    rows = drop_null_keys(landing(spark, root, "race_results"), ["season", "driverId"])
    return sketches.approx_distinct(rows, ["season"], "driverId", "drivers_estimate")


def approx_laps_quantiles(spark: SparkSession, root: str) -> DataFrame:
    rows = drop_null_keys(landing(spark, root, "race_results"), ["season", "laps"])
    q = sketches.approx_quantiles(rows, ["season"], "laps", [0.5, 0.9], ["laps_p50", "laps_p90"])
    return q.select("season", "n", F.col("laps_p50").cast("int"), F.col("laps_p90").cast("int"))


def approx_top_constructors(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    hh = sketches.heavy_hitters(landing(spark, root, "race_results"), "constructorId", min_share)
    return hh.select(F.col("constructorId").alias("constructor_id"),
                     F.col("entries").alias("entries_estimate"), "share")


def stored_season_sketches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Drivers and median laps over every span of seasons, from summaries of the landed files kept
    below `store` (by default a fresh folder). Files that have a summary there aren't read again."""
    store = store or new_work_dir(spark, "season-summaries")
    summaries.save_summaries(landing(spark, root, "race_results"), store)
    return summaries.season_spans(spark, store)


# Graphs and models ----------------------------------------------------------------------

def driver_strength_rank(spark: SparkSession, root: str) -> DataFrame:
    return network.driver_strength_rank(inputs.current_race_results(spark, root))


def driver_pair_strength(spark: SparkSession, root: str) -> DataFrame:
    """The strength of every driver and every constructor, fitted together."""
    return strength.driver_pair_strength(inputs.current_race_results(spark, root))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    # Versions of one result name the same driver and constructor: all of them may take part.
    return network.teammate_components(*[drop_null_keys(landing(spark, root, t), RESULT_KEY).withColumnsRenamed(silver.RESULT_RENAMES)
                                         for t in ("race_results", "sprint_results")])


def podium_probability_model(spark: SparkSession, root: str,
                             model_path: str | None = None) -> DataFrame:
    path = model_path or new_work_dir(spark, "podium-model")
    return models.podium_probability_model(inputs.current_race_results(spark, root), path)


def retirement_risk_model(spark: SparkSession, root: str,
                          model_path: str | None = None) -> DataFrame:
    path = model_path or new_work_dir(spark, "retirement-model")
    return models.retirement_risk_model(inputs.current_race_results(spark, root),
                                        inputs.silver_races(spark, root), path)


# Table maintenance ------------------------------------------------------------------------

def export_fact_by_season(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the fact table split by season below `out_dir` (a fresh folder in the shared
    working folder by default) and return the rows read back from the export."""
    out = out_dir or new_work_dir(spark, "fact-by-season")
    refresh.export_by_season(inputs.fact_season_results(spark, root), out)
    return refresh.read_export(spark, out)


def nationality_region_lookup(spark: SparkSession, root: str, database: str | None = None
                              ) -> DataFrame:
    """Rebuild the gold lookup table from the nationality_region pairs and return it. The
    table lives in `database` (by default a fresh one stored in the shared folder)."""
    if database is None:
        database = f"pitwall_lookup_{uuid.uuid4().hex[:12]}"
        location = new_work_dir(spark, "lookup-db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return refresh.rebuild_lookup(spark, f"{database}.nationality_region",
                                  landing(spark, root, "nationality_region"))


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per silver table: landing rows with a NULL key part, and whole-row duplicate groups
    before and after cleaning (after is 0 when the de-duplication held)."""
    cleaners = {
        "circuits": (silver.silver_circuits, ["circuitId"]),
        "races": (silver.silver_races, ["season", "round"]),
        "constructors": (silver.silver_constructors, ["constructorId"]),
        "drivers": (silver.silver_drivers, ["driverId"]),
        "race_results": (silver.silver_results, list(silver.RESULT_GRAIN)),
        "sprint_results": (silver.silver_results, list(silver.RESULT_GRAIN)),
    }
    frames = []
    for name, (clean, keys) in cleaners.items():
        raw = landing(spark, root, name)
        frames.append(silver.cleaning_report(name, raw, clean(raw), keys))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
