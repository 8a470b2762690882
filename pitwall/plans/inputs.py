"""Loading the landing tables kept as Parquet under one root folder, and the cleaned
inputs most reports start from.

The landing tables hold the same rows the landing files carry, so jobs that only need
cleaned results read them directly; Catalyst then prunes columns and pushes the NULL-key
filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import gold, history, silver
from pitwall.sources.files import read_table_file


def landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table: circuits, races, constructors, drivers, race_results,
    sprint_results or nationality_region."""
    return read_table_file(spark, root, name)


def current_race_results(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of every race result with a complete key."""
    return silver.current_results(landing(spark, root, "race_results"))


def current_sprint_results(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of every sprint result with a complete key."""
    return silver.current_results(landing(spark, root, "sprint_results"))


def silver_circuits(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_circuits(landing(spark, root, "circuits"))


def silver_races(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_races(landing(spark, root, "races"))


def silver_constructors(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_constructors(landing(spark, root, "constructors"))


def silver_drivers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_drivers(landing(spark, root, "drivers"))


def lookup(spark: SparkSession, root: str) -> DataFrame:
    return gold.nationality_region(landing(spark, root, "nationality_region"))


def dim_races(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_races(silver_races(spark, root), silver_circuits(spark, root))


def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_drivers(silver_drivers(spark, root), lookup(spark, root))


def dim_constructors(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_constructors(silver_constructors(spark, root), lookup(spark, root))


def fact_season_results(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_season_results(current_race_results(spark, root),
                                    current_sprint_results(spark, root))


def result_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each race and sprint result with the period in which it was current."""
    return history.result_versions(landing(spark, root, "race_results"), landing(spark, root, "sprint_results"))
