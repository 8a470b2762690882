"""Spot queries over the bronze and gold tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.quality import count_by
from pitwall.operators.star import maybe_broadcast
from pitwall.plans.gold import DIM_CONSTRUCTORS_SQL, DIM_DRIVERS_SQL, FACT_SEASON_RESULTS_SQL
from pitwall.plans.silver import SILVER_RACES_SQL, with_sql


def season_winners(fact: DataFrame, drivers: DataFrame, season: int = 2021) -> DataFrame:
    """One row per win (race or sprint) in `season`, with the winner's full name.
    Wins whose driver is not in the dimension are left out; repeats are kept."""
    wins = fact.filter((F.col("season") == F.lit(season)) & (F.col("is_win") == F.lit(True)))
    names = drivers.select("driver_id", "driver_name")
    return (wins.join(maybe_broadcast(names), "driver_id", "inner")
            .select("driver_name", "session_type", "season", "is_win"))


def results_per_season(bronze_results: DataFrame) -> DataFrame:
    """Raw result rows per season, NULL season as its own group."""
    return count_by(bronze_results.select("season"), ["season"], "results")


def sprint_entries_per_driver(bronze_sprints: DataFrame, season: int = 2023) -> DataFrame:
    """Raw sprint rows per driver id for one season; NULL driver id is one group."""
    rows = bronze_sprints.filter(F.col("season") == F.lit(season)).select("driverId")
    return count_by(rows, ["driverId"], "entries")


def drivers_in_region(dim_drivers: DataFrame, region: str = "Europe") -> DataFrame:
    return dim_drivers.filter(F.col("nationality_region") == F.lit(region))


def constructors_in_region(dim_constructors: DataFrame, region: str = "Europe") -> DataFrame:
    return dim_constructors.filter(F.col("nationality_region") == F.lit(region))


_INTEGER_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def parse_int_text(text: str, what: str) -> int:
    """Convert decimal text to an int, raising ValueError on anything else."""
    if not isinstance(text, str) or not _INTEGER_TEXT.match(text):
        raise ValueError(f"{what} must be a decimal integer, got {text!r}")
    value = int(text)
    if not -(2 ** 31) <= value < 2 ** 31:
        raise ValueError(f"{what} {text!r} is out of the integer range")
    return value


def race_by_key(silver_races: DataFrame, season: str, round_: str) -> DataFrame:
    """The silver race with the given season and round, both given as text."""
    s = parse_int_text(season, "season")
    r = parse_int_text(round_, "round")
    return (silver_races.filter((F.col("season") == F.lit(s)) & (F.col("round") == F.lit(r)))
            .select("season", "round", "race_name", "race_date", "circuit_id"))


# Equivalent DuckDB SQL over the landing tables registered as views under their names.

def season_winners_sql(season: int = 2021) -> str:
    return with_sql(f"""
SELECT d.driver_name, f.session_type, f.season, f.is_win
FROM f JOIN d ON f.driver_id = d.driver_id
WHERE f.season = {int(season)} AND f.is_win""", f=f"SELECT * FROM ({FACT_SEASON_RESULTS_SQL})",
                    d=DIM_DRIVERS_SQL)


RESULTS_PER_SEASON_SQL = "SELECT season, count(*) AS results FROM race_results GROUP BY season"


def sprint_entries_per_driver_sql(season: int = 2023) -> str:
    return (f"SELECT driverId, count(*) AS entries FROM sprint_results "
            f"WHERE season = {int(season)} GROUP BY driverId")


def drivers_in_region_sql(region: str = "Europe") -> str:
    return f"SELECT * FROM ({DIM_DRIVERS_SQL}) WHERE nationality_region = '{region}'"


def constructors_in_region_sql(region: str = "Europe") -> str:
    return f"SELECT * FROM ({DIM_CONSTRUCTORS_SQL}) WHERE nationality_region = '{region}'"


def race_by_key_sql(season: int = 2021, round_: int = 10) -> str:
    return (f"SELECT season, round, race_name, race_date, circuit_id FROM ({SILVER_RACES_SQL}) "
            f"WHERE season = {int(season)} AND round = {int(round_)}")
