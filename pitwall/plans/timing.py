"""Lap times, fastest laps and tyre stints from the messages that cars send.

A car reports the end of each sector. Messages may arrive late, twice or never; a sector ends
at the earliest time reported for it, so repeated deliveries change nothing. Everything is
aggregated to one row per driver and lap before laps are compared with one another, so a
window never holds more than the laps of one car in one race.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import digits_only

CAR = ["season", "round", "driver_id"]


def _messages(telemetry: DataFrame) -> DataFrame:
    """Messages that name their race, driver, lap and time."""
    return (telemetry.withColumnRenamed("driverId", "driver_id")
            .dropna(subset=[*CAR, "lap", "sentAt"]).withColumn("at", F.unix_micros("sentAt")))


def lap_times(telemetry: DataFrame) -> DataFrame:
    """One row per race, driver and lap from 1: lap and sector times in seconds and top speed.
    A time whose start or end was not reported is NULL."""
    speed = F.when(~F.isnan("speed") & (F.col("speed") >= 0), F.col("speed"))
    laps = (_messages(telemetry).filter(F.col("sector").isin(1, 2, 3) & (F.col("lap") >= 0))
            .groupBy(*CAR, "lap")
            .agg(*[F.min(F.when(F.col("sector") == s, F.col("at"))).alias(f"end_{s}") for s in (1, 2, 3)],
                 F.max(speed).alias("top_speed")))
    before = Window.partitionBy(*CAR).orderBy("lap")
    start = F.when(F.lag("lap").over(before) == F.col("lap") - 1, F.lag("end_3").over(before))

    def seconds(first: str, last: str) -> Column:
        return (F.col(last) - F.col(first)) / 1e6

    return (laps.withColumn("start", start).filter(F.col("lap") >= 1)
            .select(*CAR, "lap", seconds("start", "end_3").alias("lap_time"),
                    seconds("start", "end_1").alias("sector_1"), seconds("end_1", "end_2").alias("sector_2"),
                    seconds("end_2", "end_3").alias("sector_3"), "top_speed"))


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each driver's fastest lap of a race, the earliest on ties, ranked within the race."""
    best = (laps.filter(F.col("lap_time") > 0).groupBy(*CAR)
            .agg(F.min(F.struct("lap_time", "lap")).alias("best")))
    by_time = Window.partitionBy("season", "round").orderBy("best.lap_time")
    return best.select(*CAR, F.col("best.lap_time").alias("fastest_lap_time"),
                       F.col("best.lap").alias("fastest_lap"), F.rank().over(by_time).alias("rank"))


def _fitted_tyres(telemetry: DataFrame) -> DataFrame:
    """The tyre of every driver's laps and the number of the stint they belong to; `new` is 1 on
    the first lap of a stint. A lap's tyre is the one reported last. Laps without a report are
    skipped and end no stint."""
    last_report = F.min(F.struct((-F.col("at")).alias("age"), "tyre"))
    fitted = (_messages(telemetry).filter(F.col("tyre").isNotNull() & (F.col("lap") >= 1))
              .groupBy(*CAR, "lap").agg(last_report["tyre"].alias("tyre")))
    in_order = Window.partitionBy(*CAR).orderBy("lap")
    changed = F.lag("tyre").over(in_order).eqNullSafe(F.col("tyre"))
    return (fitted.withColumn("new", (~changed).cast("int"))
            .withColumn("stint", F.sum("new").over(in_order).cast("int")))


def tyre_stints(telemetry: DataFrame, laps: DataFrame, results: DataFrame) -> DataFrame:
    """Runs of laps on one tyre, with their mean lap time and where the driver finished.

    results: current race results.
    """
    stints = (_fitted_tyres(telemetry).join(laps.select(*CAR, "lap", "lap_time"), [*CAR, "lap"], "left")
              .groupBy(*CAR, "stint", "tyre")
              .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                   F.count(F.lit(1)).alias("laps"), F.avg("lap_time").alias("mean_lap_time")))
    finishes = (results.filter(digits_only("finish_position_text")).groupBy(*CAR)
                .agg(F.min("finish_position").alias("finish_position")))
    return stints.join(finishes, CAR, "left").select(
        *CAR, "stint", "tyre", "first_lap", "last_lap", "laps", "mean_lap_time", "finish_position")


def overtakes(telemetry: DataFrame) -> DataFrame:
    """Who passed whom on which lap: the driver ended the lap before it behind the other and this
    one ahead. `at_stop` tells whether the other changed tyres on this lap or the next, so the
    place may have been lost in the pits.

    Only cars on the same lap of the same race meet in the join, a starting grid at most. A lap
    without a time is not bridged, and level times are no pass.
    """
    ends = (_messages(telemetry).filter((F.col("sector") == 3) & (F.col("lap") >= 1))
            .groupBy(*CAR, "lap").agg(F.min("at").alias("end")))
    in_order = Window.partitionBy(*CAR).orderBy("lap")
    moves = (ends.withColumn("start", F.when(F.lag("lap").over(in_order) == F.col("lap") - 1,
                                             F.lag("end").over(in_order)))
             .filter(F.col("start").isNotNull()))
    lap = ["season", "round", "lap"]
    passed = moves.select(*lap, F.col("driver_id").alias("passed_driver_id"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"))
    stops = (_fitted_tyres(telemetry).filter((F.col("new") == 1) & (F.col("stint") > 1))
             .select("season", "round", F.col("driver_id").alias("passed_driver_id"),
                     F.explode(F.array(F.col("lap") - 1, F.col("lap"))).alias("lap"), F.lit(True).alias("stopped"))
             .distinct())
    return (moves.join(passed, lap).filter((F.col("start") > F.col("other_start")) & (F.col("end") < F.col("other_end")))
            .join(stops, [*lap, "passed_driver_id"], "left")
            .select(*lap, "driver_id", "passed_driver_id", F.coalesce("stopped", F.lit(False)).alias("at_stop")))


def cut_stretches(times: list[float], least: int = 3, price: float = 3.0) -> list[int]:
    """Where to cut lap times into stretches of `least` laps or more, so that the squared
    differences from each stretch's mean, plus `price` for every stretch, are smallest. Of equal
    choices the one with fewer stretches wins, then the one with earlier cuts."""
    n = len(times)
    first = times[0] if times else 0.0
    sums, squares = [0.0], [0.0]
    for t in times:  # differences from one lap keep the sums small and so exact
        sums.append(sums[-1] + (t - first))
        squares.append(squares[-1] + (t - first) ** 2)
    # Best way to cut the laps from i on: cost, stretches, cuts.
    best: list[tuple | None] = [None] * n + [(0.0, 0, ())]
    for i in range(n - least, -1, -1):
        ways = []
        for j in range(i + least, n + 1):
            if best[j] is not None:
                cost, stretches, cuts = best[j]
                spread = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
                ways.append((round(cost + spread + price, 9), stretches + 1, ((j,) if j < n else ()) + cuts))
        best[i] = min(ways, default=None)
    return list(best[0][2]) if best[0] else []


def pace_changes(laps: DataFrame, tolerance: float = 0.07) -> DataFrame:
    """The laps at which a car's pace shifted and stayed, with its mean lap time before and after.
    Laps that differ by more than `tolerance` from the car's median, such as those with a stop,
    are left out. A group is one car's laps in one race."""
    timed = laps.filter(F.col("lap_time") > 0).select(*CAR, "lap", "lap_time")

    def changes(car: pd.DataFrame) -> pd.DataFrame:
        median = car["lap_time"].median()
        usual = car[(car["lap_time"] - median).abs() <= tolerance * median].sort_values("lap")
        times = usual["lap_time"].to_numpy()
        cuts = cut_stretches(times.tolist())
        means = [part.mean() for part in np.split(times, cuts)] if cuts else []
        found = usual.iloc[cuts][[*CAR, "lap"]]
        return found.assign(pace_before=means[:-1], pace_after=means[1:])

    return timed.groupBy(*CAR).applyInPandas(
        changes, "season int, round int, driver_id string, lap int, pace_before double, pace_after double")


# Lap times in DuckDB SQL over the landing table: each end of a sector is looked up by itself.
LAP_TIMES_SQL = """
WITH m AS (SELECT season, round, driverId AS driver_id, lap, sector, epoch_us(sentAt) AS t, speed
           FROM telemetry WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL
             AND lap IS NOT NULL AND sentAt IS NOT NULL AND sector IN (1, 2, 3)),
e AS (SELECT season, round, driver_id, lap, sector, min(t) AS t FROM m GROUP BY ALL),
l AS (SELECT season, round, driver_id, lap,
             max(speed) FILTER (speed >= 0 AND NOT isnan(speed)) AS top_speed
      FROM m WHERE lap >= 1 GROUP BY ALL)
SELECT l.season, l.round, l.driver_id, l.lap, (c.t - s.t) / 1e6 AS lap_time,
       (a.t - s.t) / 1e6 AS sector_1, (b.t - a.t) / 1e6 AS sector_2, (c.t - b.t) / 1e6 AS sector_3,
       l.top_speed
FROM l
LEFT JOIN e s ON (s.season, s.round, s.driver_id, s.lap, s.sector) = (l.season, l.round, l.driver_id, l.lap - 1, 3)
LEFT JOIN e a ON (a.season, a.round, a.driver_id, a.lap, a.sector) = (l.season, l.round, l.driver_id, l.lap, 1)
LEFT JOIN e b ON (b.season, b.round, b.driver_id, b.lap, b.sector) = (l.season, l.round, l.driver_id, l.lap, 2)
LEFT JOIN e c ON (c.season, c.round, c.driver_id, c.lap, c.sector) = (l.season, l.round, l.driver_id, l.lap, 3)"""

FASTEST_LAPS_SQL = f"""
SELECT season, round, driver_id, min(lap_time) AS fastest_lap_time, arg_min(lap, (lap_time, lap)) AS fastest_lap,
       rank() OVER (PARTITION BY season, round ORDER BY min(lap_time)) AS rank
FROM ({LAP_TIMES_SQL}) WHERE lap_time > 0 GROUP BY season, round, driver_id"""

OVERTAKES_SQL = """
WITH m AS (SELECT season, round, driverId AS driver_id, lap, sector, tyre, epoch_us(sentAt) AS t
           FROM telemetry WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL
             AND lap >= 1 AND sentAt IS NOT NULL),
e AS (SELECT season, round, driver_id, lap, min(t) AS t FROM m WHERE sector = 3 GROUP BY ALL),
tyres AS (SELECT season, round, driver_id, lap, first(tyre ORDER BY t DESC, tyre) AS tyre
          FROM m WHERE tyre IS NOT NULL GROUP BY ALL),
changes AS (SELECT * FROM (SELECT *, lag(tyre) OVER (PARTITION BY season, round, driver_id ORDER BY lap) AS old
                           FROM tyres) WHERE old <> tyre)
SELECT a.season, a.round, a.lap, a.driver_id, b.driver_id AS passed_driver_id,
       EXISTS (SELECT 1 FROM changes c WHERE (c.season, c.round, c.driver_id) = (b.season, b.round, b.driver_id)
                 AND c.lap IN (b.lap, b.lap + 1)) AS at_stop
FROM e a
JOIN e b ON (a.season, a.round, a.lap) = (b.season, b.round, b.lap) AND a.t < b.t
JOIN e a0 ON (a0.season, a0.round, a0.driver_id, a0.lap) = (a.season, a.round, a.driver_id, a.lap - 1)
JOIN e b0 ON (b0.season, b0.round, b0.driver_id, b0.lap) = (b.season, b.round, b.driver_id, b.lap - 1) AND a0.t > b0.t"""
