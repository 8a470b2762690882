"""Every version of each result with the period in which it was current, and what was known
at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.cleaning import dedup_by_key, drop_null_keys
from pitwall.plans.silver import CURRENT_RACE_RESULTS_SQL, result_survivor_order, with_sql
from pitwall.sources.schemas import RESULT_FIELDS, RESULT_KEY


def result_versions(races: DataFrame, sprints: DataFrame) -> DataFrame:
    """One row per version of a race or sprint result, valid from `valid_from` until
    `valid_to` (NULL: still current). A resend that changes no landing field starts none.

    Rows that landed together are reduced to the one that cleaning would keep before the
    deliveries of a result are compared. All of that happens where the rows of a result were
    brought together, in one shuffle.
    """
    key = ["session_type", *RESULT_KEY]
    columns = [*RESULT_FIELDS, "file_name", "landed_at"]
    landed = (races.select(F.lit("RACES").alias("session_type"), *columns)
              .unionByName(sprints.select(F.lit("SPRINTS").alias("session_type"), *columns)))
    deliveries = dedup_by_key(drop_null_keys(landed, RESULT_KEY).repartition(*key), [*key, "landed_at"], result_survivor_order())
    in_time = Window.partitionBy(*key).orderBy("landed_at")
    content = F.struct(*RESULT_FIELDS)
    return (deliveries.withColumn("same", F.lag(content).over(in_time).eqNullSafe(content))
            .filter(~F.col("same"))
            .select("session_type", "season", "round", F.col("constructorId").alias("constructor_id"),
                    F.col("driverId").alias("driver_id"), F.row_number().over(in_time).alias("version"),
                    "points", F.col("position").alias("finish_position"),
                    F.col("positionText").alias("finish_position_text"), "status",
                    F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to")))


def standings_as_of(results: DataFrame, versions: DataFrame) -> DataFrame:
    """Each driver's standing as it was known on the morning (UTC) of every race they have a
    result in. results: current race results. versions: see `result_versions`.

    A version adds to its driver's totals when it lands and takes that back when another one
    replaces it. The totals known at a time are the sum of all such changes up to it: one pass
    over a driver's changes in order of time answers all of their races.
    """
    race = F.col("session_type") == "RACES"
    points = F.coalesce(F.nanvl(F.col("points").cast("double"), F.lit(0.0)), F.lit(0.0))
    gains = {"points": points, "wins": (race & (F.col("finish_position_text") == "1")).cast("long"), "races": race.cast("long")}

    def change(time: str, sign: int) -> Column:
        return F.struct(F.col(time).alias("as_of"), *[(F.coalesce(g, F.lit(0)) * sign).alias(k) for k, g in gains.items()])

    # Both changes of a version come from one pass, so the versions are sorted once.
    changed = (versions.select("driver_id", "season", F.inline(F.array(change("valid_from", 1), change("valid_to", -1))))
               .filter(F.col("as_of").isNotNull())
               .groupBy("driver_id", "season", "as_of").agg(*[F.sum(k).alias(k) for k in gains]))
    morning = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400)
    asked = (results.filter(F.col("date").isNotNull())
             .select("season", "round", "constructor_id", "driver_id", morning.alias("as_of"), F.lit(True).alias("asked")))

    def so_far(column: str, *keys: str) -> Column:
        # What landed at the very moment is known: changes come before questions.
        before = (Window.partitionBy("driver_id", *keys).orderBy("as_of", F.col("asked").asc_nulls_first())
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    return (asked.unionByName(changed, allowMissingColumns=True)
            .withColumn("career_points", so_far("points"))
            .withColumns({k: so_far(k, "season") for k in gains}).filter("asked")
            .select("season", "round", "constructor_id", "driver_id", "as_of", F.col("points").cast("double").alias("points"),
                    "wins", "races", F.col("career_points").cast("double").alias("career_points")))


# The same in DuckDB SQL over the landing tables.
_FIELDS = ", ".join(RESULT_FIELDS)
RESULT_VERSIONS_SQL = f"""
WITH landed AS (SELECT 'RACES' AS session_type, {_FIELDS}, file_name, landed_at FROM race_results
                UNION ALL SELECT 'SPRINTS', {_FIELDS}, file_name, landed_at FROM sprint_results),
deliveries AS (SELECT *, row({_FIELDS}) AS content FROM landed
               WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL AND driverId IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY session_type, {", ".join(RESULT_KEY)}, landed_at
                                          ORDER BY file_name DESC, {", ".join(f"{c} ASC NULLS LAST" for c in RESULT_FIELDS)}) = 1),
changed AS (SELECT * FROM deliveries
            WINDOW w AS (PARTITION BY session_type, {", ".join(RESULT_KEY)} ORDER BY landed_at)
            QUALIFY lag(landed_at) OVER w IS NULL OR lag(content) OVER w IS DISTINCT FROM content)
SELECT session_type, season, round, constructorId AS constructor_id, driverId AS driver_id,
       CAST(row_number() OVER w AS INTEGER) AS version, points, position AS finish_position,
       positionText AS finish_position_text, status, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY session_type, {", ".join(RESULT_KEY)} ORDER BY landed_at)"""

STANDINGS_AS_OF_SQL = with_sql("""
SELECT r.season, r.round, r.constructor_id, r.driver_id, r.as_of,
       coalesce(sum(v.points) FILTER (v.season = r.season AND NOT isnan(v.points)), 0)::DOUBLE AS points,
       count(*) FILTER (v.season = r.season AND session_type = 'RACES' AND v.finish_position_text = '1') AS wins,
       count(*) FILTER (v.season = r.season AND session_type = 'RACES') AS races,
       coalesce(sum(v.points) FILTER (NOT isnan(v.points)), 0)::DOUBLE AS career_points
FROM (SELECT *, CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC' AS as_of FROM results WHERE date IS NOT NULL) r
LEFT JOIN (SELECT * REPLACE (CAST(points AS DOUBLE) AS points) FROM versions) v
  ON v.driver_id = r.driver_id AND v.valid_from <= r.as_of AND (v.valid_to IS NULL OR v.valid_to > r.as_of)
GROUP BY ALL""", results=CURRENT_RACE_RESULTS_SQL, versions=RESULT_VERSIONS_SQL)
