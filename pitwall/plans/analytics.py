"""Race analytics over current results: strategy, grid, careers, streaks and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import digits_only, points_or_zero
from pitwall.operators.star import maybe_broadcast
from pitwall.operators.ordering import position_in_group
from pitwall.plans.gold import (
    DIM_CONSTRUCTORS_SQL,
    DIM_DRIVERS_SQL,
    DIM_RACES_SQL,
    FACT_COLUMNS,
    FACT_SEASON_RESULTS_SQL,
)
from pitwall.plans.silver import (
    CURRENT_RACE_RESULTS_SQL,
    CURRENT_SPRINT_RESULTS_SQL,
    SILVER_CONSTRUCTORS_SQL,
    SILVER_DRIVERS_SQL,
    SILVER_RACES_SQL,
    with_sql,
)


def _classified(results: DataFrame) -> DataFrame:
    """Rows with a digits-only finishing text and a finishing position."""
    return results.filter(digits_only("finish_position_text")
                          & F.col("finish_position").isNotNull())


def circuit_finish_rate(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, classified finishers, finish rate and mean laps per circuit."""
    calendar = races.filter(F.col("circuit_id").isNotNull()).select("season", "round", "circuit_id")
    joined = results.join(maybe_broadcast(calendar), ["season", "round"], "inner")
    agg = joined.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(digits_only("finish_position_text"), F.lit(1))).alias("finishers"),
        F.avg("laps").alias("avg_laps"))
    return agg.select("circuit_id", "starts", "finishers",
                      (F.col("finishers") / F.col("starts")).alias("finish_rate"), "avg_laps")


def sprint_vs_race(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Sprint and race position and points side by side per driver and sprint weekend."""
    def side(df: DataFrame, is_sprint: bool) -> DataFrame:
        pos = F.when(digits_only("finish_position_text"), F.col("finish_position"))
        return df.select("season", "round", "driver_id", F.lit(is_sprint).alias("is_sprint"),
                         pos.alias("pos"), points_or_zero("points").alias("pts"))
    both = side(sprints, True).unionByName(side(results, False))
    agg = both.groupBy("season", "round", "driver_id").agg(
        F.min(F.when(F.col("is_sprint"), F.col("pos"))).alias("sprint_position"),
        F.min(F.when(~F.col("is_sprint"), F.col("pos"))).alias("race_position"),
        F.sum(F.when(F.col("is_sprint"), F.col("pts")).otherwise(0.0)).alias("sprint_points"),
        F.sum(F.when(~F.col("is_sprint"), F.col("pts")).otherwise(0.0)).alias("race_points"),
        F.count(F.when(F.col("is_sprint"), F.lit(1))).alias("_sprint_rows"),
        F.count(F.when(~F.col("is_sprint"), F.lit(1))).alias("_race_rows"))
    return agg.filter((F.col("_sprint_rows") > 0) & (F.col("_race_rows") > 0)).select(
        "season", "round", "driver_id", "sprint_position", "race_position", "sprint_points",
        "race_points", (F.col("race_position") - F.col("sprint_position")).alias("position_change"))


def grid_position_impact(results: DataFrame) -> DataFrame:
    """Per starting slot (grid 1 and up): starts, wins, podiums, win rate, places gained."""
    rows = results.filter(F.col("grid") >= 1)
    text = F.col("finish_position_text")
    gained = F.when(digits_only(text) & F.col("finish_position").isNotNull(),
                    F.col("grid") - F.col("finish_position"))
    agg = rows.groupBy("grid").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(text == "1", F.lit(1))).alias("wins"),
        F.count(F.when(text.isin("1", "2", "3"), F.lit(1))).alias("podiums"),
        F.avg(gained).alias("avg_places_gained"))
    return agg.select("grid", "starts", "wins", "podiums",
                      (F.col("wins") / F.col("starts")).alias("win_rate"), "avg_places_gained")


def driver_career_summary(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Career totals per driver with at least one race result."""
    text = F.col("finish_position_text")
    r = results.select("driver_id", "season", "constructor_id", points_or_zero("points").alias("pts"),
                       F.lit(True).alias("is_race"), (text == "1").alias("win"),
                       text.isin("1", "2", "3").alias("podium"))
    s = sprints.select("driver_id", F.lit(None).cast("int").alias("season"),
                       F.lit(None).cast("string").alias("constructor_id"),
                       points_or_zero("points").alias("pts"), F.lit(False).alias("is_race"),
                       F.lit(False).alias("win"), F.lit(False).alias("podium"))
    agg = r.unionByName(s).groupBy("driver_id").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count(F.when(F.col("is_race"), F.lit(1))).alias("starts"),
        F.count(F.when(F.col("win"), F.lit(1))).alias("wins"),
        F.count(F.when(F.col("podium"), F.lit(1))).alias("podiums"),
        F.sum("pts").alias("points"),
        F.count_distinct("constructor_id").alias("constructors"))
    return agg.filter(F.col("starts") > 0).select(
        "driver_id", "first_season", "last_season", "starts", "wins", "podiums", "points",
        "constructors")


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """For each pair of drivers of one constructor in a season: shared classified races and
    who finished ahead. The pair is the output grain, so each race contributes one row per
    pair of its team's classified cars (usually one pair)."""
    rows = _classified(results).select("season", "round", "constructor_id", "driver_id",
                                       "finish_position")
    a = rows.alias("a")
    b = rows.alias("b")
    pairs = a.join(b, (F.col("a.season") == F.col("b.season"))
                   & (F.col("a.round") == F.col("b.round"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")), "inner")
    return pairs.groupBy(F.col("a.season").alias("season"),
                         F.col("a.constructor_id").alias("constructor_id"),
                         F.col("a.driver_id").alias("driver_a"),
                         F.col("b.driver_id").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("a.finish_position") < F.col("b.finish_position"), F.lit(1)))
        .alias("a_ahead"),
        F.count(F.when(F.col("b.finish_position") < F.col("a.finish_position"), F.lit(1)))
        .alias("b_ahead"))


def race_podiums(results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every podium place of every race with driver and constructor names."""
    text = F.col("finish_position_text")
    podium = results.filter(text.isin("1", "2", "3")).select(
        "season", "round", text.cast("int").alias("position"), "driver_id", "constructor_id")
    names = drivers.filter(F.col("driver_id").isNotNull()).select("driver_id", "driver_name")
    teams = constructors.filter(F.col("constructor_id").isNotNull()).select(
        "constructor_id", "constructor_name")
    return (podium.join(maybe_broadcast(names), "driver_id", "left")
            .join(maybe_broadcast(teams), "constructor_id", "left")
            .select("season", "round", "position", "driver_id", "driver_name",
                    "constructor_id", "constructor_name"))


def retirement_causes(results: DataFrame) -> DataFrame:
    """Retirements per decade and normalised cause, with their share of the decade's starts."""
    decade = (F.col("season") - F.col("season") % 10).alias("decade")
    cause = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    rows = results.select(decade, (F.col("finish_position_text") == "R").alias("retired"),
                          cause.alias("cause"))
    starts = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("_starts"))
    retired = (rows.filter(F.col("retired")).groupBy("decade", "cause")
               .agg(F.count(F.lit(1)).alias("retirements")))
    return retired.join(starts, "decade").select(
        F.col("decade").cast("int"), "cause", "retirements",
        (F.col("retirements") / F.col("_starts")).alias("share"))


def driver_age_at_first_win(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """First race win date of every winner with a known birth date, and the age then."""
    wins = (results.filter((F.col("finish_position_text") == "1") & F.col("date").isNotNull())
            .groupBy("driver_id").agg(F.min("date").alias("first_win_date")))
    born = drivers.filter(F.col("driver_id").isNotNull() & F.col("date_of_birth").isNotNull()) \
        .select("driver_id", "date_of_birth")
    j = wins.join(born, "driver_id", "inner")
    w, b = F.col("first_win_date"), F.col("date_of_birth")
    before_birthday = ((F.month(w) < F.month(b))
                       | ((F.month(w) == F.month(b)) & (F.dayofmonth(w) < F.dayofmonth(b))))
    age = F.year(w) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return j.select("driver_id", "date_of_birth", "first_win_date", age.cast("int").alias("age_years"))


def win_streaks(results: DataFrame) -> DataFrame:
    """Runs of at least two consecutive race wins of a driver within a season, counting
    each round the driver took part in as one step."""
    steps = results.groupBy("driver_id", "season", "round").agg(
        F.max((F.col("finish_position_text") == "1").cast("int")).alias("won"))
    w_all = Window.partitionBy("driver_id", "season").orderBy("round")
    w_won = Window.partitionBy("driver_id", "season", "won").orderBy("round")
    islands = steps.withColumn("_island", F.row_number().over(w_all) - F.row_number().over(w_won))
    runs = islands.filter(F.col("won") == 1).groupBy("driver_id", "season", "_island").agg(
        F.min("round").alias("first_round"), F.max("round").alias("last_round"),
        F.count(F.lit(1)).cast("int").alias("wins"))
    return runs.filter(F.col("wins") >= 2).select("driver_id", "season", "first_round",
                                                  "last_round", "wins")


def driver_constructor_stints(results: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar seasons a driver drove for one constructor."""
    seasons = results.groupBy("driver_id", "constructor_id", "season").agg(
        F.count(F.lit(1)).alias("_races"))
    w = Window.partitionBy("driver_id", "constructor_id").orderBy("season")
    islands = seasons.withColumn("_island", F.col("season") - F.row_number().over(w))
    return islands.groupBy("driver_id", "constructor_id", "_island").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.sum("_races").cast("bigint").alias("races")).drop("_island")


def finish_position_matrix(results: DataFrame) -> DataFrame:
    """Per driver: finishes in each place 1 to 10, beyond ten, unclassified and total."""
    text = F.col("finish_position_text")
    place = F.when(digits_only(text), text.cast("double"))
    rows = results.select("driver_id", digits_only(text).alias("classified"), place.alias("place"))
    aggs = [F.count(F.when(F.col("place") == i, F.lit(1))).alias(f"p{i}") for i in range(1, 11)]
    aggs += [
        F.count(F.when(F.col("classified") & ((F.col("place") > 10) | (F.col("place") == 0)),
                       F.lit(1)))
        .alias("beyond_ten"),
        F.count(F.when(~F.col("classified"), F.lit(1))).alias("unclassified"),
        F.count(F.lit(1)).alias("total"),
    ]
    return rows.groupBy("driver_id").agg(*aggs)


def positions_gained_leaders(results: DataFrame, k: int = 5) -> DataFrame:
    """The k drivers per season who gained the most places from grid to finish, ties kept."""
    rows = _classified(results).filter(F.col("grid") >= 1)
    agg = rows.groupBy("season", "driver_id").agg(
        F.sum((F.col("grid") - F.col("finish_position")).cast("bigint")).alias("total_gained"),
        F.count(F.lit(1)).alias("races"))
    w = Window.partitionBy("season").orderBy(F.col("total_gained").desc())
    return (agg.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
            .select("season", "rank", "driver_id", "total_gained", "races"))


def grid_finish_correlation(results: DataFrame) -> DataFrame:
    """Pearson correlation of grid and finishing position per season."""
    rows = _classified(results).filter(F.col("grid") >= 1)
    agg = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(F.col("grid").cast("double"), F.col("finish_position").cast("double")).alias("_c"))
    c = F.col("_c")
    return agg.select("season", "pairs",
                      F.when((F.col("pairs") >= 2) & c.isNotNull() & ~F.isnan(c), c)
                      .alias("correlation"))


def constructor_reliability(results: DataFrame) -> DataFrame:
    """Starts, retirements, withdrawals and disqualifications per season and constructor."""
    text = F.col("finish_position_text")
    agg = results.groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(text == "R", F.lit(1))).alias("retirements"),
        F.count(F.when(text == "W", F.lit(1))).alias("withdrawals"),
        F.count(F.when(text == "D", F.lit(1))).alias("disqualifications"))
    return agg.withColumn("retirement_rate", F.col("retirements") / F.col("starts"))


FORM_WINDOW = 5


def rolling_driver_form(results: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """Mean points over each driver's current race and up to `window - 1` races before it.

    Written to survive a driver holding a large share of the rows: each row gets its
    position in the driver's order from a balanced, range-partitioned numbering (no window
    partition per driver), then adds its points to the `window` positions it belongs to,
    and one aggregation by (driver, position) gives the means.
    """
    rows = results.filter(F.col("date").isNotNull()).select(
        "season", "round", "constructor_id", "driver_id", "date",
        points_or_zero("points").alias("points"))
    ranked = position_in_group(rows, ["driver_id"], ["date", "season", "round", "constructor_id"],
                               "_pos")
    spread = ranked.select("driver_id", "points", F.explode(
        F.sequence(F.col("_pos"), F.col("_pos") + F.lit(window - 1))).alias("_pos"))
    means = spread.groupBy("driver_id", "_pos").agg(
        F.avg("points").alias("form"), F.count(F.lit(1)).cast("int").alias("races_in_window"))
    return ranked.join(means, ["driver_id", "_pos"]).select(
        "season", "round", "constructor_id", "driver_id", "date", "points", "form",
        "races_in_window")


def races_per_country(dim_races: DataFrame) -> DataFrame:
    """Races and distinct circuits per host country, with the first and last season."""
    return dim_races.groupBy("country").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_distinct("circuit_name").alias("circuits"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))


def results_star_view(fact: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame) -> DataFrame:
    """Every fact row with its race, driver and constructor attributes (NULL on a miss)."""
    r = races.filter(F.col("season").isNotNull()).select(
        "season", "round", "race_name", "race_date", "circuit_name", "country")
    d = drivers.filter(F.col("driver_id").isNotNull()).select(
        "driver_id", "driver_name", F.col("nationality_region").alias("driver_region"))
    c = constructors.filter(F.col("constructor_id").isNotNull()).select(
        "constructor_id", "constructor_name",
        F.col("nationality_region").alias("constructor_region"))
    out = (fact.join(maybe_broadcast(r), ["season", "round"], "left")
           .join(maybe_broadcast(d), "driver_id", "left")
           .join(maybe_broadcast(c), "constructor_id", "left"))
    return out.select(*FACT_COLUMNS, "race_name", "race_date", "circuit_name", "country",
                      "driver_name", "driver_region", "constructor_name", "constructor_region")


# Equivalent DuckDB SQL over the landing tables registered as views under their names.

_DIGITS = "coalesce(regexp_matches(finish_position_text, '^[0-9]+$'), false)"
_PTS = "coalesce(CASE WHEN isnan(CAST(points AS DOUBLE)) THEN 0.0 ELSE CAST(points AS DOUBLE) END, 0.0)"
_CUR = {"cur_r": CURRENT_RACE_RESULTS_SQL}
_BOTH = {"cur_r": CURRENT_RACE_RESULTS_SQL, "cur_s": CURRENT_SPRINT_RESULTS_SQL}

EQUIVALENT_SQL = {
    "circuit_finish_rate": with_sql(f"""
SELECT r.circuit_id, count(*) AS starts, count(*) FILTER (WHERE {_DIGITS}) AS finishers,
       count(*) FILTER (WHERE {_DIGITS}) / count(*) AS finish_rate, avg(c.laps) AS avg_laps
FROM cur_r c JOIN races_s r ON c.season = r.season AND c.round = r.round
WHERE r.circuit_id IS NOT NULL GROUP BY r.circuit_id""", **_CUR, races_s=SILVER_RACES_SQL),
    "sprint_vs_race": with_sql(f"""
SELECT s.season, s.round, s.driver_id, s.pos AS sprint_position, r.pos AS race_position,
       s.pts AS sprint_points, r.pts AS race_points, r.pos - s.pos AS position_change
FROM (SELECT season, round, driver_id, min(CASE WHEN {_DIGITS} THEN finish_position END) AS pos,
             sum({_PTS}) AS pts FROM cur_s GROUP BY ALL) s
JOIN (SELECT season, round, driver_id, min(CASE WHEN {_DIGITS} THEN finish_position END) AS pos,
             sum({_PTS}) AS pts FROM cur_r GROUP BY ALL) r
  ON s.season = r.season AND s.round = r.round AND s.driver_id = r.driver_id""", **_BOTH),
    "grid_position_impact": with_sql(f"""
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE finish_position_text = '1') AS wins,
       count(*) FILTER (WHERE finish_position_text IN ('1', '2', '3')) AS podiums,
       count(*) FILTER (WHERE finish_position_text = '1') / count(*) AS win_rate,
       avg(CASE WHEN {_DIGITS} AND finish_position IS NOT NULL
                THEN grid - finish_position END) AS avg_places_gained
FROM cur_r WHERE grid >= 1 GROUP BY grid""", **_CUR),
    "driver_career_summary": with_sql(f"""
SELECT r.driver_id, r.first_season, r.last_season, r.starts, r.wins, r.podiums,
       r.pts + coalesce(s.pts, 0.0) AS points, r.constructors
FROM (SELECT driver_id, min(season) AS first_season, max(season) AS last_season,
             count(*) AS starts, count(*) FILTER (WHERE finish_position_text = '1') AS wins,
             count(*) FILTER (WHERE finish_position_text IN ('1', '2', '3')) AS podiums,
             sum({_PTS}) AS pts, count(DISTINCT constructor_id) AS constructors
      FROM cur_r GROUP BY driver_id) r
LEFT JOIN (SELECT driver_id, sum({_PTS}) AS pts FROM cur_s GROUP BY driver_id) s
  ON r.driver_id = s.driver_id""", **_BOTH),
    "teammate_head_to_head": with_sql(f"""
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.finish_position < b.finish_position) AS a_ahead,
       count(*) FILTER (WHERE b.finish_position < a.finish_position) AS b_ahead
FROM cl a JOIN cl b ON a.season = b.season AND a.round = b.round
  AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL""", **_CUR,
        cl=f"SELECT * FROM cur_r WHERE {_DIGITS} AND finish_position IS NOT NULL"),
    "race_podiums": with_sql("""
SELECT c.season, c.round, CAST(c.finish_position_text AS INTEGER) AS position, c.driver_id,
       d.driver_name, c.constructor_id, k.constructor_name
FROM cur_r c LEFT JOIN d ON c.driver_id = d.driver_id
LEFT JOIN k ON c.constructor_id = k.constructor_id
WHERE c.finish_position_text IN ('1', '2', '3')""", **_CUR, d=SILVER_DRIVERS_SQL,
        k=SILVER_CONSTRUCTORS_SQL),
    "retirement_causes": with_sql("""
SELECT CAST(t.decade AS INTEGER) AS decade, t.cause, t.retirements, t.retirements / a.n AS share
FROM (SELECT season - season % 10 AS decade,
             lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS cause,
             count(*) AS retirements
      FROM cur_r WHERE finish_position_text = 'R' GROUP BY ALL) t
JOIN (SELECT season - season % 10 AS decade, count(*) AS n FROM cur_r GROUP BY ALL) a
  ON t.decade = a.decade""", **_CUR),
    "driver_age_at_first_win": with_sql("""
SELECT w.driver_id, d.date_of_birth, w.first_win_date,
       CAST(date_part('year', w.first_win_date) - date_part('year', d.date_of_birth)
            - CASE WHEN strftime(w.first_win_date, '%m%d') < strftime(d.date_of_birth, '%m%d')
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM (SELECT driver_id, min(date) AS first_win_date FROM cur_r
      WHERE finish_position_text = '1' AND date IS NOT NULL GROUP BY driver_id) w
JOIN d ON w.driver_id = d.driver_id WHERE d.date_of_birth IS NOT NULL""", **_CUR,
        d=SILVER_DRIVERS_SQL),
    "win_streaks": with_sql("""
SELECT driver_id, season, min(round) AS first_round, max(round) AS last_round,
       CAST(count(*) AS INTEGER) AS wins
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, season ORDER BY round)
              - row_number() OVER (PARTITION BY driver_id, season, won ORDER BY round) AS isl
      FROM (SELECT driver_id, season, round,
                   max(CASE WHEN finish_position_text = '1' THEN 1 ELSE 0 END) AS won
            FROM cur_r GROUP BY ALL))
WHERE won = 1 GROUP BY driver_id, season, isl HAVING count(*) >= 2""", **_CUR),
    "driver_constructor_stints": with_sql("""
SELECT driver_id, constructor_id, min(season) AS first_season, max(season) AS last_season,
       CAST(sum(n) AS BIGINT) AS races
FROM (SELECT *, season - row_number() OVER (PARTITION BY driver_id, constructor_id
                                            ORDER BY season) AS isl
      FROM (SELECT driver_id, constructor_id, season, count(*) AS n FROM cur_r GROUP BY ALL))
GROUP BY driver_id, constructor_id, isl""", **_CUR),
    "finish_position_matrix": with_sql(f"""
SELECT driver_id, {', '.join(f"count(*) FILTER (WHERE place = {i}) AS p{i}" for i in range(1, 11))},
       count(*) FILTER (WHERE cls AND (place > 10 OR place = 0)) AS beyond_ten,
       count(*) FILTER (WHERE NOT cls) AS unclassified, count(*) AS total
FROM (SELECT driver_id, {_DIGITS} AS cls,
             CASE WHEN {_DIGITS} THEN CAST(finish_position_text AS DOUBLE) END AS place
      FROM cur_r) GROUP BY driver_id""", **_CUR),
    "positions_gained_leaders": with_sql(f"""
SELECT season, CAST(rk AS INTEGER) AS rank, driver_id, total_gained, races FROM (
  SELECT *, rank() OVER (PARTITION BY season ORDER BY total_gained DESC) AS rk FROM (
    SELECT season, driver_id, CAST(sum(grid - finish_position) AS BIGINT) AS total_gained,
           count(*) AS races
    FROM cur_r WHERE grid >= 1 AND finish_position IS NOT NULL AND {_DIGITS} GROUP BY ALL))
WHERE rk <= 5""", **_CUR),
    "grid_finish_correlation": with_sql(f"""
SELECT season, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(grid, finish_position))
            THEN corr(grid, finish_position) END AS correlation
FROM cur_r WHERE grid >= 1 AND finish_position IS NOT NULL AND {_DIGITS} GROUP BY season""",
        **_CUR),
    "constructor_reliability": with_sql("""
SELECT season, constructor_id, count(*) AS starts,
       count(*) FILTER (WHERE finish_position_text = 'R') AS retirements,
       count(*) FILTER (WHERE finish_position_text = 'W') AS withdrawals,
       count(*) FILTER (WHERE finish_position_text = 'D') AS disqualifications,
       count(*) FILTER (WHERE finish_position_text = 'R') / count(*) AS retirement_rate
FROM cur_r GROUP BY ALL""", **_CUR),
    "rolling_driver_form": with_sql(f"""
SELECT season, round, constructor_id, driver_id, date, {_PTS} AS points,
       avg({_PTS}) OVER w AS form, CAST(count(*) OVER w AS INTEGER) AS races_in_window
FROM cur_r WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY driver_id ORDER BY date, season, round, constructor_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""", **_CUR),
    "races_per_country": f"""
SELECT country, count(*) AS races, count(DISTINCT circuit_name) AS circuits,
       min(season) AS first_season, max(season) AS last_season
FROM ({DIM_RACES_SQL}) GROUP BY country""",
    "results_star_view": with_sql("""
SELECT f.*, r.race_name, r.race_date, r.circuit_name, r.country, d.driver_name,
       d.nationality_region AS driver_region, c.constructor_name,
       c.nationality_region AS constructor_region
FROM f LEFT JOIN r ON f.season = r.season AND f.round = r.round
LEFT JOIN d ON f.driver_id = d.driver_id
LEFT JOIN c ON f.constructor_id = c.constructor_id""",
        f=f"SELECT * FROM ({FACT_SEASON_RESULTS_SQL})", r=f"SELECT * FROM ({DIM_RACES_SQL})",
        d=f"SELECT * FROM ({DIM_DRIVERS_SQL})", c=f"SELECT * FROM ({DIM_CONSTRUCTORS_SQL})"),
}
