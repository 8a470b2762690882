"""Silver layer: project, rename, drop or keep NULL keys, de-duplicate deterministically
and title-case text, one function per landing source.

Each function takes the bronze DataFrame (landing fields plus any audit columns) and
returns the silver DataFrame. Audit columns (time_stamp, file_path, file_name) are passed
through when present, so the same cleaning serves the silver tables and the analytic
jobs that read the landing tables directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import full_name, title_case
from pitwall.operators.cleaning import (
    asc_nulls_last,
    dedup_by_key,
    drop_null_keys,
    null_key_rows,
    rename_columns,
)
from pitwall.operators.quality import duplicate_rows
from pitwall.sources.schemas import RESULT_FIELDS, RESULT_KEY

AUDIT = ["time_stamp", "file_path", "file_name"]

# Default de-duplication grain of results: one row per car per race.
RESULT_GRAIN = tuple(RESULT_KEY)
# A coarser grain without the round: one result per constructor, season and driver.
LEGACY_RESULT_GRAIN = ("constructorId", "season", "driverId")

RESULT_RENAMES = {
    "constructorId": "constructor_id",
    "driverId": "driver_id",
    "number": "car_number",
    "position": "finish_position",
    "positionText": "finish_position_text",
    "raceName": "race_name",
}
SILVER_RESULT_COLUMNS = [
    "constructor_id", "date", "driver_id", "grid", "laps", "car_number", "points",
    "finish_position", "finish_position_text", "race_name", "round", "season", "status",
]


def _audit(df: DataFrame) -> list[str]:
    return [c for c in AUDIT if c in df.columns]


def silver_circuits(bronze: DataFrame) -> DataFrame:
    """Drop rows without an id, keep one row per circuit id, title-case name and locality."""
    df = drop_null_keys(bronze, ["circuitId"])
    df = dedup_by_key(df, ["circuitId"],
                      asc_nulls_last(["circuitName", "lat", "long", "locality", "country"]))
    df = df.select("circuitId", "circuitName", "lat", "long", "locality", "country", *_audit(df))
    df = rename_columns(df, {"circuitId": "circuit_id", "circuitName": "circuit_name",
                             "lat": "latitude", "long": "longitude"})
    return df.withColumns({"circuit_name": title_case("circuit_name"),
                           "locality": title_case("locality")})


def silver_races(bronze: DataFrame) -> DataFrame:
    """One row per (season, round), NULL equal to NULL; title-case the race name."""
    df = dedup_by_key(bronze, ["season", "round"],
                      asc_nulls_last(["raceName", "date", "circuitId"]))
    df = df.select("season", "round", "raceName", "date", "circuitId", *_audit(df))
    df = rename_columns(df, {"raceName": "race_name", "date": "race_date",
                             "circuitId": "circuit_id"})
    return df.withColumn("race_name", title_case("race_name"))


def silver_constructors(bronze: DataFrame) -> DataFrame:
    """One row per constructor id (NULL ids collapse into one); title-case nationality."""
    df = dedup_by_key(bronze, ["constructorId"], asc_nulls_last(["name", "nationality"]))
    df = df.select("constructorId", "name", "nationality", *_audit(df))
    df = rename_columns(df, {"constructorId": "constructor_id", "name": "constructor_name"})
    return df.withColumn("nationality", title_case("nationality"))


def silver_drivers(bronze: DataFrame) -> DataFrame:
    """One row per driver id (NULL ids collapse into one); flatten the name struct into
    one title-cased full name and title-case nationality."""
    df = dedup_by_key(bronze, ["driverId"], [
        F.col("dateOfBirth").asc_nulls_last(), F.col("nationality").asc_nulls_last(),
        F.col("name.givenName").asc_nulls_last(), F.col("name.familyName").asc_nulls_last(),
    ])
    df = df.withColumn("driver_name", full_name("name.givenName", "name.familyName"))
    df = df.select("driverId", "dateOfBirth", "nationality", *_audit(df), "driver_name")
    df = rename_columns(df, {"driverId": "driver_id", "dateOfBirth": "date_of_birth"})
    return df.withColumn("nationality", title_case("nationality"))


def result_survivor_order(first_landing: bool = False, fields: Sequence[str] = RESULT_FIELDS) -> list[Column]:
    """Latest (or first) landing first, then greatest file name, then the landing fields
    ascending."""
    landed = F.col("landed_at").asc_nulls_last() if first_landing else F.col("landed_at").desc_nulls_last()
    return [landed, F.col("file_name").desc_nulls_last()] + asc_nulls_last(fields)


def current_results(bronze: DataFrame, keys: Sequence[str] = RESULT_GRAIN,
                    keep_landed_at: bool = False, first_landing: bool = False) -> DataFrame:
    """Silver results: drop rows missing a key part, keep the latest landed version of each
    key (or the first one), rename to snake case and title-case the race name.

    Works for race and sprint results alike (sprint fields are selected by name). The
    landing time is `landed_at`, or for a bronze table read from landing files, the
    file's modification time `file_modified`. The NULL filter reaches the Parquet scan.
    Versions of a result are few, so rows are brought together by key before they are sorted:
    sorting the large parts of a scan would spill them, and choosing the first and the latest
    landing of the same rows needs only one shuffle. The page address, the longest field, comes last
    in the survivor order and is not returned: it decides nothing and is not read.
    """
    if "landed_at" not in bronze.columns and "file_modified" in bronze.columns:
        bronze = bronze.withColumn("landed_at", F.col("file_modified"))
    df = drop_null_keys(bronze, RESULT_KEY)
    decisive = [c for c in (*RESULT_FIELDS[:-1], *AUDIT[:2]) if c in df.columns and c not in keys]
    df = dedup_by_key(df.repartition(*keys), list(keys), result_survivor_order(first_landing, decisive))
    extra = ["landed_at"] if keep_landed_at else []
    audit = [c for c in ("time_stamp", "file_path") if c in df.columns] + ["file_name"]
    df = df.select(*RESULT_FIELDS[:-1], *audit, *extra)
    df = rename_columns(df, RESULT_RENAMES)
    return df.withColumn("race_name", title_case("race_name")).select(
        *SILVER_RESULT_COLUMNS, *audit, *extra)


def silver_results(bronze: DataFrame, keys: Sequence[str] = RESULT_GRAIN) -> DataFrame:
    return current_results(bronze, keys)


def cleaning_report(table: str, bronze: DataFrame, cleaned: DataFrame,
                    keys: Sequence[str]) -> DataFrame:
    """One row per cleaning run: rows with a NULL key part, and whole-row duplicate groups
    (audit columns included) before and after cleaning; the last is 0 when the cleaning
    worked. Three single-row aggregations, stacked and folded into one row."""
    parts = [
        null_key_rows(bronze, keys).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("null_key_rows").alias("metric"), "n"),
        duplicate_rows(bronze).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("duplicates_before").alias("metric"), "n"),
        duplicate_rows(cleaned).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("duplicates_after").alias("metric"), "n"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.max(F.when(F.col("metric") == m, F.col("n"))).alias(m)
                         for m in ("null_key_rows", "duplicates_before", "duplicates_after")]
                       ).select(F.lit(table).alias("table_name"), "null_key_rows",
                                "duplicates_before", "duplicates_after")


# Equivalent DuckDB SQL over the landing tables registered as views under their names.
# Each constant states what a cleaning step returns, without lineage columns, and is
# composed into the SQL of the reports built on it.

def title_case_sql(expr: str) -> str:
    """DuckDB text of the title case above: split on spaces, upper-case each word's
    first character and lower-case the rest, join with spaces."""
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def current_results_sql(table: str, keys: tuple[str, ...] = RESULT_GRAIN) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in RESULT_FIELDS)
    return f"""
SELECT constructorId AS constructor_id, date, driverId AS driver_id, grid, laps,
       number AS car_number, points, position AS finish_position,
       positionText AS finish_position_text, {title_case_sql('raceName')} AS race_name,
       round, season, status, file_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)}
                               ORDER BY landed_at DESC, file_name DESC, {order}) AS _rn
  FROM {table}
  WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL
    AND driverId IS NOT NULL)
WHERE _rn = 1"""


CURRENT_RACE_RESULTS_SQL = current_results_sql("race_results")
CURRENT_SPRINT_RESULTS_SQL = current_results_sql("sprint_results")
LEGACY_KEY_RACE_RESULTS_SQL = current_results_sql("race_results", LEGACY_RESULT_GRAIN)

SILVER_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, {title_case_sql('circuitName')} AS circuit_name,
       lat AS latitude, long AS longitude, {title_case_sql('locality')} AS locality, country
FROM (SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY circuitName ASC NULLS LAST,
        lat ASC NULLS LAST, long ASC NULLS LAST, locality ASC NULLS LAST,
        country ASC NULLS LAST) AS _rn
      FROM circuits WHERE circuitId IS NOT NULL)
WHERE _rn = 1"""

SILVER_RACES_SQL = f"""
SELECT season, round, {title_case_sql('raceName')} AS race_name, date AS race_date,
       circuitId AS circuit_id
FROM (SELECT *, row_number() OVER (PARTITION BY season, round ORDER BY raceName ASC NULLS LAST,
        date ASC NULLS LAST, circuitId ASC NULLS LAST) AS _rn FROM races)
WHERE _rn = 1"""

SILVER_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, name AS constructor_name,
       {title_case_sql('nationality')} AS nationality
FROM (SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY name ASC NULLS LAST,
        nationality ASC NULLS LAST) AS _rn FROM constructors)
WHERE _rn = 1"""

SILVER_DRIVERS_SQL = f"""
SELECT driverId AS driver_id, dateOfBirth AS date_of_birth,
       {title_case_sql('nationality')} AS nationality,
       {title_case_sql("concat_ws(' ', name.givenName, name.familyName)")} AS driver_name
FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY dateOfBirth ASC NULLS LAST,
        nationality ASC NULLS LAST, name.givenName ASC NULLS LAST,
        name.familyName ASC NULLS LAST) AS _rn FROM drivers)
WHERE _rn = 1"""


def with_sql(body: str, **ctes: str) -> str:
    """Prefix `body` with named common table expressions."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def _cleaning_report_sql(table: str, keys: list[str], cleaned_sql: str) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table} WHERE {nulls}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT t FROM (SELECT {table} AS t FROM {table}) GROUP BY t
                              HAVING count(*) > 1)) AS duplicates_before,
       (SELECT count(*) FROM (SELECT c FROM (SELECT c FROM ({cleaned_sql}) c) GROUP BY c
                              HAVING count(*) > 1)) AS duplicates_after"""


CLEANING_REPORT_SQL = "\nUNION ALL\n".join([
    _cleaning_report_sql("circuits", ["circuitId"], SILVER_CIRCUITS_SQL),
    _cleaning_report_sql("races", ["season", "round"], SILVER_RACES_SQL),
    _cleaning_report_sql("constructors", ["constructorId"], SILVER_CONSTRUCTORS_SQL),
    _cleaning_report_sql("drivers", ["driverId"], SILVER_DRIVERS_SQL),
    _cleaning_report_sql("race_results", list(RESULT_KEY), CURRENT_RACE_RESULTS_SQL),
    _cleaning_report_sql("sprint_results", list(RESULT_KEY), CURRENT_SPRINT_RESULTS_SQL),
])
