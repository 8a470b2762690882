"""Data-quality reports over the landing tables: NULL keys, duplicates, referential
integrity, validation rules, re-sent files, column profiles and landing audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import digits_only, utc_date
from pitwall.functions.racing import RACES, SPRINTS
from pitwall.operators.cleaning import any_null, drop_null_keys
from pitwall.operators.quality import column_profile, duplicate_summary, null_key_summary, row_hash
from pitwall.operators.star import fits_broadcast, maybe_broadcast, union_by_name
from pitwall.plans.silver import SILVER_CONSTRUCTORS_SQL, SILVER_DRIVERS_SQL, with_sql
from pitwall.session import shared_dir
from pitwall.sources.schemas import RESULT_FIELDS, RESULT_KEY

# Key columns of each landing table, as the cleaning jobs use them.
LANDING_KEYS = {
    "circuits": ["circuitId"],
    "races": ["season", "round"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "race_results": RESULT_KEY,
    "sprint_results": RESULT_KEY,
}


def null_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and rows with any NULL key column, per landing table."""
    return union_by_name(*[null_key_summary(df.select(*LANDING_KEYS[name]), name, LANDING_KEYS[name])
                           for name, df in tables.items()])


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole-row duplicate groups and extra copies per landing table."""
    return union_by_name(*[duplicate_summary(df, name) for name, df in tables.items()])


def distinct_nationalities(drivers: DataFrame, constructors: DataFrame,
                           lookup: DataFrame) -> DataFrame:
    """Distinct cleaned nationalities (NULL is one value) with driver and constructor
    counts and the continent the lookup gives."""
    d = drivers.select("nationality", F.lit(1).alias("d"), F.lit(0).alias("c"))
    c = constructors.select("nationality", F.lit(0).alias("d"), F.lit(1).alias("c"))
    counts = d.unionByName(c).groupBy("nationality").agg(
        F.sum("d").cast("bigint").alias("drivers"), F.sum("c").cast("bigint").alias("constructors"))
    return counts.join(maybe_broadcast(lookup.select("nationality", "continent")),
                       "nationality", "left").select("nationality", "drivers", "constructors",
                                                     "continent")


def _missing(check: str, referring: DataFrame, cols: list[str], referenced: DataFrame,
             ref_cols: list[str]) -> DataFrame:
    """One row: referring rows with all `cols` set, those whose key is absent from the
    referenced table, and the distinct absent keys. One left join and one aggregate."""
    rows = drop_null_keys(referring.select(*cols), cols)
    keys = (drop_null_keys(referenced.select(*[F.col(r).alias(c) for r, c in zip(ref_cols, cols)]),
                           cols).distinct().withColumn("_found", F.lit(True)))
    absent = F.col("_found").isNull()
    return rows.join(maybe_broadcast(keys), cols, "left").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count(F.when(absent, F.lit(1))).alias("missing_rows"),
        F.count_distinct(F.when(absent, F.struct(*cols))).alias("missing_keys"),
    ).select(F.lit(check).alias("check_name"), "checked_rows", "missing_rows", "missing_keys")


def referential_integrity_report(results: DataFrame, sprints: DataFrame, drivers: DataFrame,
                                 constructors: DataFrame, races: DataFrame,
                                 circuits: DataFrame) -> DataFrame:
    """Rows referring to drivers, constructors, races or circuits that are missing."""
    checks = []
    for prefix, df in (("results", results), ("sprints", sprints)):
        checks.append(_missing(f"{prefix}_driver", df, ["driverId"], drivers, ["driverId"]))
        checks.append(_missing(f"{prefix}_constructor", df, ["constructorId"], constructors,
                               ["constructorId"]))
        checks.append(_missing(f"{prefix}_race", df, ["season", "round"], races,
                               ["season", "round"]))
    checks.append(_missing("races_circuit", races, ["circuitId"], circuits, ["circuitId"]))
    return union_by_name(*checks)


# Single-letter finishing texts that are valid besides digits.
POSITION_LETTERS = ["R", "D", "W", "N", "E", "F"]


def validation_rules() -> dict[str, Column]:
    """Rule name -> condition that is TRUE when a raw result row breaks the rule."""
    text = F.col("positionText")
    text_digits = digits_only(text)
    text_value = F.expr("try_cast(positionText AS DECIMAL(38,0))")
    return {
        "negative_value": F.coalesce((F.col("grid") < 0) | (F.col("laps") < 0)
                                     | (F.col("points") < 0), F.lit(False))
        | F.coalesce(F.isnan("points"), F.lit(False)),
        "null_key": any_null(RESULT_KEY),
        "position_mismatch": text_digits & (F.col("position").isNull() | text_value.isNull()
                                            | (F.col("position").cast("decimal(38,0)") != text_value)),
        "season_date": F.col("date").isNull()
        | F.coalesce(F.col("season").isNotNull() & (F.year("date") != F.col("season")), F.lit(False)),
        "unknown_position_text": text.isNull() | ~(text_digits | text.isin(*POSITION_LETTERS)),
    }


def validate_results(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw race results into clean rows and quarantined rows with `reasons`, the
    ascending names of the rules each breaks. One pass computes the reasons; the two
    outputs are complementary filters of it."""
    rules = validation_rules()
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]),
                       lambda x: x.isNotNull())
    tagged = raw.withColumn("reasons", reasons)
    broken = tagged.filter(F.size("reasons") > 0)
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return clean, broken


def write_validation(raw: DataFrame, validated_path: str, quarantine_path: str) -> None:
    """Write the clean rows to the validated table and the broken rows, with their
    reasons, to the quarantine table. Each row lands in exactly one of the two, so
    together they hold every input row."""
    clean, broken = validate_results(raw)
    broken.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(validated_path)


def _tuple(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in RESULT_FIELDS])


def conflicting_result_versions(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Result keys that arrived as several distinct versions of their landing fields. A first pass
    compares hashes by key; only the rows of keys with differing ones are counted in full."""
    def side(df: DataFrame, label: str) -> DataFrame:
        rows = drop_null_keys(df, RESULT_KEY)
        hashes = rows.select(*RESULT_KEY, row_hash(RESULT_FIELDS).alias("_hash")).groupBy(*RESULT_KEY)
        changed = hashes.agg(F.min("_hash").alias("_low"), F.max("_hash").alias("_high")).filter("_low != _high")
        rows = rows.join(maybe_broadcast(changed.select(*RESULT_KEY)), RESULT_KEY, "left_semi")
        agg = rows.groupBy(*RESULT_KEY).agg(
            F.count_distinct(_tuple(rows)).alias("versions"),
            F.count_distinct("file_name").alias("files"),
            F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
        return agg.filter(F.col("versions") >= 2).select(
            F.lit(label).alias("session_type"), "season", "round",
            F.col("constructorId").alias("constructor_id"), F.col("driverId").alias("driver_id"),
            "versions", "files", "first_landed", "last_landed")
    return side(results, RACES).unionByName(side(sprints, SPRINTS))


def landing_file_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per landed result file: rows, distinct keys, race dates and landing lag."""
    frames = []
    for name, df in tables.items():
        agg = df.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*RESULT_KEY)).alias("keys"),
            F.max("landed_at").alias("landed_at"),
            F.min("date").alias("first_race_date"), F.max("date").alias("last_race_date"))
        frames.append(agg.select(
            F.lit(name).alias("source"), "file_name", "rows", "keys", "landed_at",
            "first_race_date", "last_race_date",
            F.datediff(utc_date("landed_at"), F.col("last_race_date")).alias("lag_days")))
    return union_by_name(*frames)


def result_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the result tables."""
    return union_by_name(*[column_profile(df, name) for name, df in tables.items()])


MOST_SENT_BROADCAST = 100_000  # rows of three file names, about 15 MB


def _hash_mod(cols: list[Column], seed_cols: bool) -> Column:
    h = F.xxhash64(*cols) if seed_cols else F.hash(*cols)
    return F.pmod(h.cast("bigint"), F.lit(2147483647))


def redelivered_files(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Pairs of files of one table carrying the same set of result keys, with the number of
    keys whose set of field values changed between the two.

    Files are matched by a fingerprint of their key set (two independent hash sums and the
    key count), so only files that may be equal are paired. The rows of these files alone are
    then compared exactly, so a hash collision never yields a pair. The pairs go to the rows:
    a result table may be small as Parquet and still far too large to broadcast.
    """
    shared_dir(results.sparkSession)

    def side(df: DataFrame, label: str) -> DataFrame:
        key_cols = [F.col(c) for c in RESULT_KEY]
        keys = df.groupBy("file_name", *RESULT_KEY).agg(F.min("landed_at").alias("landed_at"))
        files = keys.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sum(_hash_mod(key_cols, True)).alias("h1"),
            F.sum(_hash_mod(key_cols, False)).alias("h2"),
            F.min("landed_at").alias("first_landed")).checkpoint()
        a, b = files.alias("a"), files.alias("b").hint("merge")
        earlier = ((F.col("a.first_landed") < F.col("b.first_landed"))
                   | ((F.col("a.first_landed") == F.col("b.first_landed"))
                      & (F.col("a.file_name") < F.col("b.file_name"))))
        pairs = a.join(b, ["n_keys", "h1", "h2"]).filter(earlier).select(
            F.col("a.file_name").alias("original_file"), F.col("b.file_name").alias("resent_file"))
        sent = pairs.select("*", F.inline(F.array(
            F.struct(F.col("original_file").alias("file_name"), F.lit(1).alias("sent")),
            F.struct(F.col("resent_file").alias("file_name"), F.lit(2).alias("sent"))))).checkpoint()
        sent = F.broadcast(sent) if fits_broadcast(sent, MOST_SENT_BROADCAST) else sent.hint("merge")
        # In which of the two files each version of a result occurs: 1, 2, or 3 for both.
        pair = ["original_file", "resent_file"]
        versions = (df.select("file_name", *RESULT_FIELDS).join(sent, "file_name")
                    .groupBy(*pair, *RESULT_FIELDS).agg(F.bit_or("sent").alias("sent")))
        per_key = versions.groupBy(*pair, *RESULT_KEY).agg(
            F.bit_or("sent").alias("key_sent"), F.min("sent").alias("least"))
        return (per_key.groupBy(*pair).agg(
            F.count(F.lit(1)).alias("keys"), F.min("key_sent").alias("key_sent"),
            F.count(F.when(F.col("least") < 3, F.lit(1))).alias("changed_keys"))
            .filter(F.col("key_sent") == 3)
            .select(F.lit(label).alias("session_type"), *pair, "keys", "changed_keys"))
    return side(results, RACES).unionByName(side(sprints, SPRINTS))


# Equivalent DuckDB SQL over the landing tables registered as views under their names.

def _null_key_sql(table: str, keys: list[str]) -> str:
    cond = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS source, count(*) AS rows, "
            f"count(*) FILTER (WHERE {cond}) AS null_key_rows FROM {table}")


def _dup_sql_all(table: str) -> str:
    return (f"SELECT '{table}' AS source, count(*) AS duplicate_groups, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_copies "
            f"FROM (SELECT t, count(*) AS n FROM (SELECT {table} AS t FROM {table}) "
            f"GROUP BY t HAVING count(*) > 1)")


def _missing_sql(check: str, table: str, cols: list[str], ref: str) -> str:
    on = " AND ".join(f"a.{c} = b.{c}" for c in cols)
    notnull_a = " AND ".join(f"a.{c} IS NOT NULL" for c in cols)
    notnull_b = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    key = f"({', '.join('a.' + c for c in cols)})" if len(cols) > 1 else f"a.{cols[0]}"
    return (f"SELECT '{check}' AS check_name, count(*) AS checked_rows, "
            f"count(*) FILTER (WHERE b._found IS NULL) AS missing_rows, "
            f"count(DISTINCT CASE WHEN b._found IS NULL THEN {key} END) AS missing_keys "
            f"FROM {table} a LEFT JOIN (SELECT DISTINCT {', '.join(cols)}, true AS _found "
            f"FROM {ref} WHERE {notnull_b}) b ON {on} WHERE {notnull_a}")


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"SELECT '{table}' AS source, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
                     f"count(DISTINCT \"{c}\") AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


_RESULT_COLUMNS = RESULT_FIELDS + ["file_name", "landed_at"]
_SPRINT_COLUMNS = ["date", "raceName", "round", "season", "url", "constructorId", "driverId",
                   "grid", "laps", "number", "points", "position", "positionText", "status",
                   "file_name", "landed_at"]
_KEY_STRUCT = "{'s': season, 'r': round, 'c': constructorId, 'd': driverId}"
_TUPLE = "{" + ", ".join(f"'{c}': {c}" for c in RESULT_FIELDS) + "}"

EQUIVALENT_SQL = {
    "null_key_report": "\nUNION ALL\n".join(
        _null_key_sql(t, k) for t, k in LANDING_KEYS.items()),
    "duplicate_rows_report": "\nUNION ALL\n".join(_dup_sql_all(t) for t in LANDING_KEYS),
    "distinct_nationalities": with_sql("""
SELECT n.nationality, CAST(sum(n.d) AS BIGINT) AS drivers, CAST(sum(n.c) AS BIGINT) AS constructors,
       any_value(l.continent) AS continent
FROM (SELECT nationality, 1 AS d, 0 AS c FROM sd UNION ALL
      SELECT nationality, 0, 1 FROM sc) n
LEFT JOIN nationality_region l ON n.nationality = l.nationality
GROUP BY n.nationality""", sd=SILVER_DRIVERS_SQL, sc=SILVER_CONSTRUCTORS_SQL),
    "referential_integrity_report": "\nUNION ALL\n".join([
        _missing_sql("results_driver", "race_results", ["driverId"], "drivers"),
        _missing_sql("results_constructor", "race_results", ["constructorId"], "constructors"),
        _missing_sql("results_race", "race_results", ["season", "round"], "races"),
        _missing_sql("sprints_driver", "sprint_results", ["driverId"], "drivers"),
        _missing_sql("sprints_constructor", "sprint_results", ["constructorId"], "constructors"),
        _missing_sql("sprints_race", "sprint_results", ["season", "round"], "races"),
        _missing_sql("races_circuit", "races", ["circuitId"], "circuits"),
    ]),
    "results_validation_quarantine": """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN coalesce(grid < 0 OR laps < 0 OR points < 0, false) OR coalesce(isnan(points), false)
         THEN 'negative_value' END,
    CASE WHEN season IS NULL OR round IS NULL OR constructorId IS NULL OR driverId IS NULL
         THEN 'null_key' END,
    CASE WHEN coalesce(regexp_matches(positionText, '^[0-9]+$'), false)
              AND (position IS NULL OR TRY_CAST(positionText AS DECIMAL(38,0)) IS NULL
                   OR CAST(position AS DECIMAL(38,0)) <> TRY_CAST(positionText AS DECIMAL(38,0)))
         THEN 'position_mismatch' END,
    CASE WHEN date IS NULL OR coalesce(season IS NOT NULL AND year(date) <> season, false)
         THEN 'season_date' END,
    CASE WHEN positionText IS NULL OR NOT (coalesce(regexp_matches(positionText, '^[0-9]+$'), false)
              OR positionText IN ('R', 'D', 'W', 'N', 'E', 'F'))
         THEN 'unknown_position_text' END], lambda x: x IS NOT NULL) AS reasons
  FROM race_results)
WHERE len(reasons) > 0""",
    "column_profile": _profile_sql("race_results", _RESULT_COLUMNS) + "\nUNION ALL\n"
    + _profile_sql("sprint_results", _SPRINT_COLUMNS),
    "landing_file_audit": "\nUNION ALL\n".join(f"""
SELECT '{t}' AS source, file_name, count(*) AS rows, count(DISTINCT {_KEY_STRUCT}) AS keys,
       max(landed_at) AS landed_at, min(date) AS first_race_date, max(date) AS last_race_date,
       CAST(date_diff('day', max(date), CAST(max(landed_at) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER)
         AS lag_days
FROM {t} GROUP BY file_name""" for t in ("race_results", "sprint_results")),
    "conflicting_result_versions": "\nUNION ALL\n".join(f"""
SELECT '{label}' AS session_type, season, round, constructorId AS constructor_id,
       driverId AS driver_id, count(DISTINCT {_TUPLE}) AS versions,
       count(DISTINCT file_name) AS files, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM {t} WHERE season IS NOT NULL AND round IS NOT NULL AND constructorId IS NOT NULL
  AND driverId IS NOT NULL
GROUP BY season, round, constructorId, driverId HAVING count(DISTINCT {_TUPLE}) >= 2"""
        for label, t in ((RACES, "race_results"), (SPRINTS, "sprint_results"))),
    "redelivered_files": "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH keys AS (SELECT DISTINCT file_name, {_KEY_STRUCT} AS k FROM {t}),
  files AS (SELECT file_name, list_sort(list(k)) AS ks, count(*) AS n,
                   (SELECT min(landed_at) FROM {t} x WHERE x.file_name = keys.file_name) AS fl
            FROM keys GROUP BY file_name),
  pairs AS (SELECT a.file_name AS original_file, b.file_name AS resent_file, a.n AS keys
            FROM files a JOIN files b ON a.ks = b.ks
            WHERE a.fl < b.fl OR (a.fl = b.fl AND a.file_name < b.file_name)),
  tuples AS (SELECT DISTINCT file_name, {_KEY_STRUCT} AS k, {_TUPLE} AS v FROM {t}),
  per_key AS (SELECT p.original_file, p.resent_file, t.k,
                     list_sort(list(DISTINCT t.v) FILTER (WHERE t.file_name = p.original_file)) AS va,
                     list_sort(list(DISTINCT t.v) FILTER (WHERE t.file_name = p.resent_file)) AS vb
              FROM pairs p JOIN tuples t ON t.file_name IN (p.original_file, p.resent_file)
              GROUP BY ALL)
  SELECT '{label}' AS session_type, p.original_file, p.resent_file, p.keys,
         count(*) FILTER (WHERE k.va IS DISTINCT FROM k.vb) AS changed_keys
  FROM pairs p LEFT JOIN per_key k ON p.original_file = k.original_file
    AND p.resent_file = k.resent_file
  GROUP BY ALL)""" for label, t in ((RACES, "race_results"), (SPRINTS, "sprint_results"))),
}
