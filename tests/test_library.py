"""Unit tests on small rows built here (all names and values are made up for the tests),
including odd rows: NULLs, repeats, padded and mixed-case text."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pitwall.functions import digits_only, full_name, has_points, is_podium, is_win, \
    points_or_zero, title_case, utc_date
from pitwall.operators.cleaning import dedup_by_key, asc_nulls_last, rename_columns
from pitwall.plans import refresh, silver
from pitwall.sources import schemas
from pitwall.sources.files import add_audit_columns, read_csv, read_json_lines, \
    read_json_multiline
from pitwall.sources.tables import SchemaMismatchError, create_layers, overwrite_table


def _one(df):
    return [tuple(r) for r in df.collect()]


def test_title_case_rules(spark):
    df = spark.createDataFrame([("saint-rémy sur mer",), ("o'hara",), ("McDONALD jr.",),
                                ("  two  spaces ",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Saint-rémy Sur Mer", "O'hara", "Mcdonald Jr.", "  Two  Spaces ", None, ""]
    again = df.select(title_case(title_case("s"))).collect()
    assert [r[0] for r in again] == got


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("ada", "LOVE"), (None, "smith"), ("jo", None), (None, None)],
                               "g string, f string")
    assert [r[0] for r in df.select(full_name("g", "f")).collect()] == \
        ["Ada Love", "Smith", "Jo", ""]


def test_flags_keep_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (3, 0.0), (None, None), (4, float("nan"))],
                               "p int, pts float")
    rows = df.select(is_win("p"), is_podium("p"), has_points("pts"), points_or_zero("pts")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True, 5.0), (False, True, False, 0.0),
                                        (None, None, None, 0.0), (False, False, True, 0.0)]


def test_digits_only_and_utc_date(spark):
    df = spark.createDataFrame([("12",), ("R",), ("",), (None,), ("1a",)], "t string")
    assert [r[0] for r in df.select(digits_only("t")).collect()] == [True, False, False, False, False]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = spark.createDataFrame([(dt.datetime(2020, 1, 2, 1, 0, tzinfo=dt.timezone.utc),)],
                                   "ts timestamp")
        assert ts.select(utc_date("ts")).collect()[0][0] == dt.date(2020, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rename_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        rename_columns(df, {"b": "c"})


def test_dedup_survivor_ignores_order_and_partitioning(spark):
    rows = [("k1", "b", 2), ("k1", "a", None), ("k1", "a", 1), (None, "z", 1), (None, "y", 1),
            ("k2", None, 1), ("k2", "c", 1)]
    want = None
    for parts in (1, 3, 7):
        for rev in (False, True):
            df = spark.createDataFrame(rows[::-1] if rev else rows, "k string, v string, n int")
            got = sorted(_one(dedup_by_key(df.repartition(parts), ["k"],
                                           asc_nulls_last(["v", "n"]))), key=str)
            want = want or got
            assert got == want
    assert sorted(want, key=str) == sorted([("k1", "a", 1), (None, "y", 1), ("k2", "c", 1)], key=str)


def test_hot_key_dedup_plan_limits_before_shuffle(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3 == 0).cast("string").alias("k"),
                                      F.col("id").alias("v"))
    out = dedup_by_key(df, ["k"], asc_nulls_last(["v"]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert sorted(_one(out)) == [("false", 1), ("true", 0)]


def test_csv_binds_by_position_and_fails_fast(spark):
    d = tempfile.mkdtemp(prefix="pitwall-csv-")
    path = os.path.join(d, "circuits.csv")
    with open(path, "w") as fh:
        fh.write("circuitId,url,circuitName,lat,long,locality,country\n")
        fh.write('c1,u,"name, with comma",1.5,2.5,town,land\n')
        fh.write(",u,,,,,\n")
    df = add_audit_columns(read_csv(spark, path, schemas.CIRCUITS.ddl))
    rows = df.select("circuitId", "circuitName", "lat", "file_name").collect()
    assert [tuple(r) for r in rows] == [("c1", "name, with comma", 1.5, "circuits.csv"),
                                        (None, None, None, "circuits.csv")]
    bad = os.path.join(d, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("season,round,url,raceName,date,circuitId\nx,1,u,n,2020-01-01,c\n")
    with pytest.raises(Exception):
        read_csv(spark, bad, schemas.RACES.ddl).collect()


def test_json_readers(spark):
    d = tempfile.mkdtemp(prefix="pitwall-json-")
    lines = os.path.join(d, "a b.json")
    with open(lines, "w") as fh:
        fh.write(json.dumps({"constructorId": "k", "name": "N", "extra": 1}) + "\n")
        fh.write(json.dumps({"constructorId": None, "name": "M", "nationality": "x"}) + "\n")
    df = add_audit_columns(read_json_lines(spark, lines, schemas.CONSTRUCTORS.ddl))
    assert [tuple(r) for r in df.select("constructorId", "nationality", "file_name").collect()] == \
        [("k", None, "a b.json"), (None, "x", "a b.json")]
    arrays = os.path.join(d, "arrays")
    os.makedirs(arrays)
    with open(os.path.join(arrays, "s1.json"), "w") as fh:
        fh.write(json.dumps([{"season": 2021, "round": 1}, {"season": None, "round": 2}], indent=2))
    got = read_json_multiline(spark, arrays, schemas.SPRINTS.ddl).select("season", "round")
    assert sorted(_one(got), key=str) == sorted([(2021, 1), (None, 2)], key=str)
    with pytest.raises(Exception):
        read_json_lines(spark, arrays, schemas.SPRINTS.ddl).collect()


def test_safe_overwrite(spark):
    root = tempfile.mkdtemp(prefix="pitwall-wh-")
    create_layers(spark, root, "t_safe")
    name = "t_safe_gold.pairs"
    a = spark.createDataFrame([("A", "x")], "nationality string, continent string")
    overwrite_table(a, name)
    with pytest.raises(SchemaMismatchError):
        overwrite_table(a.withColumn("extra", F.lit(1)), name)
    failing = a.withColumn("continent", F.when(F.lit(True), F.raise_error(F.lit("boom"))))
    failing = failing.select("nationality", F.col("continent").cast("string"))
    with pytest.raises(Exception):
        overwrite_table(failing, name)
    assert _one(spark.table(name)) == [("A", "x")]
    b = spark.createDataFrame([("B", "y"), ("C", "z")], "NATIONALITY string, continent string")
    overwrite_table(b, name)
    assert sorted(_one(spark.table(name))) == [("B", "y"), ("C", "z")]


def test_merge_is_idempotent_and_order_free(spark):
    base = dict(constructorId="k", date=dt.date(2020, 3, 1), driverId="d", grid=1, laps=50,
                number=7, points=10.0, position=1, positionText="1", raceName="a gp", round=1,
                season=2020, status="Finished", url="u")
    t1 = dt.datetime(2020, 3, 2, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)
    first = [Row(**base, file_name="f1.json", landed_at=t1),
             Row(**{**base, "driverId": "e", "position": 2, "positionText": "2"},
                 file_name="f1.json", landed_at=t1),
             Row(**{**base, "season": None}, file_name="f1.json", landed_at=t1)]
    resend = [Row(**{**base, "points": 0.0, "positionText": "D", "status": "Disqualified"},
                  file_name="f1_v2.json", landed_at=t2)]
    ddl = schemas.RESULTS_DDL + ", file_name string, landed_at timestamp"
    b1, b2 = spark.createDataFrame(first, ddl), spark.createDataFrame(resend, ddl)
    table = tempfile.mkdtemp(prefix="pitwall-merge-") + "/t"
    for i, batch in enumerate((b1, b2, b2, b1)):
        refresh.merge_results(spark, batch, table, f"{table}-staging-{i}")
    merged = refresh.read_merged(spark, table)
    want = silver.current_results(b1.unionByName(b2))
    cols = [c for c in want.columns]
    assert sorted(_one(merged.select(*cols)), key=str) == sorted(_one(want), key=str)
    assert merged.filter("driver_id = 'd'").select("finish_position_text").collect()[0][0] == "D"


def test_components_on_a_long_chain(spark):
    from pitwall.operators.graph import connected_components
    # Made-up vertices: a chain v00 - v01 - ... - v59 linked pairwise through groups, in
    # shuffled group order, plus one vertex without groups.
    n = 60
    names = [f"v{i:02d}" for i in range(n)]
    members = [(names[i], f"g{i}") for i in range(n - 1)] + \
              [(names[i + 1], f"g{i}") for i in range(n - 1)]
    m = spark.createDataFrame(members[::-1], "id string, group string")
    v = spark.createDataFrame([(x,) for x in names] + [("alone",)], "id string")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(v, m).collect()}
    assert got == {**{x: ("v00", n) for x in names}, "alone": ("alone", 1)}


def test_validation_splits_every_row(spark, small):
    from pitwall.plans import quality
    raw = spark.read.parquet(f"{small}/race_results.parquet")
    root = tempfile.mkdtemp(prefix="pitwall-validate-")
    quality.write_validation(raw, f"{root}/validated", f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/validated")
    broken = spark.read.parquet(f"{root}/quarantine")
    assert clean.count() + broken.count() == raw.count()
    assert broken.filter(F.size("reasons") == 0).count() == 0
    together = clean.unionByName(broken.drop("reasons"))
    assert together.exceptAll(raw).count() == 0 and raw.exceptAll(together).count() == 0


def test_export_reads_one_season_folder(spark, small):
    from pitwall.plans import inputs
    out = tempfile.mkdtemp(prefix="pitwall-export-") + "/fact"
    fact = inputs.fact_season_results(spark, small)
    refresh.export_by_season(fact, out)
    seasons = sorted(r[0] for r in fact.select("season").distinct().collect() if r[0] is not None)
    one = refresh.read_export(spark, out, seasons[0])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and f"(season#" in plan
    files = set(one.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert all(f"season={seasons[0]}/" in f for f in files)
    assert one.count() == fact.filter(F.col("season") == seasons[0]).count()
    assert os.path.isdir(os.path.join(out, f"season={seasons[0]}"))


def test_rolling_form_with_one_dominant_driver(spark):
    from pyspark.sql import Window
    from pitwall.plans.analytics import rolling_driver_form
    # Made-up results: driver "hot" holds most rows, spread over every range partition.
    rows = [("hot" if i % 10 else f"d{i % 7}", 2000 + i // 40, i % 40 + 1, f"k{i % 3}",
             dt.date(2000, 1, 1) + dt.timedelta(days=i // 3), float(i % 11) if i % 13 else None)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "driver_id string, season int, round int, "
                                     "constructor_id string, date date, points float")
    got = rolling_driver_form(df.repartition(7))
    w = (Window.partitionBy("driver_id").orderBy("date", "season", "round", "constructor_id")
         .rowsBetween(-4, 0))
    want = df.select("season", "round", "constructor_id", "driver_id", "date",
                     F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points")) \
        .select("*", F.avg("points").over(w).alias("form"),
                F.count(F.lit(1)).over(w).cast("int").alias("races_in_window"))
    key = lambda r: (r["driver_id"], r["date"], r["season"], r["round"], r["constructor_id"])
    g = sorted(got.collect(), key=key)
    e = sorted(want.collect(), key=key)
    assert len(g) == len(e) == 3000
    for a, b in zip(g, e):
        assert key(a) == key(b) and a["races_in_window"] == b["races_in_window"]
        assert a["form"] == pytest.approx(b["form"], rel=1e-12)
