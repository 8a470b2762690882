"""Graph results on shapes that end early, table swaps and merges that are interrupted, and
odd names and values. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitwall import jobs
from pitwall.functions import digits_only
from pitwall.operators.graph import merge_stars
from pitwall.plans import refresh
from pitwall.session import new_work_dir
from pitwall.sources import tables
from pitwall.sources.files import add_audit_columns, read_json_lines
from pitwall.streaming import results


def roots(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    found = {r["vertex"]: r["root"] for r in merge_stars(df).collect()}
    return {v: found.get(v, v) for e in edges for v in e}


def test_chain_is_one_component(spark):
    assert set(roots(spark, [(0, 3), (3, 2), (2, 4), (4, 1)]).values()) == {0}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    parent = list(range(300))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    assert roots(spark, edges) == {v: find(v) for e in edges for v in e}


def test_failed_swap_keeps_old_table(spark, monkeypatch):
    db = tables.create_layers(spark, new_work_dir(spark, "swap"), "swaptest")[0]
    name = f"{db}.numbers"
    tables.overwrite_table(spark.range(3), name)
    rename = tables.rename_table

    def fail(spark, old, new):
        if "__staging_" in old:
            raise OSError("made up: the catalog is away")
        rename(spark, old, new)

    monkeypatch.setattr(tables, "rename_table", fail)
    with pytest.raises(OSError):
        tables.overwrite_table(spark.range(5), name)
    assert spark.table(name).count() == 3
    monkeypatch.undo()
    tables.overwrite_table(spark.range(5), name)
    assert spark.table(name).count() == 5


def test_replayed_merge_restores_a_lost_season(spark, small):
    raw = spark.read.parquet(f"{small}/race_results.parquet").filter("season in (2020, 2021)")
    table, staging = new_work_dir(spark, "merge"), new_work_dir(spark, "staging")
    refresh.merge_results(spark, raw, table, staging)
    before = sorted(refresh.read_merged(spark, table).drop("time_stamp").collect(), key=str)
    # As if the run had stopped after removing a season.
    spark.read.parquet(table).filter("season = 2021").write.mode("overwrite") \
        .partitionBy("season").parquet(table + "-cut")
    refresh.merge_results(spark, raw, table + "-cut", staging)
    after = sorted(refresh.read_merged(spark, table + "-cut").drop("time_stamp").collect(), key=str)
    assert before == after


def test_new_checkpoint_merges_despite_old_staging(spark, small):
    root = new_work_dir(spark, "upsert")
    raw = spark.read.parquet(f"{small}/race_results.parquet").drop("file_name")
    for run, season in enumerate((2020, 2021)):
        raw.filter(f"season = {season}").write.mode("append").json(
            f"{root}/landing", timestampFormat=results.LANDED_AT_FORMAT)
        results.run_upsert(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint-{run}", f"{root}/staging")
    merged = refresh.read_merged(spark, f"{root}/table")
    assert {r["season"] for r in merged.select("season").distinct().collect()} == {2020, 2021}


def test_file_names_keep_plus_blank_and_percent(spark):
    folder = new_work_dir(spark, "names")
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    names = {"a+b.json", "a b.json", "a%b.json"}
    for name in names:
        path = fs.Path(folder.removeprefix("file:"), name)
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(b'{"x": 1}\n'))
        out.close()
    rows = add_audit_columns(read_json_lines(spark, folder, "x int"))
    assert {r["file_name"] for r in rows.collect()} == names


def test_digits_only_rejects_a_final_newline(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("R",), (None,)], "t string")
    assert [r[0] for r in rows.select(digits_only("t")).collect()] == [True, False, False, False]


def test_cleaning_job_reports_and_replaces(spark):
    db = tables.create_layers(spark, new_work_dir(spark, "clean"), "cleantest")[1]
    rows = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (1, dt.date(2020, 1, 1)), (None, None)], "k int, d date")
    for _ in range(2):
        kept = refresh.clean_table(rows, lambda df: df.dropna().distinct(), f"{db}.t", ["k"])
        assert kept.count() == 1
    report = spark.table(f"{db}.t_cleaning_report").first()
    assert (report["null_key_rows"], report["duplicates_before"], report["duplicates_after"]) == (1, 1, 0)


def test_lookup_keeps_its_pairs_when_the_new_ones_fail(spark, small, monkeypatch):
    db = tables.create_layers(spark, new_work_dir(spark, "lookup"), "lookuptest")[2]
    pairs = spark.read.parquet(f"{small}/nationality_region.parquet")
    for _ in range(2):
        assert refresh.rebuild_lookup(spark, f"{db}.regions", pairs).count() == 24

    def fail(rows, name):
        raise OSError("made up: the store is away")

    monkeypatch.setattr(refresh, "insert_values", fail)
    with pytest.raises(OSError):
        refresh.rebuild_lookup(spark, f"{db}.regions", pairs.limit(3))
    assert spark.table(f"{db}.regions").count() == 24
    monkeypatch.undo()
    assert refresh.rebuild_lookup(spark, f"{db}.regions", pairs.limit(3)).count() == 3
    assert [t.name for t in spark.catalog.listTables(db)] == ["regions"]


def test_jobs_overwrite_the_tables_of_a_named_database(spark, small):
    db = tables.create_layers(spark, new_work_dir(spark, "named"), "namedtest")[2]
    first, second = (jobs.dim_races(spark, small, database=db).count() for _ in range(2))
    assert first == second > 0
    assert [t.name for t in spark.catalog.listTables(db)] == ["dim_races"]


def test_results_job_replaces_other_columns(spark, small):
    db = tables.create_layers(spark, new_work_dir(spark, "columns"), "columnstest")[1]
    spark.range(3).write.saveAsTable(f"{db}.results")
    spark.range(3).write.saveAsTable(f"{db}.sprints")
    assert "driver_id" in jobs.silver_race_results(spark, small, database=db).columns
    with pytest.raises(tables.SchemaMismatchError):
        jobs.silver_sprint_results(spark, small, database=db)
