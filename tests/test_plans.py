"""Physical-plan properties: filters and column pruning reach the Parquet scan, small
lookups are broadcast, the fact table adds no shuffle, and queries run no Python code."""

from __future__ import annotations

import inspect

import pytest

from pitwall import jobs
from pitwall.plans import inputs, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_key_filter_and_pruning_reach_scan(spark, small):
    plan = _plan(jobs.results_per_season(spark, small))
    assert "ReadSchema: struct<season:int>" in plan
    cur = _plan(jobs.grid_position_impact(spark, small))
    assert "PushedFilters: [IsNotNull(season), IsNotNull(round), IsNotNull(constructorId), " \
           "IsNotNull(driverId)" in cur


def test_lookup_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(inputs.dim_drivers(spark, small))


def test_fact_union_adds_no_shuffle_beyond_dedup(spark, small):
    plan = _plan(inputs.fact_season_results(spark, small))
    # One exchange per input: the de-duplication shuffle of race and of sprint results.
    assert plan.count("Exchange hashpartitioning") == 2


def test_first_and_latest_landings_share_one_shuffle(spark, small):
    corrections = jobs.championship_corrections(spark, small)
    corrections.collect()  # shared shuffles show once the plan has run
    assert "ReusedExchange" in _plan(corrections).split("== Initial Plan ==")[0]


def test_versions_are_computed_once_for_past_standings(spark, small):
    # Races and sprints for the versions, and races for the results that are asked about.
    assert _plan(jobs.standings_as_of(spark, small)).count("FileScan parquet") == 3


def test_result_rows_are_not_broadcast_to_compare_files(spark, small):
    lines = _plan(jobs.redelivered_files(spark, small)).splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
            assert "FileScan" not in "".join(lines[at:end])
    assert "FileScan" in "".join(lines)


# pace_changes cuts each car's laps by dynamic programming, which built-in functions can't express.
PYTHON_FREE = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == "pitwall.jobs" and not n.startswith("_")
               and n not in ("driver_strength_rank", "teammate_components",
                             "podium_probability_model", "retirement_risk_model",
                             "approx_top_constructors", "export_fact_by_season",
                             "nationality_region_lookup", "pace_changes")]


# The jobs of these tables return them read back; their rows come from these plans.
TABLE_ROWS = [inputs.current_race_results, inputs.current_sprint_results, inputs.dim_races,
              inputs.dim_drivers, inputs.dim_constructors, inputs.fact_season_results]


@pytest.mark.parametrize("query", [getattr(jobs, n) for n in PYTHON_FREE] + TABLE_ROWS)
def test_no_python_in_plan(spark, small, query):
    plan = _plan(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_page_addresses_are_not_read_for_current_results(spark, small):
    assert "url" not in _plan(inputs.current_race_results(spark, small))


def test_versions_of_results_are_shuffled_once(spark, small):
    assert _plan(inputs.result_versions(spark, small)).count("Exchange hashpartitioning") == 1


def test_only_changed_results_are_compared_whole(spark, small):
    assert _plan(jobs.conflicting_result_versions(spark, small)).count("LeftSemi, BuildRight") == 2


def test_linking_teammates_needs_no_survivors(spark, small, monkeypatch):
    """Which version of a result is current does not matter to who drove for whom."""
    monkeypatch.setattr(silver, "dedup_by_key", None)
    assert jobs.teammate_components(spark, small).count() > 0
