"""Changes of pace against all ways to cut a race, and answers from saved summaries against the
rows themselves. Lap times are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans import inputs, summaries, timing
from pitwall.session import new_work_dir
from tests.conftest import data_dir


def every_way(times):
    n = len(times)
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                parts = np.split(np.array(times), cuts)
                yield round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * len(parts), 7), len(parts), list(cuts)


@pytest.mark.parametrize("seed", range(8))
def test_cuts_equal_the_best_of_all_ways(seed):
    rng = random.Random(seed)
    times = [90 + rng.choice([0, 0, 2, 4]) + rng.random() * (seed % 2) for _ in range(13)]
    assert timing.cut_stretches(times) == min(every_way(times))[2]


def test_pace_changes_skip_stops_and_short_races(spark):
    paces = [90.0] * 5 + [120.0] + [94.0] * 5
    rows = [(2024, 1, "ada", lap, t) for lap, t in enumerate(paces, 1)] + [(2024, 1, "bob", lap, 90.0 + lap % 2 * 5) for lap in range(1, 6)]
    rows += [(2024, 1, "cyd", 1, None), (2024, 1, "cyd", 2, 0.0)]
    laps = spark.createDataFrame(rows, "season int, round int, driver_id string, lap int, lap_time double")
    assert [tuple(r) for r in timing.pace_changes(laps).collect()] == [(2024, 1, "ada", 7, 90.0, 94.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summaries_answer_within_their_bounds(spark, scale):
    results = inputs.landing(spark, data_dir(scale), "race_results")
    store = new_work_dir(spark, "summaries")
    early = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    for part in (results.filter(early), results, results):  # files that are known add nothing
        summaries.save_summaries(part, store)
    rows = [r for r in results.select("season", "driverId", "laps").collect() if r.season is not None]
    found = {(r.first_season, r.last_season): r for r in summaries.season_spans(spark, store).collect()}
    seasons = sorted({r.season for r in rows})
    assert len(found) == len(seasons) * (len(seasons) + 1) // 2
    for first, last in [(seasons[0], seasons[-1]), (seasons[3], seasons[3]), *random.Random(2).sample(sorted(found), 25)]:
        inside, answer = [r for r in rows if first <= r.season <= last], found[first, last]
        drivers, laps = len({r.driverId for r in inside} - {None}), sorted(r.laps for r in inside if r.laps is not None)
        assert answer.result_rows == len(inside)
        assert abs(answer.drivers_estimate - drivers) <= 0.05 * drivers
        low, high = np.searchsorted(laps, answer.laps_p50) + 1, np.searchsorted(laps, answer.laps_p50, "right")
        slack = max(1, 0.01 * len(laps))
        assert low - slack <= 0.5 * len(laps) <= high + slack
