"""Tyre stints, versions of results and corrected standings, on rows made up for the tests and
by laws that hold on any table."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from pitwall import jobs
from pitwall.plans import history, silver, timing
from tests.conftest import data_dir, normalised

START = datetime(2024, 5, 1, 12)
RESULT = ("constructorId string, date date, driverId string, grid int, laps int, number int, points float, "
          "position int, positionText string, raceName string, round int, season int, status string, "
          "url string, file_name string, landed_at timestamp")


def result(points, day, file, driver="ada"):
    return ("red", START.date(), driver, 1, 50, 7, points, 1, "1", "a race", 1, 2024, "Finished", None,
            file, START + timedelta(days=day))


def test_stints_skip_missing_laps_and_repeated_messages(spark):
    def message(lap, tyre, second, driver="ada", sector=3):
        return (2024, 1, driver, lap, sector, 300.0, tyre, START + timedelta(seconds=second))

    rows = [message(0, "soft", 0), message(1, "soft", 90), message(1, "soft", 90), message(1, "hard", 60, sector=2),
            message(3, "soft", 270), message(4, "hard", 361), message(5, "soft", 450), message(6, None, 540),
            message(None, "soft", 1), message(1, "soft", 90, driver=None)]
    telemetry = spark.createDataFrame(rows, "season int, round int, driverId string, lap int, sector int, "
                                            "speed float, tyre string, sentAt timestamp")
    results = silver.current_results(spark.createDataFrame([result(25.0, 1, "a")], RESULT))
    found = timing.tyre_stints(telemetry, timing.lap_times(telemetry), results).orderBy("stint").collect()
    assert [tuple(r)[3:] for r in found] == [
        (1, "soft", 1, 3, 2, 90.0, 1), (2, "hard", 4, 4, 1, 91.0, 1), (3, "soft", 5, 5, 1, 89.0, 1)]


def test_versions_start_only_with_a_change(spark):
    races = spark.createDataFrame([result(25.0, 1, "a"), result(25.0, 1, "a"), result(25.0, 2, "b"),
                                   result(0.0, 3, "c"), result(25.0, 4, "d"), result(1.0, 1, "a", None)], RESULT)
    sprints = spark.createDataFrame([result(None, 1, "s"), result(None, 2, "t")], RESULT)
    found = history.result_versions(races, sprints).orderBy("session_type", "version").collect()
    day = lambda n: START + timedelta(days=n)
    assert [(r.session_type, r.version, r.points, r.valid_from, r.valid_to) for r in found] == [
        ("RACES", 1, 25.0, day(1), day(3)), ("RACES", 2, 0.0, day(3), day(4)), ("RACES", 3, 25.0, day(4), None),
        ("SPRINTS", 1, None, day(1), None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_versions_are_the_current_results(spark, scale):
    root = data_dir(scale)
    columns = ["season", "round", "constructor_id", "driver_id", "points", "finish_position",
               "finish_position_text", "status"]
    versions = jobs.result_version_history(spark, root).filter("valid_to IS NULL")
    for session, job in (("RACES", jobs.silver_race_results), ("SPRINTS", jobs.silver_sprint_results)):
        assert (normalised(versions.filter(versions.session_type == session).select(columns).collect())
                == normalised(job(spark, root).select(columns).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_end_in_the_current_standings(spark, scale):
    root = data_dir(scale)
    found = jobs.championship_corrections(spark, root)
    columns = ["season", "driver_id", "points", "rank"]
    assert (normalised(found.select(columns).collect())
            == normalised(jobs.driver_standings(spark, root).select(columns).collect()))
