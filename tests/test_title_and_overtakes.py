"""Leaders after each round, decided titles and overtakes, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pitwall.plans import timing

RESULT = "season int, round int, driver_id string, points double, finish_position_text string"


def season(spark, rows, year=2024):
    return spark.createDataFrame([(year, n, driver, points, "1") for n, driver, points in rows], RESULT)


def test_overtakes_need_both_laps_of_both_cars(spark):
    def message(driver, lap, second, tyre="soft", sector=3):
        return (2024, 1, driver, lap, sector, 300.0, tyre, datetime(2024, 5, 1) + timedelta(seconds=second))

    rows = [message("ada", 1, 90), message("bob", 1, 91), message("eve", 1, 92),
            message("ada", 2, 182, "hard"), message("bob", 2, 181), message("eve", 2, 182),
            message("bob", 2, 500),  # delivered again, later
            message("bob", 3, 272), message("eve", 3, 271),
            message("ada", 4, 350, "hard"), message("bob", 4, 360), message("eve", 4, 361)]
    telemetry = spark.createDataFrame(rows, "season int, round int, driverId string, lap int, sector int, "
                                            "speed float, tyre string, sentAt timestamp")
    found = [tuple(r)[2:] for r in timing.overtakes(telemetry).orderBy("lap").collect()]
    # Level on lap 2, eve has not passed ada; ada has no lap 3 and so passes nobody on lap 4.
    assert found == [(2, "bob", "ada", True), (3, "eve", "bob", False), (4, "bob", "eve", False)]
