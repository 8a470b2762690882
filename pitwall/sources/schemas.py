"""Fixed landing schemas and the per-dataset specs the ingest and cleaning jobs share.

Schemas are never inferred. CSV binds fields by position; JSON binds them by exact name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

CIRCUITS_DDL = (
    "circuitId STRING, url STRING, circuitName STRING, lat DOUBLE, long DOUBLE, "
    "locality STRING, country STRING"
)
RACES_DDL = "season INT, round INT, url STRING, raceName STRING, date DATE, circuitId STRING"
CONSTRUCTORS_DDL = "constructorId STRING, name STRING, nationality STRING, url STRING"
DRIVERS_DDL = (
    "driverId STRING, name STRUCT<givenName: STRING, familyName: STRING>, dateOfBirth DATE, "
    "nationality STRING, url STRING"
)
RESULTS_DDL = (
    "constructorId STRING, date DATE, driverId STRING, grid INT, laps INT, number INT, "
    "points FLOAT, position INT, positionText STRING, raceName STRING, round INT, season INT, "
    "status STRING, url STRING"
)
SPRINTS_DDL = (
    "date DATE, raceName STRING, round INT, season INT, url STRING, constructorId STRING, "
    "driverId STRING, grid INT, laps INT, number INT, points FLOAT, position INT, "
    "positionText STRING, status STRING"
)
# A message from a car as it was delivered; it may be delivered again later.
TELEMETRY_DDL = (
    "messageId BIGINT, season INT, round INT, driverId STRING, lap INT, sector INT, speed FLOAT, "
    "tyre STRING, sentAt TIMESTAMP, received_at TIMESTAMP"
)
NATIONALITY_REGION_DDL = "nationality STRING, continent STRING"

# The 14 landing fields of a result, in race-results order; sprint files carry the same
# fields in another order.
RESULT_FIELDS = [
    "constructorId", "date", "driverId", "grid", "laps", "number", "points", "position",
    "positionText", "raceName", "round", "season", "status", "url",
]
RESULT_KEY = ["season", "round", "constructorId", "driverId"]


def schema_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class LandingSource:
    """How one landing source is laid out and read."""

    name: str
    ddl: str
    fmt: str                 # "csv", "jsonl" or "json_array"
    landing_name: str        # file name, or folder name for folder sources
    is_folder: bool = False
    keys: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)


CIRCUITS = LandingSource("circuits", CIRCUITS_DDL, "csv", "circuits.csv", keys=("circuitId",))
RACES = LandingSource("races", RACES_DDL, "csv", "races.csv", keys=("season", "round"))
CONSTRUCTORS = LandingSource("constructors", CONSTRUCTORS_DDL, "jsonl", "constructors.json",
                             keys=("constructorId",))
DRIVERS = LandingSource("drivers", DRIVERS_DDL, "jsonl", "drivers.json", keys=("driverId",))
RESULTS = LandingSource("race_results", RESULTS_DDL, "jsonl", "results", is_folder=True,
                        keys=tuple(RESULT_KEY))
SPRINTS = LandingSource("sprint_results", SPRINTS_DDL, "json_array", "sprints", is_folder=True,
                        keys=tuple(RESULT_KEY))
TELEMETRY = LandingSource("telemetry", TELEMETRY_DDL, "jsonl", "telemetry", is_folder=True,
                          keys=("messageId",))

LANDING_SOURCES = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)
