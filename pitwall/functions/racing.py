"""Result flags and small domain expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RACES = "RACES"
SPRINTS = "SPRINTS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_tag(label: str) -> Column:
    """The constant session label of a fact row, 'RACES' or 'SPRINTS'."""
    if label not in (RACES, SPRINTS):
        raise ValueError(f"unknown session label {label!r}")
    return F.lit(label)


def is_win(position: Column | str) -> Column:
    """Finishing position equals 1; NULL in, NULL out."""
    return _col(position) == 1


def is_podium(position: Column | str) -> Column:
    """Finishing position from 1 to 3 inclusive; NULL in, NULL out."""
    return _col(position).between(1, 3)


def has_points(points: Column | str) -> Column:
    """Points strictly above zero; NaN counts as above (Spark orders NaN highest)."""
    return _col(points) > 0


def points_or_zero(points: Column | str) -> Column:
    """Points as double, with NULL and NaN counted as 0 (for sums over results)."""
    p = _col(points).cast("double")
    return F.coalesce(F.nanvl(p, F.lit(0.0)), F.lit(0.0))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
