"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs),
so they stay inside whole-stage code generation."""

from pitwall.functions.text import digits_only, full_name, title_case
from pitwall.functions.racing import (
    has_points,
    is_podium,
    is_win,
    points_or_zero,
    session_tag,
    utc_date,
)

__all__ = [
    "digits_only",
    "full_name",
    "has_points",
    "is_podium",
    "is_win",
    "points_or_zero",
    "session_tag",
    "title_case",
    "utc_date",
]
