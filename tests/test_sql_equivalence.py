"""Every job with an equivalent SQL statement returns exactly the rows that statement
returns, on the small and odd tables (which hold NULLs, repeats and repeated keys)."""

from __future__ import annotations

import os

import pytest

from pitwall import jobs
from pitwall.plans import  silver
from tests.conftest import assert_matches_sql, data_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_current_results_match_equivalent_sql(spark, scale):
    root = data_dir(scale)
    assert_matches_sql(jobs.silver_race_results(spark, root), root,
                       silver.CURRENT_RACE_RESULTS_SQL, drop=("time_stamp", "file_path"))
    assert_matches_sql(jobs.silver_sprint_results(spark, root), root,
                       silver.CURRENT_SPRINT_RESULTS_SQL, drop=("time_stamp", "file_path"))
    assert_matches_sql(jobs.silver_race_results_legacy_key(spark, root), root,
                       silver.LEGACY_KEY_RACE_RESULTS_SQL, drop=("time_stamp", "file_path"))
