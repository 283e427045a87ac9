"""Physical-plan checks: pushed filters, pruned columns, one scan for a profile, no Python in typed jobs."""

from __future__ import annotations

import re

import pytest

from quarry.plans import fares, gradebook, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_pushed_and_columns_pruned(spark, small_dir):
    plan = _plan(trips.top_pickup_zones_on_day(spark, small_dir))
    scan = plan[plan.index("FileScan"):]
    assert "PushedFilters: [IsNotNull(pickup_at), GreaterThanOrEqual(pickup_at" in scan
    assert "ReadSchema: struct<pickup_at:timestamp_ntz,pulocationid:int>" in scan
    assert "partial_count" in plan


def test_profile_reads_trips_once(spark, small_dir):
    assert _plan(trips.trip_column_profile(spark, small_dir)).count("FileScan") == 1


def test_per_day_top_k_limits_before_shuffle(spark, small_dir):
    plan = _plan(trips.top_pickup_zones_per_day(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _carries_whole_text(df) -> bool:
    """True if the rows cut from a file's text still hold all of that text."""
    plan = _plan(df)
    assert "Generate posexplode(split(" in plan
    return re.search(r"\[[^\[\]]*content#\d+[^\[\]]*\], false, \[", plan) is not None


def test_file_monitor_reads_each_file_text_once(spark, small_dir, tmp_path):
    assert not _carries_whole_text(fares.fare_model_file_monitor(spark, small_dir, f"{tmp_path}/model"))


def test_course_standing_reads_each_file_text_once(spark, small_dir):
    assert not _carries_whole_text(gradebook.gradebook_course_standing(spark, small_dir))


def _deals_blocks_of_text(df) -> bool:
    """True if blocks of the files' texts are dealt to the tasks before lines are cut from them and read."""
    source = _plan(df).split("Generate posexplode(split(", 1)[1].split("Generate ", 1)[0]
    return "REPARTITION_BY_COL" in source


def test_file_monitor_deals_blocks_of_text(spark, small_dir, tmp_path):
    assert _deals_blocks_of_text(fares.fare_model_file_monitor(spark, small_dir, f"{tmp_path}/model"))


def test_course_standing_deals_blocks_of_text(spark, small_dir):
    assert _deals_blocks_of_text(gradebook.gradebook_course_standing(spark, small_dir))
