"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from shelfwatch.registry import all_queries


@pytest.fixture
def plan_of(spark, awkward_dir, without_broadcast, capsys):
    def explain(name):
        all_queries()[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_page_filters_are_pushed_down_and_pages_are_parsed_once(plan_of):
    assert "EqualTo(platform,runway)" in plan_of("extract_runway")
    assert len(re.findall(r"\) ArrowEvalPython", plan_of("platform_dispatch"))) == 1


def test_history_windows_are_partitioned_by_slice(plan_of):
    windows = re.findall(
        r"windowspecdefinition\(([^)]*as_of[^)]*)", plan_of("sale_episodes")
    )
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize("name", ["catalog_as_of", "daily_availability", "page_scan"])
def test_calendars_and_runs_are_not_cross_joined(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


@pytest.mark.parametrize(("name", "most_jobs"), [("monitor_run", 50)])
def test_small_monitor_run_stays_within_job_limit(spark, sample_data, name, most_jobs):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        all_queries()[name](spark, str(sample_data / "sf0.1")).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(name)) <= most_jobs
