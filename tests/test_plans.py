"""Physical plans: no Python evaluation, pruned scans, windows only above aggregates."""

from __future__ import annotations

import pytest

from table_checks import data_root
from registry import plan

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical(spark, name, root):
    df = plan(name)(spark, root)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_responses", "leaderboards", "top_wall", "comment_search",
                                  "negative_feedback_by_course", "module_time_report", "calibration_pool"])
def test_no_python_evaluation(spark, name):
    text = physical(spark, name, data_root("sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_rating_scan_reads_only_needed_columns(spark):
    df = plan("instructor_leaderboard")(spark, data_root("sf0.001"))
    scans = [line for line in df._jdf.queryExecution().simpleString().split("\n") if "ReadSchema" in line]
    assert scans and all("comment" not in s and "user_name" not in s for s in scans)


def test_global_window_sits_above_aggregate(spark):
    text = physical(spark, "instructor_leaderboard", data_root("sf0.001"))
    lines = text.split("\n")
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    assert any("HashAggregate" in line for line in lines[window:])


def test_ingest_shuffles_the_lines_once(spark):
    from classpulse.operators.ingest import build_responses
    from classpulse.plans.common import rule_book, survey_lines
    root = data_root("sf0.001")
    built = build_responses(survey_lines(spark, root), rule_book(spark, root))
    text = built._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in text.split("\n") if "Exchange hashpartitioning(family" in line]
    assert len(keyed) == 1


@pytest.mark.parametrize("name", ["leaderboards", "instructor_profiles", "course_profiles"])
def test_boards_and_profiles_read_the_responses_once(spark, name):
    """What ranks and joins reads the stored sums, never the responses again."""
    files = plan(name)(spark, data_root("sf0.001")).inputFiles()
    assert files and all("/steps/ratings-" in f or "/steps/sorted-" in f for f in files)
