"""How building the responses spreads the survey lines."""

from __future__ import annotations

from classpulse.operators.ingest import build_responses
from classpulse.sources.rules import RuleBook
from classpulse.sources.tables import SURVEY_ANSWERS


def test_lines_are_not_sorted_before_their_shuffle(spark):
    lines = spark.createDataFrame([], SURVEY_ANSWERS)
    book = RuleBook({"g": "instructor_grade"}, [], [], [])
    plan = build_responses(lines, book, [])._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("REPARTITION_BY_COL"):]
    assert "min_by" in plan and "min_by" not in below.split("Scan")[0]


def test_responses_are_not_shuffled_again_for_their_course_and_role(spark):
    """With any number of titles and addresses, the lines' own shuffle is the only one."""
    lines = spark.createDataFrame([], SURVEY_ANSWERS)
    book = RuleBook({"g": "instructor_grade"}, [("intro", "Intro")], [("coach", "Coach")], [])
    plan = build_responses(lines, book, [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
