"""Responses that never reach the ratings, and why."""

from __future__ import annotations

import pytest

from classpulse.operators.ingest import dropped_responses
from classpulse.plans import feedback
from classpulse.sources.rules import RuleBook
from classpulse.sources.tables import SURVEY_ANSWERS, read_table
from table_checks import data_root

KEY = ["family", "user_id", "meeting_name"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_key_is_either_clean_or_dropped(spark, sf):
    root = data_root(sf)
    dropped = [tuple(r) for r in feedback.dropped_responses(spark, root).select(*KEY).collect()]
    clean = [tuple(r) for r in feedback.clean_responses(spark, root).select(*KEY).collect()]
    lines = read_table(spark, root, "survey_answers").selectExpr("family", "user_id", "meeting_name").distinct().collect()
    assert dropped and len(set(dropped)) == len(dropped) and not set(dropped) & set(clean)
    titles = {(f, u, t) for f, u, t in lines}
    assert {k for k in titles if k[2] not in (None, "")} - set(dropped) - set(clean) <= {k for k in titles if k[2] in ("N/A", "NA", "nan", "null", "None")}


def test_the_first_reason_counts(spark):
    """Made-up lines: each learner lacks one thing more than the next."""
    def line(no, user, answer="5", question="g", cohort=1, start="01/06/2024 10:00"):
        return ("main/FR/1.csv", no, "main", "FR", "02/06/2024 10:00", None, cohort, None, None, user, "U", None, question, None, answer, "ann", "m", 1,
                start, None)

    rows = [line(1, None), line(2, 1, question="c"), line(3, 2, "x", cohort=None, start="no"), line(4, 3, "x", start="no"), line(5, 4, "x"), line(5, 4, "x"),
            line(6, 4, "fine", "c"), line(7, 5)]
    book = RuleBook({"g": "instructor_grade", "c": "comment"}, [], [], [])
    got = {r.user_id: (r.reason, r.lines) for r in dropped_responses(spark.createDataFrame(rows, SURVEY_ANSWERS), book).collect()}
    assert got == {None: ("no_learner", 1), 1: ("no_instructor_grade", 1), 2: ("missing_metadata", 1), 3: ("bad_start", 1), 4: ("bad_grade", 2)}
