"""The learner overview on hand-worked rows."""

from __future__ import annotations

from classpulse.operators.learners import learner_overview
from classpulse.plans import calibration
from registry import plan


def test_learners_of_every_source(spark):
    table = spark.createDataFrame
    attendance = table([(1, 10), (1, 10), (1, 11), (2, 10), (None, 10), (5, None)], "user_id long, meeting_id long")
    lines = table([(1, 10), (1, 10), (1, 99), (2, None), (None, 10)], "user_id long, meeting_id long")
    responses = table([(1, 4.0, 5.0), (1, 5.0, 4.0), (1, 5.0, 4.0), (3, 2.0, 1.0)],
                      "user_id long, instructor_grade double, content_grade double")
    # Learner 1's latest payload has no modules; 4's two payloads are equally old, and 6 has none that was accepted.
    payloads = table([(100, 1, 1), (101, 1, 2), (102, 1, 3), (103, 4, 1), (104, 4, 1), (105, 6, 1)],
                     "fetch_id long, user_id long, fetched_at int").selectExpr(
        "fetch_id", "user_id", "timestamp_seconds(fetched_at) AS fetched_at")
    modules = table([(100, 50.0, 10.0), (101, 30.0, 20.0), (101, 30.0, 20.0), (101, 5.0, 20.0), (101, 9.0, 0.0),
                     (101, None, 20.0), (103, 60.0, 20.0), (104, 3.0, 20.0)],
                    "fetch_id long, user_time_spent double, recommended_minutes double")
    got = {r.user_id: tuple(r)[1:] for r in learner_overview(attendance, lines, responses, payloads, modules).collect()}
    assert got == {
        1: (2, 1, 3, 4.67, 4.33, 2, 1.5),
        2: (1, 0, 0, None, None, 0, None),
        3: (0, 0, 1, 2.0, 1.0, 0, None),
        4: (0, 0, 0, None, None, 0, None),
        5: (0, 0, 0, None, None, 0, None),
        6: (0, 0, 0, None, None, 0, None),
    }


def test_landed_tables(spark, sf001):
    rows = plan("learner_overview")(spark, sf001).toPandas()
    assert rows.user_id.is_unique and (rows.answered <= rows.attended).all()
    assert rows.responses.sum() == plan("clean_responses")(spark, sf001).where("user_id IS NOT NULL").count()
    learners = calibration.flatten_lessons(spark, sf001).select("user_id").distinct().count()
    assert 0 < (rows.modules > 0).sum() <= learners
