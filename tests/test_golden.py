"""Hand-worked cases on small rows built here (all names, addresses and comments are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from classpulse.operators import comments, ingest, walls
from classpulse.sources.rules import RuleBook
from classpulse.sources.tables import SURVEY_ANSWERS

IG, CG, CM = "q-ig", "q-cg", "q-cm"
BOOK = RuleBook({IG: "instructor_grade", CG: "content_grade", CM: "comment"},
                [("sql", "SQL Basics")], [("boss", "PM")], [("@old.test", "@new.test")])


def line(n, user, qid, answer, start="01/06/2024 10:00", locale="FR", meeting=10, instructor="ann@old.test",
         name="sql class", family="main", answer_date="02/06/2024 09:00"):
    return dict(export_file=f"x/{family}/{locale.lower()}/a.csv", line_no=n, family=family, locale=locale,
                survey_answer_date=answer_date, survey_answer_time="09:00:00", cohort_id=1, cohort_program="p",
                cohort_subpartner_name="s", user_id=user, user_fullname=f"Learner {user}", user_email="l@x.test",
                question_id=qid, question="q", answer=answer, meeting_animator=instructor, meeting_name=name,
                meeting_id=meeting, meeting_start_date=start, project_id=1)


def frame(spark, rows):
    cols = [c.split()[0] for c in SURVEY_ANSWERS.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SURVEY_ANSWERS)


def test_ingest_rules(spark):
    rows = [
        line(1, 1, IG, "5"), line(2, 1, CG, "4"), line(3, 1, CM, "clear and well paced"),
        line(4, 1, IG, "1", locale="EN", meeting=11),
        line(5, 2, IG, "3"),
        line(6, 3, IG, "4"), line(7, 3, CG, ""),
        line(8, 4, CG, "2"),
        line(9, 5, IG, "5", start=None),
        line(10, 6, IG, "5", start="2024-06-01"),
        line(11, 7, IG, "abc"),
        line(12, 8, "unknown", "9"), line(13, 8, IG, "N/A"), line(14, 8, IG, " 4 "),
    ]
    built = ingest.build_responses(frame(spark, rows), BOOK)
    got = {r["user_id"]: r for r in built.collect()}
    assert set(got) == {1, 2, 3, 5, 7, 8}
    assert (got[1]["instructor_grade"], got[1]["content_grade"], got[1]["comment"]) == (5.0, 4.0, "clear and well paced")
    assert got[1]["language"] == "FR" and got[1]["meeting_id"] == 10
    assert (got[2]["instructor_grade"], got[2]["content_grade"], got[2]["comment"]) == (3.0, 3.0, "")
    assert got[3]["content_grade"] is None
    assert got[5]["started_at"] == dt.datetime(1970, 1, 1)
    assert got[7]["instructor_grade"] is None
    assert got[8]["instructor_grade"] == 4.0
    assert got[1]["instructor"] == "ann@new.test" and got[1]["course"] == "SQL Basics"
    assert got[1]["track"] == "Not TechAway" and got[1]["role"] == "Rôle inconnu"
    clean = ingest.clean_responses(built, BOOK)
    assert sorted(r["user_id"] for r in clean.collect()) == [1, 2, 5, 8]
    stats = clean.agg(F.avg("instructor_grade"), F.avg("content_grade")).first()
    assert round(stats[0], 2) == 4.25 and stats[1] == 4.0


def test_start_date_fallback_is_strict(spark):
    nine_of_ten = [line(i, i, IG, "5", start=None if i < 9 else "01/06/2024 10:00") for i in range(10)]
    assert ingest.families_using_answer_date(frame(spark, nine_of_ten)) == []
    ten_of_eleven = nine_of_ten + [line(10, 10, IG, "5", start=None)]
    assert ingest.families_using_answer_date(frame(spark, ten_of_eleven)) == ["main"]


AS_OF = dt.datetime(2024, 6, 30, 12, 0)
CLEAN = ("family string, language string, cohort_id bigint, user_id bigint, user_name string, instructor string, "
         "meeting_name string, meeting_id bigint, started_at timestamp_ntz, instructor_grade double, "
         "content_grade double, comment string, course string, track string, role string")


def response(user, instructor, meeting, started, ig, cg=5.0, comment="", role="Expert", course="C"):
    return ("main", "FR", 1, user, f"L{user}", instructor, f"m{meeting}", meeting, started, ig, cg, comment, course,
            "Not TechAway", role)


def test_walls_and_streaks(spark):
    """Per period means over two sessions: a top with streak 3, b top with 1, c low with top streak 2."""
    rows, user = [], 0

    def period(instructor, k, grade, role="Expert"):
        nonlocal user
        base = AS_OF - dt.timedelta(days=30 * k + 10)
        for s in range(2):
            user += 1
            rows.append(response(user, instructor, hash((instructor, k, s)) % 10**6, base + dt.timedelta(hours=s),
                                 grade, role=role))

    for k, g in enumerate([5.0, 4.8, 4.9, 4.0]):
        period("a", k, g)
    for k, g in [(0, 4.9), (2, 5.0), (3, 5.0)]:
        period("b", k, g)
    for k, g in [(0, 3.0), (1, 5.0), (2, 3.0)]:
        period("c", k, g)
    for k, g in [(0, 3.0), (1, 3.0), (2, 4.5)]:
        period("d", k, g)
    period("e", 0, 4.0)
    period("f", 0, 5.0, role="PM")
    df = spark.createDataFrame(rows, CLEAN)
    top = {r["instructor"]: r["streak"] for r in walls.top_wall(df, as_of=AS_OF).collect()}
    low = {r["instructor"]: r["streak"] for r in walls.low_wall(df, as_of=AS_OF).collect()}
    assert top == {"a": 3, "b": 1}
    assert low == {"c": 2, "d": 1}
    lows = {r["instructor"]: r["streak"] for r in walls.low_streak(df, as_of=AS_OF).collect()}
    assert lows["c"] == 1 and lows["d"] == 3


def test_period_boundary_row_counts_twice(spark):
    edge = AS_OF - dt.timedelta(days=60)
    rows = [response(1, "z", 1, edge, 5.0), response(2, "z", 2, edge, 5.0)]
    periods = sorted(r["period"] for r in walls.instructor_period_scores(spark.createDataFrame(rows, CLEAN),
                                                                         as_of=AS_OF).collect())
    assert periods == [1, 2]


def test_comment_thresholds(spark):
    day = AS_OF - dt.timedelta(days=1)
    words = lambda n: " ".join(["mot"] * n)
    rows = [response(i + 1, "t", 7, day, 5.0, float(cg), words(w))
            for i, (cg, w) in enumerate([(1, 3), (3, 4), (5, 0), (2, 5), (5, 4)])]
    df = spark.createDataFrame(rows, CLEAN)
    neg = comments.negative_feedback_by_course(df, as_of=AS_OF).first()
    assert sorted(r["user_id"] for r in neg["records"]) == [2, 4]
    assert sorted(r["user_id"] for r in comments.comment_search(df, as_of=AS_OF).collect()) == [2, 4]
    assert [r["user_id"] for r in comments.comment_search(df, grades=3, as_of=AS_OF).collect()] == [2]
    assert sorted(r["user_id"] for r in comments.session_negative_comments(df, as_of=AS_OF).collect()) == [1, 2, 4]
    low = comments.low_rated_sessions(df, as_of=AS_OF).first()
    assert (low["mean"], low["responses"]) == (2.75, 4)
    summary = comments.session_summary(df, as_of=AS_OF).first()
    assert summary["comments"] == [words(4), words(5), words(4)]


def test_grade_set_validation():
    import pytest
    assert comments.parse_grade_set(3) == [3]
    assert comments.parse_grade_set([0, 2, 9, 1]) == [1, 2]
    for bad in ([], [7], 6, "3", 2.0):
        with pytest.raises((ValueError, TypeError)):
            comments.parse_grade_set(bad)
