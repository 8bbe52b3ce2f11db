"""Rules that shadow one another, patterns shorter than a letter sequence, and merged spellings."""

from __future__ import annotations

from classpulse.operators.ratings import instructor_spellings
from classpulse.operators.rule_coverage import rule_coverage

RULES = "rule_set string, priority bigint, pattern string, item bigint, value string"


def test_coverage_by_hand(spark):
    """Made-up titles and addresses."""
    df = spark.createDataFrame([("Intro Python A", "ann@x"), ("Intro Python A", "bob@x"), ("Python B", "bob@x"), ("C", "ann@x"), ("", "Éva")],
                               "meeting_name string, instructor string")
    rules = spark.createDataFrame([
        ("course_rules", 0, "INTRO", 0, "Intro"), ("course_rules", 1, "python", 0, "Python"), ("course_rules", 2, "c", 0, "C"),
        ("course_rules", 3, "intro py", 0, "Intro"), ("course_rules", 4, "never", 0, "N"), ("role_rules", 0, "", 0, "All"),
        ("departments", 0, "Intro", 0, "D")], RULES)
    got = {(r.rule_set, r.priority): (r.texts, r.responses, r.shadowed) for r in rule_coverage(df, rules).collect()}
    assert got == {("course_rules", 0): (1, 2, 0), ("course_rules", 1): (1, 1, 1), ("course_rules", 2): (1, 1, 0),
                   ("course_rules", 3): (0, 0, 0), ("course_rules", 4): (0, 0, 0), ("course_rules", None): (1, 1, 0),
                   ("role_rules", 0): (3, 5, 0), ("role_rules", None): (0, 0, 0)}


def test_no_responses(spark):
    empty = spark.createDataFrame([], "meeting_name string, instructor string")
    rules = spark.createDataFrame([("role_rules", 0, "ann", 0, "Coach")], RULES)
    assert {(r.rule_set, r.priority, r.responses) for r in rule_coverage(empty, rules).collect()} == \
        {("role_rules", 0, 0), ("role_rules", None, 0), ("course_rules", None, 0)}


def test_spellings_merge_into_the_most_used(spark):
    """Made-up addresses: case, outer white space and an old domain don't separate people, accents do."""
    rows = [("Ann@old.org", 1, 5.0), ("ann@new.org", 1, 4.0), ("ann@new.org", 2, 3.0), (" ANN@NEW.org ", 3, 4.0), ("änn@new.org", 4, 1.0)]
    df = spark.createDataFrame(rows, "instructor string, meeting_id bigint, instructor_grade double")
    got = {r.instructor: tuple(r)[2:] for r in instructor_spellings(df, [("@OLD.org", "@new.org")]).collect()}
    assert got == {"Ann@old.org": ("ann@new.org", 1, 3, 3, 4.0), "ann@new.org": ("ann@new.org", 2, 3, 3, 4.0),
                   " ANN@NEW.org ": ("ann@new.org", 1, 3, 3, 4.0), "änn@new.org": ("änn@new.org", 1, 1, 1, 1.0)}
