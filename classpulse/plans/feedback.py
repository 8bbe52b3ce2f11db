"""Feedback jobs over the landed survey tables under a data root.

Each function takes ``(spark, root)`` and returns a DataFrame. ``lang``
keeps one language (FR or EN); ``options`` are the operator's own parameters,
such as ``as_of``, ``roles`` or ``min_sessions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import adjusted_scores, ingest, ratings, rule_coverage as coverage
from classpulse.plans.common import clean, responses, rule_book, rules, survey_lines
from classpulse.session import stored_copy
from classpulse.sources.response_table import stored_responses, write_responses
from classpulse.sources.survey_csv import read_answer_lines
from classpulse.sources.tables import read_table


def load_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules(spark, root)


def canonical_courses(spark: SparkSession, root: str) -> DataFrame:
    return ingest.canonical_courses(ingest.with_null_tokens(survey_lines(spark, root)), rule_book(spark, root))


def instructor_roles(spark: SparkSession, root: str) -> DataFrame:
    return ingest.instructor_roles(ingest.with_null_tokens(survey_lines(spark, root)), rule_book(spark, root))


def start_date_source(spark: SparkSession, root: str) -> DataFrame:
    return ingest.start_date_source(survey_lines(spark, root))


def build_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses(spark, root)


def import_survey_exports(spark: SparkSession, exports: str, root: str, table: str) -> DataFrame:
    """From the export files under ``exports`` to the response table at ``table``; returns the responses as stored.

    The rules come from the landed tables under ``root``. Families in the
    files are replaced in full, others stay.
    """
    # Parsed once: building the responses reads the lines several times, mostly a few columns of them.
    lines = stored_copy(read_answer_lines(spark, exports), "answer-lines")
    families = sorted(r["family"] for r in lines.select("family").distinct().collect())
    write_responses(ingest.build_responses(lines, rule_book(spark, root)), table, supplied=families)
    return stored_responses(spark, table).select(*ingest.RESPONSE_COLUMNS)


def dropped_responses(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dropped_responses(survey_lines(spark, root), rule_book(spark, root))


def clean_responses(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root)


def instructor_leaderboard(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_leaderboard(clean(spark, root, lang), **options)


def instructor_leaderboard_30d(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_leaderboard_30d(clean(spark, root, lang), **options)


def course_leaderboard(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.course_leaderboard(clean(spark, root, lang), **options)


def course_leaderboard_30d(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.course_leaderboard_30d(clean(spark, root, lang), **options)


def leaderboards(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.leaderboards(clean(spark, root, lang), **options)


def distinct_roles(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.distinct_roles(clean(spark, root, lang), **options)


def courses_by_instructor(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.courses_by_instructor(clean(spark, root, lang), **options)


def instructor_best_worst_course(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_best_worst_course(clean(spark, root, lang), **options)


def instructors_by_course(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructors_by_course(clean(spark, root, lang), **options)


def course_best_worst_instructor(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.course_best_worst_instructor(clean(spark, root, lang), **options)


def instructor_recent_sessions(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_recent_sessions(clean(spark, root, lang), **options)


def instructor_recent_feedback(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_recent_feedback(clean(spark, root, lang), **options)


def eligible_instructors(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.eligible_instructors(clean(spark, root, lang), **options)


def eligible_courses(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.eligible_courses(clean(spark, root, lang), **options)


def instructor_profiles(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_profiles(clean(spark, root, lang), **options)


def course_profiles(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.course_profiles(clean(spark, root, lang), **options)


def instructor_directory(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_directory(clean(spark, root, lang), **options)


def instructor_course_grades(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.instructor_course_grades(clean(spark, root, lang), **options)


def cohort_feedback(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.cohort_feedback(clean(spark, root, lang), **options)


def role_scores(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.role_scores(clean(spark, root, lang), **options)


def session_scores(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.session_scores(clean(spark, root, lang), **options)


def instructor_response_rate(spark: SparkSession, root: str) -> DataFrame:
    return ratings.instructor_response_rate(read_table(spark, root, "session_attendance"), survey_lines(spark, root),
                                            session_scores(spark, root))


def instructor_adjusted_scores(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    """Fair instructor scores: mean grades corrected for the courses they teach and for how their learners grade."""
    return adjusted_scores.instructor_adjusted_scores(clean(spark, root), penalty)


def instructor_spellings(spark: SparkSession, root: str, lang: str = "ALL") -> DataFrame:
    """Instructors whom the boards count as several people because their address is spelled differently."""
    return ratings.instructor_spellings(clean(spark, root, lang), rule_book(spark, root).aliases)


def rule_coverage(spark: SparkSession, root: str, lang: str = "ALL") -> DataFrame:
    """What each course and role rule decides and what earlier rules take from it, so that rule files can be mended."""
    return coverage.rule_coverage(clean(spark, root, lang), rules(spark, root))


def grade_band_counts(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.grade_band_counts(clean(spark, root, lang), **options)


def approx_instructor_sessions(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return ratings.approx_instructor_sessions(clean(spark, root, lang), **options)


def low_grade_comment_classifier(spark: SparkSession, root: str) -> DataFrame:
    from classpulse.operators.learning import low_grade_comment_classifier as classify
    return classify(clean(spark, root))
