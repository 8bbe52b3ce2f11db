"""Comment and session jobs over the landed survey tables.

``lang`` keeps one language (FR or EN); ``options`` are the operator's own parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import comments
from classpulse.plans.common import clean


def negative_feedback_by_course(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.negative_feedback_by_course(clean(spark, root, lang), **options)


def comment_cards(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.comment_cards(comments.negative_feedback_by_course(clean(spark, root, lang), **options))


def comment_search(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.comment_search(clean(spark, root, lang), **options)


def session_negative_comments(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.session_negative_comments(clean(spark, root, lang), **options)


def low_rated_sessions(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.low_rated_sessions(clean(spark, root, lang), **options)


def session_summary(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.session_summary(clean(spark, root, lang), **options)


def instructor_comments(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.instructor_comments(clean(spark, root, lang), **options)


def course_comments(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.course_comments(clean(spark, root, lang), **options)


def comment_language_mix(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.comment_language_mix(clean(spark, root, lang), **options)


def complaint_phrases(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return comments.complaint_phrases(clean(spark, root, lang), **options)
