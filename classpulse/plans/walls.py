"""Wall, streak and period jobs over the landed survey tables.

``lang`` keeps one language (FR or EN); ``options`` are the operator's own parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import walls
from classpulse.plans.common import clean


def top_streak(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.top_streak(clean(spark, root, lang), **options)


def low_streak(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.low_streak(clean(spark, root, lang), **options)


def top_wall(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.top_wall(clean(spark, root, lang), **options)


def low_wall(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.low_wall(clean(spark, root, lang), **options)


def period_qualification(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.period_qualification(clean(spark, root, lang), **options)


def instructor_period_scores(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.instructor_period_scores(clean(spark, root, lang), **options)


def instructor_course_trend(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return walls.instructor_course_trend(clean(spark, root, lang), **options)
