"""Catalog, department and lab scorecard jobs over the landed survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators import catalog
from classpulse.plans.common import clean, rules


def course_catalog(spark: SparkSession, root: str, lang: str = "ALL") -> DataFrame:
    return catalog.course_catalog(clean(spark, root, lang), rules(spark, root))


def department_scores(spark: SparkSession, root: str, lang: str = "ALL") -> DataFrame:
    return catalog.department_scores(course_catalog(spark, root, lang))


def track_level_means(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return catalog.track_level_means(clean(spark, root, lang), **options)


def track_scorecard(spark: SparkSession, root: str, lang: str = "ALL", **options) -> DataFrame:
    return catalog.track_scorecard(clean(spark, root, lang), **options)


def track_level_mean(spark: SparkSession, root: str, track: str = "TECHFORALL", level: str | None = "0") -> DataFrame:
    return catalog.track_level_mean(clean(spark, root), track, level)
