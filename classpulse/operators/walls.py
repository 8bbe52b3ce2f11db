"""Walls of top and low instructors, trailing 30-day periods and streaks.

Period 0 is the last 30 days (no upper bound). Period k >= 1 is the closed
range [as_of - 30(k+1) days, as_of - 30k days], so a row lying exactly on
a boundary belongs to two periods; such rows are emitted once per period
they belong to (an ``explode`` of at most two period numbers), which turns
every per-period rescan into one aggregation by (instructor, period).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.dates import DEFAULT_AS_OF, between_days, since, ts_lit
from classpulse.functions.scores import round2
from classpulse.operators.ratings import entity_stats, recent_only
from classpulse.operators.sequence import rank_rows

PERIOD_DAYS = 30
TOP_THRESHOLD = 4.8
LOW_THRESHOLD = 4.0
LOW_STREAK_THRESHOLD = 4.8
WALL_MIN_SESSIONS = 2
EXCLUDED_ROLE = "PM"


def periods_of(started_at: Column, as_of: dt.datetime, include_current: bool) -> Column:
    """Array of the period numbers a response belongs to."""
    period_secs = PERIOD_DAYS * 86400
    age = F.timestamp_diff("SECOND", started_at, ts_lit(as_of))
    k = F.floor(age / F.lit(period_secs)).cast("bigint")
    on_edge = (age % F.lit(period_secs) == 0)
    past = F.when(k >= 2, F.when(on_edge, F.array(k, k - 1)).otherwise(F.array(k))) \
        .when(k == 1, F.array(F.lit(1).cast("bigint")))
    current = since(started_at, as_of, PERIOD_DAYS)
    arr = F.coalesce(past, F.array().cast("array<bigint>"))
    if include_current:
        arr = F.when(current, F.array_union(F.array(F.lit(0).cast("bigint")), arr)).otherwise(arr)
    return arr


def instructor_period_scores(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                             include_current: bool = True) -> DataFrame:
    """Per (instructor, period): rounded mean, sessions, responses and the top-bar flag."""
    exploded = df.select("instructor", "meeting_id", "instructor_grade",
                         F.explode(periods_of(F.col("started_at"), as_of, include_current)).alias("period"))
    per_session = exploded.groupBy("instructor", "period", "meeting_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("instructor_grade").alias("s"))
    per_period = per_session.groupBy("instructor", "period").agg(
        F.sum("n").alias("responses"), F.count(F.lit(1)).alias("sessions"), F.sum("s").alias("s"))
    mean = round2(F.col("s") / F.col("responses"))
    return per_period.select(
        "instructor", "period", mean.alias("mean"), "sessions", "responses",
        ((mean >= TOP_THRESHOLD) & (F.col("sessions") >= WALL_MIN_SESSIONS)).alias("passes_top"))


def streak(df: DataFrame, passes: Column, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """1 + the number of consecutive earlier periods (1, 2, ...) that pass.

    Only passing periods are kept; the run is the count of those whose
    number equals their position in ascending order, so the first gap
    (including a period without responses) ends it.
    """
    scored = instructor_period_scores(df, as_of, include_current=False)
    passing = scored.where(passes).select("instructor", "period")
    w = Window.partitionBy("instructor").orderBy("period")
    run = passing.withColumn("pos", F.row_number().over(w)) \
        .groupBy("instructor").agg(F.count_if(F.col("period") == F.col("pos")).alias("run"))
    everyone = df.select("instructor").distinct()
    return everyone.join(run, "instructor", "left").select(
        "instructor", (F.lit(1) + F.coalesce(F.col("run"), F.lit(0))).cast("bigint").alias("streak"))


def top_streak(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, threshold: float = TOP_THRESHOLD,
               min_sessions: int = WALL_MIN_SESSIONS) -> DataFrame:
    return streak(df, (F.col("mean") >= threshold) & (F.col("sessions") >= min_sessions), as_of)


def low_streak(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, threshold: float = LOW_STREAK_THRESHOLD,
               min_sessions: int = WALL_MIN_SESSIONS) -> DataFrame:
    return streak(df, (F.col("mean") < threshold) & (F.col("sessions") >= min_sessions), as_of)


def wall(df: DataFrame, top: bool, threshold: float, min_sessions: int = WALL_MIN_SESSIONS,
         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Instructors of the last 30 days above (top) or below (low) the bar, with their top streak."""
    recent = recent_only(df, as_of).where(F.col("role") != EXCLUDED_ROLE)
    stats = entity_stats(recent, ["instructor"], ["instructor_grade"], as_of)
    mean = F.col("mean_instructor_grade")
    bar = mean >= threshold if top else mean < threshold
    chosen = stats.where(bar & (F.col("sessions") >= min_sessions)).select(
        "instructor", mean.alias("mean"), "sessions", "responses")
    # The low wall reports the top streak, as the wall page always has.
    streaks = top_streak(df, as_of)
    joined = chosen.join(streaks, "instructor", "left")
    ranked = rank_rows(joined, [F.col("mean").desc(), F.col("instructor").asc()])
    return ranked.select("instructor", "mean", "sessions", "responses", "streak", "position")


def top_wall(df, threshold=TOP_THRESHOLD, min_sessions=WALL_MIN_SESSIONS, as_of=DEFAULT_AS_OF):
    return wall(df, True, threshold, min_sessions, as_of)


def low_wall(df, threshold=LOW_THRESHOLD, min_sessions=WALL_MIN_SESSIONS, as_of=DEFAULT_AS_OF):
    return wall(df, False, threshold, min_sessions, as_of)


def period_qualification(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                         top: float = TOP_THRESHOLD, low: float = LOW_STREAK_THRESHOLD,
                         min_sessions: int = WALL_MIN_SESSIONS) -> DataFrame:
    """Whether each instructor meets the top or the low bar within a closed range."""
    ranged = df.where(between_days(F.col("started_at"), start, end))
    stats = entity_stats(ranged, ["instructor"], ["instructor_grade"])
    mean = F.col("mean_instructor_grade")
    enough = F.col("sessions") >= min_sessions
    return stats.select("instructor", mean.alias("mean"), "sessions",
                        ((mean >= top) & enough).alias("in_top"), ((mean < low) & enough).alias("in_low"))


def instructor_course_trend(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per (instructor, course, period): rounded mean instructor grade, sessions and responses.

    The same trailing periods as the monthly trend table, one level finer,
    to see whether a course an instructor teaches improves after feedback.
    """
    exploded = df.select("instructor", "course", "meeting_id", "instructor_grade",
                         F.explode(periods_of(F.col("started_at"), as_of, True)).alias("period"))
    per_session = exploded.groupBy("instructor", "course", "period", "meeting_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("instructor_grade").alias("s"))
    per_period = per_session.groupBy("instructor", "course", "period").agg(
        F.sum("n").alias("responses"), F.count(F.lit(1)).alias("sessions"), F.sum("s").alias("s"))
    return per_period.select("instructor", "course", "period", round2(F.col("s") / F.col("responses")).alias("mean"),
                             "sessions", "responses")
