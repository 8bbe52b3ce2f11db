"""Learners across attendance, survey answers and learning time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.scores import round2
from classpulse.operators.calibration import VALID_TIME_MINUTES


def learner_overview(attendance: DataFrame, lines: DataFrame, responses: DataFrame, payloads: DataFrame,
                     modules: DataFrame) -> DataFrame:
    """One row per learner, to find those who fall silent or behind.

    ``attended`` counts sessions in ``attendance``, ``answered`` those of them
    with a survey line. Responses and mean grades come from the clean
    ``responses``. ``pace`` is the time spent over the time recommended, for
    the valid times of the learner's latest payload that has ``modules``.
    ``payloads`` has fetch_id, user_id and fetched_at. Counts are 0 and means
    null for learners that a source doesn't know; rows without a learner are left out.
    """
    keys = ["user_id", "meeting_id"]
    answers = lines.select(*keys).dropna().distinct().withColumn("has_answer", F.lit(True))
    sessions = attendance.select(*keys).distinct().join(answers, keys, "left").groupBy("user_id").agg(
        F.count("meeting_id").alias("attended"), F.count("has_answer").alias("answered"))
    grades = responses.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("responses"), round2(F.avg("instructor_grade")).alias("instructor_mean"),
        round2(F.avg("content_grade")).alias("content_mean"))

    # Modules are summed up per payload first, so that only one row per payload meets the choice of the latest.
    valid = (F.col("user_time_spent") > VALID_TIME_MINUTES) & (F.col("recommended_minutes") > 0)
    times = modules.groupBy("fetch_id").agg(
        F.count_if(valid).alias("modules"),
        (F.sum(F.when(valid, F.col("user_time_spent"))) / F.sum(F.when(valid, F.col("recommended_minutes")))).alias("pace"))
    latest = F.max_by(F.struct("modules", "pace"), F.when(F.col("modules").isNotNull(), F.struct("fetched_at", "fetch_id")))
    learning = payloads.select("fetch_id", "user_id", "fetched_at").join(times, "fetch_id", "left") \
        .groupBy("user_id").agg(latest.alias("latest")).select("user_id", "latest.modules", "latest.pace")

    joined = reduce(lambda a, b: a.join(b, "user_id", "full"), [sessions, grades, learning]).where(F.col("user_id").isNotNull())
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return joined.select("user_id", count("attended"), count("answered"), count("responses"), "instructor_mean",
                         "content_mean", count("modules"), "pace")
