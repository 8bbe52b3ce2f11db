"""Time calibration jobs over the landed lesson, roster and request tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators import calibration as C
from classpulse.operators import learners
from classpulse.sources import payloads as P
from classpulse.plans.common import clean, stamp, survey_lines
from classpulse.session import checkpoint_root
from classpulse.sources.sinks import write_time_report
from classpulse.sources.tables import read_table

PARTS = ["status", "flat", "sprint_cohorts", "members", "registrable"]
_INPUTS: dict[tuple, str] = {}
_POOLS: dict[tuple, str] = {}


def dealt_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed lesson payloads, dealt out evenly: parsing them takes long, and they may all have landed in one file."""
    return read_table(spark, root, "lesson_payloads").repartition("fetch_id", "payload")


def lesson_inputs(spark: SparkSession, root: str) -> C.LessonInputs:
    """Parsed payloads and rosters, materialised once per data root as Parquet in the shared folder.

    The payload JSON is parsed in two passes only: one writes every module
    row (with its bad-duration flag), one the per-payload status and sprint
    cohorts; everything else is derived from those stored tables.
    """
    key = stamp(spark, root, ["lesson_payloads", "cohort_rosters"])
    if key not in _INPUTS:
        base = os.path.join(checkpoint_root(spark), "snapshots", f"lessons-{uuid.uuid4().hex}")
        parsed = P.parse_lessons(dealt_payloads(spark, root))
        P.flatten_modules(parsed).write.parquet(os.path.join(base, "modules"))
        P.sprint_cohort_ids(parsed).write.parquet(os.path.join(base, "payloads"))
        derived = C.LessonInputs.from_parsed(spark.read.parquet(os.path.join(base, "payloads")),
                                             spark.read.parquet(os.path.join(base, "modules")),
                                             read_table(spark, root, "cohort_rosters"))
        for name in PARTS:
            getattr(derived, name).write.parquet(os.path.join(base, name))
        _INPUTS[key] = base
    base = _INPUTS[key]
    return C.LessonInputs(*[spark.read.parquet(os.path.join(base, name)) for name in PARTS])


def pool(spark: SparkSession, root: str) -> C.Pool:
    """The stored calibration pool: derived once per data root and kept as Parquet tables."""
    key = stamp(spark, root, ["pool_requests", "lesson_payloads", "cohort_rosters"])
    inputs = lesson_inputs(spark, root)
    if key not in _POOLS:
        base = os.path.join(checkpoint_root(spark), "snapshots", f"pool-{uuid.uuid4().hex}")

        def keep(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(os.path.join(base, name))
            return spark.read.parquet(os.path.join(base, name))

        C.Pool.derive(read_table(spark, root, "pool_requests"), inputs, keep)
        _POOLS[key] = base
    base = _POOLS[key]
    return C.Pool(inputs, **{name: spark.read.parquet(os.path.join(base, name)) for name in C.Pool.TABLES})


def flatten_lessons(spark: SparkSession, root: str) -> DataFrame:
    return lesson_inputs(spark, root).flat


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    status = lesson_inputs(spark, root).status
    return status.where(F.col("status").isin("unparseable", "bad_exercise_duration")).select(
        "fetch_id", "user_id", "fetched_at", F.col("status").alias("reason"))


def roster_members(spark: SparkSession, root: str) -> DataFrame:
    return P.roster_members(read_table(spark, root, "cohort_rosters"))


def calibration_pool(spark: SparkSession, root: str) -> DataFrame:
    return pool(spark, root).table()


def module_time_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The module report, exported as JSON to ``path`` (default: a new folder in the shared checkpoint location)."""
    return export_time_report(spark, root, path or os.path.join(checkpoint_root(spark), "time_report", uuid.uuid4().hex))


def calibration_summary(spark: SparkSession, root: str) -> DataFrame:
    return pool(spark, root).summary()


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return pool(spark, root).cohort_sizes()


def expand_cohorts(spark: SparkSession, root: str) -> DataFrame:
    p = pool(spark, root)
    return C.expand_requests(p.requests, p.inputs).select("request_id", "user_id", "via_cohort_id").distinct()


def pending_learners(spark: SparkSession, root: str) -> DataFrame:
    return pool(spark, root).pending()


def union_cohort_members(spark: SparkSession, root: str, cohorts: list[int] | None = None) -> DataFrame:
    """Distinct learners across a list of cohorts (default: every landed cohort)."""
    members = P.roster_members(read_table(spark, root, "cohort_rosters"))
    if cohorts is not None:
        members = members.where(F.col("cohort_id").isin(list(cohorts)))
    return members.groupBy("user_id").agg(F.count(F.lit(1)).alias("cohorts"))


def module_deviation_bands(spark: SparkSession, root: str) -> DataFrame:
    return C.module_deviation_bands(pool(spark, root).module_report())


def sort_modules(spark: SparkSession, root: str) -> DataFrame:
    return C.sort_modules(pool(spark, root).module_report())


def exercise_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return C.exercise_breakdown(pool(spark, root).module_report())


def approx_module_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    p = pool(spark, root)
    return C.approx_module_time_quantiles(p.last(p.observations))


def module_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    from classpulse.operators.learning import module_time_forecast as forecast
    p = pool(spark, root)
    return forecast(p.last(p.observations), p.module_report())


def module_abandonment(spark: SparkSession, root: str) -> DataFrame:
    p = pool(spark, root)
    return C.module_abandonment(p.last(p.observations))


def learner_overview(spark: SparkSession, root: str) -> DataFrame:
    """Attendance, survey answers and learning time of every learner, to find those who fall silent or behind."""
    return learners.learner_overview(
        read_table(spark, root, "session_attendance"), survey_lines(spark, root), clean(spark, root),
        read_table(spark, root, "lesson_payloads"), lesson_inputs(spark, root).flat)


def export_time_report(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the module report, the summary and the cohort sizes as JSON with nulls kept; returns the report.

    The report is stored once and feeds both the export and the caller.
    """
    p = pool(spark, root)
    held = os.path.join(checkpoint_root(spark), "snapshots", f"time-report-{uuid.uuid4().hex}")
    p.module_report().write.parquet(held)
    report, cohorts = spark.read.parquet(held), p.cohort_sizes()
    write_time_report(report, C.calibration_summary(report, p.last(p.seen), cohorts), cohorts, path)
    return report
