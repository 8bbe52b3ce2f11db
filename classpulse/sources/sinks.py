"""Stored tables: responses under older names, the outbox and the time report.

Writes replace whole partitions (dynamic partition overwrite), so a rerun
of the same job replaces its own output and leaves the rest in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.ingest import RESPONSE_COLUMNS, RESPONSE_SCHEMA
from classpulse.sources.response_table import has_versions, stored_responses

# Older names under which stored response tables carry their columns, in
# the order they are looked for.
INSTRUCTOR_ALIASES = ["meeting_animator", "Meeting Animator", "meeting_animator_email", "Meeting Animator Email",
                      "instructor"]
COURSE_ALIASES = ["Masterclass", "MC", "masterclass", "mc", "course"]
ROLE_ALIASES = ["Animator Role", "Role", "role"]


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored response table, accepting older column names.

    Instructor, course and role take the first of their known names present;
    a missing instructor or course column is an error, a missing role null.
    Of a table with versions, the current one is read.
    """
    if fmt == "parquet" and has_versions(spark, path):
        return stored_responses(spark, path).select(*RESPONSE_COLUMNS)
    raw = spark.read.format(fmt).load(path) if fmt != "csv" else \
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    cols = raw.columns

    def first(names: list[str], what: str, required: bool):
        for n in names:
            if n in cols:
                return F.col(f"`{n}`")
        if required:
            raise ValueError(f"stored responses have no {what} column")
        return F.lit(None).cast("string")

    picked = {
        "instructor": first(INSTRUCTOR_ALIASES, "instructor", True),
        "course": first(COURSE_ALIASES, "course", True),
        "role": first(ROLE_ALIASES, "role", False),
    }
    types = dict(part.strip().split(" ", 1) for part in RESPONSE_SCHEMA.split(","))
    out = []
    for c in RESPONSE_COLUMNS:
        col = picked[c] if c in picked else F.col(c)
        out.append(col.cast(types[c]).alias(c))
    return raw.select(*out)


def write_outbox(messages: DataFrame, path: str) -> None:
    """Store digest messages; a rerun for the same digest and as_of replaces its rows."""
    keyed = messages.withColumn("run", F.date_format(F.col("as_of"), "yyyyMMdd'T'HHmmss"))
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("digest", "run").parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    from classpulse.operators.digests import OUTBOX_COLUMNS
    return spark.read.parquet(path).select(*OUTBOX_COLUMNS)


def write_time_report(report: DataFrame, summary: DataFrame, cohorts: DataFrame, path: str) -> None:
    """Export the module report, the summary and the cohort sizes as JSON, nulls written out."""
    for name, df in (("modules", report), ("summary", summary), ("cohorts", cohorts)):
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{path}/{name}")
