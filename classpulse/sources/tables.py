"""Landed tables and their declared schemas.

Every scan names its schema, so no type is ever inferred and Parquet
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classpulse.session import table_path

SURVEY_ANSWERS = (
    "export_file string, line_no bigint, family string, locale string, survey_answer_date string, "
    "survey_answer_time string, cohort_id bigint, cohort_program string, cohort_subpartner_name string, "
    "user_id bigint, user_fullname string, user_email string, question_id string, question string, "
    "answer string, meeting_animator string, meeting_name string, meeting_id bigint, "
    "meeting_start_date string, project_id bigint"
)
RULE_FILES = "file_name string, content string"
LESSON_PAYLOADS = "fetch_id bigint, user_id bigint, fetched_at timestamp_ntz, payload string"
COHORT_ROSTERS = "fetch_id bigint, cohort_id bigint, fetched_at timestamp_ntz, payload string"
POOL_REQUESTS = "request_id bigint, requested_at timestamp_ntz, action string, target_id string"

SCHEMAS = {
    "survey_answers": SURVEY_ANSWERS,
    "rule_files": RULE_FILES,
    "lesson_payloads": LESSON_PAYLOADS,
    "cohort_rosters": COHORT_ROSTERS,
    "pool_requests": POOL_REQUESTS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed Parquet table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
