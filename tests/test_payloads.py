"""Lesson payloads and rosters that the tests make up, some of them broken on purpose."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from classpulse.plans.calibration import lesson_inputs
from classpulse.sources import payloads

SPRINT = {"sprint_cohort_id": 3, "modules": [{"module": {"id": 5, "name": "Loops", "user_time_spent": 7, "exercises": [{"name": "a", "duration": 2}]}}]}
GOOD = json.dumps([SPRINT])
CASES = {
    GOOD: ("ok", 1), f"  {GOOD}\n": ("ok", 1), GOOD + " trailing": ("unparseable", 0), GOOD + "]": ("unparseable", 0), GOOD + ", []": ("unparseable", 0),
    GOOD + "], [1": ("unparseable", 0), json.dumps(SPRINT) + "}": ("unparseable", 0), GOOD[:-5]: ("unparseable", 0), "{": ("unparseable", 0),
    '{"sprints": [], "sprints": ' + GOOD + "}": ("ok", 1), '{"return": 1, "return": {"sprints": ' + GOOD + "}}": ("ok", 1),
    "": ("empty", 0), " ": ("empty", 0), None: ("empty", 0), "[]": ("empty", 0), "{}": ("empty", 0), "null": ("empty", 0), "0": ("empty", 0),
}


@pytest.mark.parametrize("partitions", [1, 3])
def test_only_one_whole_json_value_is_a_payload(spark, partitions):
    rows = [(k, k, text) for k, text in enumerate(CASES)]
    table = spark.createDataFrame(rows, "fetch_id long, user_id long, payload string").selectExpr("*", "timestamp_ntz'2024-01-01' AS fetched_at")
    parsed = payloads.parse_lessons(table.repartition(partitions))
    got = {r.fetch_id: (r.status, 0) for r in parsed.collect()}
    for r in payloads.flatten_modules(parsed).collect():
        got[r.fetch_id] = (got[r.fetch_id][0], got[r.fetch_id][1] + 1)
    assert {text: got[k] for k, text in enumerate(CASES)} == CASES


def test_rosters_need_whole_json_too(spark):
    texts = ['[{"id": 1}, 2]', '[{"id": 3}] x', '[4]]', '{"users": [5], "users": [6]}', '{"id": 7, "id": 8}', None, ""]
    table = spark.createDataFrame([(k, 9, t) for k, t in enumerate(texts)], "fetch_id long, cohort_id long, payload string") \
        .selectExpr("*", "timestamp_ntz'2024-01-01' AS fetched_at")
    assert sorted(r.user_id for r in payloads.roster_members(table).collect()) == [1, 2, 6, 8]


def test_payloads_of_one_file_are_parsed_by_several_tasks(spark, tmp_path, monkeypatch):
    rows = [(k, k, GOOD) for k in range(200)]
    table = spark.createDataFrame(rows, "fetch_id long, user_id long, payload string").selectExpr("*", "timestamp_ntz'2024-01-01' AS fetched_at")
    table.coalesce(1).write.parquet(str(tmp_path / "lesson_payloads.parquet"))
    spark.createDataFrame([], "fetch_id long, cohort_id long, fetched_at timestamp_ntz, payload string") \
        .write.parquet(str(tmp_path / "cohort_rosters.parquet"))
    tasks = []

    def parse(landed):
        tasks.append(landed.select(F.spark_partition_id()).distinct().count())
        return parse_lessons(landed)

    parse_lessons = payloads.parse_lessons
    monkeypatch.setattr(payloads, "parse_lessons", parse)
    # So small a table would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert lesson_inputs(spark, str(tmp_path)).flat.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks and tasks[0] > 1
