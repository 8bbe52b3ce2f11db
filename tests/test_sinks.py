"""Stored tables: family replacement, empty guard, older column names, outbox reruns, JSON export.

The responses, addresses and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from classpulse.operators.ingest import RESPONSE_SCHEMA
from classpulse.sources import response_table, sinks

ROW = ("main", "FR", 1, 1, "L1", "ann@x.test", "m", 10, dt.datetime(2024, 6, 1, 10), 5.0, 4.0, "", "C",
       "Not TechAway", "Expert")


def responses(spark, family, users):
    return spark.createDataFrame([(family,) + ROW[1:3] + (u,) + ROW[4:] for u in users], RESPONSE_SCHEMA)


def test_write_responses_replaces_only_supplied_families(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "responses")
    assert response_table.write_responses(responses(spark, "main", [1, 2]).unionByName(responses(spark, "lab", [3])), path)
    assert response_table.write_responses(responses(spark, "main", [4]), path)
    assert not response_table.write_responses(responses(spark, "lab", []), path)
    stored = response_table.stored_responses(spark, path)
    assert sorted((r["family"], r["user_id"]) for r in stored.collect()) == [("lab", 3), ("main", 4)]
    assert stored.where(F.col("refreshed_at").isNull()).count() == 0


def test_readers_see_whole_versions(spark):
    """Rows read before a write stay readable; a write that fails, or that another one overtook, changes nothing."""
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "responses")
    assert response_table.stored_responses(spark, path).count() == 0
    response_table.write_responses(responses(spark, "main", [1, 2]), path, source="first")
    before = response_table.stored_responses(spark, path)
    failing = responses(spark, "main", [7]).withColumn("comment", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        response_table.write_responses(failing, path)
    manifest = response_table.read_manifest(spark, path)
    assert manifest["version"] == 1 and manifest["source"] == "first"
    response_table.write_responses(responses(spark, "main", [3]), path)
    assert sorted(r["user_id"] for r in before.collect()) == [1, 2]
    assert [r["user_id"] for r in sinks.read_responses(spark, path).collect()] == [3]
    with pytest.raises(RuntimeError):
        response_table.publish_manifest(spark, path, manifest | {"version": 2})


def test_supplied_families_without_rows_become_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "responses")
    response_table.write_responses(responses(spark, "main", [1]).unionByName(responses(spark, "lab", [2])), path)
    response_table.write_responses(responses(spark, "main", [3]), path, supplied=["main", "lab"])
    assert [r["user_id"] for r in sinks.read_responses(spark, path).collect()] == [3]
    assert not response_table.write_responses(responses(spark, "main", []), path, supplied=["main"])
    assert response_table.write_responses(responses(spark, "main", []), path, supplied=["main"], keep_if_empty=False)
    assert sinks.read_responses(spark, path).count() == 0


def test_read_responses_takes_older_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "older")
    older = responses(spark, "main", [1]).withColumnsRenamed(
        {"instructor": "Meeting Animator", "course": "Masterclass", "role": "Role"})
    older.write.parquet(path)
    back = sinks.read_responses(spark, path).first()
    assert (back["instructor"], back["course"], back["role"]) == ("ann@x.test", "C", "Expert")
    missing = os.path.join(tempfile.mkdtemp(prefix="sink-"), "broken")
    responses(spark, "main", [1]).drop("course").write.parquet(missing)
    with pytest.raises(ValueError):
        sinks.read_responses(spark, missing)


def test_outbox_rerun_replaces_its_rows(spark):
    from classpulse.operators.digests import OUTBOX_SCHEMA
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "outbox")
    t = dt.datetime(2024, 6, 30, 12)
    msg = lambda text, at=t: ("low_sessions", at, 0, 0, "notice", None, None, "#c", text, text)
    sinks.write_outbox(spark.createDataFrame([msg("first")], OUTBOX_SCHEMA), path)
    sinks.write_outbox(spark.createDataFrame([msg("second")], OUTBOX_SCHEMA), path)
    sinks.write_outbox(spark.createDataFrame([msg("later", t + dt.timedelta(days=7))], OUTBOX_SCHEMA), path)
    texts = sorted(r["text"] for r in sinks.read_outbox(spark, path).collect())
    assert texts == ["later", "second"]


def test_time_report_writes_nulls(spark):
    path = tempfile.mkdtemp(prefix="report-")
    report = spark.createDataFrame([(1, None)], "module_id bigint, deviation double")
    one = spark.createDataFrame([(0,)], "total_modules bigint")
    sinks.write_time_report(report, one, one, os.path.join(path, "out"))
    folder = os.path.join(path, "out", "modules")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert json.loads(text.strip()) == {"module_id": 1, "deviation": None}
