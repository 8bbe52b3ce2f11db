"""Jobs that store what they report: digests in the outbox, the time report as JSON; and response rates.

The sessions, learners and requests here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from classpulse.operators.calibration import valid_requests
from classpulse.operators.ratings import instructor_response_rate
from classpulse.plans import calibration, digests
from classpulse.sources.payloads import parse_lessons
from classpulse.sources.sinks import read_outbox


def test_digests_land_in_the_outbox_once(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="outbox-"), "outbox")
    jobs = [digests.top_wall_digest, digests.low_wall_digest, digests.low_sessions_digest]
    rows = [r for job in jobs for r in job(spark, sf001, outbox=path).collect()]
    again = jobs[0](spark, sf001, outbox=path).count()
    assert again == sum(r["digest"] == "top_wall" for r in rows)
    assert sorted(map(repr, read_outbox(spark, path).collect())) == sorted(map(repr, rows))
    assert {r["digest"] for r in rows} == {"top_wall", "low_wall", "low_sessions"}


def test_digest_of_another_time_and_channel(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="outbox-"), "outbox")
    rows = digests.low_sessions_digest(spark, sf001, as_of="2030-01-01 00:00:00", channel="#quiet", outbox=path).collect()
    assert [(r["kind"], r["channel"], r["as_of"]) for r in rows] == [("notice", "#quiet", dt.datetime(2030, 1, 1))]


def test_time_report_is_exported(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    report = calibration.module_time_report(spark, sf001, path)
    assert spark.read.json(f"{path}/modules").count() == report.count()
    assert spark.read.json(f"{path}/summary").first()["total_modules"] == report.count()


def test_white_space_in_requests_and_payloads(spark):
    at = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, at, "user\t", " 7\n")], "request_id long, requested_at timestamp_ntz, action string, target_id string")
    assert [(r["action"], r["target"]) for r in valid_requests(requests).collect()] == [("user", 7)]
    blank = spark.createDataFrame([(1, 1, at, "\n\t")], "fetch_id long, user_id long, fetched_at timestamp_ntz, payload string")
    assert parse_lessons(blank).first()["status"] == "empty"


def test_response_rates(spark):
    keys = "meeting_id long, user_id long"
    attended = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (3, 9)], keys)
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 5), (None, 2), (3, 9)], keys)
    sessions = spark.createDataFrame([(1, "ann"), (2, "ann")], "meeting_id long, instructor string")
    got = sorted(tuple(r) for r in instructor_response_rate(attended, lines, sessions).collect())
    assert got == [(1, "ann", 2, 1, 0.5, 1 / 3), (2, "ann", 1, 0, 0.0, 1 / 3), (3, None, 1, 1, 1.0, None)]
