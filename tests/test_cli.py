"""The command-line runner stores a job's result."""

from __future__ import annotations

import argparse
import datetime as dt
import os
import tempfile

import pytest

from classpulse.__main__ import find_job, main, parameter
from table_checks import data_root, rows_of_spark


def test_runner_writes_the_job_result(spark):
    root = data_root("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_wall")
    main(["top_wall", root, out])
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(find_job("top_wall")(spark, root))


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runner_passes_parameters(spark):
    root, out = data_root("sf0.001"), os.path.join(tempfile.mkdtemp(prefix="cli-"), "board")
    main(["instructor_leaderboard", root, out, "--set", "lang=FR", "--set", "min_sessions=1", "--set", "as_of=2024-03-31T12:00:00"])
    job, stored = find_job("instructor_leaderboard"), rows_of_spark(spark.read.parquet(out))
    assert stored == rows_of_spark(job(spark, root, lang="FR", min_sessions=1, as_of=dt.datetime(2024, 3, 31, 12)))
    assert stored != rows_of_spark(job(spark, root))


def test_parameters_are_json_times_or_text():
    assert parameter("days=7") == ("days", 7)
    assert parameter('roles=["A", "B"]') == ("roles", ["A", "B"])
    assert parameter("as_of=2024-03-31T12:00:00") == ("as_of", dt.datetime(2024, 3, 31, 12))
    assert parameter("q=a=b") == ("q", "a=b")
    with pytest.raises(argparse.ArgumentTypeError):
        parameter("days")
