"""Export files that the tests make up: columns in any order, line breaks inside quotes, odd names."""

from __future__ import annotations

import csv
import os

import pytest

from classpulse.plans import common
from classpulse.sources.response_table import read_manifest
from table_checks import data_root


def write(folder, name, columns, rows, start=""):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(start)
        csv.writer(fh).writerows([columns, *[[row.get(c, "") for c in columns] for row in rows]])


def test_responses_are_built_once_for_all_jobs(spark):
    root = data_root("sf0.001")
    path = common.current_table(spark, root)
    version = read_manifest(spark, path)["version"]
    common._BOOKS.clear()  # As in a new application.
    assert common.clean(spark, root).count() and common.responses(spark, root).count()
    assert common.current_table(spark, root) == path and read_manifest(spark, path)["version"] == version
