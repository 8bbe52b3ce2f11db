"""Shared inputs of the jobs: landed lines, rule sets and clean responses.

Responses are the input of every rating, wall, comment and digest job.
They are stored once per data root, as one table with versions in the
shared checkpoint folder. All jobs of all applications scan that table with
column pruning and filter pushdown. Its manifest holds the size and
modification time of the landed tables it was built from, so new landed
data produces a new version.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession

from classpulse.operators.ingest import RESPONSE_COLUMNS, build_responses, clean_responses
from classpulse.session import checkpoint_root, table_path
from classpulse.sources.response_table import read_manifest, stored_responses, write_responses
from classpulse.sources.rules import RuleBook, load_rules
from classpulse.sources.tables import read_table

_BOOKS: dict[tuple, RuleBook] = {}


def landed_state(spark: SparkSession, root: str, names: list[str]) -> list:
    """Size and modification time of landed tables, read through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        parts.append((name, fs.getContentSummary(path).getLength(), status.getModificationTime()))
    return [root, parts]


def stamp(spark: SparkSession, root: str, names: list[str]) -> tuple:
    """State of landed tables as a key for what this application has derived from them."""
    return (spark.sparkContext.applicationId, str(landed_state(spark, root, names)))


def survey_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_answers")


def rules(spark: SparkSession, root: str) -> DataFrame:
    return load_rules(read_table(spark, root, "rule_files"))


def rule_book(spark: SparkSession, root: str) -> RuleBook:
    key = stamp(spark, root, ["rule_files"])
    if key not in _BOOKS:
        _BOOKS[key] = RuleBook.from_rules(rules(spark, root))
    return _BOOKS[key]


def response_table(spark: SparkSession, root: str) -> str:
    """Folder of the stored response table of a data root, the same one in every application."""
    return os.path.join(checkpoint_root(spark), "responses", hashlib.sha1(root.encode("utf-8")).hexdigest()[:16])


def current_table(spark: SparkSession, root: str) -> str:
    """The response table of a data root, built first if the landed tables have changed since its last write."""
    path, source = response_table(spark, root), json.dumps(landed_state(spark, root, ["survey_answers", "rule_files"]))
    if read_manifest(spark, path)["source"] != source:
        lines = survey_lines(spark, root)
        write_responses(build_responses(lines, rule_book(spark, root)), path, source=source,
                        supplied=sorted(r["family"] for r in lines.select("family").distinct().collect()))
    return path


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses of all families, from the stored response table."""
    return stored_responses(spark, current_table(spark, root)).select(*RESPONSE_COLUMNS)


def clean(spark: SparkSession, root: str, lang: str = "ALL") -> DataFrame:
    """Clean responses of all families, from the stored response table.

    Whether a row is complete is stored with it, so a scan reads only the
    columns that a job uses, not all of them to look for nulls.
    """
    rows = stored_responses(spark, current_table(spark, root)).where("complete")
    return clean_responses(rows, rule_book(spark, root), lang, complete=True)
