"""The nightly job behind the feedback pages: all their tables for one reporting time and language.

The tables of a reporting time and language are published together. Each run
writes them to a folder of its own, and a manifest then switches readers from
all the old tables to all the new ones in one step.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classpulse.functions.dates import DEFAULT_AS_OF
from classpulse.operators import catalog, comments, ratings, walls
from classpulse.plans.common import clean, response_table, rules
from classpulse.sources.response_table import publish_manifest, read_manifest


def page_tables(df: DataFrame, rule_rows: DataFrame, as_of: dt.datetime, options: dict[str, dict]) -> dict:
    """What computes each page table; all of them read the same clean responses."""
    def timed(operator):
        return lambda **own: operator(df, as_of=as_of, **own)

    jobs = {
        "top_wall": timed(walls.top_wall),
        "low_wall": timed(walls.low_wall),
        "comment_cards": lambda **own: comments.comment_cards(comments.negative_feedback_by_course(df, as_of=as_of, **own)),
        "leaderboards": timed(ratings.leaderboards),
        "distinct_roles": lambda: ratings.distinct_roles(df),
        "instructor_directory": timed(ratings.instructor_directory),
        "instructor_profiles": timed(ratings.instructor_profiles),
        "courses_by_instructor": timed(ratings.courses_by_instructor),
        "instructor_recent_sessions": timed(ratings.instructor_recent_sessions),
        "instructor_comments": timed(comments.instructor_comments),
        "course_catalog": lambda: catalog.course_catalog(df, rule_rows),
        "department_scores": lambda: catalog.department_scores(catalog.course_catalog(df, rule_rows)),
        "course_profiles": timed(ratings.course_profiles),
        "instructors_by_course": timed(ratings.instructors_by_course),
        "course_comments": timed(comments.course_comments),
        "track_scorecard": lambda: catalog.track_scorecard(df),
        "comment_search": timed(comments.comment_search),
    }
    unknown = set(options) - set(jobs)
    if unknown:
        raise ValueError(f"no page tables named {sorted(unknown)}")
    return jobs


def page_folder(store: str, as_of: dt.datetime, lang: str) -> str:
    return f"{store}/as_of={as_of:%Y%m%dT%H%M%S}/lang={(lang or 'ALL').upper()}"


def publish_feedback_pages(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, lang: str = "ALL",
                           store: str | None = None, options: dict[str, dict] | None = None) -> DataFrame:
    """Compute and store the tables behind every feedback page; returns their names and numbers of rows.

    ``options`` holds parameters by table, for example
    ``{"leaderboards": {"roles": ["Coach"]}}``. A rerun for the same time and
    language replaces their tables, and those of other times and languages stay.
    ``store`` defaults to a folder beside the stored responses.
    """
    options = options or {}
    path = page_folder(store or f"{response_table(spark, root)}-pages", as_of, lang)
    jobs = page_tables(clean(spark, root, lang), rules(spark, root), as_of, options)
    version, run, tables = read_manifest(spark, path)["version"] + 1, uuid.uuid4().hex, {}
    for name, job in jobs.items():
        result = job(**options.get(name, {}))
        folder = os.path.join("data", run, name)
        result.write.parquet(f"{path}/{folder}")
        rows = spark.read.schema(result.schema).parquet(f"{path}/{folder}").count()
        tables[name] = {"folder": folder, "rows": rows, "schema": result.schema.jsonValue()}
    publish_manifest(spark, path, {"version": version, "tables": tables})
    return spark.createDataFrame([(name, entry["rows"]) for name, entry in tables.items()], "name string, rows bigint")


def read_page(spark: SparkSession, store: str, name: str, as_of: dt.datetime = DEFAULT_AS_OF, lang: str = "ALL") -> DataFrame:
    """A page table as last published for a reporting time and language."""
    path = page_folder(store, as_of, lang)
    entry = read_manifest(spark, path).get("tables", {}).get(name)
    if entry is None:
        raise ValueError(f"{name} was never published for {as_of} and {lang}")
    return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(f"{path}/{entry['folder']}")
