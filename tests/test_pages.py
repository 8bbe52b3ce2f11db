"""The page tables are published together, apart by time and language, and replaced by a rerun."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from classpulse.plans import catalog, feedback, pages, walls
from table_checks import data_root, rows_of_spark

EARLIER = dt.datetime(2024, 3, 31, 12)


@pytest.fixture(scope="module")
def published(spark):
    store, root = tempfile.mkdtemp(prefix="pages-"), data_root("sf0.001")
    counts = {r["name"]: r["rows"] for r in pages.publish_feedback_pages(spark, root, store=store).collect()}
    return store, root, counts


def test_every_table_is_stored_with_its_rows(spark, published):
    store, root, counts = published
    assert len(counts) == 17
    for name, rows in counts.items():
        assert pages.read_page(spark, store, name).count() == rows
    for name, module in (("leaderboards", feedback), ("instructor_profiles", feedback), ("top_wall", walls), ("track_scorecard", catalog)):
        assert rows_of_spark(pages.read_page(spark, store, name)) == rows_of_spark(getattr(module, name)(spark, root))


def test_a_rerun_replaces_and_other_times_and_languages_stay(spark, published):
    store, root, counts = published
    roles = sorted(r["role"] for r in feedback.distinct_roles(spark, root).collect())[:1]
    options = {"leaderboards": {"roles": roles, "min_sessions": 1}}
    pages.publish_feedback_pages(spark, root, EARLIER, "FR", store, options)
    first = rows_of_spark(pages.read_page(spark, store, "leaderboards", EARLIER, "FR"))
    assert first == rows_of_spark(feedback.leaderboards(spark, root, "FR", as_of=EARLIER, **options["leaderboards"]))
    pages.publish_feedback_pages(spark, root, EARLIER, "FR", store)
    again = rows_of_spark(pages.read_page(spark, store, "leaderboards", EARLIER, "FR"))
    assert again == rows_of_spark(feedback.leaderboards(spark, root, "FR", as_of=EARLIER)) and again != first
    assert pages.read_page(spark, store, "leaderboards").count() == counts["leaderboards"]


def test_unknown_names_are_errors(spark, published):
    store, root, _ = published
    with pytest.raises(ValueError):
        pages.publish_feedback_pages(spark, root, store=store, options={"no_such_page": {}})
    with pytest.raises(ValueError):
        pages.read_page(spark, store, "top_wall", dt.datetime(2020, 1, 1))
