"""Digest and scheduled report jobs over the landed survey tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.functions.dates import DEFAULT_AS_OF, as_of_value, ts_lit
from classpulse.operators import digests
from classpulse.operators.ingest import build_responses, clean_responses
from classpulse.plans.common import clean, rule_book, survey_lines
from classpulse.session import checkpoint_root
from classpulse.sources import sinks
from classpulse.sources.response_table import write_responses


def _store(spark: SparkSession, root: str, job: str) -> str:
    """Default folder of a job's stored tables: one per data root in the shared checkpoint location."""
    return os.path.join(checkpoint_root(spark), job, hashlib.sha1(root.encode("utf-8")).hexdigest()[:16])


def _published(spark: SparkSession, messages: DataFrame, path: str, name: str, as_of: dt.datetime) -> DataFrame:
    """Store a digest's messages in the outbox at ``path`` and return them as stored."""
    sinks.write_outbox(messages, path)
    return sinks.read_outbox(spark, path).where((F.col("digest") == name) & (F.col("as_of") == ts_lit(as_of)))


def _digest(spark, root, name, build, as_of, channel, outbox) -> DataFrame:
    as_of = as_of_value(as_of) if as_of is not None else DEFAULT_AS_OF
    path = outbox or os.path.join(_store(spark, root, "digests"), "outbox")
    return _published(spark, build(clean(spark, root), as_of, channel), path, name, as_of)


def top_wall_digest(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None,
                    channel: str = digests.CHANNEL, outbox: str | None = None) -> DataFrame:
    """Publish the digest of the top wall to the outbox; a rerun for the same time replaces its messages."""
    return _digest(spark, root, "top_wall", digests.top_wall_digest, as_of, channel, outbox)


def low_wall_digest(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None,
                    channel: str = digests.CHANNEL, outbox: str | None = None) -> DataFrame:
    """Publish the digest of the low wall to the outbox, like that of the top wall."""
    return _digest(spark, root, "low_wall", digests.low_wall_digest, as_of, channel, outbox)


def low_sessions_digest(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None,
                        channel: str = digests.CHANNEL, outbox: str | None = None) -> DataFrame:
    """Publish the digest of low-rated sessions to the outbox, like that of the top wall."""
    return _digest(spark, root, "low_sessions", digests.low_sessions_digest, as_of, channel, outbox)


def weekly_report(spark: SparkSession, root: str, store: str | None = None,
                  as_of: dt.datetime | str | None = None, family: str = "main") -> DataFrame:
    """The weekly job: rebuild and store one family, clean it, publish the low-sessions digest.

    ``store`` holds ``responses`` (partitioned by family; other families are
    kept) and ``outbox`` (one partition per digest and run, so a rerun for the
    same reporting time replaces its messages). It defaults to a folder in
    the session's shared checkpoint location. Returns the published rows.
    """
    as_of = as_of_value(as_of) if as_of is not None else DEFAULT_AS_OF
    store = store or _store(spark, root, "weekly_report")
    book = rule_book(spark, root)
    lines = survey_lines(spark, root).where(F.col("family") == family)
    responses_path = os.path.join(store, "responses")
    write_responses(build_responses(lines, book), responses_path, refreshed_at=as_of)
    stored = sinks.read_responses(spark, responses_path).where(F.col("family") == family)
    digest = digests.low_sessions_digest(clean_responses(stored, book), as_of=as_of)
    return _published(spark, digest, os.path.join(store, "outbox"), "low_sessions", as_of)
