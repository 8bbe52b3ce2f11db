"""Chat digests as outbox rows.

A digest is a set of threads: thread 0 holds the header (or a single
notice when there is nothing to report); thread t holds the parent message
(message 0) of the t-th reported item and its replies (messages 1, 2, ...).
Messages are rows, so the digest is built with joins and windows and is
delivered by whatever reads the outbox table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.dates import DEFAULT_AS_OF, iso_day, ts_lit
from classpulse.functions.scores import two_decimals
from classpulse.functions.text import display_name
from classpulse.operators import comments, walls
from classpulse.operators.sequence import rank_rows

CHANNEL = "#feedback"
OUTBOX_COLUMNS = ["digest", "as_of", "thread_no", "message_no", "kind", "instructor", "meeting_id", "channel",
                  "text", "fallback_text"]
OUTBOX_SCHEMA = ("digest string, as_of timestamp_ntz, thread_no bigint, message_no bigint, kind string, "
                 "instructor string, meeting_id bigint, channel string, text string, fallback_text string")


def _message(digest: str, as_of: dt.datetime, channel: str, thread: Column, message: Column, kind: Column,
             instructor: Column, meeting_id: Column, text: Column, fallback: Column | None = None) -> list[Column]:
    return [F.lit(digest).alias("digest"), ts_lit(as_of).alias("as_of"), thread.cast("bigint").alias("thread_no"),
            message.cast("bigint").alias("message_no"), kind.alias("kind"), instructor.cast("string").alias("instructor"),
            meeting_id.cast("bigint").alias("meeting_id"), F.lit(channel).alias("channel"), text.alias("text"),
            (fallback if fallback is not None else text).alias("fallback_text")]


def _opening(items: DataFrame, digest: str, as_of: dt.datetime, channel: str, header: Column,
             notice: Column) -> DataFrame:
    """Header when there are items, otherwise the single notice (one row either way)."""
    n = items.agg(F.count(F.lit(1)).alias("n"))
    has = F.col("n") > 0
    return n.select(*_message(digest, as_of, channel, F.lit(0), F.lit(0),
                              F.when(has, F.lit("header")).otherwise(F.lit("notice")),
                              F.lit(None), F.lit(None), F.when(has, header).otherwise(notice)))


def wall_digest(df: DataFrame, top: bool, threshold: float | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                channel: str = CHANNEL) -> DataFrame:
    """Digest of the top (or low) wall with one reply per recent session of each instructor."""
    digest = "top_wall" if top else "low_wall"
    threshold = threshold if threshold is not None else (walls.TOP_THRESHOLD if top else walls.LOW_THRESHOLD)
    wall = walls.wall(df, top, threshold, walls.WALL_MIN_SESSIONS, as_of)
    bar = f"{'>=' if top else '<'} {threshold:.2f}"
    header = F.lit(f"{'Top' if top else 'Low'}-rated instructors of the last 30 days (mean {bar}, "
                   f"at least {walls.WALL_MIN_SESSIONS} sessions)")
    notice = F.lit(f"No instructor has a 30-day mean {bar} with at least {walls.WALL_MIN_SESSIONS} sessions")
    opening = _opening(wall, digest, as_of, channel, header, notice)

    streak_text = F.when(F.col("streak") > 1, F.format_string(", streak %d periods", F.col("streak"))) \
        .otherwise(F.lit(""))
    parent_text = F.format_string("%s: mean %s/5 over %d responses and %d sessions%s",
                                  display_name(F.col("instructor")), two_decimals(F.col("mean")),
                                  F.col("responses"), F.col("sessions"), streak_text)
    parents = wall.select(*_message(digest, as_of, channel, F.col("position"), F.lit(0), F.lit("parent"),
                                    F.col("instructor"), F.lit(None), parent_text))

    summary = comments.session_summary(df, as_of)
    taught = df.select("instructor", "meeting_id").distinct() \
        .join(wall.select("instructor", "position"), "instructor") \
        .join(summary, "meeting_id")
    numbered = rank_rows(taught, [F.col("started_at").asc(), F.col("meeting_id").asc()], group=["instructor"],
                         name="message_no")
    reply_text = F.format_string(
        "%s on %s (%s): mean %s/5, grades [%s]%s", F.col("course"), iso_day(F.col("started_at")), F.col("link"),
        two_decimals(F.col("mean")), F.array_join(F.transform("grades", lambda g: F.format_string("%.1f", g)), ", "),
        F.when(F.size("comments") > 0, F.concat(F.lit("; comments: "), F.array_join("comments", " | ")))
        .otherwise(F.lit("")))
    replies = numbered.select(*_message(digest, as_of, channel, F.col("position"), F.col("message_no"),
                                        F.lit("session"), F.col("instructor"), F.col("meeting_id"), reply_text))
    return opening.unionByName(parents).unionByName(replies)


def top_wall_digest(df, as_of=DEFAULT_AS_OF, channel=CHANNEL):
    return wall_digest(df, True, None, as_of, channel)


def low_wall_digest(df, as_of=DEFAULT_AS_OF, channel=CHANNEL):
    return wall_digest(df, False, None, as_of, channel)


def low_sessions_digest(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, channel: str = CHANNEL,
                        base_url: str = comments.BASE_URL) -> DataFrame:
    """Weekly digest of low-rated sessions with the instructor and the negative comments."""
    digest = "low_sessions"
    sessions = comments.low_rated_sessions(df, as_of=as_of)
    header = F.lit("Sessions of the last 7 days with a mean content grade below 4.00")
    notice = F.lit("No session of the last 7 days has a mean content grade below 4.00")
    opening = _opening(sessions, digest, as_of, channel, header, notice)
    link = F.concat(F.lit(f"{base_url}/meeting/"), F.col("meeting_id").cast("string"))
    parent_text = F.format_string("%s on %s: mean %s/5 over %d responses (%s)", F.col("course"),
                                  iso_day(F.col("started_at")), two_decimals(F.col("mean")), F.col("responses"), link)
    parents = sessions.select(*_message(digest, as_of, channel, F.col("position"), F.lit(0), F.lit("parent"),
                                        F.col("instructor"), F.col("meeting_id"), parent_text))
    who = sessions.select(*_message(digest, as_of, channel, F.col("position"), F.lit(1), F.lit("instructor"),
                                    F.col("instructor"), F.col("meeting_id"),
                                    F.concat(F.lit("Instructor: "), display_name(F.col("instructor")))))
    negatives = comments.session_negative_comments(df, as_of=as_of) \
        .select("meeting_id", "user_id", "user_name", "comment", "content_grade", F.col("position").alias("k"))
    with_comments = sessions.select("meeting_id", "instructor", "position").join(negatives, "meeting_id", "left")
    user_link = F.when(F.col("user_id") == 0, F.lit("#")) \
        .otherwise(F.concat(F.lit(f"{base_url}/user/"), F.col("user_id").cast("string")))
    comment_text = F.format_string("%s/5 from %s (%s): %s", F.col("content_grade").cast("string"),
                                   F.col("user_name"), user_link, F.col("comment"))
    has = F.col("k").isNotNull()
    replies = with_comments.select(*_message(
        digest, as_of, channel, F.col("position"), F.when(has, F.col("k") + 1).otherwise(F.lit(2)),
        F.when(has, F.lit("comment")).otherwise(F.lit("no_comment")), F.col("instructor"), F.col("meeting_id"),
        F.when(has, comment_text).otherwise(F.lit("No comment of at least 3 words"))))
    return opening.unionByName(parents).unionByName(who).unionByName(replies)
