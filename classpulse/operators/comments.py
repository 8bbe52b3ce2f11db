"""Comment feeds: negative feedback, searches, low-rated sessions and session summaries.

All of them filter clean responses by a trailing period first (the filter
sits below every aggregate) and then group or number the survivors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.dates import DEFAULT_AS_OF, between_days, short_label, since
from classpulse.functions.scores import grade_label, round2
from classpulse.functions.text import display_name, strip_ws, word_count
from classpulse.operators.sequence import bucketed_positions, rank_rows, sorted_positions

NEGATIVE_GRADE = 3
MIN_WORDS = 3
# A word of a phrase: letters with their marks, and digits; anything else separates words.
PHRASE_WORD = r"[\p{L}\p{M}\p{Nd}]+"
BASE_URL = "https://lms.example.org"
RECORD_FIELDS = ["meeting_id", "started_at", "instructor", "comment", "user_name", "user_id", "content_grade"]
LISTING_COLUMNS = ["user_id", "user_name", "instructor", "meeting_id", "started_at", "content_grade", "comment",
                   "course", "family", "meeting_name"]


def _day_bucket_desc():
    """Bucket compatible with started_at descending: the negated day number."""
    return -F.unix_date(F.to_date(F.col("started_at")))


def _newest_first():
    return [F.col("started_at").desc(), F.col("user_id").asc(), F.col("meeting_id").asc(),
            F.col("family").asc(), F.col("meeting_name").asc()]


def negative_feedback_by_course(df: DataFrame, threshold: float = NEGATIVE_GRADE, min_words: int = MIN_WORDS,
                                min_negatives: int = 1, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Courses with negatives of the last 7 days, their count, 30-day sessions and the records.

    The records are collected per course only after the 7-day filter, so a
    list holds at most one week of one course's negative comments.
    """
    negatives = df.where(since(F.col("started_at"), as_of, 7) & (F.col("content_grade") <= threshold)
                         & (word_count(F.col("comment")) > min_words))
    age = F.timestamp_diff("SECOND", F.col("started_at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    order_key = F.struct(age.alias("t"),
                         F.col("user_id").alias("u"), F.col("meeting_id").alias("m"))
    grouped = negatives.groupBy("course").agg(
        F.count(F.lit(1)).alias("negatives"),
        F.array_sort(F.collect_list(F.struct(order_key.alias("k"), F.struct(*RECORD_FIELDS).alias("r"))))
        .alias("sorted"),
    ).where(F.col("negatives") >= min_negatives)
    sessions = since(F.col("started_at"), as_of, 30)
    sessions_30d = df.where(sessions).select("course", "meeting_id").distinct() \
        .groupBy("course").agg(F.count(F.lit(1)).alias("sessions_30d"))
    joined = grouped.join(sessions_30d, "course", "left").select(
        "course", "negatives", F.coalesce(F.col("sessions_30d"), F.lit(0)).cast("bigint").alias("sessions_30d"),
        F.transform("sorted", lambda x: x["r"]).alias("records"))
    ranked = rank_rows(joined, [F.col("negatives").desc(), F.col("course").asc()])
    return ranked.select("course", "negatives", "sessions_30d", "records", "position")


def comment_cards(negative_by_course: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One display card per negative record: one-line comment, labels and links."""
    flat = negative_by_course.select("course", F.posexplode("records").alias("i", "r"))
    r = F.col("r")
    link = lambda kind, c: F.when(c == 0, F.lit("#")).otherwise(F.concat(F.lit(f"{base_url}/{kind}/"), c.cast("string")))
    return flat.select(
        "course", (F.col("i") + 1).cast("bigint").alias("card_no"),
        F.replace(strip_ws(r["comment"]), F.lit("\n"), F.lit(" ")).alias("comment"),
        short_label(r["started_at"]).alias("date_label"),
        grade_label(r["content_grade"]).alias("grade_label"),
        r["instructor"].alias("instructor"), r["user_name"].alias("user_name"),
        link("meeting", r["meeting_id"]).alias("session_link"), link("user", r["user_id"]).alias("user_link"),
    )


def parse_grade_set(grades) -> list[int]:
    """Validate a grade selection: an int means that grade; members outside 1..5 are dropped."""
    if isinstance(grades, bool):
        raise TypeError("grades must be an int or a collection of ints")
    if isinstance(grades, int):
        if not 1 <= grades <= 5:
            raise ValueError(f"grade {grades} outside 1-5")
        return [grades]
    if not isinstance(grades, (list, tuple, set, frozenset)):
        raise TypeError("grades must be an int or a collection of ints")
    kept = sorted({g for g in grades if isinstance(g, int) and not isinstance(g, bool) and 1 <= g <= 5})
    if not kept:
        raise ValueError("no grade between 1 and 5 selected")
    return kept


def comment_search(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None,
                   grades=(1, 2, 3), min_words: int = MIN_WORDS, as_of: dt.datetime = DEFAULT_AS_OF,
                   group: list[str] | None = None) -> DataFrame:
    """Responses in a closed date range with a grade in the set and more than ``min_words`` words."""
    selected = parse_grade_set(grades)
    start = start if start is not None else as_of - dt.timedelta(days=30)
    end = end if end is not None else as_of
    hits = df.where(between_days(F.col("started_at"), start, end)
                    & F.col("content_grade").isin([float(g) for g in selected])
                    & (word_count(F.col("comment")) > min_words)).select(*LISTING_COLUMNS)
    ranked = bucketed_positions(hits, group, _day_bucket_desc(), _newest_first()) if group \
        else sorted_positions(hits, _newest_first())
    return ranked.select(*LISTING_COLUMNS, "position")


def instructor_comments(df: DataFrame, days: int = 30, negative_only: bool = False,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    grades = (1, 2, 3) if negative_only else (1, 2, 3, 4, 5)
    start = as_of - dt.timedelta(days=max(1, days))
    return comment_search(df, start, as_of, grades, MIN_WORDS, as_of, group=["instructor"])


def course_comments(df: DataFrame, days: int = 30, grades=3, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    start = as_of - dt.timedelta(days=max(1, days))
    return comment_search(df, start, as_of, grades, MIN_WORDS, as_of, group=["course"])


def session_negative_comments(df: DataFrame, days: int = 7, threshold: float = NEGATIVE_GRADE,
                              min_words: int = MIN_WORDS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each session's negative comments of the last days with at least ``min_words`` words."""
    cols = ["family", "user_id", "meeting_name", "meeting_id", "user_name", "instructor", "started_at",
            "content_grade", "comment", "course"]
    hits = df.where(since(F.col("started_at"), as_of, days) & (F.col("content_grade") <= threshold)
                    & (word_count(F.col("comment")) >= min_words)).select(*cols)
    ranked = bucketed_positions(hits, ["meeting_id"], _day_bucket_desc(),
                                [F.col("started_at").desc(), F.col("user_id").asc(), F.col("family").asc(),
                                 F.col("meeting_name").asc()])
    return ranked.select(*cols, "position")


def low_rated_sessions(df: DataFrame, days: int = 7, threshold: float = 4.0, min_words: int = MIN_WORDS,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions of the last days whose unrounded mean over commented responses is below the threshold."""
    commented = df.where(since(F.col("started_at"), as_of, days) & (word_count(F.col("comment")) >= min_words))
    order = F.struct("started_at", "user_id", "meeting_name")
    agg = commented.groupBy("meeting_id").agg(
        F.avg("content_grade").alias("mean"), F.count(F.lit(1)).alias("responses"),
        F.min_by(F.struct("course", "instructor"), order).alias("first"),
        F.min("started_at").alias("started_at"),
    ).where(F.col("mean") < threshold)
    ranked = sorted_positions(agg, [F.col("mean").asc(), F.col("responses").desc(), F.col("meeting_id").asc()])
    return ranked.select("meeting_id", F.col("first.course").alias("course"),
                         F.col("first.instructor").alias("instructor"), "started_at", "mean", "responses",
                         "position")


def session_summary(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, base_url: str = BASE_URL,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """Per session of the last 30 days: first date, course and instructor label, grades and comments."""
    recent = df.where(since(F.col("started_at"), as_of, 30))
    order = F.struct("started_at", "user_id", "meeting_name")
    long_comment = word_count(F.col("comment")) > min_words
    agg = recent.groupBy("meeting_id").agg(
        F.min_by(F.struct("started_at", "course", "instructor"), order).alias("first"),
        F.avg("instructor_grade").alias("mean"),
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("instructor_grade").alias("g")))).alias("gs"),
        F.array_sort(F.collect_list(F.when(long_comment, F.struct(order.alias("o"), F.col("comment").alias("c")))))
        .alias("cs"),
        F.count(F.lit(1)).alias("responses"),
    )
    return agg.select(
        "meeting_id", F.col("first.started_at").alias("started_at"), F.col("first.course").alias("course"),
        display_name(F.col("first.instructor")).alias("display_name"), round2(F.col("mean")).alias("mean"),
        F.transform("gs", lambda x: x["g"]).alias("grades"), F.transform("cs", lambda x: x["c"]).alias("comments"),
        "responses", F.concat(F.lit(f"{base_url}/meeting/"), F.col("meeting_id").cast("string")).alias("link"))


def comment_language_mix(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per course and language: responses, commented responses (more than ``min_words`` words),
    their share and the mean comment length in words."""
    words = word_count(F.col("comment"))
    agg = df.groupBy("course", "language").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(words > min_words).alias("commented"),
        F.avg(words).alias("mean_words"))
    return agg.select("course", "language", "responses", "commented",
                      (F.col("commented") / F.col("responses")).alias("commented_share"), "mean_words")


def complaint_phrases(df: DataFrame, threshold: float = NEGATIVE_GRADE) -> DataFrame:
    """Words and word pairs of each course's low-graded comments, with how typical they are of low grades.

    A response counts once for a phrase however often it repeats it. ``lift``
    compares the phrase's share of the low responses with its share of the
    others, each with one response more for and against, so that rare phrases
    stay near 1. Comments without a word take no part.
    """
    words = F.regexp_extract_all(F.lower(F.col("comment")), F.lit(PHRASE_WORD), F.lit(0))
    worded = df.select("course", (F.col("content_grade") <= threshold).alias("is_low"), words.alias("words")).where(F.size("words") > 0)
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    phrases = worded.select("course", "is_low", F.explode(F.array_distinct(F.concat("words", pairs))).alias("phrase"))
    counts = [F.count_if("is_low").alias("low"), F.count_if(~F.col("is_low")).alias("other")]
    totals = worded.groupBy("course").agg(*[c.alias(name) for c, name in zip(counts, ["all_low", "all_other"])])
    found = phrases.groupBy("course", "phrase").agg(*counts).where(F.col("low") > 0)
    lift = ((F.col("low") + 1) / (F.col("all_low") + 2)) / ((F.col("other") + 1) / (F.col("all_other") + 2))
    return found.join(totals, "course").select("course", "phrase", "low", "other", lift.alias("lift"))
