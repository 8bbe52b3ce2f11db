"""Ratings of instructors, courses, cohorts and roles over clean responses.

Every rating is a mean over responses and a count of distinct sessions.
Counting distinct sessions is done in two aggregation levels, first per
(key, session) then per key, both with map-side partial aggregation: a
heavily used key (one instructor address can carry a tenth of all rows) is
spread over its sessions in the first shuffle and reduced to one row per
map task in the second, so no task receives a whole hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.dates import DEFAULT_AS_OF, short_label, since
from classpulse.functions.scores import round2
from classpulse.functions.text import strip_ws, word_count
from classpulse.operators.sequence import rank_rows, sorted_positions
from classpulse.session import stored_copy

RECENT_DAYS = 30
INSTRUCTOR_MIN_SESSIONS = 20
COURSE_MIN_SESSIONS = 10


def entity_stats(df: DataFrame, keys: list[str], grades: list[str], as_of: dt.datetime = DEFAULT_AS_OF,
                 days: int = RECENT_DAYS) -> DataFrame:
    """Responses, sessions and rounded grade means per key, all time and recent.

    Output columns: keys, responses, sessions, ``mean_<grade>`` and the same
    with ``_30d`` (recent counts 0 and means null when there is none).
    """
    recent = since(F.col("started_at"), as_of, days)
    first = [F.count(F.lit(1)).alias("n"), F.count_if(recent).alias("n30")]
    for g in grades:
        first += [F.sum(g).alias(f"s_{g}"), F.sum(F.when(recent, F.col(g))).alias(f"s30_{g}")]
    return session_totals(df.groupBy(*keys, "meeting_id").agg(*first), keys, grades)


def session_totals(per_session: DataFrame, keys: list[str], grades: list[str], smallest: list[str] | None = None) -> DataFrame:
    """Counts and means per key from one row per key and session; of ``smallest`` columns the smallest value."""
    second = [
        F.sum("n").alias("responses"), F.count(F.lit(1)).alias("sessions"),
        F.sum("n30").alias("responses_30d"), F.count_if(F.col("n30") > 0).alias("sessions_30d"),
    ]
    for g in grades:
        second += [F.sum(f"s_{g}").alias(f"s_{g}"), F.sum(f"s30_{g}").alias(f"s30_{g}")]
    second += [F.min(c).alias(c) for c in smallest or []]
    per_key = per_session.groupBy(*keys).agg(*second)
    out = [*keys, *(smallest or []), "responses", "sessions", "responses_30d", "sessions_30d"]
    cols = [F.col(c) for c in out]
    for g in grades:
        cols.append(round2(F.col(f"s_{g}") / F.col("responses")).alias(f"mean_{g}"))
        cols.append(round2(F.col(f"s30_{g}") / F.nullif(F.col("responses_30d"), F.lit(0))).alias(f"mean_{g}_30d"))
    return per_key.select(*cols)


def stats_by_grain(df: DataFrame, grains: list[list[str]], grades: list[str], as_of: dt.datetime = DEFAULT_AS_OF,
                   smallest: list[str] | None = None) -> list[DataFrame]:
    """``entity_stats`` for several groupings, from one scan of the responses.

    The responses are summed once per session and all keys; grouping sets
    derive every grouping from those sums. The result, one row per key, is
    stored, so whatever ranks or joins it doesn't read the responses again.
    """
    keys = sorted({k for grain in grains for k in grain})
    recent = since(F.col("started_at"), as_of, RECENT_DAYS)
    sums = {"n": F.lit(1), "n30": F.when(recent, 1).otherwise(0)}
    for g in grades:
        sums |= {f"s_{g}": F.col(g), f"s30_{g}": F.when(recent, F.col(g))}
    least = [F.min(c).alias(c) for c in smallest or []]
    cells = df.groupBy(*keys, "meeting_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()], *least)
    # Spark's grouping id has one bit per column, the first one highest, set where a grouping leaves the column out.
    ids = [int("".join("0" if k in grain else "1" for k in keys) + "0", 2) for grain in grains]
    per_session = cells.groupingSets([[*grain, "meeting_id"] for grain in grains], *keys, "meeting_id").agg(
        F.grouping_id().alias("grain"), *[F.sum(name).alias(name) for name in sums], *least)
    stats = stored_copy(session_totals(per_session, ["grain", *keys], grades, smallest), "ratings")
    return [stats.where(F.col("grain") == i).drop("grain", *[k for k in keys if k not in grain]) for i, grain in zip(ids, grains)]


def recent_only(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    return df.where(since(F.col("started_at"), as_of, days))


def leaderboard(df: DataFrame, key: str, grade: str, min_sessions: int | None,
                as_of: dt.datetime = DEFAULT_AS_OF, recent_days: int | None = None) -> DataFrame:
    """``(rank, key, mean, sessions)`` by rounded mean descending, key ascending.

    ``recent_days`` restricts to the last days first; ``min_sessions``
    (all-time boards) keeps keys with that many sessions.
    """
    src = recent_only(df, as_of, recent_days) if recent_days else df
    return board(entity_stats(src, [key], [grade], as_of), key, grade, min_sessions)


def board(stats: DataFrame, key: str, grade: str, min_sessions: int | None, period: str = "") -> DataFrame:
    """Ranking of the keys in ``stats`` over all time, or with ``period`` "_30d" of those with recent sessions."""
    rows = stats.select(key, F.col(f"mean_{grade}{period}").alias("mean"), F.col(f"sessions{period}").alias("sessions")) \
        .where(F.col("sessions") >= (1 if min_sessions is None else min_sessions))
    # Titles that no rule matches are courses too, so courses grow with the answers; instructors don't.
    number = sorted_positions if key == "course" else rank_rows
    ranked = number(rows, [F.col("mean").desc(), F.col(key).asc()], name="rank")
    return ranked.select("rank", key, "mean", "sessions")


def instructor_leaderboard(df, min_sessions=INSTRUCTOR_MIN_SESSIONS, as_of=DEFAULT_AS_OF):
    return leaderboard(df, "instructor", "instructor_grade", min_sessions, as_of)


def instructor_leaderboard_30d(df, as_of=DEFAULT_AS_OF):
    return leaderboard(df, "instructor", "instructor_grade", None, as_of, RECENT_DAYS)


def course_leaderboard(df, min_sessions=COURSE_MIN_SESSIONS, as_of=DEFAULT_AS_OF):
    return leaderboard(df, "course", "content_grade", min_sessions, as_of)


def course_leaderboard_30d(df, as_of=DEFAULT_AS_OF):
    return leaderboard(df, "course", "content_grade", None, as_of, RECENT_DAYS)


def filter_roles(df: DataFrame, roles: list[str] | set[str] | None) -> DataFrame:
    """Keep the selected roles; when none of them occurs, keep everything."""
    roles = sorted(set(roles or []))
    if not roles:
        return df
    present = df.where(F.col("role").isin(roles)).limit(1).count() > 0
    return df.where(F.col("role").isin(roles)) if present else df


def leaderboards(df: DataFrame, roles=None, min_sessions: int = INSTRUCTOR_MIN_SESSIONS,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The four boards after the role filter, stacked with a ``board`` column."""
    if min_sessions is None or min_sessions < 1:
        min_sessions = INSTRUCTOR_MIN_SESSIONS
    src = filter_roles(df, roles)
    by_instructor, by_course = stats_by_grain(src, [["instructor"], ["course"]], ["instructor_grade", "content_grade"], as_of)
    boards = [
        ("instructor", board(by_instructor, "instructor", "instructor_grade", min_sessions)),
        ("instructor_30d", board(by_instructor, "instructor", "instructor_grade", None, "_30d")),
        ("course", board(by_course, "course", "content_grade", min_sessions)),
        ("course_30d", board(by_course, "course", "content_grade", None, "_30d")),
    ]
    out = None
    for name, b in boards:
        key = b.columns[1]
        part = b.select(F.lit(name).alias("board"), "rank", F.col(key).alias("name"), "mean", "sessions")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_roles(df: DataFrame) -> DataFrame:
    roles = df.select("role").where(F.col("role").isNotNull()).distinct()
    return rank_rows(roles, [F.col("role").asc()]).select("position", "role")


def pair_means(df: DataFrame, key: str, other: str, grade: str, as_of=DEFAULT_AS_OF,
               recent_days: int | None = None) -> DataFrame:
    """Per (key, other): rounded mean of ``grade`` and sessions, with position within key."""
    src = recent_only(df, as_of, recent_days) if recent_days else df
    return rank_pairs(entity_stats(src, [key, other], [grade], as_of), key, other, grade)


def rank_pairs(stats: DataFrame, key: str, other: str, grade: str) -> DataFrame:
    return rank_rows(stats.select(key, other, F.col(f"mean_{grade}").alias("mean"), "sessions"),
                     [F.col("mean").desc(), F.col(other).asc()], group=[key])


def courses_by_instructor(df, as_of=DEFAULT_AS_OF):
    return pair_means(df, "instructor", "course", "instructor_grade", as_of) \
        .select("instructor", "course", "mean", "sessions", "position")


def instructors_by_course(df, as_of=DEFAULT_AS_OF):
    parts = [
        pair_means(df, "course", "instructor", "instructor_grade", as_of).withColumn("period", F.lit("all")),
        pair_means(df, "course", "instructor", "instructor_grade", as_of, RECENT_DAYS).withColumn("period", F.lit("30d")),
    ]
    return parts[0].unionByName(parts[1]).select("period", "course", "instructor", "mean", "sessions", "position")


def best_and_worst(ranked: DataFrame, key: str, other: str, prefix_best: str, prefix_worst: str) -> DataFrame:
    """First and last row of each key's ranking."""
    return ranked.groupBy(key).agg(
        F.min_by(F.struct(other, "mean"), F.col("position")).alias("b"),
        F.max_by(F.struct(other, "mean"), F.col("position")).alias("w"),
    ).select(key, F.col(f"b.{other}").alias(prefix_best), F.col("b.mean").alias("best_mean"),
             F.col(f"w.{other}").alias(prefix_worst), F.col("w.mean").alias("worst_mean"))


def instructor_best_worst_course(df, as_of=DEFAULT_AS_OF):
    return best_and_worst(courses_by_instructor(df, as_of), "instructor", "course", "best_course", "worst_course")


def course_best_worst_instructor(df, as_of=DEFAULT_AS_OF):
    ranked = pair_means(df, "course", "instructor", "instructor_grade", as_of)
    return best_and_worst(ranked, "course", "instructor", "best_instructor", "worst_instructor")


def instructor_recent_sessions(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last 30 days grouped by (instructor, course, start time), newest first per instructor."""
    grouped = recent_only(df, as_of).groupBy("instructor", "course", "started_at").agg(
        round2(F.avg("instructor_grade")).alias("mean"), F.count(F.lit(1)).alias("responses"))
    ranked = rank_rows(grouped, [F.col("started_at").desc(), F.col("course").asc()], group=["instructor"])
    return ranked.select("instructor", "course", "started_at", short_label(F.col("started_at")).alias("label"),
                         "mean", "responses", "position")


def instructor_recent_feedback(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return recent_only(df, as_of).select(
        "user_id", "user_name", "comment", "meeting_id", "instructor_grade", "instructor", "started_at",
        "course", "family", "meeting_name")


def eligible(df: DataFrame, key: str, min_sessions: int) -> DataFrame:
    """All responses of keys with at least ``min_sessions`` distinct sessions."""
    per_session = df.select(key, "meeting_id").distinct()
    keys = per_session.groupBy(key).agg(F.count(F.lit(1)).alias("sessions")) \
        .where(F.col("sessions") >= min_sessions).select(key)
    return df.join(keys, key, "left_semi").select(*df.columns)


def eligible_instructors(df, min_sessions=INSTRUCTOR_MIN_SESSIONS):
    return eligible(df, "instructor", min_sessions)


def eligible_courses(df, min_sessions=COURSE_MIN_SESSIONS):
    return eligible(df, "course", min_sessions)


def instructor_profiles(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per instructor: sessions, means and ranks for both periods, best and worst course."""
    grade = "instructor_grade"
    stats, pairs = stats_by_grain(df, [["instructor"], ["instructor", "course"]], [grade], as_of, smallest=["role"])
    rank = board(stats, "instructor", grade, INSTRUCTOR_MIN_SESSIONS).select("instructor", "rank")
    rank30 = board(stats, "instructor", grade, None, "_30d").select("instructor", F.col("rank").alias("rank_30d"))
    bw = best_and_worst(rank_pairs(pairs, "instructor", "course", grade), "instructor", "course", "best_course", "worst_course") \
        .select("instructor", "best_course", "worst_course")
    out = stats.withColumnsRenamed({f"mean_{grade}": "mean", f"mean_{grade}_30d": "mean_30d"}) \
        .join(rank, "instructor", "left").join(rank30, "instructor", "left").join(bw, "instructor", "left")
    return out.select("instructor", "role", "sessions", "mean", "rank", "sessions_30d", "mean_30d", "rank_30d",
                      "best_course", "worst_course")


def course_profiles(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per course: sessions, responses, means and ranks for both periods, and the best instructor."""
    grade = "content_grade"
    stats, pairs = stats_by_grain(df, [["course"], ["course", "instructor"]], [grade, "instructor_grade"], as_of)
    rank = board(stats, "course", grade, COURSE_MIN_SESSIONS).select("course", "rank")
    rank30 = board(stats, "course", grade, None, "_30d").select("course", F.col("rank").alias("rank_30d"))
    best = best_and_worst(rank_pairs(pairs, "course", "instructor", "instructor_grade"), "course", "instructor",
                          "best_instructor", "worst_instructor").select("course", "best_instructor")
    out = stats.withColumnsRenamed({f"mean_{grade}": "mean", f"mean_{grade}_30d": "mean_30d"}) \
        .join(rank, "course", "left").join(rank30, "course", "left").join(best, "course", "left")
    return out.select("course", "sessions", "responses", "mean", "rank", "sessions_30d", "responses_30d",
                      "mean_30d", "rank_30d", "best_instructor")


def instructor_directory(df: DataFrame, q: str = "", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct trimmed (role, name) pairs with an active flag, per-role counts and a name search."""
    pairs = df.select(strip_ws(F.col("role")).alias("role"), strip_ws(F.col("instructor")).alias("name")) \
        .where((F.col("role") != "") & (F.col("name") != "")).distinct()
    needle = (q or "").strip().lower()
    if needle:
        pairs = pairs.where(F.instr(F.lower(F.col("name")), F.lit(needle)) > 0)
    active = recent_only(df, as_of).select(F.col("instructor").alias("name")).distinct() \
        .withColumn("active", F.lit(True))
    joined = pairs.join(active, "name", "left").withColumn("active", F.coalesce(F.col("active"), F.lit(False)))
    counted = joined.join(joined.groupBy("role").agg(F.count(F.lit(1)).alias("role_count")), "role")
    ranked = rank_rows(counted, [F.lower(F.col("role")), F.lower(F.col("name")), F.col("name"), F.col("role")])
    return ranked.select("role", "name", "active", "role_count", "position")


def instructor_course_grades(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    stats = entity_stats(df, ["instructor", "course"], ["instructor_grade", "content_grade"], as_of)
    return stats.select(
        "instructor", "course", F.col("mean_instructor_grade").alias("instructor_mean"),
        F.col("mean_content_grade").alias("content_mean"), "sessions", "responses",
        F.col("mean_instructor_grade_30d").alias("instructor_mean_30d"),
        F.col("mean_content_grade_30d").alias("content_mean_30d"), "sessions_30d", "responses_30d")


def cohort_feedback(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    stats = entity_stats(df, ["cohort_id"], ["instructor_grade", "content_grade"], as_of)
    learners = df.select("cohort_id", "user_id").distinct().groupBy("cohort_id") \
        .agg(F.count(F.lit(1)).alias("learners"))
    return stats.join(learners, "cohort_id").select(
        "cohort_id", "learners", "responses", "sessions",
        F.col("mean_instructor_grade").alias("instructor_mean"), F.col("mean_content_grade").alias("content_mean"),
        "responses_30d", F.col("mean_instructor_grade_30d").alias("instructor_mean_30d"),
        F.col("mean_content_grade_30d").alias("content_mean_30d"))


def role_scores(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    stats = entity_stats(df, ["role"], ["instructor_grade"], as_of)
    instructors = df.select("role", "instructor").distinct().groupBy("role") \
        .agg(F.count(F.lit(1)).alias("instructors"))
    return stats.join(instructors, "role").select(
        "role", "instructors", "sessions", "responses", F.col("mean_instructor_grade").alias("mean"),
        "responses_30d", F.col("mean_instructor_grade_30d").alias("mean_30d"))


def session_scores(df: DataFrame, min_words: int = 3) -> DataFrame:
    """Per session: first course and instructor, earliest start, counts and rounded means."""
    order = F.struct("started_at", "user_id", "meeting_name")
    agg = df.groupBy("meeting_id").agg(
        F.min_by(F.struct("course", "instructor"), order).alias("first"),
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("responses"),
        F.avg("instructor_grade").alias("ig"), F.avg("content_grade").alias("cg"),
        F.count_if(word_count(F.col("comment")) > min_words).alias("commented"),
    )
    return agg.select("meeting_id", F.col("first.course").alias("course"),
                      F.col("first.instructor").alias("instructor"), "started_at", "responses",
                      round2(F.col("ig")).alias("instructor_mean"), round2(F.col("cg")).alias("content_mean"),
                      "commented")


def grade_band_counts(df: DataFrame) -> DataFrame:
    """Responses per instructor in the content-grade colour bands low (<=2), mid (=3), high."""
    band = F.when(F.col("content_grade") <= 2, "low").when(F.col("content_grade") == 3, "mid").otherwise("high")
    counts = df.groupBy("instructor", band.alias("band")).agg(F.count(F.lit(1)).alias("responses"))
    totals = counts.groupBy("instructor").agg(F.sum("responses").alias("total"))
    return counts.join(totals, "instructor").select(
        "instructor", "band", "responses", (F.col("responses") / F.col("total")).alias("share"))


def approx_instructor_sessions(df: DataFrame, as_of=DEFAULT_AS_OF, size: int = 13) -> DataFrame:
    """HyperLogLog estimates of distinct sessions per instructor, all time and recent.

    Sketches have up to 2 ** ``size`` places and merge map-side. That of an
    instructor with few sessions lists them, so it takes a few bytes and not
    all places. An instructor without recent responses gets 0.
    """
    recent = since(F.col("started_at"), as_of, RECENT_DAYS)
    sketch = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(size))), F.lit(0))
    return df.groupBy("instructor").agg(
        sketch(F.col("meeting_id")).alias("sessions"), sketch(F.when(recent, F.col("meeting_id"))).alias("sessions_30d"))


def instructor_response_rate(attendance: DataFrame, lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of attending learners who answered the survey, per session and over all sessions of its instructor.

    ``attendance`` and the survey ``lines`` hold meeting_id and user_id;
    ``sessions`` names each session's instructor. Unanswered sessions stay, with 0.
    """
    keys = ["meeting_id", "user_id"]
    answers = lines.select(*keys).distinct().withColumn("has_answer", F.lit(True))
    rates = attendance.select(*keys).distinct().join(answers, keys, "left").groupBy("meeting_id").agg(
        F.count(F.lit(1)).alias("attending"), F.count("has_answer").alias("answered"))
    named = rates.join(sessions.select("meeting_id", "instructor"), "meeting_id", "left")
    totals = named.where(F.col("instructor").isNotNull()).groupBy("instructor").agg(
        (F.sum("answered") / F.sum("attending")).alias("instructor_rate"))
    return named.join(totals, "instructor", "left").select(
        "meeting_id", "instructor", "attending", "answered", (F.col("answered") / F.col("attending")).alias("response_rate"),
        "instructor_rate")


def instructor_spellings(df: DataFrame, aliases: list[tuple[str, str]]) -> DataFrame:
    """Instructors with the person they probably are, and the spelling that the others should merge into.

    Two texts are one person if they are equal once lower-cased, stripped and
    rewritten by the domain ``aliases``. Of a person's spellings the one with
    most responses stays, of equals the first in code-point order.
    """
    person = strip_ws(F.lower(F.col("instructor")))
    for old, new in aliases:
        person = F.replace(person, F.lower(F.lit(old)), F.lower(F.lit(new)))
    per_session = df.groupBy("instructor", "meeting_id").agg(F.count(F.lit(1)).alias("n"), F.sum("instructor_grade").alias("s"))
    spelled = per_session.groupBy("instructor").agg(F.sum("n").alias("responses")).withColumn("person", person)
    merged = spelled.groupBy("person").agg(
        F.min_by("instructor", F.struct(-F.col("responses"), F.col("instructor"))).alias("merged_into"),
        F.count(F.lit(1)).alias("spellings"))
    people = per_session.groupBy(person.alias("person"), "meeting_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s")) \
        .groupBy("person").agg(F.count(F.lit(1)).alias("person_sessions"), round2(F.sum("s") / F.sum("n")).alias("person_mean"))
    return spelled.join(merged, "person").join(people, "person").select(
        "instructor", "person", "merged_into", "responses", "spellings", "person_sessions", "person_mean")
