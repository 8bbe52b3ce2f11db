"""From landed survey export lines to the typed response table.

A response is one learner's answers about one session title within one
survey family. Lines are long-format (one answered question each); the
reshaping keeps, per key, the first non-null value of every column in line
order, so the whole job is one aggregation shuffled on
``(family, user_id, meeting_name)``; the rule sets are constants in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.dates import EPOCH_TEXT, is_day_first, parse_day_first
from classpulse.functions.names import first_rule_match, level_of, normalize_meeting_name, track_of
from classpulse.functions.text import display_name, null_if_token, parse_decimal
from classpulse.sources.rules import RuleBook

RESPONSE_COLUMNS = [
    "family", "language", "cohort_id", "user_id", "user_name", "instructor", "meeting_name",
    "meeting_id", "started_at", "instructor_grade", "content_grade", "comment", "course", "track", "role",
]
RESPONSE_SCHEMA = (
    "family string, language string, cohort_id bigint, user_id bigint, user_name string, "
    "instructor string, meeting_name string, meeting_id bigint, started_at timestamp_ntz, "
    "instructor_grade double, content_grade double, comment string, course string, track string, role string"
)
UNKNOWN_ROLE = "Rôle inconnu"
MISSING = "Missing"
# Share of lines without a session start above which a family takes every
# start from the answer date instead.
START_FALLBACK_SHARE = 0.9

STRING_FIELDS = [
    "survey_answer_date", "survey_answer_time", "cohort_program", "cohort_subpartner_name",
    "user_fullname", "user_email", "question_id", "question", "answer", "meeting_animator",
    "meeting_name", "meeting_start_date",
]


def with_null_tokens(lines: DataFrame) -> DataFrame:
    """Null for every text field that is exactly a null token."""
    present = [c for c in STRING_FIELDS if c in lines.columns]
    return lines.withColumns({c: null_if_token(F.col(c)) for c in present})


def line_order() -> Column:
    """Order of "first": locale FR before EN, then export file, then line."""
    rank = F.when(F.col("locale") == "FR", 0).when(F.col("locale") == "EN", 1).otherwise(2)
    return F.struct(rank.alias("r"), F.col("export_file").alias("f"), F.col("line_no").alias("n"))


def start_date_source(lines: DataFrame) -> DataFrame:
    """Per family: how many lines lack a session start and which date column feeds started_at."""
    t = with_null_tokens(lines)
    start_missing = F.col("meeting_start_date").isNull()
    agg = t.groupBy("family").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(start_missing).alias("missing"),
        F.count_if(F.col("meeting_start_date").isNotNull() & ~is_day_first(F.col("meeting_start_date")))
        .alias("bad_start"),
        F.count_if(F.col("survey_answer_date").isNotNull() & ~is_day_first(F.col("survey_answer_date")))
        .alias("bad_answer"),
    )
    share = F.col("missing") / F.col("lines")
    use_answer = share > START_FALLBACK_SHARE
    return agg.select(
        "family", "lines", "missing", share.alias("missing_share"),
        F.when(use_answer, "survey_answer_date").otherwise("meeting_start_date").alias("source"),
        F.when(use_answer, F.col("bad_answer")).otherwise(F.col("bad_start")).alias("unparsed"),
    )


def families_using_answer_date(lines: DataFrame) -> list[str]:
    """Families whose starts come from the answer date; only these reach the driver."""
    t = with_null_tokens(lines.select("family", "meeting_start_date"))
    rows = t.groupBy("family").agg(
        (F.count_if(F.col("meeting_start_date").isNull()) / F.count(F.lit(1))).alias("share")
    ).where(F.col("share") > START_FALLBACK_SHARE).select("family").collect()
    return sorted(r["family"] for r in rows)


def course_of(name: Column, book: RuleBook) -> Column:
    """Canonical course of a session title: the first course rule contained in the normalised title, else that title."""
    find = lambda title: F.coalesce(first_rule_match(F.lower(title), book.courses), title)
    return F.get(F.transform(F.array(normalize_meeting_name(name)), find), 0)


def canonical_courses(names: DataFrame, book: RuleBook, name_col: str = "meeting_name") -> DataFrame:
    """Course, lab track and level of every distinct session title.

    The title is normalised (option suffix, level spelling), the first
    course rule contained in it names the course, else the normalised
    title stands; track and level are read from the course.
    """
    distinct = names.select(F.coalesce(F.col(name_col), F.lit(MISSING)).alias("meeting_name")).distinct()
    with_course = distinct.withColumn("course", course_of(F.col("meeting_name"), book))
    return with_course.select("meeting_name", "course", track_of(F.col("course")).alias("track"),
                              level_of(F.col("course")).alias("level"))


def role_of(lowered: Column, book: RuleBook) -> Column:
    """Role from the first role rule contained in the lower-cased address, else unknown."""
    return F.coalesce(first_rule_match(lowered, book.roles), F.lit(UNKNOWN_ROLE))


def instructor_roles(raw: DataFrame, book: RuleBook, raw_col: str = "meeting_animator") -> DataFrame:
    """Normalised address, role and display name of every distinct raw instructor text."""
    distinct = raw.select(F.coalesce(F.col(raw_col), F.lit(MISSING)).alias("raw_instructor")).distinct()
    normalised = distinct.withColumn("instructor", book.apply_aliases(F.col("raw_instructor"))) \
        .withColumn("_lc", F.lower(F.col("instructor")))
    return normalised.select("raw_instructor", "instructor", role_of(F.col("_lc"), book).alias("role"),
                             display_name(F.col("instructor")).alias("display_name"))


def first_values(lines: DataFrame, book: RuleBook, answer_date_families: list[str], *more: Column) -> DataFrame:
    """Per (family, user_id, meeting_name), the first non-null value of every column and the first answer of every type.

    ``lines`` have their null tokens replaced already, and all name a learner.
    ``more`` aggregates can use their order ``seq``. A key has few lines, so
    these are dealt out by key as they are and sorted once: partial results
    would repeat the line order for every column and be sorted before the
    shuffle too.
    """
    start_text = F.when(F.col("family").isin(answer_date_families) if answer_date_families else F.lit(False),
                        F.col("survey_answer_date")).otherwise(F.col("meeting_start_date"))
    prepared = lines.select(
        "family", "user_id",
        F.coalesce(F.col("meeting_name"), F.lit(MISSING)).alias("meeting_name"),
        F.col("locale").alias("language"), "cohort_id", F.col("user_fullname").alias("user_name"),
        book.apply_aliases(F.coalesce(F.col("meeting_animator"), F.lit(MISSING))).alias("instructor"),
        "meeting_id",
        F.coalesce(start_text, F.lit(EPOCH_TEXT)).alias("start_text"),
        book.question_type(F.col("question_id")).alias("answer_type"),
        "answer",
        line_order().alias("seq"),
    )
    keys = ["family", "user_id", "meeting_name"]

    def first_nonnull(name: str) -> Column:
        c = F.col(name)
        return F.min_by(c, F.when(c.isNotNull(), F.col("seq"))).alias(name)

    def first_answer(kind: str) -> list[Column]:
        is_kind = F.col("answer_type") == kind
        return [
            F.min_by(F.col("answer"), F.when(is_kind & F.col("answer").isNotNull(), F.col("seq"))).alias(f"{kind}_first"),
            F.max(F.coalesce(is_kind, F.lit(False))).alias(f"{kind}_present"),
        ]

    return prepared.repartition(*keys).groupBy(*keys).agg(
        *[first_nonnull(c) for c in ["language", "cohort_id", "user_name", "instructor", "meeting_id", "start_text"]],
        *first_answer("instructor_grade"), *first_answer("content_grade"), *first_answer("comment"), *more,
    )


def answer_texts() -> tuple[Column, Column, Column]:
    """Instructor grade, content grade and comment of a key as text, from its first answers."""
    ig_text = F.coalesce(F.col("instructor_grade_first"), F.lit(""))
    ct_text = F.when(F.col("content_grade_present"), F.coalesce(F.col("content_grade_first"), F.lit(""))).otherwise(ig_text)
    cm_text = F.when(F.col("comment_present"), F.coalesce(F.col("comment_first"), F.lit(""))).otherwise(F.lit(""))
    return ig_text, ct_text, cm_text


def build_responses(lines: DataFrame, book: RuleBook, answer_date_families: list[str] | None = None) -> DataFrame:
    """One typed, enriched response per (family, user_id, meeting_name).

    ``answer_date_families`` are the families whose starts come from the
    answer date; computed from the lines when not given.
    """
    if answer_date_families is None:
        answer_date_families = families_using_answer_date(lines)
    t = with_null_tokens(lines)
    grouped = first_values(t.where(F.col("user_id").isNotNull()), book, answer_date_families)
    ig_text, ct_text, cm_text = answer_texts()
    shaped = grouped.where(F.col("instructor_grade_present")).select(
        "family", "language", "cohort_id", "user_id", "user_name", "instructor", "meeting_name", "meeting_id",
        parse_day_first(F.col("start_text")).alias("started_at"),
        ig_text.alias("ig_text"), ct_text.alias("ct_text"), cm_text.alias("comment"),
    ).dropna()
    typed = shaped.select(
        "family", "language", "cohort_id", "user_id", "user_name", "instructor", "meeting_name", "meeting_id",
        "started_at", parse_decimal(F.col("ig_text")).alias("instructor_grade"),
        parse_decimal(F.col("ct_text")).alias("content_grade"), "comment",
    )
    # Titles and addresses grow with the answers, and some have a large share of them. So each response meets the rules
    # where it is: joined with a table of titles or addresses, all responses would be shuffled and sorted again.
    return typed.withColumns({"course": course_of(F.col("meeting_name"), book), "role": role_of(F.lower("instructor"), book)}) \
        .withColumn("track", track_of(F.col("course"))).select(*RESPONSE_COLUMNS)


def dropped_responses(lines: DataFrame, book: RuleBook) -> DataFrame:
    """Every (family, user_id, meeting_name) of the lines without a clean response, with the first reason that holds.

    ``lines`` counts a key's distinct lines. Lines without a learner form
    keys of their own.
    """
    t = with_null_tokens(lines)
    key = ["family", "user_id", "meeting_name"]
    distinct_lines = F.size(F.collect_set(F.struct("seq.f", "seq.n"))).cast("bigint").alias("lines")
    grouped = first_values(t.where(F.col("user_id").isNotNull()), book, families_using_answer_date(lines), distinct_lines)
    ig_text, ct_text, _ = answer_texts()
    reason = F.when(~F.col("instructor_grade_present"), "no_instructor_grade") \
        .when(F.col("cohort_id").isNull() | F.col("user_name").isNull() | F.col("meeting_id").isNull() | F.col("language").isNull(), "missing_metadata") \
        .when(parse_day_first(F.col("start_text")).isNull(), "bad_start") \
        .when(parse_decimal(ig_text).isNull() | parse_decimal(ct_text).isNull(), "bad_grade")
    dropped = grouped.select(*key, reason.alias("reason"), "lines").where(F.col("reason").isNotNull())
    # One title can have any number of lines without a learner, so these are counted in two steps.
    nobody = t.where(F.col("user_id").isNull()) \
        .select("family", "user_id", F.coalesce(F.col("meeting_name"), F.lit(MISSING)).alias("meeting_name"), "export_file", "line_no") \
        .distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("lines"))
    return dropped.unionByName(nobody.withColumn("reason", F.lit("no_learner")))


def clean_responses(responses: DataFrame, book: RuleBook, lang: str = "ALL", complete: bool = False) -> DataFrame:
    """Read-time cleanup every rating, wall and comment query runs on.

    Null comment becomes "", null instructor "Unknown", the domain aliases
    apply again; FR or EN keeps that language only (ALL keeps all); then a
    row holding any null is dropped, which removes unparsed grades. With
    ``complete`` the caller has done so already.
    """
    lang = (lang or "ALL").upper()
    out = responses.withColumns({
        "comment": F.coalesce(F.col("comment"), F.lit("")),
        "instructor": book.apply_aliases(F.coalesce(F.col("instructor"), F.lit("Unknown"))),
    })
    if lang in ("FR", "EN"):
        out = out.where(F.col("language") == lang)
    elif lang != "ALL":
        raise ValueError(f"unknown language filter {lang!r}")
    return (out if complete else out.dropna(subset=RESPONSE_COLUMNS)).select(*RESPONSE_COLUMNS)
