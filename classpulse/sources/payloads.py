"""Landed JSON payloads of the learning platform: lesson trees and cohort rosters.

Payloads are parsed once into Spark's VARIANT type; envelopes are resolved
with type tests on the variant, and the nested lists are flattened with
``posexplode``. Everything stays in the JVM; no payload is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.functions.text import strip_ws

FLAT_COLUMNS = ["fetch_id", "user_id", "sprint_pos", "module_pos", "sprint_cohort_id", "module_id", "module_name",
                "user_time_spent", "module_duration", "recommended_minutes", "exercises"]


def _kind_of(schema: Column) -> Column:
    """Coarse JSON type from a variant's schema text: null, object, array, string, number, boolean."""
    return (F.when(schema.isNull(), F.lit(None))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def _kind(v: Column) -> Column:
    """Coarse JSON type of a (small) variant; SQL null when absent."""
    return _kind_of(F.schema_of_variant(v))


def _get(v: Column, path: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, F.lit(path), typ)


def _field(v: Column, key: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, F.lit("$['" + key + "']"), typ)


def _is_empty(v: Column, kind: Column, schema: Column) -> Column:
    """Falsy JSON: null, [], {}, "", 0 and false."""
    return (kind.isNull() | (kind == "null")
            | ((kind == "array") & (schema == "ARRAY<VOID>") & (F.size(_get(v, "$", "array<variant>")) == 0))
            | ((kind == "object") & (schema == "OBJECT<>"))
            | ((kind == "string") & (_get(v, "$", "string") == ""))
            | ((kind == "number") & (_get(v, "$", "double") == 0))
            | ((kind == "boolean") & ~_get(v, "$", "boolean")))


def _parsed(payload: Column) -> Column:
    """The value of a text that is exactly one JSON value, else null.

    The parser stops after the first value and ignores what follows. A text
    with anything behind its value fits neither inside a list of one
    element nor inside an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"x":'), payload, F.lit("}")))
    return F.when(keyed.isNotNull() & _get(listed, "$[1]", "variant").isNull(), _get(listed, "$[0]", "variant"))


def _with_payload(rows: DataFrame, *kept: str) -> DataFrame:
    """``rows`` with the parsed payload ``_v``; of a key that an object repeats, the last value counts."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.select(*kept, _parsed(F.col("payload")).alias("_v"))


def parse_lessons(payloads: DataFrame) -> DataFrame:
    """Resolve the envelope of every lesson payload.

    Adds ``status`` (``ok``, ``empty``, ``unparseable``) and ``sprints``
    (array of sprint variants, empty when the payload holds none). The
    variant's schema is computed once per payload and reused by every test.
    """
    parsed = _with_payload(payloads, "fetch_id", "user_id", "fetched_at", "payload")
    ret = _field(F.col("_v"), "return")
    unwrapped = parsed.select("fetch_id", "user_id", "fetched_at", "payload", "_v",
                              F.coalesce(ret, F.col("_v")).alias("_u"))
    typed = unwrapped.withColumn("_us", F.schema_of_variant(F.col("_u")))
    typed = typed.withColumn("_uk", _kind_of(F.col("_us")))
    u, kind = F.col("_u"), F.col("_uk")
    blank = F.col("payload").isNull() | (strip_ws(F.col("payload")) == "")
    status = F.when(blank, F.lit("empty")) \
        .when(F.col("_v").isNull(), F.lit("unparseable")) \
        .when(_is_empty(u, kind, F.col("_us")), F.lit("empty")) \
        .otherwise(F.lit("ok"))
    listed = _field(u, "sprints", "array<variant>")
    sprints = F.when(kind == "array", _get(u, "$", "array<variant>")) \
        .when((kind == "object") & _field(u, "sprints").isNotNull(), F.coalesce(listed, F.array())) \
        .when(kind == "object", F.array(u))
    return typed.select("fetch_id", "user_id", "fetched_at", status.alias("status"),
                        F.coalesce(sprints, F.array().cast("array<variant>")).alias("sprints"))


def lesson_modules(parsed: DataFrame) -> DataFrame:
    """One row per module entry of parsed payloads, with its exercises still as variants."""
    # Outer explodes followed by a filter on the position: a plain explode
    # lets the optimizer infer "array not empty" and push that test, with the
    # whole envelope expression inlined, into the scan.
    sprint = parsed.select("fetch_id", "user_id", "fetched_at",
                           F.posexplode_outer("sprints").alias("sprint_pos", "sprint")) \
        .where(F.col("sprint_pos").isNotNull())
    modules = sprint.select(
        "fetch_id", "user_id", "fetched_at", "sprint_pos",
        _field(F.col("sprint"), "sprint_cohort_id", "bigint").alias("sprint_cohort_id"),
        F.posexplode_outer(_field(F.col("sprint"), "modules", "array<variant>")).alias("module_pos", "wrapper")) \
        .where(F.col("module_pos").isNotNull())
    with_module = modules.withColumn("m", _field(F.col("wrapper"), "module")).drop("wrapper")
    with_module = with_module.withColumn("_ms", F.schema_of_variant(F.col("m")))
    kept = with_module.where(F.col("_ms").startswith("OBJECT") & (F.col("_ms") != "OBJECT<>"))
    fields = kept.select(
        "fetch_id", "user_id", "fetched_at", "sprint_pos", "module_pos", "sprint_cohort_id",
        _field(F.col("m"), "id", "bigint").alias("module_id"),
        _field(F.col("m"), "name").alias("_name"),
        _field(F.col("m"), "user_time_spent", "double").alias("_time"),
        _field(F.col("m"), "duration").alias("_duration"),
        _field(F.col("m"), "exercises", "array<variant>").alias("_ex"),
    )
    return fields.select(
        "fetch_id", "user_id", "fetched_at", "sprint_pos", "module_pos", "sprint_cohort_id", "module_id",
        F.when(F.col("_name").isNull(), F.lit("Unknown")).otherwise(_get(F.col("_name"), "$", "string"))
        .alias("module_name"),
        F.coalesce(F.col("_time"), F.lit(0.0)).alias("user_time_spent"),
        F.when(F.col("_duration").isNull(), F.lit(0.0)).otherwise(_get(F.col("_duration"), "$", "double"))
        .alias("module_duration"),
        F.coalesce(F.col("_ex"), F.array().cast("array<variant>")).alias("ex"),
    )


def _exercise_fields(ex: Column) -> Column:
    """(name, duration, bad) of one exercise variant."""
    dur = _field(ex, "duration")
    dkind = _kind(dur)
    name = F.when(_field(ex, "name").isNull(), F.lit("Unnamed")) \
        .otherwise(F.coalesce(_field(ex, "name", "string"), F.lit("Unnamed")))
    bad = dur.isNotNull() & (dkind != "number")
    return F.struct(name.alias("name"), F.coalesce(_field(ex, "duration", "double"), F.lit(0.0)).alias("duration"),
                    bad.alias("bad"))


def flatten_modules(parsed: DataFrame) -> DataFrame:
    """Module rows with recommended minutes and the exercise map; ``bad`` flags a bad duration.

    Empty and unparseable payloads hold no sprints, so they yield no rows
    without a filter on their status (a filter would make the optimizer
    re-evaluate the whole envelope test per row).
    """
    mods = lesson_modules(parsed)
    typed = mods.withColumn("exs", F.transform("ex", _exercise_fields))
    total = F.aggregate("exs", F.lit(0.0), lambda acc, x: acc + x["duration"])
    # The last duplicate name wins: keep an entry only if no later entry repeats its name.
    last = F.filter("exs", lambda x, i: ~F.exists(F.slice(F.col("exs"), i + 2, F.size("exs")),
                                                 lambda y: y["name"] == x["name"]))
    entries = F.transform(last, lambda x: F.struct(x["name"].alias("key"), x["duration"].alias("value")))
    return typed.select(
        "fetch_id", "user_id", "fetched_at", F.col("sprint_pos").cast("bigint").alias("sprint_pos"),
        F.col("module_pos").cast("bigint").alias("module_pos"), "sprint_cohort_id", "module_id", "module_name",
        "user_time_spent", "module_duration", total.alias("recommended_minutes"),
        F.map_from_entries(entries).alias("exercises"),
        F.exists("exs", lambda x: x["bad"]).alias("bad"),
    )


def lesson_outcomes(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-payload status with reason and sprints, flattened module rows of accepted payloads)."""
    parsed = parse_lessons(payloads)
    return outcomes_from(parsed, flatten_modules(parsed))


def outcomes_from(parsed: DataFrame, modules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final payload status and accepted module rows from parsed payloads and all their module rows.

    A payload with an exercise whose duration is present but not a number
    is rejected as a whole, so none of its modules is kept.
    """
    bad = modules.where("bad").select("fetch_id").distinct().withColumn("bad_duration", F.lit(True))
    status = parsed.join(bad, "fetch_id", "left").select(
        "fetch_id", "user_id", "fetched_at", *[c for c in parsed.columns if c == "sprints"],
        F.when(F.col("status") == "unparseable", F.lit("unparseable"))
        .when(F.col("bad_duration"), F.lit("bad_exercise_duration"))
        .otherwise(F.col("status")).alias("status"))
    good = modules.join(bad, "fetch_id", "left_anti").select(*FLAT_COLUMNS)
    return status, good


def sprint_cohort_ids(parsed: DataFrame) -> DataFrame:
    """Parsed payloads with the array of their sprints' cohort ids instead of the sprints."""
    ids = F.transform("sprints", lambda s: F.try_variant_get(s, "$['sprint_cohort_id']", "bigint"))
    return parsed.select("fetch_id", "user_id", "fetched_at", "status", ids.alias("sprint_cohorts"))


def roster_lists(rosters: DataFrame) -> DataFrame:
    """Member list of every roster fetch (an empty array when there is none)."""
    r = _with_payload(rosters, "fetch_id", "cohort_id", "fetched_at")
    kind = _kind(F.col("_v"))
    ret = _field(F.col("_v"), "return")
    users = _field(F.col("_v"), "users")
    ret_users = _field(ret, "users")
    members = (F.when(kind == "array", _get(F.col("_v"), "$", "array<variant>"))
               .when((kind == "object") & (_kind(ret) == "array"), _get(ret, "$", "array<variant>"))
               .when((kind == "object") & (_kind(ret) == "object") & (_kind(ret_users) == "array"),
                     _get(ret_users, "$", "array<variant>"))
               .when((kind == "object") & (_kind(users) == "array"), _get(users, "$", "array<variant>"))
               .when((kind == "object") & _field(F.col("_v"), "id").isNotNull(), F.array(F.col("_v"))))
    return r.select("fetch_id", "cohort_id", "fetched_at",
                    F.coalesce(members, F.array().cast("array<variant>")).alias("members"))


def member_id(m: Column) -> Column:
    """Learner id of one roster member: object id (else user_id) when non-zero, a number truncated."""
    kind = _kind(m)
    oid = _field(m, "id", "bigint")
    uid = _field(m, "user_id", "bigint")
    from_obj = F.when(oid.isNotNull() & (oid != 0), oid).when(uid.isNotNull() & (uid != 0), uid)
    return F.when(kind == "object", from_obj).when(kind == "number", _get(m, "$", "bigint"))


def roster_members(rosters: DataFrame) -> DataFrame:
    """Distinct (cohort, learner) over all fetches with the earliest fetch time yielding it."""
    lists = roster_lists(rosters)
    members = lists.select("cohort_id", "fetched_at", F.explode_outer("members").alias("m")) \
        .select("cohort_id", "fetched_at", member_id(F.col("m")).alias("user_id")) \
        .where(F.col("user_id").isNotNull())
    return members.groupBy("cohort_id", "user_id").agg(F.min("fetched_at").alias("registered_at"))


def registrable_cohorts(rosters: DataFrame) -> DataFrame:
    """Cohorts with at least one non-empty roster (they register even with no usable id)."""
    return roster_lists(rosters).where(F.size("members") > 0).select("cohort_id").distinct()
