"""Exercise time calibration: a pool of learner module times replayed from requests.

Requests (add a learner, add a cohort, remove a module, clear) apply one
after the other, but their effect has a closed form, so the replay is a
set of joins and aggregations rather than a loop:

* the generation of a request is the number of clears before it;
* a listed learner (with a usable payload) enters the pool of a generation
  at the first request of that generation that lists it;
* an observation survives unless a removal of its module comes later in the
  same generation.

The pool is therefore a table keyed by (generation, learner, module entry)
and every report reads the last generation of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.scores import round1
from classpulse.functions.text import strip_ws
from classpulse.operators.sequence import bucketed_positions, rank_rows, running_count
from classpulse.sources import payloads as P

VALID_TIME_MINUTES = 5
RECALIBRATION_PCT = 30
BAND_PCT = 15
# Learner ids per numbering range when positions within a request are assigned.
ID_RANGE_BITS = 16
# Histogram buckets per factor e of a time; neighbouring borders lie about 3% apart.
BUCKETS_PER_E = 32
POOL_COLUMNS = ["generation", "request_id", "learner_pos", "user_id", "is_seed", "sprint_pos", "module_pos",
                "module_id", "module_name", "user_time_spent", "module_duration", "recommended_minutes",
                "exercises"]


class LessonInputs:
    """Parsed lesson payloads and rosters shared by the calibration queries.

    ``status``: (fetch_id, user_id, fetched_at, status) per payload;
    ``flat``: module rows of accepted payloads; ``sprint_cohorts``:
    (fetch_id, cohort_id) non-zero sprint cohorts of accepted payloads;
    ``members``: roster members; ``registrable``: cohorts with a non-empty roster.
    """

    def __init__(self, status: DataFrame, flat: DataFrame, sprint_cohorts: DataFrame, members: DataFrame,
                 registrable: DataFrame):
        self.status = status
        self.flat = flat
        self.sprint_cohorts = sprint_cohorts
        self.members = members
        self.registrable = registrable

    @classmethod
    def from_landed(cls, lesson_payloads: DataFrame, cohort_rosters: DataFrame) -> "LessonInputs":
        parsed = P.parse_lessons(lesson_payloads)
        modules = P.flatten_modules(parsed)
        return cls.from_parsed(P.sprint_cohort_ids(parsed), modules, cohort_rosters)

    @classmethod
    def from_parsed(cls, payloads: DataFrame, modules: DataFrame, cohort_rosters: DataFrame) -> "LessonInputs":
        """From per-payload rows (with ``sprint_cohorts``) and all module rows with their ``bad`` flag."""
        status, flat = P.outcomes_from(payloads.drop("sprint_cohorts"), modules)
        ok = status.where(F.col("status") == "ok").select("fetch_id")
        sprint_cohorts = payloads.join(ok, "fetch_id", "left_semi") \
            .select("fetch_id", F.explode("sprint_cohorts").alias("cohort_id")) \
            .where(F.col("cohort_id").isNotNull() & (F.col("cohort_id") != 0)).distinct()
        return cls(status, flat, sprint_cohorts, P.roster_members(cohort_rosters),
                   P.registrable_cohorts(cohort_rosters))

    def chosen_payloads(self) -> DataFrame:
        """Each learner's earliest accepted, non-empty payload: (user_id, fetch_id)."""
        ok = self.status.where(F.col("status") == "ok")
        return ok.groupBy("user_id").agg(
            F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))

    def payload_cohorts(self) -> DataFrame:
        """Distinct non-zero sprint cohorts of each chosen payload: (user_id, cohort_id)."""
        return self.chosen_payloads().join(self.sprint_cohorts, "fetch_id").select("user_id", "cohort_id").distinct()


def valid_requests(requests: DataFrame) -> DataFrame:
    """Normalised requests with their generation; invalid ones are dropped.

    ``order`` is (requested_at, request_id); ``generation`` counts the
    clears strictly before the request.
    """
    action = F.lower(strip_ws(F.col("action")))
    target = strip_ws(F.col("target_id"))
    numeric = target.rlike(r"^[+-]?\d+$")
    normalised = requests.select(
        "request_id", "requested_at", action.alias("action"),
        F.when(numeric, target.try_cast("bigint")).alias("target"))
    valid = normalised.where(
        (F.col("action") == "clear")
        | (F.col("action").isin("user", "cohort", "remove_module") & F.col("target").isNotNull()))
    day = F.unix_date(F.to_date(F.col("requested_at")))
    counted = running_count(valid, F.col("action") == "clear", day,
                            [F.col("requested_at"), F.col("request_id")], "generation")
    return counted.withColumn("order", F.struct("requested_at", "request_id"))


def expand_requests(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """Learners each valid user or cohort request lists, in listing order.

    Columns: request_id, generation, order, user_id, learner_pos, is_seed,
    via_cohort_id. A user request needs a payload; it lists the learner
    then the members of its sprint cohorts ascending. A cohort request
    needs a non-empty roster and lists its members ascending.
    """
    chosen = inputs.chosen_payloads().select("user_id")
    users = requests.where(F.col("action") == "user").select(
        "request_id", "generation", "order", F.col("target").alias("seed")) \
        .join(chosen.withColumnRenamed("user_id", "seed"), "seed", "left_semi")
    seed_rows = users.select("request_id", "generation", "order", F.col("seed").alias("user_id"),
                             F.lit(None).cast("bigint").alias("via_cohort_id"), F.lit(True).alias("is_seed"))
    user_cohorts = users.join(inputs.payload_cohorts().withColumnRenamed("user_id", "seed"), "seed")
    via_user = user_cohorts.join(inputs.members.select("cohort_id", "user_id"), "cohort_id").select(
        "request_id", "generation", "order", "user_id", F.col("cohort_id").alias("via_cohort_id"),
        F.lit(False).alias("is_seed"))
    cohorts = requests.where(F.col("action") == "cohort").select(
        "request_id", "generation", "order", F.col("target").alias("cohort_id"))
    via_cohort = cohorts.join(inputs.members.select("cohort_id", "user_id"), "cohort_id").select(
        "request_id", "generation", "order", "user_id", F.col("cohort_id").alias("via_cohort_id"),
        F.lit(False).alias("is_seed"))
    return seed_rows.unionByName(via_user).unionByName(via_cohort)


def expand_cohorts(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    rows = expand_requests(valid_requests(requests), inputs)
    return rows.select("request_id", "user_id", "via_cohort_id").distinct()


def listings(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """One row per (request, listed learner) with its position in the request's list."""
    rows = expand_requests(requests, inputs)
    per_learner = rows.groupBy("request_id", "generation", "order", "user_id").agg(
        F.max("is_seed").alias("is_seed"))
    # The seed comes first; the other learners follow in ascending id. A
    # cohort can be very large, so positions are numbered per id range.
    bucket = F.when(F.col("is_seed"), F.lit(-(2 ** 63))).otherwise(F.shiftright(F.col("user_id"), ID_RANGE_BITS))
    ranked = bucketed_positions(per_learner, ["request_id"], bucket,
                                [F.col("is_seed").desc(), F.col("user_id").asc()], name="learner_pos")
    return ranked.withColumn("learner_pos", F.col("learner_pos") - 1)


def requested_cohorts(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """Cohorts each request asks for, itself or through its learner's sprints: (request_id, generation, order, cohort_id)."""
    by_user = requests.where(F.col("action") == "user").withColumnRenamed("target", "user_id") \
        .join(inputs.payload_cohorts(), "user_id")
    by_cohort = requests.where(F.col("action") == "cohort").withColumnRenamed("target", "cohort_id")
    columns = ["request_id", "generation", "order", "cohort_id"]
    return by_user.select(*columns).unionByName(by_cohort.select(*columns))


def first_requests(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """Per generation, the request that adds each learner with a payload: the first one to list them.

    Only the first request of a cohort can add its members, so each cohort
    is expanded once per generation, however often it is asked for.
    """
    first = requested_cohorts(requests, inputs).groupBy("generation", "cohort_id").agg(
        F.min_by("request_id", "order").alias("request_id"), F.min("order").alias("order"))
    members = first.join(inputs.members.select("cohort_id", "user_id"), "cohort_id") \
        .select("generation", "user_id", "request_id", "order", F.lit(False).alias("is_seed"))
    seeds = requests.where(F.col("action") == "user").select(
        "generation", F.col("target").alias("user_id"), "request_id", "order", F.lit(True).alias("is_seed"))
    listed = seeds.unionByName(members).join(inputs.chosen_payloads(), "user_id")
    return listed.groupBy("generation", "user_id").agg(
        F.min_by(F.struct("request_id", "is_seed", "fetch_id", "order"),
                 F.struct(F.col("order"), ~F.col("is_seed"))).alias("a")).select("generation", "user_id", "a.*")


def with_learner_pos(first: DataFrame, requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """Add each learner's position in the listing of the request that adds them.

    A request's own learner is always first. Other positions need the whole
    listing, so only requests that add members of a cohort are listed.
    """
    adding = first.where(~F.col("is_seed")).select("request_id").distinct()
    places = listings(requests.join(adding, "request_id", "left_semi"), inputs).select("request_id", "user_id", "learner_pos")
    return first.join(places, ["request_id", "user_id"], "left") \
        .withColumn("learner_pos", F.coalesce(F.col("learner_pos"), F.lit(0)).cast("bigint"))


def registered_cohorts(requests: DataFrame, inputs: LessonInputs) -> DataFrame:
    """(generation, cohort_id) registered by user or cohort requests."""
    chosen = inputs.chosen_payloads().select(F.col("user_id").alias("seed"))
    by_user = requests.where(F.col("action") == "user").select("generation", F.col("target").alias("seed")) \
        .join(chosen, "seed", "left_semi") \
        .join(inputs.payload_cohorts().withColumnRenamed("user_id", "seed"), "seed") \
        .select("generation", "cohort_id")
    by_cohort = requests.where(F.col("action") == "cohort").select("generation", F.col("target").alias("cohort_id"))
    return by_user.unionByName(by_cohort).join(inputs.registrable, "cohort_id", "left_semi").distinct()


class Pool:
    """The calibration pool as tables derived from the requests and the landed payloads.

    ``requests``: valid requests with generation and order; ``first``:
    (generation, learner) with the request that adds it; ``seen``: the same
    with the learner's position in that request; ``observations``: surviving module observations
    of every generation (with their request order); ``registered``:
    (generation, cohort) registrations; ``generations``: one row holding the
    last generation.
    """

    TABLES = ["requests", "first", "seen", "observations", "registered", "generations"]

    def __init__(self, inputs: LessonInputs, **tables: DataFrame):
        self.inputs = inputs
        for name in self.TABLES:
            setattr(self, name, tables[name])

    @classmethod
    def derive(cls, pool_requests: DataFrame, inputs: LessonInputs, keep=None) -> "Pool":
        """Derive every pool table; ``keep(name, df)`` may store a table and return the stored copy,
        so later tables read it instead of recomputing its lineage."""
        keep = keep or (lambda name, df: df)
        requests = keep("requests", valid_requests(pool_requests))
        first = keep("first", first_requests(requests, inputs))
        seen = keep("seen", with_learner_pos(first, requests, inputs))
        obs = seen.join(inputs.flat.drop("user_id"), "fetch_id")
        removals = requests.where(F.col("action") == "remove_module").groupBy(
            "generation", F.col("target").alias("module_id")).agg(F.max("order").alias("removed"))
        observations = obs.join(removals, ["generation", "module_id"], "left") \
            .where(F.col("removed").isNull() | (F.col("removed") < F.col("order"))) \
            .select(*POOL_COLUMNS, "order")
        generations = requests.agg(F.count_if(F.col("action") == "clear").alias("last_generation"))
        return cls(inputs, requests=requests, first=first, seen=seen, observations=keep("observations", observations),
                   registered=keep("registered", registered_cohorts(requests, inputs)),
                   generations=keep("generations", generations))

    def table(self) -> DataFrame:
        return self.observations.select(*POOL_COLUMNS)

    def last(self, df: DataFrame) -> DataFrame:
        """Rows of the last generation (the one after the last clear)."""
        return df.join(F.broadcast(self.generations), F.col("generation") == F.col("last_generation"),
                       "left_semi")

    def pending(self) -> DataFrame:
        """Listed learners not yet seen in their generation when the request applies."""
        added = self.first.select("request_id", "user_id", F.lit(True).alias("has_payload"))
        # Learners without a payload are never added, so they stay pending in every request that lists them.
        absent = self.inputs.members.join(self.inputs.chosen_payloads(), "user_id", "left_anti").select("cohort_id", "user_id")
        waiting = requested_cohorts(self.requests, self.inputs).join(absent, "cohort_id").select("request_id", "user_id").distinct()
        return added.unionByName(waiting.withColumn("has_payload", F.lit(False)))

    def cohort_sizes(self) -> DataFrame:
        registered = self.last(self.registered).select("cohort_id").distinct()
        sizes = self.inputs.members.groupBy("cohort_id").agg(F.count(F.lit(1)).alias("members"))
        return registered.join(sizes, "cohort_id", "left").select(
            "cohort_id", F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"))

    def module_report(self) -> DataFrame:
        return module_time_report(self.last(self.observations))

    def summary(self) -> DataFrame:
        return calibration_summary(self.module_report(), self.last(self.seen), self.cohort_sizes())


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of a positive ``value`` per ``key``, without a task that holds all values of a key.

    A histogram with buckets of equal ratio (a bounded number per key) tells
    which bucket or two hold the middle ranks. Only the distinct values in
    those buckets are sorted, each bucket on its own.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("c")) \
        .withColumn("bucket", F.floor(F.log(value) * BUCKETS_PER_E))
    sizes = counts.groupBy(key, "bucket").agg(F.sum("c").alias("size"))
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = sizes.withColumn("before", F.sum("size").over(Window.partitionBy(key).orderBy("bucket")) - F.col("size")) \
        .withColumn("n", F.sum("size").over(Window.partitionBy(key))) \
        .where((F.col("before") < upper) & (F.col("before") + F.col("size") >= lower)).drop("size")
    last = F.col("before") + F.sum("c").over(Window.partitionBy(key, "bucket").orderBy(value))
    ranked = counts.join(middle, [key, "bucket"]).withColumn("hi", last).withColumn("lo", F.col("hi") - F.col("c") + 1)
    at = lambda rank: F.max(F.when((F.col("lo") <= rank) & (rank <= F.col("hi")), F.col(value)))
    return ranked.groupBy(key).agg(((at(lower) + at(upper)) / 2).alias("median"))


def module_time_report(observations: DataFrame) -> DataFrame:
    """Per module: first-seen metadata, rounded time statistics and deviation from the recommendation."""
    order = F.struct("order", "learner_pos", "sprint_pos", "module_pos")
    meta = observations.groupBy("module_id").agg(
        F.min_by(F.struct("module_name", "recommended_minutes", "module_duration", "exercises"), order).alias("m"),
        F.min(order).alias("first"))
    valid = observations.where(F.col("user_time_spent") > VALID_TIME_MINUTES) \
        .select("module_id", F.col("user_time_spent").alias("t"))
    stats = valid.groupBy("module_id").agg(
        F.avg("t").alias("avg"), F.min("t").alias("min"), F.max("t").alias("max"), F.count(F.lit(1)).alias("n"))
    joined = meta.join(stats, "module_id", "left").join(exact_median(valid, "module_id", "t"), "module_id", "left")
    rec = F.col("m.recommended_minutes")
    avg_r = round1(F.col("avg"))
    usable = avg_r.isNotNull() & (rec != 0)
    report = joined.select(
        "module_id", F.col("m.module_name").alias("module_name"), rec.alias("recommended_minutes"),
        F.col("m.module_duration").alias("module_duration"), avg_r.alias("avg_actual"),
        round1(F.col("median")).alias("median_actual"), round1(F.col("min")).alias("min_actual"),
        round1(F.col("max")).alias("max_actual"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("user_count"),
        F.when(usable, round1(avg_r - rec)).alias("deviation"),
        F.when(usable, round1((avg_r - rec) / rec * 100)).alias("deviation_pct"),
        F.col("m.exercises").alias("exercises"), "first")
    ranked = rank_rows(report, [F.abs(F.col("deviation")).desc_nulls_last(), F.col("first").asc()])
    return ranked.drop("first")


def calibration_summary(report: DataFrame, seen: DataFrame, cohort_sizes: DataFrame) -> DataFrame:
    """One row, also for an empty pool."""
    m = report.agg(
        F.count(F.lit(1)).alias("total_modules"),
        F.avg(F.abs(F.col("deviation_pct"))).alias("avg_abs"),
        F.count_if(F.abs(F.col("deviation_pct")) > RECALIBRATION_PCT).alias("needs_recalibration"))
    users = seen.agg(F.count(F.lit(1))).scalar()
    cohorts = cohort_sizes.agg(F.count(F.lit(1))).scalar()
    return m.select(
        "total_modules", users.alias("total_users"), cohorts.alias("total_cohorts"),
        F.coalesce(round1(F.col("avg_abs")), F.lit(0.0)).alias("avg_deviation_pct"),
        "needs_recalibration")


def module_deviation_bands(report: DataFrame) -> DataFrame:
    """Direction and severity of each deviation and bar widths relative to the largest time."""
    p = F.coalesce(F.col("deviation_pct"), F.lit(0.0))
    direction = F.when(p <= -BAND_PCT, "under").when(p >= BAND_PCT, "over").otherwise("close")
    severity = F.when(F.abs(p) > RECALIBRATION_PCT, "high").when(F.abs(p) > BAND_PCT, "medium").otherwise("low")
    top = report.agg(F.max(F.greatest(F.col("recommended_minutes"), F.col("avg_actual")))).scalar()
    pct = lambda c: F.when(c.isNull() | top.isNull() | (top == 0), F.lit(0.0)).otherwise(c / top * 100)
    return report.select(
        "module_id", direction.alias("direction"), severity.alias("severity"),
        pct(F.col("recommended_minutes")).alias("recommended_pct"), pct(F.col("avg_actual")).alias("actual_pct"))


SORTABLE = ["module_name", "recommended_minutes", "avg_actual", "median_actual", "user_count", "deviation_pct"]


def sort_modules(report: DataFrame, column: str = "deviation_pct", direction: str = "desc") -> DataFrame:
    """Re-sort the report as the dashboard table does; ties keep the report order."""
    if column not in SORTABLE:
        raise ValueError(f"cannot sort on {column!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown direction {direction!r}")
    if column == "module_name":
        key = F.collate(F.coalesce(F.col("module_name"), F.lit("")), "UNICODE_CI")
    elif column == "deviation_pct":
        key = F.abs(F.coalesce(F.col("deviation_pct"), F.lit(0.0)))
    else:
        key = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    ordered = key.asc() if direction == "asc" else key.desc()
    ranked = rank_rows(report.withColumnRenamed("position", "report_position"),
                       [ordered, F.col("report_position").asc()])
    return ranked.select("module_id", "module_name", "position")


def exercise_breakdown(report: DataFrame) -> DataFrame:
    """One row per exercise of each reported module's first-seen map."""
    rows = report.select("module_id", "recommended_minutes", F.explode("exercises").alias("exercise", "duration"))
    return rows.select("module_id", "exercise", "duration",
                       F.when(F.col("recommended_minutes") != 0,
                              F.col("duration") / F.col("recommended_minutes")).alias("share"))


def approx_module_time_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 90th percentile of valid times per module (mergeable, map-side)."""
    valid = observations.where(F.col("user_time_spent") > VALID_TIME_MINUTES)
    q = valid.groupBy("module_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("user_time_spent", [0.5, 0.9], accuracy).alias("q"))
    return q.select("module_id", "count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def module_abandonment(observations: DataFrame) -> DataFrame:
    """Per module: observations, those too short to count as a valid time, and their share.

    A time of 0 stands for a module that was never opened and is not short. A
    high share points at modules learners open and leave, whose recorded
    times say little about the recommended time.
    """
    short = (F.col("user_time_spent") > 0) & (F.col("user_time_spent") <= VALID_TIME_MINUTES)
    agg = observations.groupBy("module_id").agg(F.count(F.lit(1)).alias("observations"),
                                                F.count_if(short).alias("short"))
    return agg.select("module_id", "observations", "short", (F.col("short") / F.col("observations")).alias("short_share"))
