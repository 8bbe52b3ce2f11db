"""Course catalog, department scores and the lab scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.names import NOT_A_TRACK, TRACKS, level_of
from classpulse.functions.scores import fill_pct, round2, round_exact, score_gauge, score_label
from classpulse.operators.sequence import rank_rows

UNASSIGNED = "Non assigné"
# The lab scorecard: TECHFORALL has level 0 only, the other tracks levels 1-3,
# each track level has labs 1-4.
SCORECARD_LEVELS = {"TECHFORALL": ["0"], "AI": ["1", "2", "3"], "CYBERSECURITY": ["1", "2", "3"],
                    "DATAANALYSIS": ["1", "2", "3"], "NOCODE": ["1", "2", "3"], "PROGRAMING": ["1", "2", "3"]}
SCORECARD_LABS = [1, 2, 3, 4]
HUE_SPAN = 120


def course_catalog(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Observed courses with their mean; official ones listed under each of their departments."""
    means = df.groupBy("course").agg(round2(F.avg("content_grade")).alias("mean"))
    official = rules.where(F.col("rule_set") == "course_rules").select(F.col("value").alias("course")).distinct() \
        .withColumn("official", F.lit(True))
    bridge = rules.where(F.col("rule_set") == "departments") \
        .select(F.col("pattern").alias("course"), F.col("value").alias("department")).distinct()
    flagged = means.join(official, "course", "left").withColumn("official", F.coalesce("official", F.lit(False)))
    listed = flagged.where("official").join(bridge, "course", "left") \
        .withColumn("department", F.coalesce(F.col("department"), F.lit(UNASSIGNED)))
    apart = flagged.where(~F.col("official")).withColumn("department", F.lit(None).cast("string"))
    with_dept = listed.unionByName(apart)
    dept_order = F.when(F.col("department").isNull(), 2).when(F.col("department") == UNASSIGNED, 1).otherwise(0)
    ranked = rank_rows(with_dept, [dept_order, F.col("department").asc(), F.col("mean").desc(), F.col("course").asc()])
    return ranked.select("department", "course", "official", "mean", "position")


def department_scores(catalog: DataFrame) -> DataFrame:
    """Unweighted mean of each department's positive course means, with a 0..120 hue."""
    rows = catalog.where(F.col("department").isNotNull())
    agg = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("courses"),
        F.sort_array(F.collect_list(F.when(F.col("mean") > 0, F.col("mean"))), asc=False).alias("pos"),
    )
    total = F.aggregate("pos", F.lit(0.0), lambda acc, x: acc + x)
    n = F.size("pos")
    score = F.when(n > 0, round_exact(total / n, 2)).otherwise(F.lit(0.0))
    scored = agg.select("department", "courses", score.alias("score"))
    w = Window.partitionBy()
    positive = F.col("score") > 0
    lo = F.min(F.when(positive, F.col("score"))).over(w)
    hi = F.max(F.when(positive, F.col("score"))).over(w)
    pct = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("score") - lo) / (hi - lo))
    return scored.select("department", "courses", "score",
                         F.when(positive, F.floor(pct * HUE_SPAN).cast("bigint")).alias("hue"))


def track_level_means(df: DataFrame) -> DataFrame:
    """Mean content grade per lab track (level null) and per track level."""
    tracked = df.where(F.col("track") != NOT_A_TRACK).withColumn("level", level_of(F.col("course")))
    per_level = tracked.groupBy("track", "level").agg(F.sum("content_grade").alias("s"), F.count(F.lit(1)).alias("n"))
    per_track = per_level.groupBy("track").agg(F.sum("s").alias("s"), F.sum("n").alias("n")) \
        .withColumn("level", F.lit(None).cast("string"))
    both = per_level.unionByName(per_track)
    return both.select("track", "level", round2(F.col("s") / F.col("n")).alias("mean"),
                       F.col("n").cast("bigint").alias("responses"))


def track_scorecard(df: DataFrame) -> DataFrame:
    """The fixed 86-cell lab grid with means, labels and gauges; empty cells kept."""
    spark = df.sparkSession
    grid_rows = []
    for track in TRACKS:
        grid_rows.append((track, None, None))
        for level in SCORECARD_LEVELS[track]:
            grid_rows.append((track, level, None))
            for lab in SCORECARD_LABS:
                grid_rows.append((track, level, lab))
    grid = spark.createDataFrame(grid_rows, "track string, level string, lab bigint")
    levels = track_level_means(df).select("track", "level", "mean")
    lab_names = {f"{t}-N{lv} - TP {lab}": (t, lv, lab) for t in TRACKS for lv in SCORECARD_LEVELS[t]
                 for lab in SCORECARD_LABS}
    labs_src = df.where(F.col("course").isin(list(lab_names)))
    lab_key = F.create_map(*[x for name, (t, lv, lab) in lab_names.items()
                             for x in (F.lit(name), F.struct(F.lit(t).alias("track"), F.lit(lv).alias("level"),
                                                              F.lit(lab).cast("bigint").alias("lab")))])
    labs = labs_src.groupBy(F.try_element_at(lab_key, F.col("course")).alias("k")) \
        .agg(round2(F.avg("content_grade")).alias("mean")) \
        .select(F.col("k.track").alias("track"), F.col("k.level").alias("level"), F.col("k.lab").alias("lab"), "mean")
    cells = levels.withColumn("lab", F.lit(None).cast("bigint")).unionByName(labs)
    joined = grid.join(cells, [grid.track.eqNullSafe(cells.track), grid.level.eqNullSafe(cells.level),
                               grid.lab.eqNullSafe(cells.lab)], "left") \
        .select(grid.track, grid.level, grid.lab, cells.mean)
    is_lab = F.col("lab").isNotNull()
    label = F.when(is_lab, score_label(F.col("mean"), clamp=False)).otherwise(score_label(F.col("mean")))
    return joined.select("track", "level", "lab", "mean", label.alias("label"),
                         score_gauge(F.col("mean")).alias("gauge"), fill_pct(F.col("mean")).alias("fill_pct"))


def track_level_mean(df: DataFrame, track: str, level: str | None = None) -> DataFrame:
    """One track's mean content grade at a level, as the lab page asks for it; always one row.

    With no level given the page shows the lowest level of the track in
    string order (not the track's overall mean). Without any response the mean
    is null.
    """
    own = df.where(F.col("track") == track).withColumn("level", level_of(F.col("course"))).where(F.col("level").isNotNull())
    if level is not None:
        own = own.where(F.col("level") == level)
    means = own.groupBy("level").agg(round2(F.sum("content_grade") / F.count(F.lit(1))).alias("mean"))
    lowest = means.agg(F.min(F.struct("level", "mean")).alias("own"))
    return lowest.select(F.lit(track).alias("track"), F.coalesce("own.level", F.lit(level).cast("string")).alias("level"), F.col("own.mean").alias("mean"))
