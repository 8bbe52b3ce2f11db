"""What the ordered rules decide, and what earlier rules take from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.names import normalize_meeting_name

# Length of the letter sequences by which texts and patterns find each other.
SEQUENCE = 3


def _sequences(c):
    """Distinct letter sequences of a text, and the empty one, by which shorter patterns find it."""
    inner = F.when(F.length(c) >= SEQUENCE, F.transform(F.sequence(F.lit(1), F.length(c) - SEQUENCE + 1),
                                                        lambda i: F.substring(c, i, F.lit(SEQUENCE))))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(inner, F.array())))


def rule_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule whose pattern occurs in a text of its set, whatever the case.

    ``texts`` has rule_set, text and matched (the lower-cased text to search),
    ``rules`` the columns of ``load_rules``. A text meets only the rules whose
    rarest letter sequence it contains, so neither side is held whole by a task.
    """
    keyed = texts.select("rule_set", "text", "matched", F.explode(_sequences(F.col("matched"))).alias("sequence"))
    counts = keyed.groupBy("rule_set", "sequence").agg(F.count(F.lit(1)).alias("texts"))
    patterns = rules.select("rule_set", "priority", "value", F.lower("pattern").alias("pattern"))
    long_enough = F.length("pattern") >= SEQUENCE
    parts = patterns.withColumn("sequence", F.explode(_sequences(F.col("pattern")))) \
        .where((F.col("sequence") != "") | ~long_enough)
    rarest = parts.join(counts, ["rule_set", "sequence"], "left").groupBy("rule_set", "priority", "value", "pattern").agg(
        F.min_by("sequence", F.struct(F.coalesce("texts", F.lit(0)), F.col("sequence"))).alias("sequence"))
    return keyed.join(rarest, ["rule_set", "sequence"]).where(F.contains("matched", "pattern")) \
        .select("rule_set", "text", "priority", "value")


def rule_coverage(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Per course and role rule: texts and responses it decides, and texts that an earlier rule with another value takes.

    One more row per set, with null priority, stands for the texts that no rule matches.
    """
    titles = df.groupBy(F.col("meeting_name").alias("text")).agg(F.count(F.lit(1)).alias("responses")) \
        .select(F.lit("course_rules").alias("rule_set"), "text", F.lower(normalize_meeting_name(F.col("text"))).alias("matched"), "responses")
    addresses = df.groupBy(F.col("instructor").alias("text")).agg(F.count(F.lit(1)).alias("responses")) \
        .select(F.lit("role_rules").alias("rule_set"), "text", F.lower("text").alias("matched"), "responses")
    texts = titles.unionByName(addresses)
    own = rules.where(F.col("rule_set").isin("course_rules", "role_rules")).select("rule_set", "priority", "pattern", "value")
    first = F.min(F.struct("priority", "value")).over(Window.partitionBy("rule_set", "text"))
    found = rule_matches(texts, own).withColumn("first", first)
    decides = F.col("priority") == F.col("first.priority")
    judged = texts.join(found, ["rule_set", "text"], "left").groupBy("rule_set", "priority").agg(
        F.count_if(decides | F.col("priority").isNull()).alias("texts"),
        F.sum(F.when(decides | F.col("priority").isNull(), F.col("responses")).otherwise(0)).alias("responses"),
        F.count_if(~decides & ~F.col("value").eqNullSafe(F.col("first.value"))).alias("shadowed"))
    unmatched = own.sparkSession.createDataFrame(
        [("course_rules", None, None, None), ("role_rules", None, None, None)],
        "rule_set string, priority bigint, pattern string, value string")
    rows, hits = own.unionByName(unmatched).alias("r"), judged.alias("j")
    same = (F.col("r.rule_set") == F.col("j.rule_set")) & F.col("r.priority").eqNullSafe(F.col("j.priority"))
    return rows.join(hits, same, "left").select(
        "r.rule_set", "r.priority", "pattern", "value",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("texts", "responses", "shadowed")])
