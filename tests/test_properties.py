"""Results do not depend on partitioning, and positions are exactly 1..n."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import data_root, rows_of_spark
from registry import plan


def test_partition_count_does_not_change_results(spark):
    root = data_root("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: rows_of_spark(plan(n)(spark, root)) for n in ["leaderboards", "top_streak", "comment_search"]}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: rows_of_spark(plan(n)(spark, root)) for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_positions_are_gapless(spark):
    root = data_root("sf0.01")
    for name, group in [("instructor_comments", ["instructor"]), ("session_negative_comments", ["meeting_id"]),
                        ("comment_search", []), ("leaderboards", ["board"])]:
        df = plan(name)(spark, root)
        col = "rank" if "rank" in df.columns else "position"
        stats = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
                                       F.countDistinct(col).alias("d"))
        assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
