"""Rules, dates and incremental keys at their edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from classpulse.functions.dates import is_day_first
from classpulse.functions.names import first_rule_match


def test_any_number_of_rules_matches_in_order(spark):
    rules = [(f"Rule{k:05d}x", str(k)) for k in range(60_000)] + [("five", "short"), ("fiv", "later")]
    rows = spark.createDataFrame([("a rule00007x rule00003x",), ("five",), ("none",), (None,)], "name string")
    assert [r[0] for r in rows.select(first_rule_match(F.col("name"), rules)).collect()] == ["3", "short", None, None]


def test_dates_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("1/2/2024 3:04",), ("1/2/2024 3:04\n",)], "t string")
    assert [r[0] for r in rows.select(is_day_first(F.col("t"))).collect()] == [True, False]
