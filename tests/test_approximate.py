"""Sketch-based estimates stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from classpulse.operators.ratings import approx_instructor_sessions
from table_checks import data_root
from registry import plan


def test_approx_sessions_close_to_exact(spark):
    root = data_root("sf0.01")
    approx = {r["instructor"]: r for r in plan("approx_instructor_sessions")(spark, root).collect()}
    exact = {r["instructor"]: r for r in plan("instructor_profiles")(spark, root).collect()}
    assert set(approx) == set(exact)
    errors = []
    for name, e in exact.items():
        a = approx[name]
        for col in ("sessions", "sessions_30d"):
            if e[col] == 0:
                assert a[col] == 0
            else:
                errors.append(abs(a[col] - e[col]) / e[col])
    assert max(errors) <= 0.15
    assert sum(1 for x in errors if x <= 0.05) >= 0.95 * len(errors)


def test_approx_quantiles_rank_bounds(spark):
    root = data_root("sf0.01")
    p = plan("pool")(spark, root)
    valid = p.last(p.observations).where(F.col("user_time_spent") > 5)
    times = {}
    for r in valid.select("module_id", "user_time_spent").collect():
        times.setdefault(r[0], []).append(r[1])
    got = {r["module_id"]: r for r in plan("approx_module_time_quantiles")(spark, root).collect()}
    assert set(got) == set(times)
    for mid, ts in times.items():
        ts.sort()
        n = len(ts)
        assert got[mid]["count"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ts) if t == got[mid][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sketches_of_few_sessions_are_small(spark):
    """Made-up sessions: 2000 instructors with two each, whose sketches must not take all their places."""
    df = spark.range(4000).select(F.concat(F.lit("i"), F.col("id") % 2000).alias("instructor"), F.col("id").alias("meeting_id"),
                                  F.lit("2024-06-20 10:00:00").cast("timestamp_ntz").alias("started_at"))
    found = approx_instructor_sessions(df)
    assert {tuple(r)[1:] for r in found.collect()} == {(2, 2)}
    assert "hll_sketch_agg" in found._jdf.queryExecution().executedPlan().toString()
