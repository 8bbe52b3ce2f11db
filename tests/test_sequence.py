"""Distributed ranks and medians against plain Python."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from classpulse.operators.calibration import exact_median
from classpulse.operators.sequence import sorted_positions


def test_sorted_positions_over_many_ranges(spark):
    draw = random.Random(1)
    rows = [(k, None if k % 50 == 0 else draw.randrange(5)) for k in range(3000)]
    df = spark.createDataFrame(rows, "id long, grade long").repartition(7)
    got = sorted_positions(df, [F.col("grade").desc_nulls_last(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.grade) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(1, 3001))
    assert sorted_positions(df.limit(0), [F.col("id")]).count() == 0


def test_exact_median_of_repeated_close_and_distant_values(spark):
    draw = random.Random(2)
    times = {1: [6.0], 2: [6.0, 900.0], 3: [7.5] * 10 + [8.0], 4: [5.01, 5.02, 5.03, 5.04], 5: [10.0, 10.0, 1e9, 1e12],
             6: [draw.uniform(5, 50) for _ in range(501)], 7: [float(draw.randrange(6, 90)) for _ in range(1000)]}
    rows = [(key, t) for key, values in times.items() for t in values]
    got = {r.key: r["median"] for r in exact_median(spark.createDataFrame(rows, "key long, t double"), "key", "t").collect()}
    assert got == {key: statistics.median(values) for key, values in times.items()}
