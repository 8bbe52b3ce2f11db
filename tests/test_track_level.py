"""Mean of one lab track at a level, on responses that the test makes up."""

from __future__ import annotations

from classpulse.operators.catalog import track_level_mean


def test_one_row_for_every_question(spark):
    rows = [("T1", "T1-N1 - TP 1", 4.0), ("T1", "T1-N1 - TP 2", 5.0), ("T1", "T1-N2 - TP 1", 1.0), ("T2", "T2-N0 - TP 1", 3.0)]
    df = spark.createDataFrame(rows, "track string, course string, content_grade double")
    ask = lambda *a: [tuple(r) for r in track_level_mean(df, *a).collect()]
    assert ask("T1", "1") == [("T1", "1", 4.5)] and ask("T1", "2") == [("T1", "2", 1.0)] and ask("T1") == [("T1", "1", 4.5)]
    assert ask("T1", "3") == [("T1", "3", None)] and ask("none") == [("none", None, None)]
