"""The module report on a hand-worked pool (made-up module names and times)."""

from __future__ import annotations

import datetime as dt

from classpulse.operators.calibration import calibration_summary, module_deviation_bands, module_time_report

POOL = ("module_id bigint, module_name string, recommended_minutes double, module_duration double, "
        "exercises map<string,double>, user_time_spent double, order struct<requested_at:timestamp_ntz,request_id:bigint>, "
        "learner_pos bigint, sprint_pos bigint, module_pos bigint")


def test_report_bands_and_summary(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []

    def obs(mid, rec, ex, times):
        for i, t in enumerate(times):
            rows.append((mid, f"M{mid}", rec, 0.0, ex, t, (t0, 1), i, 0, mid))

    obs(1, 60.0, {"a": 30.0, "b": 20.0}, [5.0, 70.0, 80.0, 95.0])
    obs(2, 0.0, {}, [12.0])
    obs(3, 40.0, {"a": 40.0}, [0.0])
    obs(4, 100.0, {"a": 100.0}, [80.0, 90.0])
    report = module_time_report(spark.createDataFrame(rows, POOL))
    got = {r["module_id"]: r for r in report.collect()}
    assert (got[1]["avg_actual"], got[1]["median_actual"], got[1]["user_count"]) == (81.7, 80.0, 3)
    assert (got[1]["deviation"], got[1]["deviation_pct"]) == (21.7, 36.2)
    assert got[2]["deviation"] is None and got[3]["avg_actual"] is None and got[3]["user_count"] == 0
    assert (got[4]["deviation"], got[4]["deviation_pct"]) == (-15.0, -15.0)
    assert [r["module_id"] for r in sorted(got.values(), key=lambda r: r["position"])] == [1, 4, 2, 3]
    bands = {r["module_id"]: (r["direction"], r["severity"]) for r in module_deviation_bands(report).collect()}
    assert bands == {1: ("over", "high"), 2: ("close", "low"), 3: ("close", "low"), 4: ("under", "low")}
    seen = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    cohorts = spark.createDataFrame([], "cohort_id bigint, members bigint")
    s = calibration_summary(report, seen, cohorts).first()
    assert (s["total_modules"], s["avg_deviation_pct"], s["needs_recalibration"]) == (4, 25.6, 1)
