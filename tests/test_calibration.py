"""Calibration jobs against a sequential replay of the same requests."""

from __future__ import annotations

import pytest

from classpulse.plans import calibration as plans
from classpulse.sources.tables import read_table
from table_checks import data_root
from sequential_replay import module_report, replay

SCALES = ["sf0.001", "sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    root = data_root(request.param)
    tables = {t: [tuple(r) for r in read_table(spark, root, t).collect()]
              for t in ["pool_requests", "lesson_payloads", "cohort_rosters"]}
    state = replay(tables["pool_requests"], tables["lesson_payloads"], tables["cohort_rosters"])
    return spark, root, state


def test_pool_rows(case):
    spark, root, state = case
    cols = ["generation", "request_id", "learner_pos", "user_id", "is_seed", "sprint_pos", "module_pos", "module_id",
            "module_name", "user_time_spent", "module_duration", "recommended_minutes", "exercises"]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in plans.calibration_pool(spark, root).collect()), key=repr)
    last = state["generation"]
    want = sorted((tuple(_norm(o[c]) for c in cols) for o in state["pool"]), key=repr)
    got_last = [r for r in got if r[0] == last]
    assert got_last == want


def test_module_report(case):
    spark, root, state = case
    cols = ["module_id", "module_name", "recommended_minutes", "module_duration", "avg_actual", "median_actual",
            "min_actual", "max_actual", "user_count", "deviation", "deviation_pct", "exercises", "position"]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in plans.module_time_report(spark, root).collect()), key=repr)
    want = sorted((tuple(_norm(r[c]) for c in cols) for r in module_report(state["pool"])), key=repr)
    assert got == want


def test_summary_and_cohorts(case):
    spark, root, state = case
    report = module_report(state["pool"])
    pcts = [abs(r["deviation_pct"]) for r in report if r["deviation_pct"] is not None]
    summary = plans.calibration_summary(spark, root).collect()
    assert len(summary) == 1
    s = summary[0]
    assert s["total_modules"] == len(report)
    assert s["total_users"] == len(state["seen"])
    assert s["total_cohorts"] == len(state["cohorts"])
    assert s["avg_deviation_pct"] == (round(sum(pcts) / len(pcts), 1) if pcts else 0)
    assert s["needs_recalibration"] == sum(1 for p in pcts if p > 30)
    sizes = {r["cohort_id"]: r["members"] for r in plans.cohort_sizes(spark, root).collect()}
    assert sizes == {c: len(state["members"].get(c, set())) for c in state["cohorts"]}


def test_pending_learners(case):
    spark, root, state = case
    got = sorted(tuple(r) for r in plans.pending_learners(spark, root).collect())
    assert got == sorted(set(state["pending"]))


def test_module_abandonment(case):
    spark, root, state = case
    want = {}
    for o in state["pool"]:
        n, short = want.get(o["module_id"], (0, 0))
        want[o["module_id"]] = (n + 1, short + (0 < o["user_time_spent"] <= 5))
    got = {r["module_id"]: (r["observations"], r["short"]) for r in plans.module_abandonment(spark, root).collect()}
    assert got == want
