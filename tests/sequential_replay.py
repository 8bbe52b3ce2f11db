"""Plain-Python, one-request-at-a-time replay of the calibration pool.

It follows the documented rules literally (a loop over requests with a
mutable pool), so the Spark jobs, which derive the same tables with joins,
can be checked against it on small inputs.
"""

from __future__ import annotations

import json
import math


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _as_long(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if math.isfinite(x) else None
    if isinstance(x, str):
        try:
            return int(x.strip())
        except ValueError:
            return None
    return None


def _falsy(v):
    return v is None or v is False or v == 0 and _num(v) or v == "" or v == [] or v == {}


def parse_lesson(payload):
    """(status, sprints) of one payload: status ok, empty, unparseable or bad_exercise_duration."""
    if payload is None or payload.strip() == "":
        return "empty", []
    try:
        v = json.loads(payload)
    except ValueError:
        return "unparseable", []
    if isinstance(v, dict) and "return" in v:
        v = v["return"]
    if _falsy(v):
        return "empty", []
    if isinstance(v, list):
        sprints = v
    elif isinstance(v, dict):
        sprints = v["sprints"] if "sprints" in v else [v]
        if not isinstance(sprints, list):
            sprints = []
    else:
        sprints = []
    for sprint in sprints:
        for w in (sprint.get("modules") or [] if isinstance(sprint, dict) else []):
            m = w.get("module") if isinstance(w, dict) else None
            if isinstance(m, dict) and m:
                for ex in m.get("exercises") or []:
                    if isinstance(ex, dict) and "duration" in ex and not _num(ex["duration"]):
                        return "bad_exercise_duration", sprints
    return "ok", sprints


def flatten(fetch_id, user_id, sprints):
    rows = []
    for sp, sprint in enumerate(sprints):
        if not isinstance(sprint, dict):
            continue
        cohort = _as_long(sprint.get("sprint_cohort_id"))
        for mp, w in enumerate(sprint.get("modules") or []):
            m = w.get("module") if isinstance(w, dict) else None
            if not (isinstance(m, dict) and m):
                continue
            exercises, total = {}, 0.0
            for ex in m.get("exercises") or []:
                name = ex.get("name", "Unnamed")
                name = "Unnamed" if name is None else str(name)
                dur = float(ex.get("duration", 0))
                exercises.pop(name, None)
                exercises[name] = dur
                total += dur
            t = m.get("user_time_spent")
            dur = m.get("duration", 0)
            rows.append(dict(fetch_id=fetch_id, user_id=user_id, sprint_pos=sp, module_pos=mp, sprint_cohort_id=cohort,
                             module_id=_as_long(m.get("id")), module_name=m.get("name", "Unknown"),
                             user_time_spent=float(t) if _num(t) else 0.0,
                             module_duration=float(dur) if _num(dur) else None,
                             recommended_minutes=total, exercises=exercises))
    return rows


def roster_list(payload):
    try:
        v = json.loads(payload) if payload is not None else None
    except ValueError:
        return []
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        r = v.get("return")
        if isinstance(r, list):
            return r
        if isinstance(r, dict) and isinstance(r.get("users"), list):
            return r["users"]
        if isinstance(v.get("users"), list):
            return v["users"]
        if "id" in v:
            return [v]
    return []


def member(m):
    if isinstance(m, dict):
        i, u = _as_long(m.get("id")), _as_long(m.get("user_id"))
        if i:
            return i
        if u:
            return u
        return None
    if _num(m):
        return _as_long(m)
    return None


def replay(requests, lessons, rosters):
    """Run the requests in order; returns the pool state and per-request listings."""
    status, payload_of = {}, {}
    for fetch_id, user_id, fetched_at, payload in sorted(lessons, key=lambda r: (r[2], r[0])):
        st, sprints = parse_lesson(payload)
        status[fetch_id] = st
        if st == "ok" and user_id not in payload_of:
            payload_of[user_id] = (fetch_id, sprints)
    members, registrable = {}, set()
    for fetch_id, cohort_id, fetched_at, payload in rosters:
        lst = roster_list(payload)
        if lst:
            registrable.add(cohort_id)
        for m in lst:
            uid = member(m)
            if uid is not None:
                members.setdefault(cohort_id, set()).add(uid)
    generation, pool, seen, cohorts = 0, [], set(), set()
    listings, pending = [], []
    for rid, at, action, target in sorted(requests, key=lambda r: (r[1], r[0])):
        act = (action or "").strip().lower()
        tgt = (target or "").strip()
        num = tgt.lstrip("+-").isdigit() and len(tgt.lstrip("+-")) == len(tgt) - (1 if tgt[:1] in "+-" else 0)
        if act == "clear":
            generation += 1
            pool, seen, cohorts = [], set(), set()
            continue
        if act not in ("user", "cohort", "remove_module") or not num:
            continue
        t = int(tgt)
        if act == "remove_module":
            pool = [o for o in pool if o["module_id"] != t]
            continue
        if act == "user":
            if t not in payload_of:
                continue
            cids = {_as_long(s.get("sprint_cohort_id")) for s in payload_of[t][1] if isinstance(s, dict)}
            cids = {c for c in cids if c}
            listed = [t] + sorted(set().union(*[members.get(c, set()) for c in cids]) - {t}) if cids else [t]
            cohorts |= {c for c in cids if c in registrable}
        else:
            if t not in registrable:
                continue
            cohorts.add(t)
            listed = sorted(members.get(t, set()))
        for pos, uid in enumerate(listed):
            listings.append((rid, uid))
            if uid in seen:
                continue
            pending.append((rid, uid, uid in payload_of))
            if uid not in payload_of:
                continue
            seen.add(uid)
            fetch_id, sprints = payload_of[uid]
            for row in flatten(fetch_id, uid, sprints):
                pool.append(dict(row, generation=generation, request_id=rid, learner_pos=pos,
                                 is_seed=(act == "user" and pos == 0), order=(at, rid)))
    return dict(pool=pool, seen=seen, cohorts=cohorts, members=members, generation=generation,
                pending=pending, status=status)


def round1(x):
    return None if x is None else round(x, 1) + 0.0


def module_report(pool):
    mods = {}
    for o in sorted(pool, key=lambda o: (o["order"], o["learner_pos"], o["sprint_pos"], o["module_pos"])):
        m = mods.setdefault(o["module_id"], dict(first=o, times=[]))
        if o["user_time_spent"] > 5:
            m["times"].append(o["user_time_spent"])
    out = []
    for idx, (mid, m) in enumerate(mods.items()):
        ts = sorted(m["times"])
        n = len(ts)
        avg = round1(sum(ts) / n) if n else None
        med = round1((ts[(n - 1) // 2] + ts[n // 2]) / 2) if n else None
        rec = m["first"]["recommended_minutes"]
        dev = round1(avg - rec) if avg is not None and rec != 0 else None
        pct = round1((avg - rec) / rec * 100) if avg is not None and rec != 0 else None
        out.append(dict(module_id=mid, module_name=m["first"]["module_name"], recommended_minutes=rec,
                        module_duration=m["first"]["module_duration"], avg_actual=avg, median_actual=med,
                        min_actual=round1(ts[0]) if n else None, max_actual=round1(ts[-1]) if n else None,
                        user_count=n, deviation=dev, deviation_pct=pct, exercises=m["first"]["exercises"], idx=idx))
    out.sort(key=lambda r: (r["deviation"] is None, -abs(r["deviation"] or 0), r["idx"]))
    for i, r in enumerate(out, 1):
        r["position"] = i
        del r["idx"]
    return out
