"""Course names, lab tracks and levels derived from session titles."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lab track spellings whose "-L<level>" form is rewritten to "-N<level>".
LEVEL_SPELLINGS = ["AI", "CYBERSECURITY", "TECHFORALL", "DATAANALYSIS", "NOCODE", "PROGRAMING", "PROGRAMMING"]

# Lab tracks, in the order they are tested as plain substrings of a course.
TRACKS = ["AI", "CYBERSECURITY", "TECHFORALL", "DATAANALYSIS", "NOCODE", "PROGRAMING"]

# Lab levels tested in this order.
LEVELS = ["N0", "N1", "N2", "N3"]

NOT_A_TRACK = "Not TechAway"
MOCK_EXAM = "Examen blanc"


def normalize_meeting_name(c: Column) -> Column:
    """Drop the option suffix and spell lab levels as N<level>.

    Every "-OPT1" is removed when present, otherwise every "-OPT2"; then
    "TECHAWAY-<track>-L" becomes "TECHAWAY-<track>-N" (case-sensitive).
    """
    out = F.when(c.contains("-OPT1"), F.replace(c, F.lit("-OPT1"), F.lit(""))) \
        .otherwise(F.replace(c, F.lit("-OPT2"), F.lit("")))
    for spelling in LEVEL_SPELLINGS:
        out = F.replace(out, F.lit(f"TECHAWAY-{spelling}-L"), F.lit(f"TECHAWAY-{spelling}-N"))
    return out


def first_rule_match(lowered: Column, rules: list[tuple[str, str]]) -> Column:
    """Value of the first rule whose lower-cased pattern occurs in ``lowered``.

    ``lowered`` must already be lower-cased. ``rules`` is the ordered
    ``(pattern, value)`` list of one rule set, of any length. Patterns and
    values enter the plan as constant arrays, so matching needs no join.
    Null when nothing matches.
    """
    if not rules:
        return F.lit(None).cast("string")
    constant = lambda texts: F.lit(json.dumps(texts, ensure_ascii=False))
    patterns = F.from_json(F.lower(constant([pattern for pattern, _ in rules])), "array<string>")
    values = F.from_json(constant([value for _, value in rules]), "array<string>")

    def value_for(text: Column) -> Column:
        first = F.get(F.filter(patterns, lambda pattern: F.contains(text, pattern)), 0)
        return F.get(values, (F.array_position(patterns, first) - 1).cast("int"))

    # As the variable of a function the text is computed once, not again for every rule.
    return F.get(F.transform(F.array(lowered), value_for), 0)


def track_of(course: Column) -> Column:
    """Lab track of a course, else the mock exam, else "Not TechAway"."""
    out = None
    for t in TRACKS:
        cond = course.contains(t)
        out = F.when(cond, F.lit(t)) if out is None else out.when(cond, F.lit(t))
    return out.when(course.contains("PROGRAMMING"), F.lit("PROGRAMING")) \
        .when(course.contains(MOCK_EXAM), F.lit(MOCK_EXAM)) \
        .otherwise(F.lit(NOT_A_TRACK))


def level_of(course: Column) -> Column:
    """"0".."3" for the first of N0..N3 the course contains, else "-1"."""
    out = None
    for i, lv in enumerate(LEVELS):
        cond = course.contains(lv)
        out = F.when(cond, F.lit(str(i))) if out is None else out.when(cond, F.lit(str(i)))
    return out.otherwise(F.lit("-1"))
