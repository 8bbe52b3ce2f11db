"""Scalar expressions on small hand-made rows, odd values included (names and addresses are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from classpulse.functions.dates import parse_day_first, short_label
from classpulse.functions.names import level_of, normalize_meeting_name, track_of
from classpulse.functions.scores import round1, round2, round_exact
from classpulse.functions.text import display_name, null_if_token, parse_decimal, word_count


def one(spark, col, value, schema="string"):
    return spark.createDataFrame([(value,)], f"x {schema}").select(col(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("name,expected", [
    ("TECHAWAY-AI-L2-OPT1-OPT2", "TECHAWAY-AI-N2-OPT2"),
    ("TECHAWAY-NOCODE-L1-OPT2", "TECHAWAY-NOCODE-N1"),
    ("TECHAWAY-PROGRAMMING-L3", "TECHAWAY-PROGRAMMING-N3"),
    ("techaway-ai-l2", "techaway-ai-l2"),
])
def test_normalize_meeting_name(spark, name, expected):
    assert one(spark, normalize_meeting_name, name) == expected


@pytest.mark.parametrize("course,track", [
    ("GenAI basics", "AI"), ("PROGRAMMING-N1", "PROGRAMING"), ("ai", "Not TechAway"),
    ("NOCODE Examen blanc", "NOCODE"), ("Examen blanc final", "Examen blanc"),
])
def test_track_of(spark, course, track):
    assert one(spark, track_of, course) == track


@pytest.mark.parametrize("course,level", [("N3 after N1", "1"), ("Docker", "-1"), ("AI-N0 - TP 1", "0")])
def test_level_of(spark, course, level):
    assert one(spark, level_of, course) == level


@pytest.mark.parametrize("text,expected", [
    ("ana-lou.ROY@example.org", "Ana-lou Roy"), ("ana-lou roy", "Ana-Lou Roy"),
    ("jean-luc o'neil", "Jean-Luc O'Neil"), ("Missing", "Missing"), ("a..b@x", "A  B"),
])
def test_display_name(spark, text, expected):
    assert one(spark, display_name, text) == expected


@pytest.mark.parametrize("value,expected", [(4.125, 4.12), (4.135, 4.14), (3.3333333, 3.33), (2.675, 2.68),
                                            (-0.001, 0.0)])
def test_round2_is_numpy_rounding(spark, value, expected):
    got = one(spark, round2, value, "double")
    assert got == expected and str(got) == str(expected)


@pytest.mark.parametrize("value", [0.35, 0.25, 2.675, 81.66666666666667, -15.05, 36.15, 1e-9, 123456.75])
def test_round1_equals_python(spark, value):
    assert one(spark, round1, value, "double") == round(value, 1) + 0.0


@pytest.mark.parametrize("value", [2.675, 1.005, 0.125, 4.535, 3.7850000000000001, 4.0])
def test_round_exact_equals_python(spark, value):
    assert one(spark, lambda c: round_exact(c, 2), value, "double") == round(value, 2)


@pytest.mark.parametrize("text,n", [
    ("", 0), ("one", 1), ("  two  words ", 2), ("a b c　d\te\nf", 6), ("x\x1cy\x85z", 3),
])
def test_word_count(spark, text, n):
    assert one(spark, word_count, text) == n


@pytest.mark.parametrize("text,value", [
    ("5", 5.0), (" 5 ", 5.0), ("5.0", 5.0), ("3.5", 3.5), ("4,5", None), ("4d", None), ("abc", None), ("", None),
    ("+4", 4.0), (".5", 0.5),
])
def test_parse_decimal(spark, text, value):
    assert one(spark, parse_decimal, text) == value


@pytest.mark.parametrize("text,is_null", [("N/A", True), ("", True), ("nan", True), ("None", True),
                                          (" N/A", False), ("n.a.", False)])
def test_null_tokens(spark, text, is_null):
    assert (one(spark, null_if_token, text) is None) == is_null


@pytest.mark.parametrize("text,expected", [
    ("5/1/2023 4:30", dt.datetime(2023, 1, 5, 4, 30)), ("05/01/2023 04:30:00", None), ("2024-06-01", None),
    ("31/02/2024 10:00", None), ("01/06/2024", None), ("1/6/24 10:00", None),
])
def test_parse_day_first(spark, text, expected):
    assert one(spark, parse_day_first, text) == expected


def test_short_label(spark):
    assert one(spark, short_label, dt.datetime(2023, 10, 5, 14, 30), "timestamp_ntz") == "05/10 14:30"
