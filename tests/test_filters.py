"""Language and role filters on the landed tables."""

from __future__ import annotations

import pytest

from classpulse.operators.ratings import filter_roles, leaderboards
from classpulse.plans import common
from table_checks import data_root, rows_of_spark


def test_language_filter_keeps_one_language(spark):
    root = data_root("sf0.001")
    every = rows_of_spark(common.clean(spark, root))
    parts = {lang: rows_of_spark(common.clean(spark, root, lang)) for lang in ("FR", "en")}
    assert all(part and {r[1] for r in part} == {lang.upper()} for lang, part in parts.items())
    assert sorted(parts["FR"] + parts["en"], key=repr) == every
    with pytest.raises(ValueError):
        common.clean(spark, root, "DE")


def test_role_filter_keeps_the_selected_roles(spark):
    clean = common.clean(spark, data_root("sf0.001"))
    experts = clean.where("role = 'Expert'")
    assert 0 < experts.count() < clean.count()
    assert rows_of_spark(filter_roles(clean, ["Expert", "no such role"])) == rows_of_spark(experts)
    assert rows_of_spark(leaderboards(clean, ["Expert"])) == rows_of_spark(leaderboards(experts))
    assert filter_roles(clean, ["no such role"]).count() == clean.count()
