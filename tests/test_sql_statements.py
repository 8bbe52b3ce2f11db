"""Every feedback query with a plain SQL statement equals it, on two data folders."""

from __future__ import annotations

import pytest

from classpulse.operators.sql import available, sql_text
from table_checks import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from registry import plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_sql_statement(spark, folder, name):
    root = data_root(folder)
    expected = rows_of_duck(duck(root), sql_text(name))
    actual = rows_of_spark(plan(name)(spark, root))
    assert_same_rows(actual, expected)
