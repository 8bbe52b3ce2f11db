"""Helpers that several text operators use: stored tables, folds and repeatable samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.session import checkpoint_root


def fresh_folder(spark, label: str) -> str:
    """A new path in the session's shared checkpoint folder; nothing is created there."""
    return f"{checkpoint_root(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor repeats no work from before it,
    and values that depend on row order are fixed for all later readers.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def sampled(df: DataFrame, key: str, rows: int, group: str | None = None) -> DataFrame:
    """About ``rows`` rows (of each value of ``group``), the same ones on every run, picked by hashed key."""
    counts = df.groupBy(*([F.col(group)] if group else [])).count().collect()
    picked = F.pmod(F.xxhash64(F.col(key), F.lit(42)), F.lit(1_000_000))
    most = F.lit(0)
    for row in counts:
        same = F.col(group).eqNullSafe(F.lit(row[0])) if group else F.lit(True)
        most = F.when(same, int(1_000_000 * min(1.0, rows / max(1, row["count"])))).otherwise(most)
    return df.filter(picked < most)
