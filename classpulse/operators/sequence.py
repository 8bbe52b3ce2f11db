"""Positions (1..n) in a stated order.

Three shapes occur. Ranks of entities that stay few (instructors, modules)
are taken over an aggregate with one row per entity, so a plain window is
enough. Ranks over everything that grows with the answers (sessions, course
titles, found comments) come from a distributed sort. Positions of individual responses within a group (an instructor's
comments, a session's negatives) can be large and skewed, so they are
numbered in coarse, order-compatible buckets (days): a local row number per
bucket plus the count of rows in earlier buckets of the same group. No task
ever holds more than one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.session import stored_copy

# monotonically_increasing_id holds the partition above these bits and the row within it below.
ROW_BITS = 33


def rank_rows(df: DataFrame, order: list[Column], group: list[str] | None = None,
              name: str = "position") -> DataFrame:
    """Row number by ``order`` within ``group`` (global when no group).

    Use over aggregates whose row count is bounded by the number of
    entities, never over the fact table.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def sorted_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Row number by ``order`` over all rows, however many there are.

    The rows are dealt out by ranges of the whole sort key and sorted within
    each range. A row's number is its place there plus the sizes of the
    ranges before, so the only ordered scan in one task is over one row per
    range. The sorted rows are stored first: Spark samples the borders anew
    on every run.
    """
    tmp_id, tmp_part, tmp_n, tmp_off = "_pos_id", "_pos_part", "_pos_n", "_pos_offset"
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(tmp_id, F.monotonically_increasing_id())
    placed = stored_copy(placed, "sorted").withColumn(tmp_part, F.shiftright(tmp_id, ROW_BITS))
    sizes = placed.groupBy(tmp_part).agg(F.count(F.lit(1)).alias(tmp_n))
    before = Window.orderBy(tmp_part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(tmp_part, F.coalesce(F.sum(tmp_n).over(before), F.lit(0)).alias(tmp_off))
    place = F.col(tmp_id).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(offsets, tmp_part).withColumn(name, (F.col(tmp_off) + place + 1).cast("bigint")) \
        .drop(tmp_id, tmp_part, tmp_off)


def bucketed_positions(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                       name: str = "position") -> DataFrame:
    """Row number by ``order`` within ``group`` without one task per group.

    ``bucket`` must sort ascending exactly like the leading part of
    ``order`` (a row in a smaller bucket always comes first), e.g. the
    negated day of a descending timestamp.
    """
    tmp_b, tmp_local, tmp_n, tmp_off = "_pos_bucket", "_pos_local", "_pos_n", "_pos_offset"
    tagged = df.withColumn(tmp_b, bucket)
    keys = [*group, tmp_b]
    local = tagged.withColumn(tmp_local, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias(tmp_n))
    w = Window.orderBy(tmp_b) if not group else Window.partitionBy(*group).orderBy(tmp_b)
    offsets = counts.withColumn(
        tmp_off, F.coalesce(F.sum(tmp_n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop(tmp_n)
    joined = local.join(offsets, keys, "inner")
    return joined.withColumn(name, (F.col(tmp_off) + F.col(tmp_local)).cast("bigint")) \
        .drop(tmp_b, tmp_local, tmp_off)


def running_count(df: DataFrame, flag: Column, bucket: Column, order: list[Column], name: str,
                  inclusive: bool = False) -> DataFrame:
    """Number of earlier rows (in ``order``) where ``flag`` holds, over the whole frame.

    Rows are counted in coarse, order-compatible buckets: a running count
    within each bucket plus the flagged totals of all earlier buckets, so
    the ordered scan never needs a single task holding every row.
    """
    tmp_b, tmp_f, tmp_local, tmp_tot, tmp_off = "_rc_bucket", "_rc_flag", "_rc_local", "_rc_total", "_rc_offset"
    tagged = df.withColumn(tmp_b, bucket).withColumn(tmp_f, F.when(flag, 1).otherwise(0))
    frame = Window.partitionBy(tmp_b).orderBy(*order)
    frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = tagged.withColumn(tmp_local, F.coalesce(F.sum(tmp_f).over(frame), F.lit(0)))
    totals = tagged.groupBy(tmp_b).agg(F.sum(tmp_f).alias(tmp_tot))
    offsets = totals.withColumn(tmp_off, F.coalesce(
        F.sum(tmp_tot).over(Window.orderBy(tmp_b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop(tmp_tot)
    return local.join(offsets, tmp_b).withColumn(name, (F.col(tmp_off) + F.col(tmp_local)).cast("bigint")) \
        .drop(tmp_b, tmp_f, tmp_local, tmp_off)
