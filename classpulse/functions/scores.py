"""Rounding, score labels and gauges.

Thresholds and ranks are decided on rounded means, so the rounding rule
matters as much as the mean itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column) -> Column:
    """Two-decimal rounding of grades: x*100 rounded half to even, divided by 100.

    ``rint`` works on the binary product, which is what the scores are
    compared on; adding 0.0 turns a negative zero into zero.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def round1(c: Column) -> Column:
    """One-decimal rounding of minutes to the value nearest the exact binary x.

    ``t = x * 10`` may itself be rounded; ``e`` recovers the sign of that
    rounding error (x*8 and x*2 are exact). A product that lands exactly on
    .5 is then pushed to the side the exact value lies on, and true ties go
    to even through ``rint``.
    """
    t = c * F.lit(10.0)
    e = (c * F.lit(8.0) - t) + c * F.lit(2.0)
    on_half = (t - F.floor(t)) == F.lit(0.5)
    r = F.when(on_half & (e > 0), F.ceil(t).cast("double")) \
        .when(on_half & (e < 0), F.floor(t).cast("double")) \
        .otherwise(F.rint(t))
    return r / F.lit(10.0) + F.lit(0.0)


def two_decimals(c: Column) -> Column:
    """Text with two decimals, as shown in messages."""
    return F.format_string("%.2f", c)


def score_label(c: Column, clamp: bool = True) -> Column:
    """``x.xx/5`` for a mean (clamped to 1..5 unless told not to), ``-`` when missing."""
    v = F.least(F.greatest(c, F.lit(1.0)), F.lit(5.0)) if clamp else c
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.format_string("%.2f", v), F.lit("/5")))


def score_gauge(c: Column) -> Column:
    """Colour index 0..120: round-half-even of v/5*120 with v clamped to 1..5."""
    v = F.least(F.greatest(c, F.lit(1.0)), F.lit(5.0))
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(F.rint(v / 5.0 * 120.0).cast("bigint"))


def fill_pct(c: Column) -> Column:
    """Bar fill in percent of 5 with v clamped to 0..5; 0 when missing."""
    v = F.least(F.greatest(c, F.lit(0.0)), F.lit(5.0))
    return F.when(c.isNull(), F.lit(0.0)).otherwise(v / 5.0 * 100.0)


def grade_label(c: Column) -> Column:
    """A grade as a decimal with at least one fractional digit, then ``/5``."""
    return F.concat(c.cast("string"), F.lit("/5"))


def round_exact(c: Column, decimals: int = 2) -> Column:
    """Round to the decimal value nearest the exact binary x, exact ties to even.

    ``x * 10^d`` is computed together with its exact rounding error
    (Dekker's two-product with a Veltkamp split), so a product that lands on
    .5 only because of rounding is pushed to the side the exact value lies
    on; true ties go to even through ``rint``.
    """
    scale = float(10 ** decimals)
    p = c * F.lit(scale)
    big = c * F.lit(134217729.0)
    hi = big - (big - c)
    lo = c - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    on_half = (p - F.floor(p)) == F.lit(0.5)
    r = F.when(on_half & (err > 0), F.ceil(p).cast("double")) \
        .when(on_half & (err < 0), F.floor(p).cast("double")) \
        .otherwise(F.rint(p))
    return r / F.lit(scale) + F.lit(0.0)
