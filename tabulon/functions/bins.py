"""Bin expressions: labelled right-closed bins and equal-width bin indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(value: Column, valid: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``value``.

    Values at or below the first edge, above the last edge, or not ``valid``
    (missing) give NULL. Edges decide, whatever the labels say.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per bin")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = valid & (value > F.lit(float(lo))) & (value <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_index(value: Column, lo: Column | float, hi: Column | float, bins: Column | int) -> Column:
    """0-based index of ``value`` among ``bins`` equal-width, left-closed bins over [lo, hi].

    Bin i covers ``[lo + i(hi-lo)/bins, lo + (i+1)(hi-lo)/bins)``; the last bin
    also includes ``hi``. The first estimate ``floor((v-lo)/(hi-lo) x bins)`` is
    corrected against the edges as written, so values on an edge fall into the
    bin that edge opens despite floating-point rounding.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    b_c = bins if isinstance(bins, Column) else F.lit(int(bins))

    def edge(i: Column) -> Column:
        return lo_c + i * (hi_c - lo_c) / b_c

    guess = F.least(F.greatest(F.floor((value - lo_c) / (hi_c - lo_c) * b_c), F.lit(0)), b_c - 1).cast("int")
    down = F.when((guess > 0) & (value < edge(guess)), guess - 1).otherwise(guess)
    return F.when((down < b_c - 1) & (value >= edge(down + 1)), down + 1).otherwise(down).cast("int")
