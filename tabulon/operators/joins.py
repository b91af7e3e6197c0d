"""Joins: facts aggregated before the join, lookups, side-by-side alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Append a description column for each ``(lookup, code column, description column)``.

    Left joins: a null code, or a code absent from its lookup, keeps the row with
    a null description. Lookup keys must be unique (else rows would multiply).
    The planner broadcasts lookups by their size in bytes, so that ``df`` is not
    shuffled for them, and shuffles for larger ones.
    """
    dims = [lk.select(F.col(key), F.col(desc)) for lk, key, desc in lookups]
    out = df
    for dim, (_, key, _) in zip(dims, lookups):
        out = out.join(dim, on=key, how="left")
    # ``join(on=key)`` moves the key first; restore the input column order.
    return out.select(*df.columns, *[desc for _, _, desc in lookups])


def join_aggregated_facts(entities: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of entity rows to per-key aggregated facts; the key appears once.

    Every matching (entity row, fact row) pair is one output row. ``facts`` is
    expected to be already aggregated, so its rows per key are bounded by the
    distinct values of its grouping columns; adaptive execution splits any
    still-skewed partition.
    """
    fact_cols = [c for c in facts.columns if c != key]
    return entities.join(facts, on=key, how="inner").select(*entities.columns, *fact_cols)


def attach_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Align two per-key tables side by side, keeping keys found in either (full outer)."""
    left_cols = [c for c in left.columns if c != key]
    right_cols = [c for c in right.columns if c != key]
    joined = left.join(right, on=key, how="full")
    return joined.select(key, *left_cols, *right_cols)
