"""Grouping operators: latest date per group, one whole row per key, means.

One-row-per-key selections are written as ``min(struct(ordering..., payload...))``
aggregates rather than windows over whole groups: the aggregate is combined
map-side, so even a key that holds a third of all rows reaches the shuffle as
one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.missing import clean


def group_max(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Largest non-null ``value`` per group of ``keys`` (NULL when the group has none).

    Null keys form their own group, as in SQL ``GROUP BY``.
    """
    return df.groupBy(*keys).agg(F.max(value).alias(alias or value))


def first_by_order(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    ``order`` holds ascending sort expressions; put an ``isNull()`` flag before a
    column to send its nulls last, and negate a column to sort it descending.
    The result has the key columns followed by the payload columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def latest_transaction_order(date: str = "transactiondate", value: str = "logerror", tiebreak: str | None = "id") -> list[Column]:
    """Ordering of a parcel's transactions, best first.

    Latest date first (null dates last), then the smallest value (null last),
    then the smallest ``tiebreak``.
    """
    order = [
        F.col(date).isNull(),
        -F.unix_date(F.col(date)),
        F.col(value).isNull(),
        F.col(value),
    ]
    if tiebreak:
        order.append(F.col(tiebreak))
    return order


def dedup_by_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per ``key``: the first by ``order`` (exact copies collapse)."""
    payload = [c for c in df.columns if c != key]
    return first_by_order(df, key, order, payload).select(*df.columns)


def latest_per_parcel(predictions: DataFrame) -> DataFrame:
    """One whole transaction per parcel: latest date, then smallest logerror, then smallest id."""
    return dedup_by_key(predictions, "parcelid", latest_transaction_order())


def group_mean(df: DataFrame, key: str | Column, value: str, alias: str = "mean") -> DataFrame:
    """Mean of the present values of ``value`` per key; null keys are dropped."""
    k = F.col(key) if isinstance(key, str) else key
    name = key if isinstance(key, str) else "key"
    return (
        df.select(k.alias(name), clean(df, value).alias(value))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.avg(value).alias(alias))
    )


def global_mean(df: DataFrame, value: str, alias: str = "mean") -> DataFrame:
    """Overall mean of the present values (NULL when there are none)."""
    return df.agg(F.avg(clean(df, value)).alias(alias))


def key_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Rows per key, repeats counted."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
