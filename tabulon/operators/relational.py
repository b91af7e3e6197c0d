"""Projections, filters, reshaping, ordering and previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.missing import clean, is_floating, is_numeric, missing, present
from tabulon.sources.extract import materialised


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to ``columns`` in the given order; unknown names fail."""
    _require_columns(df, columns)
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns, failing on any name the table lacks (case-sensitive)."""
    _require_columns(df, columns)
    drop = set(columns)
    return df.select(*[c for c in df.columns if c not in drop])


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the name count must equal the column count."""
    if len(names) != len(df.columns):
        raise ValueError(f"got {len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns in table order (not boolean, not text)."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def select_by_schema(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns, in table order."""
    return df.select(*numeric_columns(df))


def select_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Keep the columns whose name ends with ``suffix``, in table order."""
    return df.select(*[c for c in df.columns if c.endswith(suffix)])


def filter_required_cutoff(
    df: DataFrame, required: Sequence[str], date: str, cutoff: str | dt.date, lower: str | dt.date | None = None
) -> DataFrame:
    """Rows whose ``required`` columns are present and whose ``date`` is on or before ``cutoff``.

    A null date fails. ``lower`` adds an optional inclusive lower bound.
    Both bounds are plain comparisons with literals, so they reach the scan as
    pushed filters.
    """
    cond = F.col(date) <= F.lit(_as_date(cutoff))
    if lower is not None:
        cond = cond & (F.col(date) >= F.lit(_as_date(lower)))
    for c in required:
        cond = cond & present(df, c)
    return df.where(cond)


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; a null is never in the list."""
    return df.where(F.col(column).isin(list(values)))


def greater_than(df: DataFrame, column: str, bound: float) -> Column:
    """``column > bound`` where a missing value (null or NaN) fails."""
    return present(df, column) & (F.col(column) > F.lit(bound))


def at_most_or_missing(df: DataFrame, column: str, bound: float) -> Column:
    """``column <= bound``, also accepting a missing value."""
    return missing(df, column) | (F.col(column) <= F.lit(bound))


def filter_null_tolerant(
    df: DataFrame,
    positive: Sequence[str] = ("bedroomcnt", "bathroomcnt"),
    minimum: tuple[str, float] = ("calculatedfinishedsquarefeet", 400.0),
    at_most_or_unknown: tuple[str, float] = ("unitcnt", 1.0),
) -> DataFrame:
    """AND of comparisons where only the ``at_most_or_unknown`` test accepts a missing value."""
    cond = greater_than(df, minimum[0], minimum[1])
    for c in positive:
        cond = cond & greater_than(df, c, 0.0)
    cond = cond & at_most_or_missing(df, at_most_or_unknown[0], at_most_or_unknown[1])
    return df.where(cond)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value (NaN counts as missing; an empty string does not)."""
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & present(df, c)
    return df.where(cond)


def melt(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """Wide to long ``(variable, value)`` rows; null values are kept as rows."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return casted.unpivot(list(ids), list(columns), "variable", "value")


def sort_rows(df: DataFrame, by: str, ascending: bool = False, tiebreak: str | None = None) -> DataFrame:
    """Rows ordered by ``by`` with missing values last, plus their 1-based ``position``.

    The position comes from a global sort (range-partitioned, so it scales);
    ``zipWithIndex``-style numbering is avoided by numbering within sorted
    range partitions with offsets from per-partition counts.
    """
    key = clean(df, by) if is_floating(df.schema[by].dataType) else F.col(by)
    order = [key.asc_nulls_last() if ascending else key.desc_nulls_last()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    return with_position(df, order)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Attach the 1-based position of each row in a total order, without a single-partition window.

    Rows are range-partitioned and sorted by ``order`` plus a seeded salt (so
    that many equal keys, even exact copies of one row, spread over several
    partitions). ``monotonically_increasing_id`` then carries the partition
    number and the row's index inside its sorted partition. The partitioned rows
    are saved before they are used twice, since partitioning by range anew would
    draw other boundaries; a running sum over the per-partition counts (one small
    row per partition) gives the offsets.
    """
    salted = df.withColumn("_salt", F.rand(17))
    full_order = [*order, F.col("_salt")]
    ordered = salted.repartitionByRange(*full_order).sortWithinPartitions(*full_order)
    numbered = materialised(ordered.withColumn("_mid", F.monotonically_increasing_id()).drop("_salt"), "positions")
    local = numbered.withColumns(
        {"_part": F.shiftright("_mid", 33), "_local": F.col("_mid").bitwiseAND((1 << 33) - 1) + 1}
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.select(name, *df.columns)


def head(df: DataFrame, order: Sequence[Column], n: int = 5, name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based position (a top-n: each task keeps n rows)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w)).select(name, *df.columns)


def head_transposed(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows turned so that each column becomes a row of text values ``r1..rn``.

    Null stays null and NaN becomes 'NaN'; numbers use Spark's shortest
    round-tripping text form.
    """
    top = head(df, order, n)
    texts = [F.col(c).cast("string").alias(c) for c in df.columns]
    long = top.select("position", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column"), t.alias("text")) for i, (c, t) in enumerate(zip(df.columns, texts))
    ])).alias("cell")).select("position", "cell.ord", "cell.column", "cell.text")
    wide = long.groupBy("ord", "column").pivot("position", list(range(1, n + 1))).agg(F.first("text"))
    return wide.orderBy("ord").select("column", *[F.col(str(i)).alias(f"r{i}") for i in range(1, n + 1)])


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
