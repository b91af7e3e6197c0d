"""Table profiles: shape, column information, missing values, descriptions, frequencies.

Each profile reads the table in as few passes as possible (all columns in one
aggregate) and returns a small DataFrame with one row per column, per count or
per value. Only bounded aggregates (a few numbers per column) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.missing import clean, is_numeric, missing, present
from tabulon.operators.order_stats import column_summaries
from tabulon.operators.relational import with_position

QUARTILES = (0.25, 0.5, 0.75)

DESCRIBE_NUMERIC_SCHEMA = T.StructType(
    [T.StructField("column", T.StringType()), T.StructField("count", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")]
)
DESCRIBE_ALL_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("unique", T.LongType()),
        T.StructField("top", T.StringType()),
        T.StructField("freq", T.LongType()),
    ]
    + [T.StructField(n, T.DoubleType()) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")]
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _per_column(df: DataFrame, values: dict[str, Column], fields: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate pass, then one output row per column via ``inline`` (stays in Spark)."""
    agg = df.agg(*[expr.alias(alias) for alias, expr in values.items()])
    return agg.select(F.inline(F.array(*[F.struct(*[e.alias(n) for n, e in row]) for row in fields])))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_cols``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def column_info(df: DataFrame) -> DataFrame:
    """Position (0-based), name, type name and count of present values per column."""
    values = {f"_c{i}": F.count_if(present(df, c)) for i, c in enumerate(df.columns)}
    rows = [
        [
            ("position", F.lit(i).cast("int")),
            ("column", F.lit(c)),
            ("type", F.lit(df.schema[c].dataType.simpleString())),
            ("non_null", F.col(f"_c{i}").cast("long")),
        ]
        for i, c in enumerate(df.columns)
    ]
    return _per_column(df, values, rows)


def missing_per_column(df: DataFrame) -> DataFrame:
    """Missing count and fraction per column, ranked by count (descending), ties by position."""
    values = {f"_c{i}": F.count_if(missing(df, c)) for i, c in enumerate(df.columns)}
    values["_n"] = F.count(F.lit(1))
    rows = [
        [
            ("position", F.lit(i)),
            ("column", F.lit(c)),
            ("count", F.col(f"_c{i}").cast("long")),
            ("percent", F.col(f"_c{i}") / F.col("_n")),
        ]
        for i, c in enumerate(df.columns)
    ]
    per_col = _per_column(df, values, rows)
    # One row per column: a window over this tiny result is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("position")))
    return per_col.select("column", "count", "percent", rank.cast("int").alias("rank"))


def missing_count_expr(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    cols = columns or df.columns
    return sum((missing(df, c).cast("int") for c in cols), F.lit(0))


def missing_per_row(df: DataFrame) -> DataFrame:
    """Rows per number of missing columns: ``(n_cols_missing, percent_missing, row_counts)``."""
    k = len(df.columns)
    counted = df.select(missing_count_expr(df).alias("n_cols_missing"))
    return counted.groupBy("n_cols_missing").agg(F.count(F.lit(1)).alias("row_counts")).select(
        F.col("n_cols_missing").cast("int"),
        (F.col("n_cols_missing") / F.lit(k)).alias("percent_missing"),
        "row_counts",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, ranked by count (descending), ties by smaller value."""
    counts = (
        df.where(present(df, column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = with_position(counts, [F.col("count").desc(), F.col("value").asc()], name="rank")
    return ranked.select("value", "count", F.col("rank").cast("int").alias("rank"))


def label_counts(df: DataFrame, labels: dict[str, Sequence[str]]) -> DataFrame:
    """Rows per label of each labelled column, unused labels included, ranked by count, ties to the earlier label.

    ``labels`` maps a column to its labels in order; other values and NULL are not counted.
    """
    listed = [(c, i, label) for c, names in labels.items() for i, label in enumerate(names)]
    grid = _spark(df).createDataFrame(listed, "column string, _i int, label string")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in labels]))
    counts = df.select(pairs.alias("_p")).groupBy("_p.column", "_p.label").agg(F.count(F.lit(1)).alias("count"))
    # As many rows as there are labels, so ordering a column's labels in one task is cheap.
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("count"), "_i"))
    filled = grid.join(counts, ["column", "label"], "left").withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
    return filled.select("column", "label", "count", rank.alias("rank"))


def _numeric_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """count, mean, std, min, max and quartiles of present values for each column (bounded results)."""
    if not columns:
        return {}
    cleaned = df.select(*[clean(df, c).cast("double").alias(c) for c in columns])
    summaries = column_summaries(cleaned, columns, QUARTILES)
    out = {}
    for c in columns:
        s = summaries[c]
        q = s["quantiles"]
        out[c] = {
            "count": s["count"],
            "mean": s["mean"],
            "std": s["std"] if s["count"] >= 2 else None,
            "min": s["min"],
            "q25": q.get(0.25),
            "q50": q.get(0.5),
            "q75": q.get(0.75),
            "max": s["max"],
        }
    return out


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    stats = _numeric_stats(df, cols)
    rows = [(c, s["count"], s["mean"], s["std"], s["min"], s["q25"], s["q50"], s["q75"], s["max"]) for c, s in stats.items()]
    return _spark(df).createDataFrame(rows, DESCRIBE_NUMERIC_SCHEMA)


def _text_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """count, distinct count, most frequent value (ties: smallest) and its frequency per text column."""
    if not columns:
        return {}
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_s")
    ).select("_s.column", "_s.value").where(F.col("value").isNotNull())
    freq = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    summary = freq.groupBy("column").agg(
        F.sum("freq").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    out = {c: {"count": 0, "unique": 0, "top": None, "freq": None} for c in columns}
    for r in summary.collect():
        out[r["column"]] = {"count": r["count"], "unique": r["unique"], "top": r["top"]["value"], "freq": -r["top"]["neg"]}
    return out


def _describe_rows(df: DataFrame) -> list[tuple]:
    numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    text = [c for c in df.columns if c not in numeric]
    nstats = _numeric_stats(df, numeric)
    tstats = _text_stats(df, text)
    rows = []
    for c in df.columns:
        if c in nstats:
            s = nstats[c]
            rows.append((c, s["count"], None, None, None, s["mean"], s["std"], s["min"], s["q25"], s["q50"], s["q75"], s["max"]))
        else:
            s = tstats[c]
            rows.append((c, s["count"], s["unique"], s["top"], s["freq"], None, None, None, None, None, None, None))
    return rows


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric statistics for numeric columns; count, distinct count, top value and its frequency for the rest."""
    return _spark(df).createDataFrame(_describe_rows(df), DESCRIBE_ALL_SCHEMA)


def summary_info(df: DataFrame) -> DataFrame:
    """Column information, description and table shape in one report, one row per column."""
    info = column_info(df)
    desc = describe_all(df)
    shape_row = table_shape(df).first()
    # ``desc`` has one row per column of the table: a bounded broadcast.
    out = info.join(F.broadcast(desc), "column").withColumns(
        {"n_rows": F.lit(shape_row["n_rows"]).cast("long"), "n_cols": F.lit(shape_row["n_cols"]).cast("int")}
    )
    cols = ["position", "column", "type", "non_null", "count", "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max", "n_rows", "n_cols"]
    return out.select(*cols)


def approx_unique_counts(df: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct present values per column, from one HyperLogLog sketch per column.

    Values are hashed to 64 bits (exact comparison: text case and white space
    count) and fed to DataSketches HLL sketches of ``2^lg_config_k`` buckets;
    at 15 the relative standard error is about 0.6%. Sketches are small
    binary buffers merged across tasks, so the cost does not grow with the
    number of distinct values.
    """
    values = {
        f"_c{i}": F.hll_sketch_estimate(F.hll_sketch_agg(F.when(present(df, c), F.xxhash64(F.col(c))), lg_config_k))
        for i, c in enumerate(df.columns)
    }
    rows = [[("column", F.lit(c)), ("approx_unique", F.col(f"_c{i}").cast("long"))] for i, c in enumerate(df.columns)]
    return _per_column(df, values, rows)
