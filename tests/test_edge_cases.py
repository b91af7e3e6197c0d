"""Edge cases of the operators on small hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators import aggregates, distributions, features, joins, outliers, relational, scaling, sparse, split, stats
from tabulon.operators.order_stats import column_quantiles

NAN = float("nan")


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_threshold_rounds_half_to_even(spark):
    df = frame(spark, [(1.0, 1.0), (2.0, None), (None, None), (None, None), (None, None)], "a double, b double")
    # 0.5 x 5 rows = 2.5, rounded half to even = 2: a (2 values) stays, b (1 value) goes.
    assert sparse.drop_sparse_columns(df, 0.5).columns == ["a"]
    assert sparse.required_count(0.7, 41) == 29


def test_nan_counts_as_missing(spark):
    from tabulon.operators import profile

    df = frame(spark, [(1.0,), (NAN,), (None,)], "x double")
    row = profile.missing_per_column(df).first()
    assert row["count"] == 2 and row["percent"] == pytest.approx(2 / 3)


def test_quartiles_fence_and_excess(spark):
    df = frame(spark, [(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = column_quantiles(df, ["x"], (0.25, 0.5, 0.75))["x"]
    assert (q[0.25], q[0.5], q[0.75]) == (1.75, 2.5, 4.75)
    fence = outliers.upper_fences(df, ["x"])["x"]
    assert fence.upper == pytest.approx(9.25)
    got = [r["x_outliers"] for r in outliers.upper_outlier_excess(df, "x").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == [0.0, 0.0, 0.0, pytest.approx(0.75), None]


def test_right_closed_bins(spark):
    df = frame(spark, [(v,) for v in (0.0, 2.0, 2.5, 4.0, 15.0, 16.0, None, NAN)], "x double")
    labels = ["b1", "b2", "b3", "b4"]
    got = [r["bin"] for r in features.cut_bins(df, "x", [0, 2, 4, 6, 15], labels, "bin").collect()]
    assert got == [None, "b1", "b2", "b2", "b4", None, None, None]


def test_dummies_and_flag(spark):
    df = frame(spark, [("A",), ("B",), (None,)], "c string")
    rows = features.dummy_encode(df, "c", ["A", "B", "C"]).collect()
    assert [(r["c_B"], r["c_C"]) for r in rows] == [(False, False), (True, False), (False, False)]
    # Made-up gender values, including near misses of the flagged value.
    g = frame(spark, [("Female",), ("Male",), (None,), ("female",), (" Female",), ("F",)], "gender string")
    assert [r["is_female"] for r in features.binary_flag(g, "gender", "Female", "is_female").collect()] == [
        True, False, False, False, False, False,
    ]


@pytest.mark.parametrize("n,sizes", [(150, (101, 26, 23)), (200, (136, 34, 30)), (10_000, (6_800, 1_700, 1_500))])
def test_split_sizes(spark, n, sizes):
    assert split.split_sizes(n) == sizes
    df = spark.range(n).withColumn("v", F.col("id") % 7)
    counts = {r["split"]: r["count"] for r in split.split_train_validate_test(df).groupBy("split").count().collect()}
    assert (counts["train"], counts["validate"], counts["test"]) == sizes


def test_split_is_stable_and_handles_hot_copies(spark):
    # One row repeated 400 times among 600 distinct rows: its copies straddle a boundary.
    rows = [(1, "hot")] * 400 + [(i, f"r{i}") for i in range(600)]
    df = frame(spark, rows, "k long, s string")
    a = split.split_train_validate_test(df)
    b = split.split_train_validate_test(df.repartition(7))

    def key(r):
        return (r["k"], r["s"], r["split"])

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert (counts.get("train"), counts.get("validate"), counts.get("test")) == split.split_sizes(1000)
    assert a.count() == 1000


def test_minmax_and_zscore(spark):
    df = frame(spark, [(10.0, "train"), (20.0, "train"), (25.0, "test")], "x double, split string")
    got = [r["x"] for r in scaling.minmax_scale_splits(df, ["x"]).collect()]
    assert got == [0.0, 1.0, 1.5]
    const = frame(spark, [(5.0,), (5.0,), (None,)], "x double")
    assert [r["x"] for r in scaling.minmax_scale(const, ["x"]).collect()] == [0.0, 0.0, None]
    z = frame(spark, [(1.0,), (2.0,), (3.0,)], "x double")
    assert [round(r["x"], 6) for r in scaling.standard_scale(z, ["x"]).collect()] == [-1.224745, 0.0, 1.224745]


def test_histogram_last_bin_includes_max(spark):
    df = frame(spark, [(0.0,), (5.0,), (10.0,)], "x double")
    rows = sorted(distributions.histogram(df, {"x": 2}).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [1, 2]
    const = frame(spark, [(3.0,), (3.0,)], "x double")
    rows = sorted(distributions.histogram(const, {"x": 2}).collect(), key=lambda r: r["bin"])
    assert (rows[0]["lower"], rows[-1]["upper"], sum(r["count"] for r in rows)) == (2.5, 3.5, 2)


def test_boxplot(spark):
    df = frame(spark, [("g", float(v)) for v in (1, 2, 3, 4, 100)] + [(None, 5.0)], "g string, v double")
    r = distributions.boxplot_stats(df, "v", "g").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["n_fliers"]) == (2, 3, 4, 1, 4, 1)


def test_pearson(spark):
    df = frame(spark, [(float(x), float(y)) for x, y in zip(range(1, 6), (2, 1, 4, 3, 5))], "x double, y double")
    r = stats.pearson_test(df, "x", "y").first()
    assert r["n"] == 5 and r["r"] == pytest.approx(0.8)
    assert r["t"] == pytest.approx(2.309401, abs=1e-6) and r["p"] == pytest.approx(0.104088, abs=1e-6)
    assert r["reject_null"] is False
    const = frame(spark, [(1.0, float(y)) for y in range(5)], "x double, y double")
    c = stats.pearson_test(const, "x", "y").first()
    assert (c["r"], c["t"], c["p"], c["reject_null"]) == (None, None, None, None)
    perfect = frame(spark, [(float(x), 2.0 * x) for x in range(5)], "x double, y double")
    assert stats.pearson_test(perfect, "x", "y").first()["p"] == 0.0


def test_last_transaction_tie_breaks(spark):
    rows = [
        (1, 7, 0.1, dt.date(2017, 1, 1)),
        (2, 7, 0.3, dt.date(2017, 6, 1)),
        (3, 7, 0.2, dt.date(2017, 6, 1)),
        (4, 8, None, dt.date(2017, 6, 1)),
        (5, 8, 0.5, dt.date(2017, 6, 1)),
        (6, 9, 0.5, None),
    ]
    df = frame(spark, rows, "id long, parcelid long, logerror double, transactiondate date")
    got = {r["parcelid"]: (r["id"], r["logerror"]) for r in aggregates.latest_per_parcel(df).collect()}
    assert got == {7: (3, 0.2), 8: (5, 0.5), 9: (6, 0.5)}


def test_lookup_keeps_null_and_unknown_codes(spark):
    df = frame(spark, [(1, None), (2, 99), (3, 1)], "id long, code int")
    lk = frame(spark, [(1, "one")], "code int, desc string")
    got = {r["id"]: r["desc"] for r in joins.join_lookups(df, [(lk, "code", "desc")]).collect()}
    assert got == {1: None, 2: None, 3: "one"}


def test_drop_columns_rejects_unknown_names(spark):
    df = frame(spark, [(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        relational.drop_columns(df, ["a", "B"])
    with pytest.raises(ValueError):
        relational.rename_columns(df, ["x"])


def test_cast_to_int_truncates_and_refuses_missing(spark):
    df = frame(spark, [(2.7,), (-2.7,)], "x double")
    assert [r["x"] for r in features.cast_to_int(df, "x").collect()] == [2, -2]
    bad = frame(spark, [(1.0,), (None,)], "x double")
    with pytest.raises(Exception):
        features.cast_to_int(bad, "x").collect()


def test_melt_keeps_nulls(spark):
    df = frame(spark, [(1, None), (2, 3.0)], "a int, b double")
    rows = relational.melt(df, ["a", "b"]).collect()
    assert len(rows) == 4 and sum(r["value"] is None for r in rows) == 1


def test_sort_rows_positions_missing_last(spark):
    df = frame(spark, [(1, NAN), (2, 5.0), (3, None), (4, 5.0), (5, 9.0)], "id long, v double")
    got = [(r["position"], r["id"]) for r in relational.sort_rows(df, "v", tiebreak="id").orderBy("position").collect()]
    assert got == [(1, 5), (2, 2), (3, 4), (4, 1), (5, 3)]


def test_anova_and_group_ttest(spark):
    import numpy as np

    groups = {"a": [1.0, 2.0, 3.0, 4.0], "b": [2.0, 3.0, 5.0, 6.0], "c": [7.0, 8.0, 9.0, 9.5]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(None, 100.0), ("a", NAN)]
    df = frame(spark, rows, "g string, v double")
    r = stats.one_way_anova(df, "v", "g").first()
    allv = np.concatenate(list(map(np.array, groups.values())))
    grand = allv.mean()
    ssb = sum(len(v) * (np.mean(v) - grand) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    assert (r["k"], r["n"]) == (3, 12)
    assert r["f"] == pytest.approx((ssb / 2) / (ssw / 9))
    # Upper tail of F(2, 9) at f, via the closed form for d1 = 2: (1 + 2f/9) ^ (-9/2).
    assert r["p"] == pytest.approx((1 + 2 * r["f"] / 9) ** (-4.5), rel=1e-9)
    t = {x["g"]: x for x in stats.group_ttest(df, "v", "g", "g").collect()}
    m = np.mean(allv.tolist() + [100.0])
    a = np.array(groups["a"])
    assert t["a"]["t"] == pytest.approx((a.mean() - m) / (a.std(ddof=1) / math.sqrt(4)))
    assert t["a"]["direction"] in ("lower", None)


def test_partial_correlation(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    z = rng.normal(size=60)
    x = z + rng.normal(size=60)
    y = z + rng.normal(size=60)
    df = frame(spark, [(float(a), float(b), float(c)) for a, b, c in zip(x, y, z)], "x double, y double, z double")
    r = stats.partial_correlation(df, "x", "y", "z").first()
    c = np.corrcoef([x, y, z])
    expected = (c[0, 1] - c[0, 2] * c[1, 2]) / math.sqrt((1 - c[0, 2] ** 2) * (1 - c[1, 2] ** 2))
    assert r["n"] == 60 and r["partial_r"] == pytest.approx(expected)


def test_with_position_is_a_total_order(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 13)
    out = relational.with_position(df.repartition(5), [F.col("v"), F.col("id")]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 1001))
    ordered = sorted(out, key=lambda r: r["position"])
    assert [(r["v"], r["id"]) for r in ordered] == sorted((r["v"], r["id"]) for r in out)


def test_value_counts_rank(spark):
    from tabulon.operators import profile

    df = frame(spark, [(v,) for v in [3, 3, 1, 1, 2, None]], "c int")
    got = [(r["value"], r["count"], r["rank"]) for r in profile.value_counts(df, "c").orderBy("rank").collect()]
    assert got == [(1, 2, 1), (3, 2, 2), (2, 1, 3)]


def test_describe_all_text_column(spark):
    from tabulon.operators import profile

    df = frame(spark, [("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    r = profile.describe_all(df).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (5, 3, "a", 2)
    df2 = frame(spark, [(1,), (None,)], "x int")
    d = profile.describe_numeric(df2).first()
    assert d["count"] == 1 and d["std"] is None and d["q50"] == 1.0
    empty = frame(spark, [(None,)], T.StructType([T.StructField("x", T.DoubleType())]))
    e = profile.describe_numeric(empty).first()
    assert e["count"] == 0 and e["mean"] is None and e["q25"] is None
