"""Filled measures, clusters of homes and the facets of the flower grid, against plain recomputation."""

import numpy as np
import pytest

from tabulon.operators import distributions, impute, profile
from tabulon.plans import housing, shoppers


def test_fill_values(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (4.0, None), (6.0, None), (None, None), (float("nan"), None)], "a double, b int")
    assert impute.fill_values(df, ["a", "b"]) == {"a": 2.5, "b": None}
    assert impute.fill_values(df, ["a", "b"], "mean") == {"a": 3.0, "b": None}
    assert impute.fill_values(df, ["a", "b"], "mode") == {"a": 1.0, "b": None}
    filled = impute.fill_missing(df, {"a": 2.5, "b": None}).collect()
    assert [r.a for r in filled] == [1, 1, 4, 6, 2.5, 2.5] and all(r.b is None for r in filled)
    assert [tuple(r) for r in impute.fill_report(df, {"a": 2.5, "b": None}).collect()] == [("a", 2.5, 2), ("b", None, 0)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_impute_missing(spark, data_root, scale):
    got = shoppers.impute_missing(spark, f"{data_root}/{scale}").toPandas()
    before = shoppers.split_train_validate_test(spark, f"{data_root}/{scale}").toPandas()
    assert len(got) == len(before)
    for c in shoppers.SCALED:
        train = before[before.split == "train"][c].astype(float)
        assert sorted(got[c]) == pytest.approx(sorted(before[c].astype(float).fillna(train.median())))


def test_box_plots_of_many_groups(spark):
    rng = np.random.default_rng(5)
    values = {g: rng.standard_t(2, n).round(3) for g, n in ((1, 1), (2, 2), (3, 500), (4, 4001))}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [(3, None), (None, 1.0), (5, float("nan"))]
    got = {r.g: r for r in distributions.boxplot_stats(spark.createDataFrame(rows, "g int, v double"), "v", "g").collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        q = np.quantile(vs, [0.25, 0.5, 0.75])
        inside = vs[(vs >= q[0] - 1.5 * (q[2] - q[0])) & (vs <= q[2] + 1.5 * (q[2] - q[0]))]
        assert list(got[g])[1:] == pytest.approx([len(vs), *q, inside.min(), inside.max(), len(vs) - len(inside)])


def test_label_counts_keep_empty_labels(spark):
    df = spark.createDataFrame([("a",), ("c",), ("c",), (None,), ("other",)], "x string")
    assert {tuple(r) for r in profile.label_counts(df, {"x": ["a", "b", "c"]}).collect()} == {("x", "c", 2, 1), ("x", "a", 1, 2), ("x", "b", 0, 3)}


def test_clusters_of_homes(spark, data_root):
    rows = housing.housing_cluster_logerror(spark, f"{data_root}/sf0.001").toPandas()
    assert sorted(rows.cluster) == [0, 1, 2] and rows.n.sum() == housing.single_unit_filter(spark, f"{data_root}/sf0.001").count()
    assert rows.sort_values("cluster").latitude.is_monotonic_increasing
