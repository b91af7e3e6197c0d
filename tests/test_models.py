"""Regression, silhouettes and saved segmentations against plain recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import kmeans, regression, segments, silhouette
from tabulon.plans import homes, shoppers
from tabulon.session import fresh_shared_path


def test_least_squares(spark, monkeypatch):
    monkeypatch.setattr(regression, "FAN_IN", 2)
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(1e6, 10, 500), rng.normal(0, 1e-3, 500)])
    flag = rng.random(500) < 0.3
    y = 3 + 2 * x[:, 0] - 50 * x[:, 1] + flag + rng.normal(0, 1, 500)
    rows = [(float(a), float(b), bool(f), 7.0, float(t)) for (a, b), f, t in zip(x, flag, y)]
    rows += [(None, 1.0, True, 7.0, 1.0), (1.0, float("nan"), True, 7.0, 1.0), (1.0, 1.0, True, 7.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, flag boolean, constant double, y double").repartition(7)
    model = regression.fit_least_squares(df, "y", ["a", "b", "flag", "constant"])
    assert model.coefficients["constant"] is None
    design = np.column_stack([np.ones(500), x[:, 0] - 1e6, x[:, 1], flag])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [model.coefficients[c] for c in ("a", "b", "flag")] == pytest.approx(want[1:], rel=1e-6)
    got = df.select("y", model.predict_expr(df).alias("p")).where("y is not null and p is not null").toPandas().sort_values("y")
    assert got.p.to_numpy() == pytest.approx((design @ want)[np.argsort(y)], abs=1e-6)


def test_least_squares_without_one_solution(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(9)], "a double, b double, y double")
    model = regression.fit_least_squares(df, "y", ["a", "b"])
    assert [r.p for r in df.select(model.predict_expr(df).alias("p")).collect()] == pytest.approx([3.0 * i + 1 for i in range(9)])
    nothing = regression.fit_least_squares(df.where("a < 0"), "y", ["a", "b"])
    assert df.where(nothing.predict_expr(df).isNotNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_logerror_regression(spark, data_root, scale):
    got = homes.logerror_regression(spark, f"{data_root}/{scale}").toPandas().set_index("parcelid").sort_index()
    rows = homes.split_homes(spark, f"{data_root}/{scale}").toPandas().set_index("parcelid").sort_index()
    assert (got.split == rows.split).all() and (got.logerror == rows.logerror).all() and got.index.is_unique
    x = rows[[*homes.MEASURES, *[c for c in rows if c.startswith("county_code_bin_")]]].astype(float)
    train = (rows.split == "train").to_numpy()
    x = x.loc[:, x[train].nunique() > 1]
    x = np.column_stack([np.ones(len(x)), (x - x[train].mean()) / x[train].std()])
    want = x @ np.linalg.lstsq(x[train], rows.logerror[train], rcond=None)[0]
    fixed = np.ones(len(x), bool) if np.linalg.matrix_rank(x[train]) == x.shape[1] else train
    assert got.prediction.to_numpy()[fixed] == pytest.approx(want[fixed], abs=1e-8)


def test_exploration_report(spark, data_root):
    got = homes.housing_exploration_report(spark, f"{data_root}/sf0.001").toPandas()
    rows = homes.housing_exploration_data(spark, f"{data_root}/sf0.001").toPandas()
    n = got.groupby("question").n.sum()
    assert n[1] == n[3] == n[4] == len(rows) and sorted(got.question.unique()) == [1, 2, 3, 4, 5]
    for question, c in ((3, "calculatedfinishedsquarefeet"), (4, "lotsizesquarefeet")):
        for r in got[(got.question == question) & (got.n > 2)].itertuples():
            own = rows[rows.county_code_bin == r.county]
            assert r.statistic == pytest.approx(np.corrcoef(own[c], own.logerror)[0, 1])
    groups = rows.groupby("county_code_bin").logerror
    between = (groups.count() * (groups.mean() - rows.logerror.mean()) ** 2).sum() / (groups.ngroups - 1)
    within = ((rows.logerror - groups.transform("mean")) ** 2).sum() / (len(rows) - groups.ngroups)
    assert got[got.question == 1].statistic.item() == pytest.approx(between / within)


def plain_widths(x, label):
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    out = []
    for i, own in enumerate(label):
        n = (label == own).sum()
        a = distance[i][label == own].sum() / max(n - 1, 1)
        b = min(distance[i][label == j].mean() for j in set(label) - {own})
        out.append((b - a) / max(a, b) if n > 1 and max(a, b) > 0 else 0.0)
    return np.array(out)


def test_silhouettes(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (11.0,), (None,)], "x double")
    got = silhouette.silhouettes(df, ["x"], {2: kmeans.KMeansModel(["x"], [[0.5], [10.5]])}, block_points=2).collect()
    assert [(r.k, r.n) for r in got] == [(2, 2), (2, 2)] and got[0].silhouette == pytest.approx(0.899749, abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shopper_segmentation(spark, data_root, scale):
    got = shoppers.shopper_segmentation(spark, f"{data_root}/{scale}").toPandas()
    assert len(got) == shoppers.shoppers(spark, f"{data_root}/{scale}").count()
    x, label = got[shoppers.CLUSTER_FEATURES].to_numpy(), got.cluster.to_numpy()
    train = (got.split == "train").to_numpy()
    centres = np.array([x[train & (label == j)].mean(0) for j in range(3)])
    assert (((x[:, None] - centres) ** 2).sum(2).argmin(1) == label).mean() > 0.999
    assert x[train].min(0) == pytest.approx(0) and x[train].max(0) == pytest.approx(1)


def test_segments_come_from_train_rows_and_survive_saving(spark, data_root):
    rows = shoppers.split_train_validate_test(spark, f"{data_root}/sf0.001")
    moved = rows.withColumn("annual_income", F.when(F.col("split") == "train", F.col("annual_income")).otherwise(F.lit(1e6)))
    fit = lambda df: segments.fit_segments(df.where("split = 'train'"), shoppers.CLUSTER_FEATURES, 3, shoppers.KMEANS_SEED)
    model = fit(rows)
    assert fit(moved) == model
    path = fresh_shared_path(spark, "segments")
    model.save(spark, path)
    assert segments.SegmentModel.load(spark, path) == model
