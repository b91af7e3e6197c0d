"""k-means: exact fixed points, numbering, quality against brute force, Lloyd from given centres."""

import numpy as np
import pytest

from tabulon.operators import kmeans


def _points(spark, values, schema="x double"):
    return spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)


def _fixed_point(x: np.ndarray, centres: np.ndarray) -> bool:
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    a = d.argmin(1)
    return all(np.allclose(x[a == j].mean(0), centres[j], atol=1e-9) for j in range(len(centres)))


def test_one_dimension_three_groups(spark):
    df = _points(spark, [0.0, 2.0, 10.0, 12.0, 20.0, 22.0, None, float("nan")])
    m = kmeans.fit_kmeans(df, ["x"], 3, seed=1)
    assert [c[0] for c in m.centres] == [1.0, 11.0, 21.0]
    assert m.inertia == pytest.approx(6.0) and m.counts == [2, 2, 2]
    labels = [r["cluster"] for r in m.transform(df).collect()]
    assert labels == [0, 0, 1, 1, 2, 2, None, None]


def test_fixed_point_and_quality_on_planted_blobs(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.0, 0.0], [5.0, 5.0], [0.0, 8.0], [9.0, 1.0]])
    x = np.concatenate([c + rng.normal(scale=0.8, size=(150, 2)) for c in centres])
    x = np.concatenate([x, x[:40]])  # repeated rows are separate points
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    models = kmeans.fit_kmeans_many(df, ["a", "b"], [2, 3, 4, 5], seed=3)
    for k, m in models.items():
        c = np.array(m.centres)
        assert _fixed_point(x, c), k
        assert [tuple(r) for r in c] == sorted(tuple(r) for r in c)
        assert sum(m.counts) == len(x) and all(m.counts)
        # Brute force: best of many random-start Lloyd runs in numpy.
        best = np.inf
        for s in range(20):
            cc = x[np.random.default_rng(s).choice(len(x), k, replace=False)]
            for _ in range(100):
                a = ((x[:, None] - cc[None]) ** 2).sum(-1).argmin(1)
                cc = np.array([x[a == j].mean(0) if (a == j).any() else cc[j] for j in range(k)])
            best = min(best, ((x[:, None] - cc[None]) ** 2).sum(-1).min(1).sum())
        assert m.inertia <= 1.1 * best
    labels = kmeans.multi_k_labels(df, models, ["a"]).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in labels} == {k: len(x) for k in models}


def test_repeatable(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([tuple(map(float, r)) for r in rng.normal(size=(300, 2))], "a double, b double")
    a = kmeans.fit_kmeans(df, ["a", "b"], 4, seed=9)
    b = kmeans.fit_kmeans(df.repartition(3), ["a", "b"], 4, seed=9)
    assert np.allclose(a.centres, b.centres)


def test_lloyd_from_given_centres_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(loc=m, scale=0.4, size=(80, 2)) for m in ([0, 3], [1.5, 2.8], [2.2, 3.1])])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    start = [(0.3, 3.5), (1.4, 2.8), (2.1, 3.0)]
    m = kmeans.lloyd_from_centres(df, ["a", "b"], start)
    c = np.array(start, dtype=float)
    prev = None
    it = 0
    while it < 300:
        it += 1
        a = ((x[:, None] - c[None]) ** 2).sum(-1).argmin(1)
        c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(3)])
        if prev is not None and (a == prev).all():
            break
        prev = a
    assert m.iterations == it
    assert np.allclose(m.centres, c)
    assert m.inertia == pytest.approx(((x - c[a]) ** 2).sum())


def test_scaled_space_fit(spark):
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.normal(size=200) * 100, rng.normal(size=200)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    lo, hi = x.min(0), x.max(0)
    spec = kmeans.FitSpec("s", 3, ["a", "b"], offset=list(map(float, lo)), scale=list(map(float, hi - lo)))
    m = kmeans.fit_kmeans_specs(df, [spec], seed=4)["s"]
    assert _fixed_point((x - lo) / (hi - lo), np.array(m.centres))


def test_rows_go_to_the_nearest_centre_and_ties_to_the_lower_number():
    x = np.asfortranarray([[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [5.0, 1.0]])
    number, distance = kmeans._assign(x, np.array([[0.0, 0.0], [2.0, 0.0], [2.0, 0.0]]))
    assert number.tolist() == [0, 0, 1, 1] and distance.tolist() == [0.0, 1.0, 0.0, 10.0]
