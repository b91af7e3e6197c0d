"""Exact rank selection and quantiles against numpy, with heavy repeats and groups."""

import numpy as np
import pytest

from tabulon.operators import order_stats


@pytest.mark.parametrize("seed", [0, 1])
def test_quantiles_match_numpy(spark, seed, monkeypatch):
    # Small limits force the range-narrowing passes to run on small data.
    monkeypatch.setattr(order_stats, "EXACT_LIMIT", 20)
    monkeypatch.setattr(order_stats, "BUCKETS", 8)
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.lognormal(size=500), np.full(300, 2.5), rng.integers(0, 5, 200).astype(float)])
    groups = np.array(["a", "b"])[rng.integers(0, 2, len(values))]
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values)] + [("a", None)], "g string, v double")
    qs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = order_stats.exact_quantiles(df, "v", qs, group="g")
    for g in ("a", "b"):
        expected = np.quantile(values[groups == g], qs)
        assert [got[g][q] for q in qs] == pytest.approx(list(expected), rel=1e-12)


def test_rank_counts(spark, monkeypatch):
    monkeypatch.setattr(order_stats, "EXACT_LIMIT", 3)
    monkeypatch.setattr(order_stats, "BUCKETS", 4)
    values = [5] * 50 + list(range(100))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    res = order_stats.select_ranks(df, "v", {None: [1, 50, 56, 150]})
    s = sorted(values)
    for r in (1, 50, 56, 150):
        got = res[(None, r)]
        assert got.value == s[r - 1]
        assert got.below == sum(1 for v in values if v < got.value)
        assert got.equal == values.count(got.value)


def test_brackets_settle_and_wrong_brackets_fall_back(spark, monkeypatch):
    monkeypatch.setattr(order_stats, "EXACT_LIMIT", 64)
    rng = np.random.default_rng(9)
    values = np.round(rng.normal(size=3000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs = (0.1, 0.5, 0.9)
    got = order_stats.exact_quantiles(df, "v", qs)[None]
    assert [got[q] for q in qs] == pytest.approx(list(np.quantile(values, qs)), rel=1e-12)
    s = np.sort(values)
    wrong = {(None, 1500): (5.0, 6.0), (None, 10): (-0.1, 0.1)}
    res = order_stats.select_ranks(df, "v", {None: [10, 1500]}, brackets=wrong)
    assert res[(None, 1500)].value == s[1499] and res[(None, 10)].value == s[9]
