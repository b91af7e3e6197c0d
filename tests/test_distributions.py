"""Automatic-bin histograms and the kernel density curve against numpy."""

import math

import numpy as np
import pytest

from tabulon.functions.distributions import f_upper_p, t_two_sided_p
from tabulon.operators import distributions


def _np_auto_edges(x):
    n = len(x)
    lo, hi = x.min(), x.max()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    r = hi - lo
    sturges = r / (math.log2(n) + 1)
    fd = max(2 * (q3 - q1) * n ** (-1 / 3), r / (2 * math.sqrt(n)))
    return lo, hi, math.ceil(r / min(fd, sturges))


def test_faceted_histogram_shared_bins(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(40, 10, 400), rng.uniform(0, 100, 300)
    rows = [(float(x), None) for x in a] + [(None, float(y)) for y in b]
    df = spark.createDataFrame(rows, "a double, b double")
    out = distributions.faceted_histogram(df, ["a", "b"]).collect()
    lo, hi, nb = _np_auto_edges(np.concatenate([a, b]))
    for name, vals in (("a", a), ("b", b)):
        counts = [r["count"] for r in sorted((r for r in out if r["variable"] == name), key=lambda r: r["bin"])]
        expected, _ = np.histogram(vals, bins=nb, range=(lo, hi))
        assert len(counts) == nb and sum(counts) == len(vals)
        assert np.abs(np.array(counts) - expected).sum() <= 2  # edge rounding may move a value by one bin


def test_automatic_bins_without_a_spread_between_the_quartiles():
    assert distributions.auto_bin_count(100, 0.0, 1.0, 0.5, 0.5) == 20


def test_log_histogram_counts_excluded(spark):
    vals = [0.5, 0.01, -0.2, 0.0, 1.5, None, float("nan"), 0.3]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = distributions.log_histogram(df, "x").collect()
    assert {r["n_excluded"] for r in rows} == {2}
    assert sum(r["count"] for r in rows) == 4


def test_kde_matches_formula(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.lognormal(-3, 1, 500), 4)
    df = spark.createDataFrame([(float(v),) for v in x] + [(-1.0,)], "x double")
    rows = sorted(distributions.kde_curve(df, "x").collect(), key=lambda r: r["point"])
    v = np.log10(x)
    n, h = len(v), v.std(ddof=1) * len(v) ** -0.2
    g = v.min() + np.arange(200) * (v.max() - v.min()) / 199
    dens = np.exp(-(((g[:, None] - v[None]) / h) ** 2) / 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-9)
    assert rows[0]["x"] == pytest.approx(10 ** g[0])


@pytest.mark.parametrize("dof", [5.0, 1e6, 1e8, 1e12, 1e15])
def test_tail_probabilities_hold_for_any_number_of_rows(dof):
    # With 4 numerator degrees of freedom the tail of F has a closed form.
    exact = math.exp(-dof / 2 * math.log1p(12 / dof)) * (1 + dof / 2 * 12 / (dof + 12))
    assert float(f_upper_p(3.0, 4, dof)) == pytest.approx(exact, rel=1e-8)
    if dof > 1e7:
        assert float(t_two_sided_p(2.0, dof)) == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-6)


def test_scatter_density_facets_share_one_grid(spark):
    rows = [("a", "u", 0.0, 0.0), ("a", "v", 10.0, 10.0), ("b", "u", 4.0, 9.0), ("b", "u", 4.0, 9.0), ("c", "u", None, 1.0)]
    df = spark.createDataFrame(rows, "panel string, hue string, x double, y double")
    got = distributions.scatter_density(df, "x", "y", "hue", bins=2, facet="panel")
    assert {tuple(r) for r in got.collect()} == {("a", "u", 0, 0, 1), ("a", "v", 1, 1, 1), ("b", "u", 0, 1, 2)}
