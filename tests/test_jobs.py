"""Jobs without reference SQL, checked against brute-force pandas / numpy over the same tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tabulon.functions.distributions import f_upper_p, t_two_sided_p
from tabulon.operators.split import split_sizes
from tabulon.plans import housing, shoppers, transactions
from tabulon.plans.oracles import oracle_sql
from tests.compare import duckdb_rows

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def data_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(data_dir, sql):
    cols, rows = duckdb_rows(data_dir, sql)
    return pd.DataFrame(rows, columns=cols)


def extract(data_dir):
    return table(data_dir, oracle_sql("acquire_latest_enriched"))


def present(s: pd.Series) -> pd.Series:
    return s.notna() & ~s.astype(float).isna() if s.dtype != object else s.notna()


def nearest(x, centres):
    d = ((x[:, None, :] - np.asarray(centres)[None]) ** 2).sum(-1)
    return d.argmin(1), d.min(1)


def assert_fixed_point(x, labels, k):
    labels = np.asarray(labels)
    centres = np.array([x[labels == j].mean(0) for j in range(k)])
    assert all((labels == j).any() for j in range(k))
    a, _ = nearest(x, centres)
    assert (a == labels).all()
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)


def best_inertia(x, k, starts=12):
    best = np.inf
    for s in range(starts):
        c = x[np.random.default_rng(s).choice(len(x), k, replace=False)]
        for _ in range(200):
            a, _ = nearest(x, c)
            c2 = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
            if np.allclose(c2, c):
                break
            c = c2
        best = min(best, nearest(x, c)[1].sum())
    return best


def test_split_and_exploration(spark, data_dir):
    out = shoppers.split_train_validate_test(spark, data_dir).toPandas()
    raw = table(data_dir, "SELECT * FROM shoppers")
    n = len(raw)
    counts = out["split"].value_counts()
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == split_sizes(n)
    assert len(out) == n
    assert shoppers.exploration_data(spark, data_dir).count() == split_sizes(n)[0]
    again = shoppers.split_train_validate_test(spark, data_dir).toPandas()
    key = ["customer_id", "split"]
    assert sorted(map(tuple, out[key].values)) == sorted(map(tuple, again[key].values))


def test_modeling_data_scaled_on_train(spark, data_dir):
    out = shoppers.modeling_data(spark, data_dir).toPandas()
    train = out[out["split"] == "train"]
    for c in ("age", "annual_income", "spending_score"):
        vals = train[c].dropna()
        assert vals.min() == 0.0 and vals.max() == pytest.approx(1.0)
    raw = table(data_dir, "SELECT customer_id, gender FROM shoppers")
    assert out["is_female"].sum() == (raw["gender"] == "Female").sum()


def test_approx_unique_within_five_percent(spark, data_dir):
    got = {r["column"]: r["approx_unique"] for r in housing.approx_unique_counts(spark, data_dir).collect()}
    for c, v in got.items():
        exact = table(data_dir, f"SELECT count(DISTINCT CASE WHEN typeof({c}) = 'DOUBLE' AND isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END) AS n FROM properties")["n"][0]
        assert abs(v - exact) <= 0.05 * max(exact, 1), c


def test_approx_quantiles_rank_error(spark, data_dir):
    vals = np.sort(table(data_dir, "SELECT logerror FROM predictions WHERE logerror IS NOT NULL AND NOT isnan(logerror)")["logerror"].values)
    n = len(vals)
    for r in transactions.approx_quantiles(spark, data_dir).collect():
        assert r["value"] in set(vals)
        assert (vals < r["value"]).sum() / n <= r["q"] + 0.001
        assert (vals <= r["value"]).sum() / n >= r["q"] - 0.001


def _flowers(data_dir, cols=("petalwidth", "sepalwidth")):
    f = table(data_dir, "SELECT * FROM flowers")
    ok = np.all([present(f[c]) for c in cols], axis=0)
    return f, ok


def test_shopper_clusterings(spark, data_dir):
    s = table(data_dir, "SELECT * FROM shoppers").drop_duplicates("customer_id")
    feats = ["annual_income", "spending_score", "age"]
    cmp = shoppers.cluster_scaling_comparison(spark, data_dir).toPandas()
    assert len(cmp) == len(table(data_dir, "SELECT customer_id FROM shoppers"))
    joined = cmp.merge(s, on="customer_id")
    ok = np.all([present(joined[c]) for c in feats], axis=0)
    assert joined.loc[~ok, "cluster_raw"].isna().all()
    x = joined.loc[ok, feats].to_numpy(float)
    assert_fixed_point(x, joined.loc[ok, "cluster_raw"].astype(int).values, 3)
    # The scaler is fitted on every present value of each column, complete rows or not.
    lo = np.array([s[c][present(s[c])].astype(float).min() for c in feats])
    hi = np.array([s[c][present(s[c])].astype(float).max() for c in feats])
    scaled = (x - lo) / np.where(hi - lo == 0, 1, hi - lo)
    assert_fixed_point(scaled, joined.loc[ok, "cluster_scaled"].astype(int).values, 3)
    rep = shoppers.shopper_kmeans_report(spark, data_dir).toPandas()
    ok = np.all([present(rep[c]) for c in feats], axis=0)
    assert_fixed_point(rep.loc[ok, feats].to_numpy(float), rep.loc[ok, "cluster"].astype(int).values, 3)


def _pearson(x, y):
    n = len(x)
    r = np.corrcoef(x, y)[0, 1]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    return n, r, t, float(t_two_sided_p(t, n - 2))


def test_housing_tests(spark, data_dir):
    e = extract(data_dir)
    both = e[present(e["calculatedfinishedsquarefeet"]) & present(e["logerror"])]
    n, r, t, p = _pearson(both["calculatedfinishedsquarefeet"].to_numpy(float), both["logerror"].to_numpy(float))
    got = housing.pearson_test(spark, data_dir).first()
    assert (got["n"], got["r"], got["t"], got["p"]) == (n, pytest.approx(r), pytest.approx(t), pytest.approx(p))
    counties = {row["fips"]: row for row in housing.county_pearson(spark, data_dir).collect()}
    for fips, g in both[present(both["fips"])].groupby("fips"):
        if len(g) >= 3:
            assert counties[fips]["r"] == pytest.approx(np.corrcoef(g["calculatedfinishedsquarefeet"], g["logerror"])[0, 1])
    z = e[present(e["logerror"])]
    m = z["logerror"].mean()
    zz = z[present(z["regionidzip"])].assign(zip=lambda d: np.trunc(d["regionidzip"]).astype("int64"))
    tt = {row["regionidzip"]: row for row in housing.zip_logerror_ttest(spark, data_dir).collect()}
    for zip_code, g in list(zz.groupby("zip"))[:50]:
        v = g["logerror"].to_numpy(float)
        if len(v) >= 2 and v.std(ddof=1) > 0:
            t = (v.mean() - m) / (v.std(ddof=1) / math.sqrt(len(v)))
            assert tt[zip_code]["t"] == pytest.approx(t)
            assert tt[zip_code]["p"] == pytest.approx(float(t_two_sided_p(t, len(v) - 1)), abs=1e-12)
    a = z[present(z["fips"])]
    groups = [g["logerror"].to_numpy(float) for _, g in a.groupby("fips")]
    k, nn = len(groups), sum(map(len, groups))
    grand = np.concatenate(groups).mean()
    f = (sum(len(g) * (g.mean() - grand) ** 2 for g in groups) / (k - 1)) / (sum(((g - g.mean()) ** 2).sum() for g in groups) / (nn - k))
    an = housing.county_logerror_anova(spark, data_dir).first()
    assert (an["k"], an["n"], an["f"]) == (k, nn, pytest.approx(f))
    assert an["p"] == pytest.approx(float(f_upper_p(f, k - 1, nn - k)), abs=1e-12)


def test_sparse_drops_follow_the_rule(spark, data_dir):
    p = table(data_dir, "SELECT * FROM properties")
    miss = p.isna()
    for c in p.columns:
        if p[c].dtype == float:
            miss[c] = p[c].isna()
    threshold = round(0.5 * len(p))
    kept = [c for c in p.columns if (~miss[c]).sum() >= threshold]
    assert housing.drop_sparse_columns(spark, data_dir).columns == kept
    t = round(0.5 * len(kept))
    assert housing.handle_missing_values(spark, data_dir).count() == int(((~miss[kept]).sum(axis=1) >= t).sum())


def test_cleaning_report_matches_pandas(spark, data_dir):
    e = table(data_dir, oracle_sql("single_unit_filter"))
    miss = e.isna()
    kept = [c for c in e.columns if (~miss[c]).sum() >= round(0.5 * len(e))]
    rows = e[(~miss[kept]).sum(axis=1) >= round(0.5 * len(kept))]
    got = housing.housing_cleaning_report(spark, data_dir).toPandas().set_index("column")
    assert list(got.index) == kept or sorted(got.index) == sorted(kept)
    for c in kept:
        assert got.loc[c, "count"] == rows[c].isna().sum()


def test_describe_and_summary(spark, data_dir):
    s = table(data_dir, "SELECT * FROM shoppers")
    desc = {r["column"]: r for r in shoppers.describe_all(spark, data_dir).collect()}
    for c in ("customer_id", "age", "annual_income", "spending_score"):
        v = s[c].dropna().astype(float)
        v = v[~np.isnan(v)]
        d = desc[c]
        assert d["count"] == len(v)
        assert d["mean"] == pytest.approx(v.mean()) and d["std"] == pytest.approx(v.std(ddof=1))
        assert (d["q25"], d["q50"], d["q75"]) == tuple(pytest.approx(q) for q in np.quantile(v, [0.25, 0.5, 0.75]))
    g = s["gender"].dropna()
    counts = g.value_counts()
    top = sorted(counts[counts == counts.max()].index)[0]
    assert (desc["gender"]["unique"], desc["gender"]["top"], desc["gender"]["freq"]) == (g.nunique(), top, counts.max())
    info = shoppers.summary_info(spark, data_dir).toPandas()
    assert list(info.sort_values("position")["column"]) == list(s.columns)
    assert set(info["n_rows"]) == {len(s)} and set(info["n_cols"]) == {5}


def test_outlier_report_and_summary(spark, data_dir):
    s = table(data_dir, "SELECT * FROM shoppers")
    rep = {r["column"]: r for r in shoppers.shopper_outlier_report(spark, data_dir).collect()}
    summ = {r["column"]: r for r in shoppers.outlier_summary(spark, data_dir).collect()}
    for c in ("customer_id", "age", "annual_income", "spending_score"):
        v = s[c].dropna().astype(float)
        v = v[~np.isnan(v)]
        q1, q3 = np.quantile(v, [0.25, 0.75])
        fence = q3 + 1.5 * (q3 - q1)
        above = v[v > fence]
        assert rep[c]["upper_bound"] == pytest.approx(fence) and rep[c]["n_outliers"] == len(above)
        excess = (v - fence)[v - fence > 0]
        assert summ[c + "_outliers"]["count"] == len(excess)
        if len(excess):
            assert summ[c + "_outliers"]["max"] == pytest.approx(excess.max())


def test_head_transposed_reads_back(spark, data_dir):
    head = housing.head(spark, data_dir).orderBy("position").collect()
    turned = {r["column"]: r for r in housing.head_transposed(spark, data_dir).collect()}
    for i, row in enumerate(head, start=1):
        for c, v in row.asDict().items():
            if c == "position":
                continue
            text = turned[c][f"r{i}"]
            if v is None:
                assert text is None
            elif isinstance(v, float):
                assert (math.isnan(v) and text == "NaN") or float(text) == v
            else:
                assert str(v) == text


def test_data_prep_features(spark, data_dir):
    out = housing.data_prep(spark, data_dir).toPandas()
    assert "unitcnt" not in out.columns and "heatingorsystemdesc" not in out.columns
    assert {"county_code_bin_Orange County", "county_code_bin_Ventura County"} <= set(out.columns)
    la = out["county_code_bin"] == "Los Angeles County"
    assert not out.loc[la, "county_code_bin_Orange County"].any()
    both = out["bedroomcnt"].notna() & out["bathroomcnt"].notna()
    assert np.allclose(out.loc[both, "total_rooms"], out.loc[both, "bedroomcnt"] + out.loc[both, "bathroomcnt"])
    small = (out["calculatedfinishedsquarefeet"] > 0) & (out["calculatedfinishedsquarefeet"] <= 1800)
    assert (out.loc[small, "home_sizes"] == "Small: 0 - 1799sqft").all()


def test_housing_query_rows(spark, data_dir):
    # The nine-table query before deduplication: every located record with every kept group.
    sql = oracle_sql("join_aggregated_facts")
    expected = table(
        data_dir,
        f"SELECT count(*) AS n FROM ({sql}) q WHERE latitude IS NOT NULL AND NOT isnan(latitude) "
        "AND longitude IS NOT NULL AND NOT isnan(longitude) AND transactiondate <= DATE '2017-12-31'",
    )["n"][0]
    from tabulon.sources.schemas import HOUSING_TABLES
    from tabulon.sources.tables import read_tables

    df = housing.housing_query(read_tables(spark, data_dir, *HOUSING_TABLES))
    assert df.count() == expected and len(df.columns) == 50


def test_modeling_splits_with_and_without_scaling(spark, data_dir):
    raw = shoppers.shoppers(spark, data_dir)
    n = raw.count()
    scaled = shoppers.modeling_splits(raw, scale=True)
    plain = shoppers.modeling_splits(raw, scale=False)
    assert tuple(d.count() for d in scaled) == split_sizes(n) == tuple(d.count() for d in plain)
    assert dict(plain[0].dtypes)["age"] == "int" and dict(scaled[0].dtypes)["age"] == "double"
