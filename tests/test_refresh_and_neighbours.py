"""Tables kept up to date batch by batch, and nearest neighbours, against plain recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import neighbours
from tabulon.plans import homes, housing
from tabulon.session import fresh_shared_path
from tabulon.sources.extract import materialised
from tabulon.sources.schemas import LOOKUPS
from tabulon.sources.tables import read_table, read_tables
from tabulon.streaming import extract_refresh, monthly

SCALES = ["sf0.001", "odd"]


def nearest_by_hand(rows, k):
    """key -> mean value of the k nearest others that have a value."""
    known = [r for r in rows if None not in r]
    out = {}
    for key, x, y, _ in rows:
        others = [] if x is None or y is None else sorted(((x - a) ** 2 + (y - b) ** 2, other, v) for other, a, b, v in known if other != key)
        out[key] = np.mean([v for *_, v in others[:k]]) if others else None
    return out


def same_means(df, rows, k):
    got = {r.key: r["mean"] for r in neighbours.nearest_means(df, k).collect()}
    want = nearest_by_hand(rows, k)
    assert got.keys() == want.keys()
    assert all((got[key] is None) == (want[key] is None) and (want[key] is None or got[key] == pytest.approx(want[key], abs=1e-12)) for key in want)


def test_nearest_means(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED", 4)
    random = np.random.default_rng(3)
    crowd, sparse = random.integers(0, 40, (150, 2)), random.integers(-100_000, 100_000, (40, 2))
    places = [*crowd.tolist(), *sparse.tolist(), *[[7, 7]] * 20, [None, 3], [3, None], [None, None]]
    schema = "key long, x double, y double, value double"
    rows = [(i, *(None if c is None else float(c) for c in p), None if i % 7 == 0 else float(random.normal())) for i, p in enumerate(places)]
    same_means(spark.createDataFrame(rows, schema), rows, 5)
    for few in ([], rows[:1], rows[1:4], [(1, 0.0, 0.0, None), (2, 0.0, 0.0, None)]):
        same_means(spark.createDataFrame(few, schema), few, 5)


def test_pairs_of_points_are_not_joined_or_sorted(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append((name, df._jdf.queryExecution().optimizedPlan().toString()))
        return materialised(df, name)

    monkeypatch.setattr(neighbours, "materialised", noted)
    rows = [(i, float(i % 20), float(i // 20), float(i)) for i in range(400)]
    same_means(spark.createDataFrame(rows, "key long, x double, y double, value double"), rows, 5)
    first = next(plan for name, plan in plans if name == "neighbours")
    assert "Join" not in first and "Window" not in first


@pytest.mark.parametrize("scale", SCALES)
def test_neighbour_logerror(spark, data_root, scale):
    got = {r.parcelid: r for r in homes.neighbour_logerror(spark, f"{data_root}/{scale}").collect()}
    units = housing.single_unit_filter(spark, f"{data_root}/{scale}").collect()
    value = lambda v: None if v is None or np.isnan(v) else v
    want = nearest_by_hand([(r.parcelid, 83 * r.longitude, 100 * r.latitude, value(r.logerror)) for r in units], 5)
    assert len(got) == len(units) and got.keys() == want.keys()
    assert all(got[key].neighbour_logerror == pytest.approx(want[key], abs=1e-12) for key in want)


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_logerror_stream(spark, data_root, scale):
    rows, folder = read_table(spark, f"{data_root}/{scale}", "predictions"), fresh_shared_path(spark, "monthly-test")
    for i, part in enumerate((rows.where("id % 3 = 0"), rows.where("id is null or id % 3 <> 0"), rows)):
        part.write.parquet(f"{folder}/source/part={i}")
        monthly.start_monthly_logerror(spark, f"{folder}/source/*", f"{folder}/table", f"{folder}/checkpoint", 64).awaitTermination()
    got = monthly.read_monthly_logerror(spark, f"{folder}/table").toPandas().sort_values("month")
    want = rows.toPandas().dropna(subset=["transactiondate", "logerror"]).drop_duplicates("id")
    want = want.assign(distance=want.logerror.abs()).groupby(want.transactiondate.map(lambda d: d.replace(day=1)))
    assert got.month.tolist() == sorted(want.groups)
    assert got.n.tolist() == want.logerror.count().tolist()
    assert got.mean_logerror.to_numpy() == pytest.approx(want.logerror.mean().to_numpy(), abs=1e-12)
    assert got.mean_abs_logerror.to_numpy() == pytest.approx(want.distance.mean().to_numpy(), abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_refreshed_extract(spark, data_root, scale):
    tables, folder = read_tables(spark, f"{data_root}/{scale}", *housing.HOUSING_TABLES), fresh_shared_path(spark, "refresh-test")
    lookups = {name: tables[name] for name, _, _ in LOOKUPS}
    sold, listed = tables["predictions"], tables["properties"]
    same = lambda want: sorted(map(repr, extract_refresh.read_extract(spark, folder).collect())) == sorted(map(repr, want.collect()))

    early = F.coalesce(F.col("transactiondate") < "2017-01-01", F.lit(False))
    extract_refresh.add_transactions(spark, folder, sold.where(early), 4)
    extract_refresh.refresh_extract(spark, folder, lookups)
    assert extract_refresh.read_extract(spark, folder).isEmpty()
    extract_refresh.add_properties(spark, folder, listed, 4)
    assert extract_refresh.refresh_extract(spark, folder, lookups) == 4
    assert same(housing.latest_enriched(tables | {"predictions": sold.where(early)}))

    # What was taken in before a stop waits for the next refresh.
    extract_refresh.add_transactions(spark, folder, sold.where(~early), 4)
    assert same(housing.latest_enriched(tables | {"predictions": sold.where(early)}))
    extract_refresh.refresh_extract(spark, folder, lookups)
    assert same(housing.latest_enriched(tables))
    assert extract_refresh.refresh_extract(spark, folder, lookups) == 0


def test_refresh_takes_homes_out(spark, data_root):
    tables, folder = read_tables(spark, f"{data_root}/sf0.001", *housing.HOUSING_TABLES), fresh_shared_path(spark, "refresh-out-test")
    lookups = {name: tables[name] for name, _, _ in LOOKUPS}
    home = housing.latest_enriched(tables).orderBy("parcelid").first()
    sale = lambda day, error: spark.sql(f"select 1L id, {home.parcelid}L parcelid, {error}D logerror, date'{day}' transactiondate")
    extract_refresh.add_properties(spark, folder, tables["properties"].where(F.col("parcelid") == home.parcelid), 4)
    seen = []
    for day, error in (("2017-02-01", 0.5), ("2017-01-01", 0.25), ("2018-02-01", 0.5), ("2018-03-01", 0.25)):
        extract_refresh.add_transactions(spark, folder, sale(day, error), 4)
        extract_refresh.refresh_extract(spark, folder, lookups)
        seen.append([r.logerror for r in extract_refresh.read_extract(spark, folder).collect()])
    assert seen == [[0.5], [0.5], [0.25], []]
