"""Physical-plan checks: no row-at-a-time Python UDFs, broadcast lookups, pushed filters, pruned scans."""

import re

import pytest

from tabulon.plans import housing, shoppers, transactions
from tabulon.sources.schemas import HOUSING_TABLES
from tabulon.sources.tables import read_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_acquisition_plan(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(housing.latest_enriched(read_tables(spark, data_dir, *HOUSING_TABLES)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The seven lookups are broadcast left joins.
    assert len(re.findall(r"BroadcastHashJoin .*LeftOuter", plan)) == 7
    # The location filter and the cut-off reach the Parquet scans.
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(latitude\)", plan)
    # The transaction scan reads only the three columns it needs.
    assert "ReadSchema: struct<parcelid:bigint,logerror:double,transactiondate:date>" in plan
    # Per-parcel reductions are combined before the shuffle.
    assert "partial_min" in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "job",
    [
        housing.join_aggregated_facts,
        housing.join_lookups,
        housing.select_columns,
        housing.filter_null_tolerant,
        housing.missing_per_row,
        housing.attach_columns,
        transactions.filter_required_cutoff,
        transactions.dedup_by_key,
        transactions.group_max,
        shoppers.binary_flag,
        shoppers.melt,
    ],
)
def test_no_row_at_a_time_udfs(spark, data_dir, job):
    plan = physical(job(spark, data_dir))
    assert "BatchEvalPython" not in plan


def test_projection_pruning(spark, data_dir):
    plan = physical(housing.select_columns(spark, data_dir))
    m = re.search(r"FileScan parquet \[([^\]]*)\]", plan)
    assert m and len(m.group(1).split(",")) == 6


def test_cutoff_filter_pushed(spark, data_dir):
    plan = physical(transactions.filter_required_cutoff(spark, data_dir))
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(transactiondate,2017-12-31\)", plan)
