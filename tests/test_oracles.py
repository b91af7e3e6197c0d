"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from tabulon.plans.catalog import JOBS
from tabulon.plans.oracles import oracle_names, oracle_sql
from tests.compare import assert_same_rows, duckdb_rows

LIBRARY_ORACLES = [n for n in oracle_names() if n in JOBS]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY_ORACLES)
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, data_dir)
    cols, expected = duckdb_rows(data_dir, oracle_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
