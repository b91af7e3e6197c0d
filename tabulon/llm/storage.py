"""Reading input tables and saving intermediate ones in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulon.session import fresh_shared_path, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; also makes this package importable on executors."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    This cuts the lineage: a lost executor costs one reread, never a recomputation
    of the steps before, and values that depend on task numbers stay as they were.
    """
    spark = df.sparkSession
    path = fresh_shared_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Holds a session setting at ``value`` for the jobs run inside the block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def per_group(function: Callable[..., pa.Table], **fixed) -> Callable[[pa.Table], pa.Table]:
    """``function`` with fixed arguments, in the annotated form that ``applyInArrow`` recognises."""

    def run(rows: pa.Table) -> pa.Table:
        return function(rows, **fixed)

    return run
