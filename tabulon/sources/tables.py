"""Parquet table access with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Tables without a declared schema fall back to the Parquet footer schema.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
