"""The housing extract, kept up to date while property records and transactions arrive in batches.

Two tables hold what can still matter of all that has arrived: each parcel's newest located record, and the latest date of each of
its (parcel, logerror) groups. Both lie in buckets of the parcel. A refresh rebuilds the extract's buckets whose records
or groups have changed since they were built, from those buckets alone, and publishes them all at once.

Taking in a batch twice changes nothing, and batches may come in any order. A refresh that is stopped leaves the
extract as it was; the next one sees which buckets are behind, also those of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabulon.operators.aggregates import group_max
from tabulon.plans.housing import EXTRACT_SCHEMA, latest_enriched, located_properties
from tabulon.sources.schemas import PREDICTIONS, PROPERTIES
from tabulon.streaming.upsert import BUCKET, merge_into_current, read_current, rebuild_from_current

GROUPS = T.StructType([PREDICTIONS[c] for c in ("parcelid", "logerror", "transactiondate")])


def add_properties(spark: SparkSession, table_dir: str, batch: DataFrame, buckets: int = 64) -> None:
    """Take in property records; those without a location never replace one that has it."""
    merge_into_current(spark, f"{table_dir}/records", located_properties(batch).select(*PROPERTIES.fieldNames()), None, buckets=buckets)


def add_transactions(spark: SparkSession, table_dir: str, batch: DataFrame, buckets: int = 64) -> None:
    """Take in transactions; they may come before their parcel's property record."""

    def latest_dates(rows: DataFrame) -> DataFrame:
        return group_max(rows, ["parcelid", "logerror", BUCKET], "transactiondate")

    merge_into_current(spark, f"{table_dir}/groups", batch.select(*GROUPS.fieldNames()), None, buckets=buckets, keep=latest_dates)


def refresh_extract(spark: SparkSession, table_dir: str, lookups: dict[str, DataFrame]) -> int:
    """Bring the extract up to date with all that was taken in; gives the number of buckets rebuilt."""
    sources = {"properties": (f"{table_dir}/records", PROPERTIES), "predictions": (f"{table_dir}/groups", GROUPS)}
    return rebuild_from_current(spark, f"{table_dir}/extract", sources, lambda changed: latest_enriched(changed | lookups), "parcelid")


def read_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """The extract as of the last finished refresh."""
    return read_current(spark, f"{table_dir}/extract", EXTRACT_SCHEMA)
