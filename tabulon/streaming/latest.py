"""Each parcel's latest transaction, maintained from a stream of predictions.

The stream is a Structured Streaming aggregation: per parcel, the minimum of an
ordering struct (dated first, latest date, smallest logerror with nulls last,
smallest id). ``min`` is idempotent and order-insensitive, so late rows never
displace a newer transaction, repeated rows change nothing, and replaying a
micro-batch after a failure gives the same state. The state lives in the
state store under the checkpoint folder, so a stopped job resumes where it
left off.

Every micro-batch emits the parcels whose row changed (update mode), and
``foreachBatch`` merges them into a table with one row per parcel. A replayed
micro-batch changes nothing, since the same minimum wins again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.sources.extract import materialised
from tabulon.sources.schemas import PREDICTIONS
from tabulon.streaming.upsert import BUCKET, merge_into_current, read_current

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _order_struct():
    d, v = F.col("transactiondate"), F.col("logerror")
    return F.struct(
        d.isNull().alias("_undated"),
        (-F.unix_date(d)).alias("_neg_day"),
        v.isNull().alias("_no_value"),
        v.alias("_value"),
        F.col("id").alias("id"),
        v.alias("logerror"),
        d.alias("transactiondate"),
    )


def latest_by_parcel(df: DataFrame) -> DataFrame:
    """Per parcel the best transaction as a struct column ``best`` (works on batch and streaming frames)."""
    return df.groupBy("parcelid").agg(F.min(_order_struct()).alias("best"))


def _flatten(best: DataFrame) -> DataFrame:
    return best.select("parcelid", "best.id", "best.logerror", "best.transactiondate")


def start_latest_transactions(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    buckets: int = 16,
) -> StreamingQuery:
    """Start (or resume) the stream over the Parquet files arriving in ``source_dir``.

    Runs until the files present now are processed (``availableNow``); call
    again later to pick up new files from the checkpoint.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = spark.readStream.schema(PREDICTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    updates = latest_by_parcel(stream)

    def best_per_parcel(rows: DataFrame) -> DataFrame:
        return rows.groupBy("parcelid", BUCKET).agg(F.min("best").alias("best"))

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        # Saved first, since the merge reads the batch twice and each reading would run the stateful step.
        merge_into_current(batch.sparkSession, table_dir, materialised(batch, "epoch"), None, buckets=buckets, keep=best_per_parcel)

    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per parcel (parcelid, id, logerror, transactiondate)."""
    return _flatten(read_current(spark, table_dir))


def latest_transactions_batch(predictions: DataFrame) -> DataFrame:
    """The same table computed in one batch job (what the stream converges to)."""
    return _flatten(latest_by_parcel(predictions))
