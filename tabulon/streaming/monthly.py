"""Log error month by month, kept up to date from a stream of transactions.

The stream remembers every id in its state, so a copy counts once however late it arrives, and adds each new transaction to the
month of its date. There is no watermark: late rows still correct their month. After each micro-batch the months that
changed are merged into a table with one row per month; a month's newest row is the one that counts most transactions, so a
micro-batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.sources.extract import materialised
from tabulon.sources.schemas import PREDICTIONS
from tabulon.streaming.latest import ROCKSDB
from tabulon.streaming.upsert import merge_into_current, read_current

#: Sums of decimals are the same in every order of arrival.
EXACT = "decimal(28,12)"


def monthly_logerror(transactions: DataFrame) -> DataFrame:
    """(month, n, total, total_abs) over the distinct ids with a date and a finite logerror; for tables and streams."""
    value = F.col("logerror").try_cast(EXACT)
    counted = transactions.select("id", F.trunc("transactiondate", "month").alias("month"), value.alias("value")).dropna(subset=["month", "value"])
    return counted.dropDuplicates(["id"]).groupBy("month").agg(F.count("*").alias("n"), F.sum("value").alias("total"), F.sum(F.abs("value")).alias("total_abs"))


def start_monthly_logerror(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start or resume the stream over the Parquet files in ``source_dir``; it ends when those present now are counted."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    stream = spark.readStream.schema(PREDICTIONS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_into_current(batch.sparkSession, table_dir, materialised(batch, "months"), None, key="month", order_col="n", buckets=1)

    changes = monthly_logerror(stream).writeStream.outputMode("update").foreachBatch(merge)
    return changes.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def with_means(months: DataFrame) -> DataFrame:
    """(month, n, mean_logerror, mean_abs_logerror) from the sums of each month."""
    mean = lambda total: F.col(total).cast("double") / F.col("n")
    return months.select("month", "n", mean("total").alias("mean_logerror"), mean("total_abs").alias("mean_abs_logerror"))


def read_monthly_logerror(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it is after the last micro-batch."""
    return with_means(read_current(spark, table_dir))
