"""Round trips of the CSV and extract sources, the keyed upsert and the streaming table."""

import datetime as dt
import math
import uuid

from pyspark.sql import functions as F

from tabulon.session import fresh_shared_path
from tabulon.sources.csv import read_csv, write_csv
from tabulon.sources.extract import cached_extract, is_complete
from tabulon.streaming.latest import latest_transactions_batch, read_latest_table, start_latest_transactions
from tabulon.streaming.upsert import merge_into_current, read_current

# Made-up text values that stress CSV quoting and trimming.
ODD_TEXT = ["plain", "with, comma", 'with "quotes"', "line\nbreak", "  padded  ", "", None, "non-ASCII é– x", "x" * 900]


def _same(a, b):
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    return sorted(map(norm, a), key=repr) == sorted(map(norm, b), key=repr)


def test_csv_round_trip_is_exact(spark):
    rows = [(10**10 + i, t, float(i) / 3 if i % 3 else float("nan"), None if i % 4 == 0 else i) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id long, s string, x double, n int")
    path = fresh_shared_path(spark, "test-csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert _same(back.collect(), df.collect())
    inferred = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["bigint", "string", "double", "int"]


def test_csv_without_line_breaks_is_split_among_tasks(spark):
    path = fresh_shared_path(spark, "test-csv-split")
    df = spark.range(200_000).withColumn("s", F.lit("with, comma"))
    write_csv(df.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        split = read_csv(spark, path, df.schema, multi_line=False)
        assert split.rdd.getNumPartitions() > read_csv(spark, path, df.schema).rdd.getNumPartitions() == 1
        assert split.agg(F.count_distinct("id"), F.sum("id")).first() == (200_000, sum(range(200_000)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_extract_cache_reuses_and_rebuilds(spark):
    path = fresh_shared_path(spark, "test-extract")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("v", F.col("id") * 2)

    first = cached_extract(spark, path, build)
    assert is_complete(spark, path) and sorted(r["v"] for r in first.collect()) == [0, 2, 4, 6, 8]
    cached_extract(spark, path, build).count()
    assert len(calls) == 1
    cached_extract(spark, path, build, fresh=True).count()
    assert len(calls) == 2
    # A folder without its completion marker counts as absent.
    other = fresh_shared_path(spark, "test-extract-partial")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(other)
    assert not is_complete(spark, other)
    assert cached_extract(spark, other, build).count() == 5 and len(calls) == 3


def test_upsert_is_order_insensitive_and_idempotent(spark):
    rows = [(i, i % 7, f"v{i}") for i in range(60)] + [(59, 59 % 7, "v59")]
    df = spark.createDataFrame(rows, "id long, parcelid long, s string")
    batches = [df.where((F.col("id") >= lo) & (F.col("id") < lo + 20)) for lo in (0, 20, 40)]
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 1]):
        table = fresh_shared_path(spark, "test-upsert")
        for n, i in enumerate(order):
            merge_into_current(spark, table, batches[i], f"{n}-{i}", buckets=4)
        assert not merge_into_current(spark, table, batches[order[0]], f"0-{order[0]}", buckets=4)
        results.append(sorted(tuple(r) for r in read_current(spark, table).select("id", "parcelid", "s").collect()))
    expected = sorted((max(i for i in range(60) if i % 7 == p), p, f"v{max(i for i in range(60) if i % 7 == p)}") for p in range(7))
    assert results[0] == results[1] == expected


def test_stream_survives_restart_and_late_rows(spark):
    root = fresh_shared_path(spark, f"test-stream-{uuid.uuid4().hex[:6]}")
    schema = "id long, parcelid long, logerror double, transactiondate date"
    d = dt.date
    early = [(1, 1, 0.5, d(2017, 5, 1)), (2, 2, None, None), (3, 1, 0.2, d(2017, 5, 1))]
    late = [(4, 1, 0.1, d(2016, 1, 1)), (5, 2, 0.3, None), (6, 3, 0.0, d(2018, 1, 1))]
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(f"{root}/src/b=0")
    start_latest_transactions(spark, f"{root}/src/*", f"{root}/t", f"{root}/cp").awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{root}/src/b=1")
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(f"{root}/src/b=2")
    start_latest_transactions(spark, f"{root}/src/*", f"{root}/t", f"{root}/cp").awaitTermination()
    got = sorted(tuple(r) for r in read_latest_table(spark, f"{root}/t").collect())
    batch = sorted(tuple(r) for r in latest_transactions_batch(spark.createDataFrame(early + late, schema)).collect())
    assert got == batch
    assert dict((r[0], r[1]) for r in got) == {1: 3, 2: 5, 3: 6}
