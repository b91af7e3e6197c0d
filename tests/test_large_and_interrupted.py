"""Positions on larger tables, interrupted merges, slow k-means, changed inputs, database dialects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import kmeans, relational, stats
from tabulon.session import fresh_shared_path
from tabulon.sources.extract import files_state
from tabulon.streaming import upsert


def test_positions_of_a_large_table_in_several_files(spark):
    path = fresh_shared_path(spark, "many-rows")
    spark.range(600_000).select("id", F.expr("id * 7919 % 100003").alias("v"), F.uuid().alias("filler")).repartition(16).write.parquet(path)
    out = relational.sort_rows(spark.read.parquet(path), "v", tiebreak="id")
    saved = fresh_shared_path(spark, "sorted")
    out.write.parquet(saved)
    rows = spark.read.parquet(saved).select("position", "v", "id").toPandas().sort_values("position")
    assert rows["position"].tolist() == list(range(1, 600_001))
    assert np.array_equal(np.lexsort((rows["id"], -rows["v"])), np.arange(600_000))


def test_a_stopped_merge_changes_nothing_and_can_be_retried(spark, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "parcelid long, id long, v string")
    first, second, third = rows((1, 1, "a"), (2, 2, "a")), rows((1, 5, "b"), (3, 6, "b")), rows((2, 7, "c"))
    table, clean = fresh_shared_path(spark, "stopped"), fresh_shared_path(spark, "clean")
    upsert.merge_into_current(spark, table, third, "third", buckets=4)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(upsert, "_publish", stop)
        with pytest.raises(RuntimeError):
            upsert.merge_into_current(spark, table, first, "first", buckets=4)
    assert upsert.read_current(spark, table).count() == 1
    assert upsert.merge_into_current(spark, table, second, "second")
    assert upsert.merge_into_current(spark, table, first, "first")
    assert not upsert.merge_into_current(spark, table, first, "first")
    for name, batch in (("first", first), ("second", second), ("third", third)):
        upsert.merge_into_current(spark, clean, batch, name, buckets=4)
    got, want = (sorted(map(tuple, upsert.read_current(spark, t).collect())) for t in (table, clean))
    assert got == want == [(1, 5, "b"), (2, 7, "c"), (3, 6, "b")]


def test_a_large_bucket_is_written_by_several_tasks(spark):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    before = {name: spark.conf.get(name) for name in settings}
    table = fresh_shared_path(spark, "large-bucket")
    rows = spark.range(50_000).select(F.col("id").alias("parcelid"), "id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        upsert.merge_into_current(spark, table, rows, "first", buckets=1)
        upsert.rebuild_from_current(spark, f"{table}/built", {"rows": (table, rows.schema)}, lambda changed: changed["rows"].repartition(8), "parcelid")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for written in (table, f"{table}/built"):
        current = upsert.read_current(spark, written)
        assert len(current.inputFiles()) > 1
        assert current.count() == current.select("parcelid").distinct().count() == 50_000


def test_iterations_go_on_to_the_fixed_point(spark):
    # The second centre starts far off and moves over by a few points in each pass.
    df = spark.range(4000).select(F.pow(F.col("id") / 4000, 3).alias("x"))
    few = kmeans.lloyd_from_centres(df, ["x"], [[0.0], [0.0001]], max_iter=3)
    model = kmeans.fit_kmeans(df, ["x"], 7, n_init=2)
    again = kmeans.lloyd_from_centres(df, ["x"], model.centres)
    assert not few.converged and model.converged
    assert np.allclose(again.centres, model.centres, atol=1e-9) and again.counts == model.counts


def test_groups_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, None), (2, None, 1.0), (None, 1.0, 1.0)], "g int, x double, y double")
    assert {(r.g, r.n) for r in stats.group_ttest(df, "x", "g", "g").collect()} == {(1, 2), (2, 0)}
    assert {(r.g, r.n) for r in stats.pearson_test(df, "x", "y", ["g"]).collect()} == {(1, 1), (2, 0)}


def test_changed_files_change_the_state(spark):
    path = fresh_shared_path(spark, "source")
    spark.range(3).write.parquet(path)
    before = files_state(spark, path)
    assert before == files_state(spark, path)
    spark.range(1).write.mode("append").parquet(path)
    assert before != files_state(spark, path)
