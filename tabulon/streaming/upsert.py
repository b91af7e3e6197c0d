"""A current table keyed by parcel, merged batch by batch (one row per key stays).

The table lies in hash buckets of the key. Merging a batch writes the buckets
that the batch touches to a new folder, and then a new version file that says
where each bucket is. A reader or writer takes the newest version file, so a
table is always whole: a merge that stops before its version file is in place
has changed nothing, and a retry starts from the table as it is then.

Keeping one row per key does not depend on order, so loading batches in any
order, in any number, or loading one twice gives the same table. One process
writes to a table at a time. Folders of older versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.operators.aggregates import first_by_order
from tabulon.sources.extract import _hadoop_path, path_exists

BUCKET = "_bucket"


def newest_row(key: str, order_col: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row with the largest ``order_col`` of each key."""

    def keep(df: DataFrame) -> DataFrame:
        return first_by_order(df, key, [-F.col(order_col)], [c for c in df.columns if c != key]).select(*df.columns)

    return keep


def merge_into_current(
    spark: SparkSession,
    table_dir: str,
    batch: DataFrame,
    batch_id: str | None,
    key: str = "parcelid",
    order_col: str = "id",
    buckets: int = 64,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Merge ``batch`` into the table at ``table_dir``; returns False when the batch was already applied.

    ``keep`` reduces rows to one per key (by default the largest ``order_col``). ``buckets`` holds for a new table;
    batches without an id are not recorded.
    """
    version, state = _newest_version(spark, table_dir)
    if batch_id in state["batches"]:
        return False
    state["buckets"] = state["buckets"] or buckets
    keyed = batch.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(state["buckets"])).cast("int"))
    touched = [r[BUCKET] for r in keyed.select(BUCKET).distinct().collect()]
    present = [state["folders"][str(b)] for b in touched if str(b) in state["folders"]]
    merged = keyed
    if present:
        current = spark.read.schema(batch.schema).parquet(*present)
        merged = keyed.unionByName(current.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(state["buckets"])).cast("int")))
    folder = f"{table_dir}/data/{uuid.uuid4().hex}"
    rows = (keep or newest_row(key, order_col))(merged)
    _write_buckets(rows, folder)
    state["folders"] |= {str(b): f"{folder}/{BUCKET}={b}" for b in touched}
    state["batches"] += [batch_id] if batch_id else []
    _publish(spark, table_dir, version + 1, state)
    return True


def rebuild_from_current(
    spark: SparkSession,
    table_dir: str,
    sources: dict[str, tuple[str, T.StructType]],
    build: Callable[[dict[str, DataFrame]], DataFrame],
    key: str,
) -> int:
    """Bring a table that is built from current tables up to date; returns the number of buckets rebuilt.

    ``sources`` gives each current table's folder and schema; all have the same key and number of buckets. ``build`` makes the rows from
    the sources' rows in the buckets that have changed. Each version notes the folders it was built from, which tells what is behind.
    """
    version, state = _newest_version(spark, table_dir)
    states = {name: _newest_version(spark, folder)[1] for name, (folder, _) in sources.items()}
    counts = {s["buckets"] for s in states.values() if s["buckets"]}
    if len(counts) > 1:
        raise ValueError(f"the sources of {table_dir} differ in their number of buckets: {sorted(counts)}")
    built_from = {b: [s["folders"].get(b) for s in states.values()] for s in states.values() for b in s["folders"]}
    behind = sorted(b for b, folders in built_from.items() if state.get("built_from", {}).get(b) != folders)
    if not behind:
        return 0
    changed = {}
    for name, (_, schema) in sources.items():
        folders = [states[name]["folders"][b] for b in behind if b in states[name]["folders"]]
        changed[name] = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    rows = build(changed).withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(counts.pop())).cast("int"))
    folder = f"{table_dir}/data/{uuid.uuid4().hex}"
    _write_buckets(rows, folder)
    for b in behind:
        state["folders"].pop(b, None)
        if path_exists(spark, f"{folder}/{BUCKET}={b}"):
            state["folders"][b] = f"{folder}/{BUCKET}={b}"
    _publish(spark, table_dir, version + 1, state | {"built_from": built_from})
    return len(behind)


def _write_buckets(rows: DataFrame, folder: str) -> None:
    """Writes each bucket to a folder of its own; a large bucket is shared out among several tasks, which write a file each."""
    rows.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(folder)


def _newest_version(spark: SparkSession, table_dir: str) -> tuple[int, dict]:
    versions = f"{table_dir}/versions"
    if not path_exists(spark, versions):
        return 0, {"buckets": 0, "folders": {}, "batches": []}
    p, fs = _hadoop_path(spark, versions)
    names = [f.getPath().getName() for f in fs.listStatus(p)]
    newest = max((n for n in names if n.endswith(".json")), default=None)
    if newest is None:
        return 0, {"buckets": 0, "folders": {}, "batches": []}
    return int(newest.removesuffix(".json")), json.loads(spark.read.text(f"{versions}/{newest}", wholetext=True).first()[0])


def _publish(spark: SparkSession, table_dir: str, version: int, state: dict) -> None:
    """Puts the version file in place by one rename, which either happens or does not."""
    draft, fs = _hadoop_path(spark, f"{table_dir}/versions/draft-{uuid.uuid4().hex}")
    final, _ = _hadoop_path(spark, f"{table_dir}/versions/{version:010d}.json")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {version} of {table_dir} could not be published; another process may have written to it")


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The current table (columns in ``schema`` order when given)."""
    _, state = _newest_version(spark, table_dir)
    if schema is not None and not state["folders"]:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*state["folders"].values())
