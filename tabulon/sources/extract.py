"""Reusable extracts: write once with a completion marker, then read.

A finished Spark write leaves a ``_SUCCESS`` marker in its folder. A folder
without the marker (a job that died mid-write) counts as absent and is rebuilt;
a complete folder is read back instead of recomputing the plan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabulon.session import fresh_shared_path

MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its completion marker is present)."""
    return path_exists(spark, f"{path.rstrip('/')}/{MARKER}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (for folders written by several jobs)."""
    p, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{MARKER}")
    fs.create(p, True).close()


def cached_extract(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    schema: T.StructType | None = None,
    fresh: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Return the extract at ``path``, building and saving it first when needed.

    The extract is rebuilt when ``fresh`` is set or the folder lacks its
    completion marker. Fresh and cached calls return the same rows and schema:
    both read the saved folder back (with ``schema`` when given).
    """
    if fresh or not is_complete(spark, path):
        writer = build().write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        writer.save(path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.load(path)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back, so that later steps see one and the same result."""
    path = fresh_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_state(spark: SparkSession, *paths: str) -> list[str]:
    """Name, size and modification time of every file below ``paths``: changes when the data do."""
    found = []
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(found)


def input_digest(*parts: str) -> str:
    """Short stable digest naming an extract after its inputs."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


# CSV options that round-trip text exactly: no trimming, quotes escaped by doubling,
# values spanning lines allowed, null as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# On read, an unquoted empty field becomes the null sentinel (then NULL) while a
# quoted empty field stays an empty string; with nullValue "" both would be NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}
