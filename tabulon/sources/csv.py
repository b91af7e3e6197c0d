"""CSV extracts: headed folders that round-trip text, nulls, NaN and doubles exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabulon.sources.extract import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder: a header row per file, no index column.

    Text is written untrimmed with quotes escaped by doubling, NULL as an empty
    field and an empty string as ``""``, so it reads back unchanged.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder, with a declared schema or inferring column types.

    Inference costs an extra pass over the files; prefer a schema for large extracts.
    With ``multi_line`` a value may span lines, but each file is read by one task; switch it
    off for large files whose values hold no line breaks, so that they are split among tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS | {"multiLine": str(multi_line).lower()})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
