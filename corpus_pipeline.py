"""From raw documents to token ids for training, in four stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps. ``run`` writes every stage's
result to the shared folder and reads it back for the next one, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import mixing, near_duplicates, pieces, quality
from tabulon.llm.storage import saved, table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fitted(docs, table(spark, data_dir, "labels"))
    # Columns that are named like the scores wait under other names.
    own = {c: f"{c} of the input" for c in docs.columns if c in quality.SCORES}
    kept = quality.scored(docs.withColumnsRenamed(own), model).where(F.col("_quality") >= quality.KEEP_FROM)
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal or nearly equal texts."""
    return near_duplicates.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return mixing.mixed_copies(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    model = pieces.PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    return pieces.encoded(docs, model)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", without_copies),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), f"stage-{i + 1}")
    return docs
