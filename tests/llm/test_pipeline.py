"""The pipeline's stages leave the input's own columns as they are."""

from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm.storage import table


def test_quality_stage_keeps_columns_named_like_its_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = table(spark, data_dir, "documents").withColumn("_quality", F.concat(F.lit("q"), "doc_id"))
    kept = corpus_pipeline.good_quality(spark, docs, data_dir)
    assert kept.columns == docs.columns
    rows = kept.select("doc_id", "_quality").collect()
    assert rows and all(r._quality == f"q{r.doc_id}" for r in rows)
