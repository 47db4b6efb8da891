"""The corpus pipeline on the smallest table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.select("doc_id").distinct().count() <= docs.count()
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.where("n_tokens = 0").count() == 0 and tokens.count() >= kept.select("doc_id").distinct().count()
