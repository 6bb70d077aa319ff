"""The corpus pipeline keeps whole, clean documents from stage to stage."""

import os

import corpus_pipeline


def test_stages_hand_on_whole_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).cache()
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
