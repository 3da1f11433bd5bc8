"""All stages of the corpus pipeline on a small table."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    root = data_dir("sf0.001")
    docs = raw = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == raw.columns
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() > 0.5 * raw.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
