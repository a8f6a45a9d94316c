"""The stages one after the other over small tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= rows
        rows = docs.count()
    assert corpus_pipeline.tokenize(spark, docs, odd_dir).count() == rows


def test_stages_take_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
