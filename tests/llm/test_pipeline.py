import os

import corpus_pipeline


def test_pipeline_keeps_one_text_of_each_group(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "n_tokens", "token_ids"} <= set(result.columns)
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.where("size(token_ids) <> n_tokens").count() == 0
