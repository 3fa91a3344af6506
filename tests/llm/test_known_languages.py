"""Texts in no known language are told from those in a known one."""

import os

import numpy as np

from touchline.llm import language_id


def test_gibberish_goes_and_texts_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    random = np.random.default_rng(1)
    word = lambda: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(2, 9)))
    gibberish = [(-1 - i, " ".join(word() for _ in range(100)), None, "made up", 0) for i in range(50)]
    kept = language_id.with_known_language(docs.unionByName(spark.createDataFrame(gibberish, docs.schema)))
    assert kept.where("doc_id < 0").count() == 0
    lettered = docs.where("text rlike '[A-Za-z]'")
    assert kept.where("doc_id >= 0").count() == lettered.count()
    assert kept.columns == docs.columns


def test_one_language_is_no_choice(spark):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(["some words", "qxz wvk", "", None, "12 !"])], "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.with_known_language(docs).collect()} == {0, 1}
    assert language_id.with_known_language(docs.limit(0)).collect() == []
