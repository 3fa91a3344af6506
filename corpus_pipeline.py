"""Preparing a corpus for training: from raw documents to a mix of token ids.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps, with the
columns of the documents; the last returns tokens. ``folder`` holds tables
other than the documents, such as quality labels.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import byte_pairs, exact_copies, language_id, near_copies, source_mix
from touchline.llm.tables import read_table, shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts linked by shared wording."""
    return near_copies.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated or thinned out to their target share of the words."""
    return source_mix.mixed_corpus(docs, read_table(spark, folder, "labels"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text."""
    return byte_pairs.encode_texts(docs, with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``, each written to the shared checkpoint folder and read again."""
    docs, target = read_table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
