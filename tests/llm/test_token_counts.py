"""Token counts after edits against counting the edited text from scratch; all texts and edits are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import byte_pairs, token_counts

PARTS = ["a", "the ", " ", "  ", "\n", "it's", "'", "re", "12", "?!", "é", "中", "<|endo", "ftext|>", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def plain():
    """Counts tokens of a whole text by the vocabulary's own tokenizer."""
    tokenizers = pytest.importorskip("tokenizers")
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    return lambda text: len(coder.encode(text, add_special_tokens=False).ids)


def some(draw, most):
    return "".join(draw.choice(PARTS, draw.integers(0, most)))


def random_edit(draw, text):
    return int(draw.integers(-2, len(text) + 3)), int(draw.integers(0, 40 if draw.random() < 0.9 else 4000)), some(draw, 5 if draw.random() < 0.9 else 700)


def edited(text, start, length, new):
    start = min(max(0, start), len(text))
    return text[:start] + new + text[start + length:]


def test_tree_follows_edits(plain):
    coder, draw = byte_pairs.loaded(byte_pairs.vocabulary_path()), np.random.default_rng(2)
    for _ in range(300):
        text = some(draw, 1000)
        counted = token_counts.CountedText.of(coder, text)
        for _ in range(5):
            edit = random_edit(draw, text)
            text = edited(text, *edit)
            counted.replace(*edit)
            assert (counted.tokens, counted.characters) == (plain(text), len(text)), edit
        assert "".join(w for words, _ in counted.leaves for w in words) == text


def test_stored_trees_take_later_edits(spark, scratch, plain):
    draw = np.random.default_rng(3)
    texts = dict(enumerate(["", "one", *(some(draw, 2000) for _ in range(60)), "word " * 60_000]))
    docs = spark.createDataFrame([*texts.items(), (-1, None)], "doc_id long, text string").withColumn("tree", F.lit("clash"))
    token_counts.count_texts(docs.repartition(3)).write.parquet(f"{scratch}/0")
    for turn in range(3):
        stored = spark.read.parquet(f"{scratch}/{turn}")
        assert {r.doc_id: (r.n_tokens, r.n_chars) for r in stored.collect()} == {-1: (0, 0)} | {i: (plain(t), len(t)) for i, t in texts.items()}
        edits = {i: [random_edit(draw, t)] for i, t in texts.items() if i % 3 != turn}   # the others have no edits
        edits[len(texts) - 1] = [(150_000, 3, "x y")]
        for i, ((start, length, new),) in edits.items():
            texts[i] = edited(texts[i], start, length, new)
        given = spark.createDataFrame([*edits.items(), (-1, [None, (None, None, None)])], f"doc_id long, edits {token_counts.EDITS}")
        token_counts.edit_texts(stored.join(given, "doc_id", "left")).write.parquet(f"{scratch}/{turn + 1}")
        after = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/{turn + 1}").drop("tree").collect()}
        assert 0 < after[len(texts) - 1].encoded_chars < 200   # of 300,000
        assert all(after[i].encoded_chars == 0 for i in texts if i not in edits)
    whole = spark.read.parquet(f"{scratch}/3").select("doc_id", F.array_join("tree.leaves.text", "").alias("text"))
    assert {r.doc_id: r.text for r in whole.collect()} == texts | {-1: ""}


def test_counts_before_and_after(spark, plain):
    rows = [(1, "Some words here.", [(5, 5, "<|endoftext|>"), (0, 0, "And ")]), (1, "Some words here.", None), (2, None, [(7, 7, "new")]), (None, "x", [])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}")
    found = sorted((tuple(r)[:5] for r in token_counts.count_tokens(docs).collect()), key=repr)
    after = ["And Some <|endoftext|> here.", "Some words here.", "new", "x"]
    expected = [(i, plain(t or ""), plain(new), len(t or ""), len(new)) for (i, t, _), new in zip(rows, after, strict=True)]
    assert found == sorted(expected, key=repr)
    assert token_counts.count_tokens(docs.limit(0)).collect() == []
