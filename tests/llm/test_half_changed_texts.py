"""Fingerprints of half-changed texts against a plain restatement, over texts made up for the test."""

import hashlib

import numpy as np
import pyarrow as pa

from touchline.llm import fingerprints


def test_edited_texts_and_likeness_equal_a_plain_pass(spark):
    draw = np.random.default_rng(8)
    pieces = ["amber ", "brook ", "é", "😀 ", "\n", "cedar, ", "7"]
    texts = {int(i): "".join(draw.choice(pieces, draw.integers(0, 400))) for i in draw.choice(10_000, 150, replace=False) - 5000}
    texts[6000], texts[6001] = None, "x" * 30_000
    found = fingerprints.compare_fingerprints(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(7))
    order = sorted(texts)
    whole = [texts[i] or "" for i in order]
    following = whole[1:] + whole[:1]
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(whole, following, strict=True)]
    own, other, after = (fingerprints.sketches(pa.array(t, pa.string())) for t in (whole, edited, following))
    expected = [(i, len(t), hashlib.sha256(e.encode()).hexdigest(), fingerprints.written(a), fingerprints.written(b),
                 fingerprints.likeness(a, b), fingerprints.likeness(a, c))
                for i, t, e, a, b, c in zip(order, whole, edited, own, other, after, strict=True)]
    assert sorted(map(tuple, found.collect())) == expected


def test_one_text_follows_itself(spark):
    row = fingerprints.compare_fingerprints(spark.createDataFrame([(3, "abcd")], "doc_id long, text string")).first()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1.0
