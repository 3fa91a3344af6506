"""Fingerprints of edited texts recomputed one by one, and phrases of every length."""

import hashlib

import numpy as np
import pyarrow as pa

from touchline.llm import fingerprints


def test_edited_texts_and_neighbours_recomputed(spark):
    random = np.random.default_rng(1)
    texts = {i * 3: " ".join(f"w{x}é" for x in random.integers(0, 50, int(random.integers(0, 80)))) for i in range(60)}
    texts[4], texts[5] = None, ""
    order = sorted(texts)
    found = {r.doc_id: r for r in fingerprints.compare_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()}
    assert sorted(found) == order
    for place, name in enumerate(order):
        own, following = texts[name] or "", texts[order[(place + 1) % len(order)]] or ""
        edited = own[:len(own) - len(own) // 2] + following[:len(own) // 2]
        sketch, changed, after = (fingerprints.sketches(pa.array([t]))[0] for t in (own, edited, following))
        row = found[name]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprints.written(sketch), fingerprints.written(changed))
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(sketch, changed), fingerprints.likeness(sketch, after))


def test_moved_passages_are_told_from_mixed_words():
    random = np.random.default_rng(2)
    words = [f"w{x}" for x in random.integers(0, 30, 4000)]
    swapped = [w for i in range(0, 4000, 40) for w in words[(i + 2000) % 4000:][:40]]   # the same passages in another order
    other = list(random.permutation(words))
    own, moved, mixed = fingerprints.sketches(pa.array([" ".join(w) for w in (words, swapped, other)]))
    assert fingerprints.likeness(own, moved) > 0.6 > 0.4 > fingerprints.likeness(own, mixed)
