"""Targets and draws of the source mix against plain restatements, over rows made up for the test."""

import math
from collections import defaultdict

import numpy as np
import pytest

from touchline.llm import source_mix


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    sources = ["hot"] * 300 + ["b"] * 40 + ["c"] * 9 + ["é"] + [None] * 25 + [""] * 3
    made = [(i, " ".join(["word"] * int(draw.integers(0, 60))), source, "clash") for i, source in enumerate(sources)]
    return [*made, (1000, None, "b", "clash"), (1001, "", "only empty", "clash"), made[3], made[3]]


def plain_targets(sizes, share=1.5, most=2):
    """Raise all targets together by weight; those that reach their limit stay there."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    total, held = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in held)
        level = rest / (sum(w for s, w in weights.items() if s not in held) or 1)
        above = {s for s in names if s not in held and weights[s] * level >= most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in held else weights[s] * level for s in names}
        held |= above


@pytest.mark.parametrize("rows_per_bin, sent", [(source_mix.ROWS_PER_BIN, source_mix.SENT_BYTES), (7, 0)])
def test_mix_equals_a_plain_draw(spark, monkeypatch, rows, rows_per_bin, sent):
    monkeypatch.setattr(source_mix, "ROWS_PER_BIN", rows_per_bin)
    monkeypatch.setattr(source_mix, "SENT_BYTES", sent)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 300, 3)], "doc_id long, quality int")
    drawn, sizes = defaultdict(list), defaultdict(int)
    for r in source_mix.draw_documents(source_mix._measured(docs), labels).collect():
        drawn[r.source].append((r._place, r.doc_id, r.size))
        sizes[r.source] += r.size
    targets, expected = plain_targets(sizes), []
    for source, documents in drawn.items():
        epochs = int(targets[source] // sizes[source]) if sizes[source] else 0
        left = math.floor(targets[source] - epochs * sizes[source])
        for _, i, size in sorted(documents):
            expected.append((i, size, sizes[source], epochs * size + (size if left > 0 and 2 * left >= size else 0)))
            left -= size
    found = source_mix.mix_words(docs, labels).collect()
    assert sorted((r.doc_id, r.size, r.source_size, r.taken) for r in found) == sorted(expected)
    assert {r.source_size: r.target for r in found} == pytest.approx({sizes[s]: t for s, t in targets.items()})


def test_no_documents_make_no_mix(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert source_mix.mixed_corpus(none, labels).collect() == [] and source_mix.mix_words(none, labels).collect() == []
