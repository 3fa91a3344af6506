"""Hard negatives against a plain comparison of all rows, over small tables made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id string, score string"


def plain(rows, every):
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and None not in v and all(map(math.isfinite, v))]
    for anchor, label, a in sorted({r[0]: r for r in sorted(usable, reverse=True)}.values()):
        if anchor % every:
            continue
        score = lambda v: sum(x * y for x, y in zip(a, v, strict=False))
        ranked = sorted((-score(v), i, other) for i, other, v in usable if i != anchor)
        positives = [(i, -s) for s, i, other in ranked if other == label][:5]
        for positive, p in sorted(set(positives)):
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * p <= -100 * s <= 95 * p]
            for rank, (i, s) in enumerate(fits[:3], 1):
                yield anchor, positive, rank, i, p, s


def table(seed, n, labels, dims):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(labels, dims))
    rows = []
    for i in range(n):
        label = int(random.integers(labels))
        rows.append((i, [float(x) for x in (centres[label] * 0.3 + random.normal(size=dims)).round(1) / 4], (label + (i % 7 == 0)) % labels))
    return rows


@pytest.mark.parametrize("seed, n, labels, dims, block, components", [(1, 300, 3, 2, 10**6, 10**6), (2, 400, 4, 8, 90, 60), (3, 90, 1, 4, 10**6, 10**6)])
def test_negatives_equal_a_plain_comparison(spark, monkeypatch, seed, n, labels, dims, block, components):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_PASS", components)
    rows = table(seed, n, labels, dims)
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(20)] + [(1020, [0.0] * dims, 0), (1030, [], 0), (1040, [1.0], 1)]   # ties and odd vectors
    rows += [(None, [1.0] * dims, 0), (1050, None, 0), (1060, [1.0] * dims, None), (1070, [None] * dims, 0), (1080, [float("nan")] * dims, 0),
             (1090, [float("inf")] * dims, 1), rows[3], (rows[3][0], rows[4][1], rows[3][2]), rows[10], (20, rows[5][1], 0)]
    vectors = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, 10))
    assert labels == 1 or len(found) > 50


def test_lists_are_not_read_to_the_end():
    random = np.random.default_rng(1)
    matrix = random.integers(-100, 100, (50_000, 2))
    block = hard_negatives.Block(np.arange(50_000), np.zeros(50_000, int), matrix)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    block.matrix = block.matrix.view(Counted)
    [(rows, scores)] = block.search(np.array([3, -2]), np.ones(50_000, bool), [(-10**9, 10**9)], 5)
    assert scores.tolist() == sorted((matrix @ [3, -2]).tolist())[:-6:-1] and sum(scored) < 10_000


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []
