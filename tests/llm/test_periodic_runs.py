"""Runs of words against a plain search, over small texts made up for the tests."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest

from touchline.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch with a period, by trying all periods."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def expected(words):
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def texts():
    random = np.random.default_rng(2)
    word = lambda n, k: [f"w{x}" for x in random.integers(0, k, n)]
    for i in range(150):
        yield word(int(random.integers(0, 50)), 2 + i % 3)
        part = word(int(random.integers(1, 12)), 5)
        yield word(3, 4) + (part * 12)[:int(random.integers(1, 12 * len(part)))] + word(5, 4) + part[:2] * 5
    yield from [["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 3000, ["A", "a"] * 2 + ["a"] * 5, [f"x{i}" for i in range(400)] * 4]


@pytest.mark.parametrize("at_once", [periodic_runs.AT_ONCE, 50])
def test_runs_equal_a_plain_search(monkeypatch, at_once):
    monkeypatch.setattr(periodic_runs, "AT_ONCE", at_once)
    for words in texts():
        own = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert periodic_runs.find_runs(own).tolist() == [list(r) for r in plain_runs(words)], words


def test_many_texts_at_once(spark):
    odd = [None, "", " \t\n ", "é é é\né é é", "one\x0bone one one one one", "one\xa0one " * 8, "no repetition"]
    rows = [(i, "  ".join(w)) for i, w in enumerate(texts())] + [(None, "a " * 9)] + [(7, t) for t in odd]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, runs string, _text string").repartition(3)
    split = lambda text: [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    found = periodic_runs.measure_runs(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *expected(split(t)))) for i, t in rows)
    assert periodic_runs.measure_runs(docs.limit(0)).collect() == []
