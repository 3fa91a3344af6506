"""Benchmark passages in texts against a plain search, over small texts made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from touchline.llm import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, _text string, _found string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                names |= {name}
    names = sorted(str(n) for n in names if n is not None)
    return len(own), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def tables(seed, letters, shortest):
    random = np.random.default_rng(seed)
    text = lambda n: " ".join(random.choice(list(letters), n))
    items = [(i, text(int(random.integers(shortest, 16)))) for i in range(12)]
    items += [(3, text(14)), (5, items[5][1]), (6, None), (7, " .! "), (None, text(12))]
    docs = [(i, text(int(random.integers(0, 60)))) for i in range(40)]
    docs += [(40 + i, f"{text(5)}. {item[:9].upper()}{item[9:].replace(' ', ' - ')}, {text(5)}") for i, (_, item) in enumerate(items[:12])]
    return items, docs + [(90, None), (91, ""), (92, " \n "), (1, docs[1][1]), (None, items[0][1]), (93, "Élan 7 é中😀 " + items[1][1])]


@pytest.mark.parametrize("seed, letters, shortest, window, characters", [
    (1, "abc", 1, 4, 10**6), (2, "ab", 2, 5, 10**6), (3, "abcd", 4, 4, 60), (4, "abcdefgh", 3, 10, 10**6)])
def test_hits_equal_a_plain_search(spark, monkeypatch, seed, letters, shortest, window, characters):
    monkeypatch.setattr(benchmark_overlap, "CHARACTERS_PER_PASS", characters)
    items, docs = tables(seed, letters, shortest)
    found = benchmark_overlap.find_overlaps(spark.createDataFrame([(*d, "x", "y", "z") for d in docs], DOCS).repartition(3),
                                            spark.createDataFrame(items, "item_id long, text string"), window)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i, *plain_hits(t, items, window))) for i, t in docs)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in benchmark_overlap.find_overlaps(docs, none).collect()] == [(2, 0, False)]
    assert benchmark_overlap.find_overlaps(docs.limit(0), none).collect() == []


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before this, {item.upper()}! After: " + "more words " * 10, "a"), (2, item, "b"), (3, "left  as it\n is.", None), (4, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    kept = benchmark_overlap.remove_overlaps(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "Before this, ! After: " + "more words " * 10, "a"), rows[2], rows[3]]
