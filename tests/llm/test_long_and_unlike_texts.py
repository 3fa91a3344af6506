"""Texts without any wording in common, and very long numbers and regions."""

import numpy as np
import pytest

import corpus_pipeline
from touchline.llm import near_copies, personal_data

PASSAGE = [f"p{i}" for i in range(60)]
UNLIKE = ["The harbour lights were dim that evening and nobody came.", "Quarterly figures improved although exports slowed down again."]


@pytest.mark.parametrize("bucket", [near_copies.POSTINGS_PER_BUCKET, 50])
def test_unlike_texts_stay_apart(spark, monkeypatch, bucket):
    monkeypatch.setattr(near_copies, "POSTINGS_PER_BUCKET", bucket)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(60)] if bucket == 50 else list(enumerate(UNLIKE))
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i) for i, _ in rows]


def test_the_pipeline_keeps_unlike_texts(spark, scratch):
    spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(UNLIKE)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {0, 1}


def test_addresses_with_very_long_parts():
    assert personal_data.fixed_forms("0" * 5000 + ".0.0.1") == [(0, 1, 5006)]
    assert personal_data.fixed_forms("9" * 5000 + ".0.0.1") == []


def test_long_regions_are_cut_like_short_ones(monkeypatch):
    random = np.random.default_rng(1)
    field = personal_data.SpanField(random.normal(size=(4, len(personal_data._features("0", "", "")))))
    region = " ".join(map(str, random.integers(0, 10**6, 300)))
    whole = []
    for atoms in (len(region), 40, 7):
        monkeypatch.setattr(personal_data, "ATOMS_AT_ONCE", atoms)
        whole.append(field.spans(region))
    assert whole[0] == whole[1] == whole[2] != []


def test_copies_among_texts_with_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CHUNK", 6)
    random, rows = np.random.default_rng(4), []
    for i in range(90):
        own = [f"w{x}" for x in random.integers(0, 10**6, 12 + i % 40)]
        rows += [(2 * i, " ".join([*own, *PASSAGE])), *([(2 * i + 1, " ".join([*own[1:], *PASSAGE]))] if i % 5 == 0 else [])]
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    least = {i: i for i in shingles}
    for _ in range(3):
        for a in shingles:
            for b in shingles:
                if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]):
                    least[a] = min(least[a], least[b])
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == least and len(set(least.values())) > 30
