"""People behind keys and numbers, and scores of open leads, over small tables made up for the tests."""

import os

import numpy as np
import pytest

from touchline.operators.lead_scores import ATTRIBUTES, score_open_leads
from touchline.operators.people import resolve_people
from touchline.plans import table_jobs


def test_chains_of_any_length_are_one_person(spark):
    mobile = lambda n: f"lead_9{n:09d}_web"
    hits = [(f"k{i:03d}", mobile(i + d)) for i in range(100) for d in (0, 1)]            # each number joins two neighbours
    hits += [(f"s{i:02d}", mobile(500)) for i in range(21)] + [("z", None), ("z", "no number"), ("y", mobile(600)), ("y", mobile(600))]
    found = {r.user_key: tuple(r)[1:] for r in resolve_people(spark.createDataFrame(hits, "user_key string, pnm_parameter string")).collect()}
    assert {found[f"k{i:03d}"] for i in range(100)} == {("k000", 100, 101)}
    assert all(found[f"s{i:02d}"] == (f"s{i:02d}", 1, 0) for i in range(21))
    assert (found["z"], found["y"], len(found)) == (("z", 1, 0), ("y", 1, 1), 123)


def plain_scores(rows):
    """The same regression by Newton's method on the full table of features."""
    values = sorted({(c, r[c]) for r in rows for c in ATTRIBUTES}, key=repr)
    x = np.array([[1.0] + [float(r[c] == v) for c, v in values] for r in rows])
    y = np.array([float(r.Status == "Converted") for r in rows])
    penalty, weights = np.diag([0.0] + [1.0] * len(values)), np.zeros(len(values) + 1)
    weights[0] = np.log(y.mean() / (1 - y.mean()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights)
    return 1 / (1 + np.exp(-x @ weights))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_scores_equal_a_regression_on_all_features(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = [r for r in table_jobs.enrich_leads(spark, folder).collect() if r.Status != "Not Found"]
    expected = {(r.Mobile, r.Year, r.Month): s for r, s in zip(rows, plain_scores(rows), strict=True) if r.Status != "Converted"}
    found = {(r.Mobile, r.Year, r.Month): r.score for r in table_jobs.score_open_leads(spark, folder).collect()}
    assert found == pytest.approx(expected, abs=1e-6) and len(found) > 10


def test_nothing_has_converted(spark, data_root):
    leads = table_jobs.enrich_leads(spark, os.path.join(data_root, "odd"))
    assert {r.score for r in score_open_leads(leads.where("Status = 'Open'")).collect()} == {0.0}
    assert score_open_leads(leads.limit(0)).collect() == []
