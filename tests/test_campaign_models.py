"""Credit rules and traffic breaks against plain restatements, over small tables made up for the tests."""

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from touchline.operators.breaks import level_breaks, stretches
from touchline.operators.number_slips import recover_matches
from touchline.plans import table_jobs

DAY = dt.date(2024, 1, 1)


def plain_credits(rows):
    """The four credits by their definitions: sums over sets of campaigns, and a chain solved anew without each campaign."""
    paths, converts = defaultdict(set), {}
    for mobile, day, source, status in rows:
        paths[mobile].add((day, source))
        converts[mobile] = status == "Converted"
    paths = {m: [s for _, s in sorted(p)] for m, p in paths.items()}
    sources = sorted({s for p in paths.values() for s in p})
    won = [p for m, p in paths.items() if converts[m]]
    worth = lambda group: sum(set(p) <= set(group) for p in won)

    def shapley(k):
        others, n = [s for s in sources if s != k], len(sources)
        return sum(math.factorial(r) * math.factorial(n - r - 1) / math.factorial(n) * (worth([*g, k]) - worth(g))
                   for r in range(n) for g in itertools.combinations(others, r))

    moves = Counter()
    for m, p in paths.items():
        moves.update(itertools.pairwise(["start", *p, "converted" if converts[m] else "lost"]))

    def chance(removed=None):
        states = ["start", *sources]
        chain, right = np.eye(len(states)), np.zeros(len(states))
        for i, state in enumerate(states):
            leaving = sum(n for (a, _), n in moves.items() if a == state)
            for (a, b), n in moves.items():
                if a == state and state != removed:
                    if b == "converted":
                        right[i] += n / leaving
                    elif b != "lost":
                        chain[i, states.index(b)] -= n / leaving
        return np.linalg.solve(chain, right)[0]

    effects = {k: 1 - chance(k) / chance() if won else 0.0 for k in sources}
    return {k: (sum(k in p for p in paths.values()), sum(p[0] == k for p in won), sum(p[-1] == k for p in won), shapley(k), effects[k],
                len(won) * effects[k] / sum(effects.values()) if won else 0.0) for k in sources}


def test_credits_add_up_to_the_converted_numbers(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = table_jobs.campaign_credit_models(spark, os.path.join(data_root, name)).collect()
        total = sum(r.first_credit for r in rows)
        assert total > 0 and len({r.Final_Source for r in rows}) == len(rows)
        assert [sum(r[c] for r in rows) for c in ("last_credit", "shared_credit", "removal_credit")] == pytest.approx([total] * 3)


def plain_stretches(values):
    """Every way to cut the series, compared exactly but for the logarithm."""
    n, best = len(values), None
    v = Fraction(sum((b - a) ** 2 for a, b in itertools.pairwise(values)), 2 * (n - 1)) if n > 1 else 0
    for cuts in range(n):
        for places in itertools.combinations(range(1, n), cuts):
            ends = [0, *places, n]
            cost = sum(sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))
                       for part in (values[a:b] for a, b in itertools.pairwise(ends)))
            total = float(cost) + 2 * float(v) * math.log(n) * cuts
            if best is None or total < best[0] - 1e-9:
                best = total, ends[:-1]
    return best[1]


def test_stretches_equal_all_ways_to_cut():
    random = np.random.default_rng(5)
    series = [[7], [3, 3, 3], [0, 9], [0, 0, 9, 9, 0, 0], [5, 5, 5, 0, 0, 0, 5, 5, 5], [0, 0, 0, 0, 8, 8, 8, 8]]
    series += [[int(x) for x in random.integers(0, 3, n) + 9 * (np.arange(n) >= n // 2)] for n in range(2, 12) for _ in range(4)]
    for values in series:
        assert stretches(values) == plain_stretches(values), values
    assert stretches([v * 10 ** 9 for v in series[4]]) == stretches(series[4])


def test_breaks_cover_days_without_traffic(spark, data_root):
    days = [("a", DAY + dt.timedelta(d), 50) for d in range(20)] + [("a", DAY + dt.timedelta(60), 1), ("b", DAY, 3), ("b", None, 9)]
    found = {(r.Final_Source, r.first_day): r for r in level_breaks(spark.createDataFrame(days, "Final_Source string, Date date, sessions long")).collect()}
    assert [(k[1], r.last_day, r.sessions) for k, r in sorted(found.items())] == [
        (DAY, DAY + dt.timedelta(19), 1000), (DAY + dt.timedelta(20), DAY + dt.timedelta(60), 1), (DAY, DAY, 3)]
    folder = os.path.join(data_root, "odd")
    assert (table_jobs.traffic_breaks(spark, folder).groupBy().sum("sessions").first()[0]
            == table_jobs.campaign_performance(spark, folder).groupBy().sum("sessions").first()[0])


def test_slips_in_every_place(spark):
    lead = "9012345678"
    written = {"+91 90123-45678": "spelling", "9012345678.0": "spelling", "012345678": "slip", "901234567": "slip", "90012345678": "slip",
               "90123456785": "slip", "0912345678": "slip", "9012345687": "slip", "8012345678": "slip", "9112345679": "none", "": "none"}
    rows = [(i, "o", m) for i, m in enumerate([*written, None, lead])]
    found = recover_matches(spark.createDataFrame(rows, "line_no long, opportunity_id string, mobile string"),
                            spark.createDataFrame([(lead,), (lead,)], "Mobile string")).collect()
    assert {r.mobile: r.match for r in found} == {**written, None: "none"}
    assert all((r.lead_mobile == lead) == (r.match != "none") == (r.candidates == 1) for r in found)
