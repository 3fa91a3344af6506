"""Properties: results do not depend on partitioning; mobile extraction equals a brute-force scan."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline import functions as fn
from touchline.plans.inputs import load_inputs
from touchline.plans.leads import build_enriched_leads, build_leads


def brute_force_mobile(text):
    """Leftmost run of ten ASCII digits, found by trying every start position."""
    if text is None:
        return None
    for i in range(len(text) - 9):
        window = text[i:i + 10]
        if all("0" <= ch <= "9" for ch in window):
            return window
    return None


# Made-up tracking values: ASCII digits, Devanagari and full-width digits, separators and letters.
ALPHABET = st.sampled_from(list("0123456789") * 4 + list("१२३४५६७८९०") + list("０１２") + list("_-+ a?=/"))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_extract_mobile_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fn.extract_mobile("v")).collect()]
    assert got == [brute_force_mobile(v) for v in values]


def test_leads_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    inputs = load_inputs(spark, folder)
    shuffled = inputs.replace(traffic=inputs.traffic.repartition(13), crm=inputs.crm.repartition(5),
                              pages=inputs.pages.repartition(3))
    for build in (build_leads, build_enriched_leads):
        one, two = build(inputs), build(shuffled)
        assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
