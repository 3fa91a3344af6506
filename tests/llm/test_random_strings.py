"""Random keys are told from names with numbers. All strings are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from touchline.llm import secrets, spans

WORDS = "Customer Order Service Handler Account Payment Report Manager Invoice Shipment Global Local Request Parser Token".split()


def found(spark, texts):
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.doc_id for r in rows if "random" in r.spans]


def test_names_are_left_alone_and_keys_are_found(spark):
    draw = random.Random(1)
    names = ["".join(draw.sample(WORDS, 5)) + str(draw.randrange(10, 3000)) for _ in range(400)] + ["IMG_20210504_Holiday_Beach"]
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    reported = found(spark, [f"see {s} there" for s in names + keys])
    assert sum(i < len(names) for i in reported) <= 0.05 * len(reported)
    assert sum(i >= len(names) for i in reported) >= 0.95 * len(keys)
    assert found(spark, [f"see {names[-1]} there"]) == [] and found(spark, [f"see {keys[0]} there"]) == [0]


def test_places_of_many_matches(spark):
    text = "ab1 é22 " * 700 + "3"
    for t in (text, "none", "", "7"):
        [row] = spark.createDataFrame([(t,)], "t string").select(spans.matches(F.col("t"), "[0-9]+").alias("m")).collect()
        assert [(m.start, m.end, m.value) for m in row.m] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", t)]
