"""Finding credentials: known forms, and strings that pass a battery of randomness tests.

Assignments, access keys and long hexadecimal strings are found by their form.
Any other long string of letters and digits is a candidate. Its encoding
(hexadecimal, base 32, base 36 or base 64) is inferred from its characters,
which turns it into numbers. If the whole fits none, as with ``key-`` before a
key in small letters, its parts between other characters are taken. Four tests
ask whether the numbers look drawn at random: chi-squared for a uniform
alphabet, also over its kinds of characters alone (short names mix these unlike
random keys do), runs above and below the middle, and serial correlation.

A candidate is reported as ``random`` if the tests explain it well enough. How
well depends on the company it keeps: random strings have p-values of a known spread,
so whatever a class of lengths has beyond it must be names and words. The
limit is set so that these make up at most the false discovery rate of what is
reported. Long strings give the tests more power, hence the classes.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.spans import matches, tagged, written
from touchline.llm.tables import cut_lineage, read_table, whole_text

_NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNMENT = _NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"  # a run is matched whole, so short runs need no match of their own
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
PART = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]"   # begins a part with both digits and letters
LEAST_PART = 16   # characters of a candidate's parts that the tests need
LENGTH_CLASSES = (20, 32, 48, 80)   # smallest length of each class
FALSE_DISCOVERY_RATE = 0.05

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HEX = _DIGITS + "abcdef"
_BASE32 = _LOWER.upper() + "234567"
_BASE36 = _DIGITS + _LOWER
_BASE64 = _LOWER.upper() + _LOWER + _DIGITS + "+/"
_GRID = 20.0  # steps per power of ten in which p-values are counted
_HALFWAY, _LAST = 6, 29   # steps of p-values down to 0.45 and 0.03; nothing below is reported


def _encoded(value: Column) -> Column:
    """The string without padding, in one spelling, and its alphabet; null if it mixes no kinds of characters."""
    bare = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")

    def form(symbols: str, kinds: tuple[str, ...], alphabet: str, text: Column = bare) -> tuple[Column, Column]:
        pattern = "^" + "".join(f"(?=.*[{k}])" for k in kinds) + f"[{symbols}]+$"
        return bare.rlike(pattern), F.struct(text.alias("text"), F.lit(alphabet).alias("alphabet"))

    forms = [form("0-9a-f", ("0-9", "a-f"), _HEX), form("0-9A-F", ("0-9", "A-F"), _HEX, F.lower(bare)),
             form("A-Z2-7", ("2-7", "A-Z"), _BASE32), form("0-9a-z", ("0-9", "a-z"), _BASE36),
             form("0-9A-Z", ("0-9", "A-Z"), _BASE36, F.lower(bare)),
             form("A-Za-z0-9+/", ("0-9", "a-z", "A-Z"), _BASE64)]
    return F.coalesce(*(F.when(fits, code) for fits, code in forms))


def _testable(spans: Column) -> Column:
    """The spans, with those that fit no encoding replaced by their parts of digits and letters.

    Parts too short to be tested alone are tested together, as one span of the
    whole candidate. Words and numbers, as in ``annual-report-of-2021``, are no such parts.
    """

    def parts(s: Column) -> Column:
        long = F.transform(matches(s["value"], PART + f"{{{LEAST_PART},}}"), lambda p: F.struct(
            (s["start"] + p["start"]).alias("start"), (s["start"] + p["end"]).alias("end"), p["value"].alias("value")))
        short = F.array_join(F.regexp_extract_all(s["value"], F.lit(PART + "+"), F.lit(0)), "")
        together = F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"), short.alias("value")))
        return F.when(F.size(long) > 0, long).otherwise(F.filter(together, lambda t: F.char_length(t["value"]) >= LEAST_PART))

    return F.flatten(F.transform(spans, lambda s: F.when(_encoded(s["value"]).isNotNull(), F.array(s)).otherwise(parts(s))))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal variate exceeds ``z``, by a logistic approximation."""
    held = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * held + 0.07056 * held * held * held))


def _total(values: Column, of=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + of(x))


def _uniformity(v: Column, k: Column) -> Column:
    """Upper tail of chi-squared over the alphabet, by the Wilson-Hilferty transform."""
    n = F.size(v)
    squares = _total(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0)))
    spread = 2 / (9 * (k - 1))
    return _upper_tail((F.pow((k * squares / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _lagged(v: Column, of) -> Column:
    return F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), of)


def _runs(v: Column, k: Column) -> Column:
    """Both tails of the number of runs above and below the middle of the alphabet."""
    n, high = F.size(v).cast("double"), F.size(F.filter(v, lambda x: x * 2 >= k)).cast("double")
    pairs = 2 * high * (n - high)
    changes = F.size(F.filter(_lagged(v, lambda a, b: (a * 2 >= k) != (b * 2 >= k)), lambda x: x))
    spread = F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))
    return F.when(pairs <= n, F.lit(0.0)).otherwise(2 * _upper_tail(F.abs((changes - pairs / n) / spread)))


def _correlation(v: Column, k: Column) -> Column:
    """Both tails of the correlation of neighbours."""
    n = F.size(v)
    mean = _total(v) / n
    variance = _total(v, lambda x: (x - mean) * (x - mean))
    shared = _total(_lagged(v, lambda a, b: (a - mean) * (b - mean)))
    return F.when(variance == 0, F.lit(0.0)).otherwise(2 * _upper_tail(F.abs(shared / variance) * F.sqrt(n)))


def _kinds(v: Column, k: Column) -> Column:
    """Upper tail of chi-squared over the kinds of characters in the alphabet."""
    n = F.size(v)

    def part(low: int, high: int) -> Column:
        expected = n * (high - low) / k
        return F.pow(F.size(F.filter(v, lambda x: (x >= low) & (x < high))) - expected, F.lit(2.0)) / expected

    def chi(*edges: int) -> Column:
        return reduce(Column.__add__, map(part, (0, *edges), edges))

    two = lambda edge, last: 2 * _upper_tail(F.sqrt(chi(edge, last)))
    return (F.when(k == len(_BASE64), F.exp(-chi(26, 52, 64) / 2)).when(k == len(_BASE36), two(10, 36))
             .when(k == len(_BASE32), two(26, 32)).otherwise(two(10, 16)))


TESTS = (_uniformity, _kinds, _runs, _correlation)


def randomness(spans: Column) -> Column:
    """Spans whose encoding can be inferred, with ``p``: how well a random string explains them.

    ``p`` is the smallest p-value of the tests, times their number.
    """
    coded = F.filter(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _encoded(s["value"]).alias("code"))),
        lambda s: s["code"].isNotNull())
    numbers = F.transform(coded, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.char_length(s["code"]["alphabet"]).cast("double").alias("k"),
        F.transform(F.regexp_extract_all(s["code"]["text"], F.lit("."), F.lit(0)),
                    lambda c: (F.position(c, s["code"]["alphabet"]) - 1).cast("double")).alias("v")))
    return F.transform(numbers, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.least(F.lit(1.0), len(TESTS) * F.least(*(test(s["v"], s["k"]) for test in TESTS))).alias("p")))


def _length_class(span: Column) -> Column:
    length = span["end"] - span["start"]
    return reduce(lambda so_far, least: F.when(length >= least, F.lit(least)).otherwise(so_far), LENGTH_CLASSES, F.lit(0))


def _step(p: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-12))) * _GRID).cast("int")


def _expected(p: Column) -> Column:
    """The share of random strings that reach ``p``."""
    return F.pow(1 - p / len(TESTS), F.lit(float(len(TESTS))))


def discovery_limits(scanned: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per class of lengths, the last p-value step at which a string still counts as random.

    The strings that pass a test halfway tell how many random ones there are, and so how many of these reach any
    lower limit. The lowest is chosen at which all others are at most ``rate`` of those reported. At least
    one string is taken for random, so that a few can be told without company. The result has a row per class at most.
    """
    steps = (scanned.select(F.explode("_candidates").alias("s"))
                    .groupBy(_length_class(F.col("s")).alias("length"), _step(F.col("s.p")).alias("step"))
                    .agg(F.count(F.lit(1)).alias("n")))
    upto, every = Window.partitionBy("length").orderBy("step"), Window.partitionBy("length")
    lowest = lambda step: F.pow(F.lit(10.0), -(step + 1) / _GRID)
    random = (F.sum(F.when(F.col("step") <= _HALFWAY, F.col("n")).otherwise(0)).over(every) + 1) / _expected(lowest(F.lit(_HALFWAY)))
    return (steps.withColumn("reported", F.sum("n").over(upto)).withColumn("random", random * _expected(lowest(F.col("step"))))
                 .where((F.col("step") <= _LAST) & (F.col("reported") - F.col("random") <= rate * F.col("reported")))
                 .groupBy("length").agg(F.max("step").alias("limit")))


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per document ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    The counts and the digest cover the known forms; ``spans`` also has the
    random strings, as ``kind:start:end`` in code points. A null or empty text
    has no spans; repeated rows give repeated results.
    """
    text = F.col("_text")
    assigned = matches(text, ASSIGNMENT, text.rlike("[:=]"))
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text")).select(
        "doc_id",
        F.filter(assigned, lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= 12).alias("_assign"),
        matches(text, ACCESS_KEY, text.contains("AKIA")).alias("_access"),
        matches(text, HEX_STRING).alias("_hex"),
        # every encoding that can be inferred has digits
        matches(text, CANDIDATE, text.rlike("[0-9]")).alias("_long"))
    known = ("_assign", "_access", "_hex")
    apart = lambda s: ~reduce(Column.__or__, (
        F.exists(F.col(k), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) for k in known))
    scanned = cut_lineage(scanned.select(
        "doc_id", *(F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in known),
        randomness(_testable(F.filter("_long", apart))).alias("_candidates")))
    limits = discovery_limits(scanned, rate).collect()  # one row per class of lengths
    random = F.filter("_candidates", lambda s: reduce(Column.__or__, (
        (_length_class(s) == row["length"]) & (_step(s["p"]) <= row["limit"]) for row in limits), F.lit(False)))
    base = [tagged(F.col(k), k[1:], i) for i, k in enumerate(known)]
    return scanned.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n{k}") for k in known),
        F.sha2(written(base), 256).alias("base_sha256"),
        written([*base, tagged(random, "random", len(known))]).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text of ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
