"""Finding personal data: fixed forms, and variants of them by a semi-Markov conditional random field.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. Around digits and at signs the field then looks for more: it cuts a
region into atoms (runs of digits, runs of letters, single other characters)
and scores every segment of up to ``MAX_ATOMS`` atoms as a whole, by features
such as the number of digits or a valid check digit. Dynamic programming
chooses the boundaries and kinds of all segments together.

The field is trained on regions of the corpus itself, at most
``TRAINING_REGIONS`` of them, labelled by the fixed forms. Half may hold none, and
each form has an equal share of the others, so that years and prices cannot
crowd out personal data where it is rare. Each region is also shown
rewritten (a phone number without its plus sign, a card number in groups), so
that the field learns what the forms miss.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.llm.tables import read_table, whole_text

KINDS = ("email", "ip", "card", "phone")
MAX_ATOMS = 18
TRAINING_REGIONS = 500
MARGIN = 1.0   # log-odds by which a span must beat plain text
ATOMS_AT_ONCE = 512   # of a long region, whose segments are measured together
_EPOCHS, _RATE, _DECAY = 30, 1.0, 1e-3

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REGION = re.compile(r"[0-9@]\S*(?: \S*[0-9@]\S*)*")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, int]   # start, place of the kind in KINDS, end


def check_digit(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _bytes_each(address: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in address.split(".")))


def _addresses(text: str) -> Iterator[Span]:
    """E-mail addresses, looked up from their at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            done = found.end()
            yield start, 0, done
        at = text.find("@", max(at + 1, done))


def fixed_forms(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, in order; matches that fail their check are dropped."""
    spans = list(_addresses(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _bytes_each(m[0])]
        for kind, form, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for match in form.finditer(text):
                digits = "".join(_DIGIT.findall(match[0]))
                if least <= len(digits) <= most and (kind == 3 or check_digit(digits)):
                    spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def regions(text: str) -> Iterator[tuple[int, str]]:
    """Words with digits or at signs, neighbours together, and where they start."""
    for match in _REGION.finditer(text):
        start = match.start()
        while start and not text[start - 1].isspace():
            start -= 1
        yield start, text[start:match.end()]


def _features(text: str, before: str, after: str) -> list[float]:
    """What a segment looks like as a whole."""
    digits = "".join(_DIGIT.findall(text))
    n, other = len(digits), len(text) - len(digits)
    letters = any(map(str.isalpha, text))
    groups = len(re.findall("[0-9]+", text))
    found = _DOMAIN.search(text) if "@" in text else None
    return [1.0, "@" in text, bool(found and found.end() == len(text) and found.start() and _LOCAL.match(text[:found.start()])),
            bool(_IP.fullmatch(text)) and _bytes_each(text), not letters and 14 <= n <= 19 and check_digit(digits),
            not letters and 10 <= n <= 15 and groups >= 3, not letters and 10 <= n <= 15 and other > 0 and text[0] in "+(0123456789",
            n < 10, n > 15, letters, text[0] == "+", text[-1:].isalnum(), before.isalnum(), after.isalnum(),
            any(c not in "+().- " for c in text if not c.isalnum()), other > n]


def _bounds(region: str) -> np.ndarray:
    """Where the atoms of a region begin and end."""
    return np.fromiter(chain([0], (m.end() for m in _ATOM.finditer(region))), np.int64)


def _measured(region: str, bounds: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last atom of every segment that ends after atoms ``start`` to ``end``, in order of ends, and their features."""
    own = bounds[max(0, start - MAX_ATOMS):end + 1].tolist()
    skipped = max(0, start - MAX_ATOMS)
    pairs = [(i, j) for j in range(start + 1 - skipped, len(own)) for i in range(max(0, j - MAX_ATOMS), j)
             if j - i == 1 or not (region[own[i]].isspace() or region[own[j] - 1].isspace())]
    features = [_features(region[own[i]:own[j]], region[own[i] - 1:own[i]], region[own[j]:own[j] + 1]) for i, j in pairs]
    first, last = np.array(pairs).T + skipped
    return first, last, np.array(features, float)


@lru_cache(maxsize=20_000)
def _segments(region: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the atoms of a short region, and all its segments as in :func:`_measured`."""
    bounds = _bounds(region)
    return bounds, *_measured(region, bounds, 0, len(bounds) - 1)


class SpanField:
    """Weights of each kind of segment; text of no interest, an atom at a time, scores 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def _scores(self, first: np.ndarray, last: np.ndarray, features: np.ndarray) -> np.ndarray:
        """A column for each kind, then one for text of no interest."""
        return np.c_[features @ self.weights.T, np.where(last - first > 1, -np.inf, 0.0)]

    def _gradient(self, region: str, gold: list[Span]) -> np.ndarray:
        """Features of the right segments less those expected, by the forward-backward algorithm."""
        bounds, first, last, features = _segments(region)
        scores, n = self._scores(first, last, features), len(bounds) - 1
        one = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        ending, starting = [np.flatnonzero(last == j) for j in range(n + 1)], [np.flatnonzero(first == i) for i in range(n + 1)]
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce(ahead[first[ending[j]]] + one[ending[j]])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce(behind[last[starting[i]]] + one[starting[i]])
        chance = np.exp(scores + (ahead[first] + behind[last] - ahead[n])[:, None])
        right, covered = np.zeros_like(chance), np.zeros(n, bool)
        for start, kind, end in gold:
            i, j = np.searchsorted(bounds, [start, end])
            here = np.flatnonzero((first == i) & (last == j))
            if len(here) and bounds[i] == start and bounds[j] == end and not covered[i:j].any():
                right[here[0], kind] = 1
                covered[i:j] = True
        right[(last - first == 1) & ~covered[first], -1] = 1
        return (right - chance)[:, :-1].T @ features

    @classmethod
    def train(cls, examples: list[tuple[str, list[Span]]]) -> SpanField | None:
        """The most likely weights for labelled regions; none without examples."""
        if not examples:
            return None
        field = cls(np.zeros((len(KINDS), len(_features("0", "", "")))))
        total = np.full_like(field.weights, 1e-6)
        for _ in range(_EPOCHS):
            step = sum(field._gradient(*example) for example in examples) / len(examples) - _DECAY * field.weights
            total += step ** 2
            field.weights += _RATE * step / np.sqrt(total)
        return field

    def spans(self, region: str) -> list[Span]:
        """The best segmentation's spans of interest.

        A long region is measured ``ATOMS_AT_ONCE`` atoms at a time, so that memory
        holds three numbers per atom and not the features of every segment.
        """
        if len(region) <= ATOMS_AT_ONCE:
            bounds, *whole = _segments(region)
            n, blocks = len(bounds) - 1, iter([whole])
        else:
            bounds = _bounds(region)
            n = len(bounds) - 1
            blocks = (_measured(region, bounds, at, min(n, at + ATOMS_AT_ONCE)) for at in range(0, n, ATOMS_AT_ONCE))
        best, back, kinds = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int8)
        for first, last, features in blocks:
            scores = self._scores(first, last, features)
            scores[:, :-1] -= MARGIN
            kind, top = scores.argmax(axis=1), scores.max(axis=1).tolist()
            start = max(0, int(last[0]) - MAX_ATOMS)
            so_far = best[start:last[-1] + 1].tolist()
            ends, begins = last.tolist(), first.tolist()
            segment = 0
            while segment < len(ends):
                j, chosen, value = ends[segment], segment, -np.inf
                while segment < len(ends) and ends[segment] == j:
                    if (new := so_far[begins[segment] - start] + top[segment]) > value:
                        chosen, value = segment, new
                    segment += 1
                so_far[j - start] = best[j] = value
                back[j], kinds[j] = begins[chosen], kind[chosen]
        found, j = [], n
        while j:
            if kinds[j] < len(KINDS):
                found.append((int(bounds[back[j]]), int(kinds[j]), int(bounds[j])))
            j = int(back[j])
        return found[::-1]


def _rewritten(region: str, gold: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """The region as it is, and with its only phone or card number in another form."""
    yield region, gold
    if len(gold) == 1:
        start, kind, end = gold[0]
        old = region[start:end]
        new = old[1:] if kind == 3 else " ".join(re.findall("[0-9]{1,4}", old)) if kind == 2 else old
        if new != old:
            yield region[:start] + new + region[end:], [(start, kind, start + len(new))]


def train_field(docs: DataFrame) -> SpanField | None:
    """A field trained on a fixed choice of regions from ``_text``."""

    most = [TRAINING_REGIONS // 2 // len(KINDS)] * len(KINDS) + [TRAINING_REGIONS // 2]   # the last is for regions of no kind

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: list[set[tuple[int, str]]] = [set() for _ in most]
        for batch in batches:
            for region in {r for text in batch["_text"].to_pylist() for _, r in regions(text) if len(r) <= 80}:
                for kind in {kind for _, kind, _ in fixed_forms(region)} or {len(KINDS)}:
                    drawn[kind].add((crc32(region.encode()), region))
            drawn = [set(nsmallest(n, own)) for n, own in zip(most, drawn, strict=True)]
        rows = [(kind, *place) for kind, own in enumerate(drawn) for place in own]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.string()))],
                                         names=["kind", "place", "region"])

    first = F.row_number().over(Window.partitionBy("kind").orderBy("place", "region"))
    chosen = (docs.where(F.col("_text").rlike("[0-9@]")).select("_text").mapInArrow(collect, "kind int, place long, region string")
                  .distinct().withColumn("n", first).where(F.col("n") <= F.element_at(F.array(*map(F.lit, most)), F.col("kind") + 1))
                  .select("region").distinct().orderBy("region").collect())
    return SpanField.train([example for (region,) in chosen for example in _rewritten(region, fixed_forms(region))])


def find_spans(text: str, field: SpanField | None) -> tuple[list[Span], list[Span]]:
    """Spans of fixed form, and those that only the field finds."""
    known, more = fixed_forms(text), []
    if field is not None and ("@" in text or _DIGIT.search(text)):
        starts = [a for a, _, _ in known]
        reach = list(accumulate((b for _, _, b in known), max))   # the furthest end so far
        for start, region in regions(text):
            for a, kind, b in field.spans(region):
                before = bisect_left(starts, start + b)
                if not before or reach[before - 1] <= start + a:
                    more.append((start + a, kind, start + b))
    return known, more


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    Counts and digest cover the fixed forms; ``spans`` also has what the field
    adds, all as ``kind:start:end`` in code points. A null or empty text has none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
    field = train_field(texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                found = [find_spans(text, field) for text in part["_text"].to_pylist()]
                counts = {f"n_{name}": pa.array([sum(s[1] == kind for s in known) for known, _ in found], pa.int64())
                          for kind, name in enumerate(KINDS)}
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], **counts,
                    "base_sha256": pa.array([hashlib.sha256(_written(known).encode()).hexdigest() for known, _ in found], pa.string()),
                    "spans": pa.array([_written(known + more) for known, more in found], pa.string())})

    return texts.mapInArrow(scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
