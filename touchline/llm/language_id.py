"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed character trigrams tells the languages with a 1 from those with a 0: its
weights are the log-odds of a trigram's frequency in the two groups, counted
over all documents to learn from. A text's margins on all bits are compared
with each codeword under a logistic loss, which weighs a bit by how sure its
classifier is. The codeword with the least loss wins, so one wrong bit does
not make a wrong language; a close second makes the answer ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices, utf8
from touchline.llm.tables import read_table

UNDETERMINED = "und"
SLOTS = 1 << 14        # hashed trigrams
AMBIGUOUS_GAP = 0.5    # difference in loss under which two languages are too close to tell
ALLOWANCE = 6.0        # by how much a text of one trigram may fall short of the least fit; less with the root of their number
_SMOOTHING = 0.5
_MULTIPLIERS = np.array([40503, 30011, 9973], np.uint32)

# A-Z and a-z share codes, other ASCII characters are one code, bytes of other letters keep their own.
_CODES = np.zeros(256, np.uint32)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


def trigram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the trigram at each byte, and where texts begin; slot 0 holds trigrams without letters."""
    data, starts = utf8(texts, " ", "  ")
    codes = _CODES[data]
    slots = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        mixed = codes[:-2] * _MULTIPLIERS[0] + codes[1:-1] * _MULTIPLIERS[1] + codes[2:] * _MULTIPLIERS[2]
        slots[:-2] = np.where(mixed == 0, 0, 1 + (mixed ^ mixed >> 13) % np.uint32(SLOTS - 1))
        slots[starts[1:] - 1] = slots[starts[1:] - 2] = 0   # these reach into the next text
    return slots, starts


def codewords(languages: int) -> np.ndarray:
    """A row of bits per language: every way to part few languages in two, or a fixed random choice of ways."""
    if languages <= 6:
        parts = np.arange(1, 1 << max(0, languages - 1))
        return (parts[None, :] >> np.arange(languages)[:, None] & 1).astype(bool)
    bits = np.random.default_rng(7).random((languages, 16 * languages.bit_length())) < 0.5
    return bits[:, bits.any(axis=0) & ~bits.all(axis=0)]


@dataclass
class LanguageModel:
    """Languages, their codewords and the weights of one classifier per bit."""

    languages: list[str]
    codes: np.ndarray      # languages x bits
    weights: np.ndarray    # bits x slots

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sum of each classifier's weights over a text's trigrams, and their number."""
        slots, starts = trigram_slots(texts)
        used = np.maximum(1, np.add.reduceat(slots > 0, starts[:-1], dtype=np.int64)) if len(texts) else np.ones(0)
        return np.array([np.add.reduceat(w[slots], starts[:-1], dtype=np.float64) for w in self.weights]), used

    def fit(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How much a trigram speaks for the nearest codeword on average, and the number of trigrams.

        Text in none of the languages has trigrams that speak for one as often as for another.
        """
        sums, used = self._evidence(texts)
        return (np.where(self.codes, 1.0, -1.0) @ sums / max(1, len(sums)) / used).max(axis=0, initial=-np.inf), used

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score in [0, 1] and whether a second language is too close, for each text."""
        sums, used = self._evidence(texts)
        # the mean over trigrams, surer with more of them
        margins = (sums / used * np.minimum(used, 100) ** 0.5).T if len(sums) else np.zeros((len(texts), 0))
        sides = np.where(self.codes, 1.0, -1.0)
        loss = np.logaddexp(0, -margins[:, None, :] * sides[None, :, :]).sum(axis=2)
        lettered = _has_letter(texts) & bool(self.languages)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ~lettered
        best = loss.argmin(axis=1)
        ordered = np.sort(loss, axis=1)
        close = ordered[:, 1] - ordered[:, 0] < AMBIGUOUS_GAP if loss.shape[1] > 1 else np.zeros(len(texts), bool)
        score = 1 / np.exp(ordered[:, :1] - ordered).sum(axis=1)
        names = [self.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, score, 0.0), close | ~lettered


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any alphabet."""
    data, begins = utf8(texts, " ")
    ascii_letter = np.add.reduceat((_CODES[data] > 0) & (data < 128), begins[:-1], dtype=np.int64) > 0
    unsure = np.flatnonzero(~ascii_letter & (np.add.reduceat(data > 127, begins[:-1], dtype=np.int64) > 0))
    for i in unsure:
        ascii_letter[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return ascii_letter


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """``lang, slot, n``: trigrams of all rows of ``lang, _text``, added up in each task before they are sent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in in_slices(batch):
                slots, starts = trigram_slots(part["_text"])
                languages = part["lang"].dictionary_encode()
                names = languages.dictionary.to_pylist()
                of = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(starts)).astype(np.int64)
                counts = np.bincount(of * SLOTS + slots, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
                for name, row in zip(names, counts, strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            full = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(full), pa.string()),
                                              "slot": pa.array(full, pa.int32()), "n": pa.array(row[full], pa.int64())})

    return (labelled.mapInArrow(count, "lang string, slot int, n long")
                    .groupBy("lang", "slot").agg(F.sum("n").alias("n")))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of all languages in ``lang, _text``; its size depends on the number of languages alone."""
    counts = count_trigrams(labelled.where("lang is not null and _text is not null")).toArrow()
    names = counts["lang"].to_pylist()
    languages = sorted(set(names))
    table = np.zeros((len(languages), SLOTS))
    place = {name: i for i, name in enumerate(languages)}
    table[[place[n] for n in names], counts["slot"].to_numpy()] = counts["n"].to_numpy()
    table[:, 0] = 0
    shares = (table + _SMOOTHING) / (table + _SMOOTHING).sum(axis=1, keepdims=True) if languages else table
    codes = codewords(len(languages))
    weights = [np.log(shares[bit].mean(axis=0) / shares[~bit].mean(axis=0)) for bit in codes.T]
    weights = np.array(weights, np.float32).reshape(len(weights), SLOTS)
    weights[:, 0] = 0
    return LanguageModel(languages, codes, weights)


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, chosen by a checksum of the identifier."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.where(~held_out()).select("lang", F.col("text").alias("_text"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, held_out, lang_pred, score, ambiguous``.

    Learns from the non-null ``lang`` of documents that aren't held out, and
    predicts from the text alone. A text that is null or has no letter is
    ``und`` with score 0, as is every text if there is nothing to learn from.
    """
    model = learn_languages(_labelled(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                names, scores, close = model.predict(part["_text"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "held_out": part["held_out"], "lang_pred": pa.array(names, pa.string()),
                    "score": pa.array(scores, pa.float64()), "ambiguous": pa.array(close, pa.bool_())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("text").alias("_text"))
                .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean"))


def least_fit(model: LanguageModel, labelled: DataFrame) -> float | None:
    """Half of what 99 of 100 texts in a known language reach in :meth:`LanguageModel.fit`; none if there are none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                yield pa.RecordBatch.from_pydict({"fit": pa.array(model.fit(part["_text"])[0], pa.float64())})

    usual = labelled.where("lang is not null and _text is not null").select("_text").mapInArrow(measure, "fit double").agg(
        F.percentile_approx("fit", 0.01)).first()[0]
    return None if usual is None else usual / 2


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are in a known language, unchanged: those without text or letters go, and those that fit no language.

    A text fits none if its trigrams say less than :func:`least_fit` for the nearest one, with an allowance
    for short texts, of which little can be said. An ambiguous text stays, since it is in one of the known languages. If
    documents to learn from have fewer than two languages, every text with a letter stays.
    """
    model = learn_languages(_labelled(docs))
    least = least_fit(model, _labelled(docs)) if len(model.languages) > 1 else None

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, "text"):
                known = _has_letter(part["text"])
                if least is not None:
                    fit, trigrams = model.fit(part["text"])
                    known &= fit >= least - ALLOWANCE / trigrams ** 0.5
                yield part.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every text in ``documents``."""
    return identify_languages(read_table(spark, folder, "documents"))
