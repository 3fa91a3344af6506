"""Fingerprints by locally consistent parsing: equal passages get equal names wherever they stand.

A text is parsed bottom-up. On each level, runs of one symbol become one symbol;
deterministic coin tossing then compares every symbol with its left neighbour
until labels are below six, and a phrase begins wherever a label is a local
maximum. This depends on a few neighbours alone, so a passage is cut alike at
any offset but near its ends. A phrase is named by its symbols, and the names
are the symbols of the next level, where phrases are about three times longer.
This goes on until three phrases or fewer hold the whole text.

A fingerprint is a sample of the names of all levels. Higher levels weigh more,
in step with their phrases' length up to about 120 bytes, so short texts still have names to compare
and long ones are told by their longer phrases. Beyond that a single edit changes most phrases, so these weigh less again. The share of names that two
fingerprints have in common estimates how much wording the texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices, utf8
from touchline.llm.shingles import mix
from touchline.llm.tables import read_table, whole_text

NAMES = 64          # names in a fingerprint
_MOST_LEVELS = 20   # phrases of 3 ** 20 bytes, more than a text can have
_HEAVIEST = 4        # the level with phrases of about 120 bytes
_SYMBOLS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_WEIGHTS = np.random.default_rng(6).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWEST_BIT = np.array([0] + [(x & -x).bit_length() - 1 for x in range(1, 256)], np.uint8)
_ONE = np.uint64(1)


def _starts_after(kept: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts begin once only the places in ``kept`` are left."""
    return np.searchsorted(kept, starts)


def next_level(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of each text; ``starts`` has the beginning of each text that isn't empty."""
    new = np.r_[True, names[1:] != names[:-1]]
    new[starts] = True
    kept = np.flatnonzero(new)
    length = np.diff(np.r_[kept, len(names)]).astype(np.uint64)
    names, starts = names[kept], _starts_after(kept, starts)
    names = np.where(length > 1, mix(names + length), names)

    apart = names[1:] ^ names[:-1]
    bit = np.bitwise_count((apart & (~apart + _ONE)) - _ONE)
    label = np.r_[np.uint8(0), 2 * bit + (names[1:] >> bit & _ONE).astype(np.uint8)]
    label[starts] = names[starts] & _ONE
    for _ in range(3):
        low = _LOWEST_BIT[label[1:] ^ label[:-1]]
        then = np.r_[np.uint8(0), 2 * low + (label[1:] >> low & 1)]
        then[starts] = label[starts] & 1
        label = then

    falls = np.r_[label[:-1] > label[1:], True]
    falls[starts[1:] - 1] = True   # a text's last symbol has nothing after it
    begins = np.r_[True, label[1:] > label[:-1]] & falls
    begins[starts] = True
    kept = np.flatnonzero(begins)
    length = np.diff(np.r_[kept, len(names)])
    place = np.arange(len(names)) - np.repeat(kept, length)
    sums = np.add.reduceat(names * _WEIGHTS[place & 255], kept)
    return mix(sums + length.astype(np.uint64)), _starts_after(kept, starts)


def sketches(texts: pa.Array) -> list[list[int]]:
    """The sampled names of each text, in order, as 32-bit numbers; an empty text has none.

    The smallest numbers are taken. Dividing a name by its level's weight makes
    it that much likelier to be among them.
    """
    data, begins = utf8(texts)
    full = np.flatnonzero(np.diff(begins))
    found: list[list[int]] = [[] for _ in range(len(texts))]
    if len(full):
        names, starts, growing, sampled = _SYMBOLS[data], begins[full], full, {text: [] for text in full.tolist()}
        for level in range(1, _MOST_LEVELS + 1):
            names, starts = next_level(names, starts)
            for text, part in zip(growing.tolist(), np.split((names >> np.uint64(32)).astype(np.uint32) // np.uint32(3 ** max(0, min(level, 2 * _HEAVIEST - level))), starts[1:]), strict=True):
                sampled[text].append(part)
            sizes = np.diff(np.r_[starts, len(names)])
            names, growing, sizes = names[np.repeat(sizes > 3, sizes)], growing[sizes > 3], sizes[sizes > 3]
            if not len(growing):
                break
            starts = np.cumsum(sizes) - sizes
        for text, parts in sampled.items():
            found[text] = np.unique(np.concatenate(parts))[:NAMES].tolist()
    return found


def likeness(a: list[int], b: list[int]) -> float:
    """Estimated share of common names, from 0 to 1; two empty texts are alike."""
    if not a or not b:
        return float(a == b)
    both = set(a) & set(b)
    smallest = sorted({*a, *b})[:NAMES]
    return sum(x in both for x in smallest) / len(smallest)


def written(sketch: list[int]) -> str:
    return "".join(f"{x:08x}" for x in sketch)


def with_next(docs: DataFrame) -> DataFrame:
    """``_part, _extra, _key, doc_id, _text`` dealt out so that each part is in order of ``doc_id`` and ends with the next part's first row.

    Parts begin at quantiles of the identifiers, so only one boundary per part
    reaches the driver and texts are shuffled once. Missing identifiers come last.
    """
    parts = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_key"),
                        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
    quantiles = F.percentile_approx("_key", [i / parts for i in range(1, parts)], 10 * parts)
    least, inner = keyed.agg(F.min("_key"), quantiles).first()
    bounds = np.unique(np.array([*(inner or []), *([] if least is None else [least])], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["_key"].to_numpy()
            part = np.searchsorted(bounds, keys, side="right") - 1
            first = np.flatnonzero(bounds[part] == keys)
            for rows, at, extra in ((np.arange(len(keys)), part, False), (first, (part[first] - 1) % len(bounds), True)):
                chosen = batch if not extra else batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at, pa.int32()), pa.array([extra] * len(rows), pa.bool_()), *chosen.columns],
                    names=["_part", "_extra", "_key", "doc_id", "_text"])

    return (keyed.mapInArrow(deal, "_part int, _extra boolean, _key long, doc_id long, _text string")
                 .repartition(parts, "_part").sortWithinPartitions("_part", "_extra", "_key", F.length("_text"), F.xxhash64("_text")))


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the text with its last half exchanged, and how near they are.

    The last half of the characters gives way to as many from the start of the
    next document in order of ``doc_id``; the first follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None   # the last row: its part, identifier, text and sketch
        for batch in batches:
            for part in in_slices(batch):
                rows, edited = [], []
                for number, extra, name, text, sketch in zip(
                        part["_part"].to_pylist(), part["_extra"].to_pylist(), part["doc_id"].to_pylist(),
                        part["_text"].to_pylist(), sketches(part["_text"]), strict=True):
                    if waiting is not None and waiting[0] == number:
                        _, before, old, own = waiting
                        half = len(old) // 2
                        edited.append(old[:len(old) - half] + text[:half])
                        rows.append((before, len(old), own, sketch))
                    waiting = None if extra else (number, name, text, sketch)
                changed = sketches(pa.array(edited, pa.string()))
                columns = zip(*((
                    name, size, hashlib.sha256(text.encode()).hexdigest(), written(own), written(other),
                    likeness(own, other), likeness(own, following))
                    for (name, size, own, following), text, other in zip(rows, edited, changed, strict=True)), strict=True)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()), strict=True)],
                        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, and how well they tell a half-changed text from another one."""
    return compare_fingerprints(read_table(spark, folder, "documents"))
