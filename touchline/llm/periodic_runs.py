"""Finding stretches of words that repeat with a short period, by an enhanced suffix array.

A run of four periods or more begins anew at each period, so its suffixes stand
together in the suffix array. Every border between two neighbouring suffixes parts
an LCP interval of some depth in two. For each suffix in the smaller part, the
inverse suffix array tells whether the suffix ``depth`` words before or after stands
in the other part. If so, both begin with the same ``depth`` words and differ right
after: a square that can't be moved to the right. Moved to the left as far as it
goes, it spans its run. Squares of the same run, of one or several periods, are merged.

Many short texts go through one suffix array. A word of one text never equals one
of another there, and a word that is too rare in its text to be part of a run
equals no other, so sorting ends early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.llm.tables import WHITE_SPACE, whole_text

PERIODS = 4      # a run has at least so many
SHORTEST = 6     # words of a run, at least
AT_ONCE = 2_000_000   # suffixes that are looked up together


def word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, and the place of each text's first word among them."""
    parts = pc.split_pattern_regex(texts.cast(pa.large_string()), WHITE_SPACE + "+")
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


def _symbols(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """A number per word, equal for equal words of the same text if they are frequent enough for a run."""
    codes = pc.dictionary_encode(words).indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = text * (int(codes.max(initial=0)) + 1) + codes
    _, own, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(counts[own] >= PERIODS, own, len(keys) + np.arange(len(keys)))


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all places by their first 1, 2, 4, ... symbols, until all differ; the last are those of the whole suffixes.

    Places with equal symbols have equal ranks. A last entry stands for the end.
    """
    n = len(symbols)
    rank, active, ranks, step = np.zeros(n + 1, np.int64), np.arange(n), [], 0
    rank[n] = -1
    keys = symbols
    while len(active):
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        old = rank[active]   # the place at which its former group begins
        group = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        begins = np.repeat(group, np.diff(np.r_[group, len(active)]))
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(active)])
        rank = rank.copy()
        rank[active] = old + np.repeat(starts, sizes) - begins
        ranks.append(rank.astype(np.int32))
        active = active[np.repeat(sizes, sizes) > 1]
        step = 2 * step or 1
        keys = rank[active] * (n + 2) + rank[np.minimum(active + step, n)] + 1
    return ranks


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def _nearest_lower(values: np.ndarray, at: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """The nearest place before (``step`` -1) or after each of ``at`` whose value is lower, or equal if so wanted."""
    jump = np.arange(len(values)) + step
    waiting = at
    while len(waiting):
        there = values[jump[waiting]]
        waiting = waiting[there > values[waiting] if equal else there >= values[waiting]]
        jump[waiting] = jump[jump[waiting]]
    return jump[at]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, in order of start and period."""
    none = np.zeros((0, 3), np.int64)
    if not len(symbols):
        return none
    ranks = suffix_ranks(symbols)
    n, place = len(symbols), ranks[-1]
    suffixes = np.argsort(place[:n])
    depth = np.full(n + 1, -1, np.int64)   # of the interval that a border parts; the border k lies before suffix k
    depth[1:n] = 0
    alike = 1 + np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    depth[alike] = _common_prefixes(ranks, suffixes[alike - 1], suffixes[alike])
    low, high = _nearest_lower(depth, alike, -1, False), _nearest_lower(depth, alike, 1, True)
    wide = high - low >= PERIODS
    border, low, high = alike[wide], low[wide], high[wide]
    left = border - low <= high - border   # the smaller part
    begin, size = np.where(left, low, border), np.where(left, border - low, high - border)
    other, other_end = np.where(left, border, low), np.where(left, high, border)
    squares = []
    upto = np.cumsum(size)
    for chunk in np.split(np.arange(len(border)), np.flatnonzero(np.diff(upto // AT_ONCE)) + 1):
        own = np.repeat(chunk, size[chunk])
        inside = np.arange(len(own)) - np.repeat(upto[chunk] - size[chunk] - (upto[chunk[0]] - size[chunk[0]] if len(chunk) else 0), size[chunk])
        suffix, period = suffixes[begin[own] + inside], depth[border[own]]
        for shift in (0, -1):   # the square begins here, or a period before
            partner = suffix + (period if shift == 0 else -period)
            met = place[np.clip(partner, 0, n)]
            good = (partner >= 0) & (partner < n) & (met >= other[own]) & (met < other_end[own])
            squares.append(np.stack([suffix[good] + shift * period[good], period[good]], axis=1))
    start, period = np.concatenate(squares).T if squares else none[:, :2].T
    end = start + 2 * period
    for k in range(len(ranks) - 1, -1, -1):   # to the left, as long as words a period apart are equal
        back = start - (1 << k)
        start = np.where((back >= 0) & (ranks[k][np.maximum(back, 0)] == ranks[k][np.maximum(back, 0) + period]), back, start)
    runs = np.stack([start, end - start, period], axis=1)
    runs = runs[np.lexsort((period, end, start))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else runs   # the smallest period of each
    runs = runs[runs[:, 1] >= np.maximum(SHORTEST, PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: pa.Array, first: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words but for those that a run repeats, joined by spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[first]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(keep))), pa.scalar(" ", pa.large_string()))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, runs, text``: its runs and its text with each run cut down to one period.

    ``runs`` holds ``start, length, period`` in words, in order of start and period. Words are joined by single
    spaces. A null text counts as empty and has no words. A very long text goes
    through a suffix array of its own, with memory in proportion to its length.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch):
                words, first = word_lists(part["_text"])
                runs = find_runs(_symbols(words, first))
                text = np.searchsorted(first, runs[:, 0], side="right") - 1
                own = runs - np.stack([first[text], 0 * text, 0 * text], axis=1)
                offsets = pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32())
                fields = pa.StructArray.from_arrays([pa.array(own[:, i]) for i in range(3)], fields=list(kind.value_type))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "runs": pa.ListArray.from_arrays(offsets, fields, type=kind),
                    "text": _collapsed(words, first, runs).cast(pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text")).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def measure_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of equally many periods the run with the smallest start, then period counts. Without a run, its columns are null.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
                       lambda best, run: F.when(more(best, run), run).otherwise(best))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
