"""Keeping benchmark items out of training texts, by a generalised suffix automaton of the items.

The automaton holds every sequence of words that occurs in an item. A text's
words are streamed through it, which tells at each word how many of the last
words stand together in some item. Where these reach ``window`` words, or a
whole shorter item, the words are hit.

Items go through in passes of about ``CHARACTERS_PER_PASS`` characters, so that an
automaton has a bounded size however many items there are. A single longer item
makes a pass of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.batches import in_slices
from touchline.llm.shingles import mix, word_hashes
from touchline.llm.tables import cut_lineage, read_table, whole_text

WINDOW = 10
CHARACTERS_PER_PASS = 1_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BETWEEN = np.array([b < 128 and not _WORD.match(chr(b)) for b in range(256)])   # bytes beyond ASCII belong to words
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(T.LongType())),
                       T.StructField("items", T.ArrayType(T.StringType()))])


class PassageAutomaton:
    """All word sequences of the items, and which items have a given window of words."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.after: list[dict[int, int]] = [{}]   # the state that a word leads to
        self.shorter, self.longest = [-1], [0]    # the state of the longest suffix that occurs elsewhere too; length of a state's longest sequence
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._grow(state, word)
        self.least = min((len(words) for _, words in items), default=window)
        self.least = min(self.least, window)
        self.windows: dict[int, set[str]] = {}                # items by the state of a window
        self.wholes: dict[int, dict[int, set[str]]] = {}      # short items by state and length
        self._name(items)
        short = np.array([w for _, words in items for w in [*words, 0]], np.uint64)
        self.known = np.unique(_grams(short, min(self.least, 2)))

    def _add(self, longest: int, shorter: int, after: dict[int, int]) -> int:
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.after.append(after)
        return len(self.after) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` and ``word`` alone, parted from longer sequences if needed."""
        old, length = self.after[state][word], self.longest[state] + 1
        if self.longest[old] == length:
            return old
        new = self._add(length, self.shorter[old], dict(self.after[old]))
        self.shorter[old] = new
        while state >= 0 and self.after[state].get(word) == old:
            self.after[state][word] = new
            state = self.shorter[state]
        return new

    def _grow(self, state: int, word: int) -> int:
        """Add a word after the sequence that ends in ``state``."""
        if word in self.after[state]:
            return self._split(state, word)
        new = self._add(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def _name(self, items: list[tuple[str, list[int]]]) -> None:
        """Note for each state where its window ends up, then which items pass there."""
        order = sorted(range(1, len(self.after)), key=self.longest.__getitem__)
        self.window_state = list(range(len(self.after)))
        for state in order:
            if self.longest[self.shorter[state]] >= self.window:
                self.window_state[state] = self.window_state[self.shorter[state]]
        for name, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.after[state][word]
                if at >= self.window:
                    self.windows.setdefault(self.window_state[state], set()).add(name)
            if len(words) < self.window:
                self.wholes.setdefault(state, {}).setdefault(len(words), set()).add(name)
        self.whole_state = [-1] * len(self.after)   # the nearest state with whole items, from this one to shorter ones
        for state in order:
            self.whole_state[state] = state if state in self.wholes else self.whole_state[self.shorter[state]]

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Where occurring windows and short items end, how many words they have, and whose they are."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.after[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word not in self.after[state]:
                continue
            state, length = self.after[state][word], length + 1
            if length >= self.window:
                yield end, self.window, self.windows[self.window_state[state]]
            whole = self.whole_state[state]
            while whole >= 0:
                for size, names in self.wholes[whole].items():
                    if size <= length:
                        yield end, size, names
                whole = self.whole_state[self.shorter[whole]]


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each word, or of each word and the next."""
    return words if n == 1 else mix(words[:-1] * np.uint64(3) + mix(words[1:])) if len(words) else words


def _known(automaton: PassageAutomaton, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of a text's words in which every word, or pair of neighbours, occurs in some item.

    Only they can hold a window, so only they are streamed.
    """
    n = min(automaton.least, 2)
    grams = _grams(words, n)
    if not len(grams) or not len(automaton.known):
        return
    at = np.minimum(np.searchsorted(automaton.known, grams), len(automaton.known) - 1)
    known = np.concatenate([automaton.known[at] == grams, [False] * n])
    if n == 2:
        known[first[1:-1][first[1:-1] > 0] - 1] = False   # a pair across two texts
        edges = np.flatnonzero(np.diff(known.view(np.int8), prepend=0))
        starts, ends = edges[::2], edges[1::2] + 1
    else:
        cut = np.zeros(len(known), bool)
        cut[first[:-1]] = True
        starts = np.flatnonzero(known & (np.r_[True, ~known[:-1]] | cut))
        ends = np.flatnonzero(known & np.r_[~known[1:] | cut[1:], True]) + 1
    long = ends - starts >= automaton.least
    yield from zip(starts[long].tolist(), ends[long].tolist(), strict=True)


def find_hits(automaton: PassageAutomaton, texts: pa.Array) -> list[tuple[int, list[int], set[str]]]:
    """Per text its number of words, bounds of the stretches of words that are hit, and names of the items found."""
    words, first = word_hashes(texts, _BETWEEN)
    rows: list[tuple[int, list[int], set[str]]] = [(n, [], set()) for n in np.diff(first).tolist()]
    for start, end in _known(automaton, words, first):
        text = int(np.searchsorted(first, start, side="right")) - 1
        _, hits, names = rows[text]
        offset = start - int(first[text])
        for stop, size, found in automaton.stream(words[start:end].tolist()):
            names |= found
            begin, stop = offset + stop - size, offset + stop
            while hits and hits[-2] >= begin:   # swallowed by a longer one that ends here
                del hits[-2:]
            if hits and hits[-1] >= begin:
                hits[-1] = stop
            else:
                hits += [begin, stop]
    return rows


def _merged(spans: list[int]) -> list[int]:
    """Bounds of stretches from several passes, joined where they meet."""
    merged: list[int] = []
    for begin, end in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return merged


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs``, which hold ``_text``, with ``_found``: its number of words, hit stretches and the items they come from.

    ``items`` has ``item_id`` and ``text``. Stretches are given by word numbers from 0, ends exclusive, as a
    flat list. An item without an identifier is found like any other but has no name.
    """
    spark = docs.sparkSession
    listed = items.select(F.col("item_id").cast("string").alias("name"), whole_text().alias("text")).distinct()
    size = listed.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = max(1, -(-size // CHARACTERS_PER_PASS))
    schema = T.StructType([*docs.schema.fields, T.StructField("_found", _FOUND)])
    found = docs.withColumn("_found", F.lit(None).cast(_FOUND))
    for number in range(passes):
        own = listed.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number).toArrow()   # about CHARACTERS_PER_PASS
        words, first = word_hashes(own["text"].combine_chunks(), _BETWEEN) if own.num_rows else ([], [0])
        automaton = spark.sparkContext.broadcast(PassageAutomaton(
            [(name, words[a:b].tolist()) for name, a, b in zip(own["name"].to_pylist(), first[:-1], first[1:], strict=True)], window))

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in in_slices(batch):
                    rows = []
                    for (n, hits, names), before in zip(find_hits(automaton.value, part["_text"]), part["_found"].to_pylist(), strict=True):
                        if before:
                            hits, names = _merged(hits + before["hits"]), names | set(before["items"])
                        rows.append({"n_words": n, "hits": hits, "items": list(names)})
                    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(rows, kind)], names=part.schema.names)

        found = found.mapInArrow(search, schema)
        if number < passes - 1:
            found = cut_lineage(found)
    return found


def _n_hit() -> Column:
    """The number of words in the stretches: ends less starts."""
    signed = F.transform("_found.hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    A null or empty text has no words. Repeated rows each have a row of their own.
    Items without words, or an empty table of items, hit nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
    names = F.array_sort(F.array_compact("_found.items"))
    return overlaps(texts, items, window).select("doc_id", "_found.n_words", _n_hit().alias("n_hit"), names.alias("_names")).select(
        "doc_id", "n_words", "n_hit", F.size("_names").cast("long").alias("n_items"),
        F.sha2(F.array_join("_names", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the stretches of text that stand in an item, and without documents made up of more than ``coverage`` of them.

    Columns stay as they are, and so do texts without a hit, to the letter.
    """
    rows = docs.select(F.struct("*").alias("_row"), whole_text().alias("_text"))
    found = overlaps(rows, items, window).where(_n_hit() <= F.col("_found.n_words") * coverage)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch["_text"].to_pylist(), batch["_found"].to_pylist(), strict=True):
                if hits := found["hits"]:
                    places, kept, at = [m.span() for m in _WORD.finditer(text)], [], 0
                    for begin, end in zip(hits[::2], hits[1::2], strict=True):
                        kept.append(text[at:places[begin][0]])
                        at = places[end - 1][1]
                    text = "".join([*kept, text[at:]])
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(texts, pa.string())], names=["_row", "_text"])

    schema = T.StructType([f for f in found.schema.fields if f.name != "_found"])
    changed = found.mapInArrow(cut, schema)
    text = F.when(F.col("_row.text").isNotNull(), F.col("_text")).alias("text")
    return changed.select(*[text if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in every text of ``documents``."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
