"""Token counts that follow edits: only the text around an edit is encoded again.

Every document keeps a segment tree. Its leaves hold some pre-tokens each, with
their lengths and token counts; its nodes hold sums of characters and tokens.
:func:`count_texts` builds the trees once, and they are stored like any other
column. :func:`edit_texts` takes stored trees and edits, and returns the trees
of the edited texts, ready for the next edits.

An edit is located by walking down the character sums. The text around it, from
before the longest special token that it could complete, is cut into pre-tokens
again until a cut falls on an old one; from there on nothing can differ. Only
the leaves in between are opened and replaced, and the sums on their paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.llm.byte_pairs import BytePairs, loaded, vocabulary_path
from touchline.llm.tables import whole_text

LEAF = 64   # pre-tokens of a new leaf; one that grows beyond four times as many is split
EDITS = "array<struct<start:long,length:long,text:string>>"
TREE = "struct<characters:array<long>,tokens:array<long>,leaves:array<struct<text:string,lengths:array<int>,tokens:array<int>>>>"
_EDITED = ("n_tokens", "n_chars", "old_tokens", "old_chars", "encoded_chars")
_EDITED_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in _EDITED)

Leaf = tuple[list[str], list[int]]   # pre-tokens, and the tokens of each


def cut_leaves(words: list[str], counts: list[int]) -> list[Leaf]:
    return [(words[i:i + LEAF], counts[i:i + LEAF]) for i in range(0, len(words), LEAF)]


def sum_tree(sums: Sequence[int]) -> list[int]:
    """Sums of all nodes, the root at 1, the children of i at 2i and 2i + 1, the leaves in the second half."""
    width = 1 << (max(1, len(sums)) - 1).bit_length()
    nodes = [0] * width + [*sums] + [0] * (width - len(sums))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class CountedText:
    """A text as a segment tree over leaves of pre-tokens.

    A leaf is given as it is, or as the number of a stored one, which ``read``
    opens when an edit comes near it.
    """

    def __init__(self, coder: BytePairs, leaves: Sequence[Leaf | int], characters: list[int], tokens: list[int],
                 read: Callable[[int], Leaf] | None = None, count: Callable[[list[str]], list[int]] | None = None):
        self._coder, self._read, self._count, self.encoded = coder, read, count or coder.count, 0
        self.leaves: list[Leaf | int] = [*leaves] or [([], [])]
        self._characters, self._tokens = [*characters], [*tokens]
        self._reach = max(map(len, coder.special), default=1)

    @classmethod
    def of(cls, coder: BytePairs, text: str) -> CountedText:
        words = coder.units(text)
        leaves = cut_leaves(words, coder.count(words))
        return cls(coder, leaves, *sums_of(leaves))

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def characters(self) -> int:
        return self._characters[1]

    def stored(self) -> tuple[list[Leaf | int], list[int], list[int]]:
        """Leaves and sums to store; leaves that edits have emptied are left out."""
        width = len(self._characters) // 2
        full = [i for i in range(len(self.leaves)) if self._characters[width + i]]
        if len(full) == len(self.leaves):
            return self.leaves, self._characters, self._tokens
        return ([self.leaves[i] for i in full],
                *(sum_tree([sums[width + i] for i in full]) for sums in (self._characters, self._tokens)))

    def _open(self, leaf: int) -> Leaf:
        found = self.leaves[leaf]
        return self._read(found) if isinstance(found, int) else found

    def _locate(self, place: int) -> tuple[int, int, int]:
        """Leaf and pre-token that hold the character before ``place``, and where the pre-token starts."""
        node, before, width = 1, 0, len(self._characters) // 2
        while node < width:
            node *= 2
            if before + self._characters[node] < place:
                before += self._characters[node]
                node += 1
        leaf = min(node - width, len(self.leaves) - 1)
        words = self._open(leaf)[0]
        for i, word in enumerate(words):
            if before + len(word) >= place:
                return leaf, i, before
            before += len(word)
        return leaf, len(words), before

    def _one_earlier(self, leaf: int, word: int, begin: int) -> tuple[int, int, int]:
        """The pre-token before: white space is shared out between two pre-tokens by what follows both."""
        while leaf and not word:
            leaf -= 1
            word = len(self._open(leaf)[0])
        return (leaf, word - 1, begin - len(self._open(leaf)[0][word - 1])) if word else (leaf, word, begin)

    def _words_from(self, leaf: int, word: int) -> Iterator[tuple[int, int, str]]:
        for at in range(leaf, len(self.leaves)):
            words = self._open(at)[0]
            for i in range(word if at == leaf else 0, len(words)):
                yield at, i, words[i]

    def replace(self, start: int, length: int, text: str) -> None:
        """Put ``text`` in the place of ``length`` characters from ``start``; both are held within the text."""
        start = min(max(0, start), self.characters)
        end = min(start + max(0, length), self.characters)
        leaf, word, begin = self._one_earlier(*self._locate(max(0, start - self._reach)))
        rest, old, at, more = self._words_from(leaf, word), "", begin, 4
        last, cuts = (leaf, word), {}   # cuts: places behind the edit where an old pre-token ends, and which
        while True:
            ahead = 0
            for b, i, piece in rest:
                old, at, last = old + piece, at + len(piece), (b, i + 1)
                if at >= end:
                    cuts[at - end], ahead = last, ahead + 1
                    if ahead == more:
                        break
            changed = old[:start - begin] + text + old[end - begin:]
            new, done, tail = [], 0, len(changed) - (start - begin) - len(text)
            for piece in self._coder.units(changed):
                new.append(piece)
                done += len(piece)
                behind = tail - (len(changed) - done)
                # a cut may depend on what follows it, as far as a special token reaches
                if behind in cuts and (len(changed) - done >= self._reach or at == self.characters):
                    return self._put((leaf, word), cuts[behind], new)
            if at == self.characters:
                return self._put((leaf, word), last, new)
            more *= 2

    def _put(self, first: tuple[int, int], last: tuple[int, int], words: list[str]) -> None:
        counts = self._count(words)
        self.encoded += sum(map(len, words))
        (a, i), (b, j) = first, last
        head, tail = self._open(a), self._open(b)
        merged = head[0][:i] + words + tail[0][j:], head[1][:i] + counts + tail[1][j:]
        new = [merged] if len(merged[0]) <= 4 * LEAF else cut_leaves(*merged)
        new += [([], [])] * (b - a + 1 - len(new))
        sums, width = sums_of(new, leaves_only=True), len(self._characters) // 2
        for nodes, fresh in zip((self._characters, self._tokens), sums, strict=True):
            if len(new) > b - a + 1:   # the leaves behind move on
                nodes[:] = sum_tree([*nodes[width:width + a], *fresh, *nodes[width + b + 1:width + len(self.leaves)]])
                continue
            nodes[width + a:width + b + 1] = fresh
            low, high = (width + a) >> 1, (width + b) >> 1
            while low:
                for node in range(low, high + 1):
                    nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
                low, high = low >> 1, high >> 1
        self.leaves[a:b + 1] = new


def sums_of(leaves: Sequence[Leaf], leaves_only: bool = False) -> tuple[list[int], list[int]]:
    """Characters and tokens of all nodes over the leaves, or of the leaves alone."""
    sums = [sum(map(len, words)) for words, _ in leaves], [sum(counts) for _, counts in leaves]
    return sums if leaves_only else (sum_tree(sums[0]), sum_tree(sums[1]))


def _apply(text: CountedText, edits: list[dict | None]) -> CountedText:
    for edit in edits:
        if edit is not None:
            text.replace(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
    return text


def _lists(rows: list[list[int]], kind: type) -> pa.ListArray:
    ends = [0, *accumulate(map(len, rows))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(rows), kind, ends[-1])))


def _leaf_column(leaves: list[Leaf]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(["".join(words) for words, _ in leaves], pa.string()),
         _lists([[*map(len, words)] for words, _ in leaves], np.int32), _lists([counts for _, counts in leaves], np.int32)],
        names=["text", "lengths", "tokens"])


def _reader(leaves: pa.StructArray) -> Callable[[int], Leaf]:
    """Opens stored leaves by number, each once."""
    texts, lengths, counts = leaves.flatten()
    bounds = lengths.offsets.to_numpy()
    lengths, counts = lengths.values.to_numpy(), counts.values.to_numpy()   # both have an entry per pre-token

    @cache
    def read(leaf: int) -> Leaf:
        text, inside = texts[leaf].as_py(), slice(bounds[leaf], bounds[leaf + 1])
        ends = lengths[inside].cumsum().tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)], counts[inside].tolist()

    return read


def _tree_column(characters: list[list[int]], tokens: list[list[int]], leaves: pa.StructArray, sizes: list[int]) -> pa.StructArray:
    """Trees of several texts; ``sizes`` tells how many of the leaves each has."""
    return pa.StructArray.from_arrays(
        [_lists(characters, np.int64), _lists(tokens, np.int64),
         pa.ListArray.from_arrays(pa.array([0, *accumulate(sizes)], pa.int32()), leaves)], names=["characters", "tokens", "leaves"])


def _count_batches(batches: Iterator[pa.RecordBatch], file: str, keep_edits: bool) -> Iterator[pa.RecordBatch]:
    coder = loaded(file)
    for batch in batches:
        for part in in_slices(batch):
            words = [coder.units(text) for text in part["_text"].to_pylist()]
            leaves = [cut_leaves(*text) for text in zip(words, coder.counts(words), strict=True)]
            characters, tokens = zip(*map(sums_of, leaves), strict=True)
            columns = {"doc_id": part["doc_id"], "n_tokens": pa.array([sums[1] for sums in tokens], pa.int64()),
                       "n_chars": pa.array([sums[1] for sums in characters], pa.int64()),
                       "tree": _tree_column(characters, tokens, _leaf_column([*chain.from_iterable(leaves)]), [*map(len, leaves)])}
            yield pa.RecordBatch.from_pydict(columns | ({"edits": part["edits"]} if keep_edits else {}))


def _edit_batches(batches: Iterator[pa.RecordBatch], file: str, trees: bool) -> Iterator[pa.RecordBatch]:
    coder = loaded(file)
    for part in chain.from_iterable(in_slices(batch, "n_chars") for batch in batches):
        characters, tokens, leaves = part["tree"].flatten()
        places, stored = leaves.offsets.to_pylist(), leaves.values
        read = _reader(stored)
        given = list(zip(places, places[1:], characters.to_pylist(), tokens.to_pylist(), part["edits"].to_pylist(), strict=False))
        run = lambda count: [_apply(CountedText(coder, range(a, b), c, t, read, count), edits or []) for a, b, c, t, edits in given]
        new: dict[str, int] = {}   # the edits run once to find new pre-tokens, which are then merged together
        run(lambda words: [new.setdefault(w, 0) for w in words])
        new = dict(zip(new, coder.count([*new]), strict=True))
        edited = run(lambda words: [new[w] for w in words])
        rows = [(text.tokens, text.characters, t[1], c[1], text.encoded) for text, (_, _, c, t, _) in zip(edited, given, strict=True)]
        columns = {"doc_id": part["doc_id"]} | {n: pa.array(c, pa.int64()) for n, c in zip(_EDITED, zip(*rows, strict=True), strict=True)}
        if trees:
            kept, *sums = zip(*(text.stored() for text in edited), strict=True)
            fresh = [leaf for leaf in chain.from_iterable(kept) if not isinstance(leaf, int)]
            number = iter(range(len(stored), len(stored) + len(fresh)))
            order = [leaf if isinstance(leaf, int) else next(number) for leaf in chain.from_iterable(kept)]
            every = pa.concat_arrays([stored, _leaf_column(fresh).cast(stored.type)]).take(pa.array(order, pa.int64()))
            columns["tree"] = _tree_column(*sums, every, [*map(len, kept)])
        yield pa.RecordBatch.from_pydict(columns)


def _given(docs: DataFrame, edits: bool) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"),
                       *[F.col("edits").cast(EDITS).alias("edits")] * edits)


def count_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document ``doc_id, n_tokens, n_chars, tree``.

    Counts are those of the vocabulary file at ``path``; the string of a special
    token is one token. A null or empty text has none, and a tree without leaves.
    A text of any length is one row: its tree takes about twice its size.
    """
    file = path or vocabulary_path()
    return _given(docs, edits=False).mapInArrow(lambda batches: _count_batches(batches, file, keep_edits=False),
                                                f"doc_id long, n_tokens long, n_chars long, tree {TREE}")


def edit_texts(counted: DataFrame, path: str | None = None) -> DataFrame:
    """Counts and trees of :func:`count_texts` after edits, from the stored trees alone.

    ``counted`` has a column ``edits``, a list of ``start, length, text``: from
    code point ``start`` on, ``length`` give way to ``text``. Edits apply in
    order, each to what the ones before it left; places beyond the text are held
    within it, and null lists, edits and fields count as empty. Added to ``doc_id,
    n_tokens, n_chars, tree`` are ``old_tokens``, ``old_chars`` and ``encoded_chars``,
    which tells how much had to be encoded again.
    """
    file = path or vocabulary_path()
    return (counted.select("doc_id", "n_chars", "tree", F.col("edits").cast(EDITS).alias("edits"))
                   .mapInArrow(lambda batches: _edit_batches(batches, file, trees=True), f"{_EDITED_SCHEMA}, tree {TREE}"))


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document ``doc_id, n_tokens, edited_tokens, n_chars, edited_chars, encoded_chars``.

    ``docs`` has ``doc_id``, ``text`` and ``edits`` as :func:`edit_texts` takes
    them. Both steps run in the same task, and no tree leaves it.
    """
    file = path or vocabulary_path()
    after = _given(docs, edits=True).mapInArrow(
        lambda batches: _edit_batches(_count_batches(batches, file, keep_edits=True), file, trees=False), _EDITED_SCHEMA)
    return after.select("doc_id", F.col("old_tokens").alias("n_tokens"), F.col("n_tokens").alias("edited_tokens"),
                        F.col("old_chars").alias("n_chars"), F.col("n_chars").alias("edited_chars"), "encoded_chars")
