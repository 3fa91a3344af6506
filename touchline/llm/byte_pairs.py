"""Byte-level BPE encoding and decoding, exact to the vocabulary file.

A text is cut into pre-tokens, and every pre-token is merged on its own. The
ranks of its adjacent pairs are the leaves of a segment tree whose root holds
the leftmost pair of the lowest rank. That pair is merged, the three leaves
around it change, and their paths to the root are renewed, until no pair is
left that can merge. Many pre-tokens of similar length are merged side by
side, one array row each.

Each Python worker remembers the ids of pre-tokens it has seen, up to
``REMEMBERED`` of them.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.llm.tables import read_table, whole_text

VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 400_000
_LONG = 64          # pre-tokens with more characters are not remembered
_ROWS_AT_ONCE = 20_000
_NO_PAIR = np.iinfo(np.int64).max
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters outside these ranges may be classed by another Unicode version in the vocabulary's own splitter.
_SETTLED = regex.compile(r"[\x00-ԯ‐-⁤₠-₿℀-↋←-⏿ぁ-ゖァ-ヺ"
                         r"一-鿯가-힣！-～\U0001f300-\U0001f64f]*+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, vocabulary = _byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.pieces = [b""] * size
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(letters[c] for c in token) if token not in self.special else token.encode()
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self._of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self._of_byte[byte] = vocabulary[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._special_ids = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self._known = dict(self._special_ids)
        self._splitter = Tokenizer.from_file(path).pre_tokenizer
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def pre_tokens(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return _SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``_NO_PAIR`` where it can't merge or a side is missing (-1)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._ranks[at], _NO_PAIR)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers; no word has more than ``width`` (a power of 2) bytes."""
        n, lengths = len(words), np.array([len(w) for w in words])
        ids = np.full((n, width + 1), -1, np.int64)   # the last column stands for "no neighbour"
        inside = np.arange(width) < lengths[:, None]
        ids[:, :width][inside] = self._of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.where(np.arange(1, width + 1) < lengths[:, None], np.arange(1, width + 1), width)
        after = np.concatenate([after, np.full((n, 1), width)], axis=1)
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NO_PAIR, np.int64)

        def leaf(rank: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(rank == _NO_PAIR, _NO_PAIR, np.minimum(rank, 1 << 31) * width + place)

        tree[:, width:2 * width - 1] = leaf(self._rank(ids[:, :width - 1], ids[:, 1:width]), np.arange(width - 1))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            here = root % width
            gone = after[rows, here]
            ids[rows, here] = self._merged[root // width]
            ids[rows, gone] = -1
            then = after[rows, gone]
            after[rows, here] = then
            before[rows, then] = here
            ahead = before[rows, here]
            changed = ((here, leaf(self._rank(ids[rows, here], ids[rows, then]), here)), (gone, _NO_PAIR),
                       (ahead, leaf(self._rank(ids[rows, ahead], ids[rows, here]), ahead)))
            for place, value in changed:
                at = width + np.where(place == width, width - 1, place)   # the last leaf never has a pair
                tree[rows, at] = np.where(place == width, _NO_PAIR, value)
            for place, _ in changed:
                at = (width + np.where(place == width, width - 1, place)) >> 1
                while at[0]:
                    tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
                    at >>= 1
            rows = rows[tree[rows, 1] != _NO_PAIR]
        left = ids[:, :width] >= 0
        ends = np.cumsum(left.sum(axis=1)) * 4
        packed = ids[:, :width][left].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of pre-tokens that aren't remembered yet, merged in groups of similar length."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(max(2, 1 << (len(word.encode()) - 1).bit_length()), []).append(word)
        found = {}
        for width, group in by_width.items():
            step = max(1, _ROWS_AT_ONCE * 16 // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                found.update(zip(part, self._merge([w.encode() for w in part], width), strict=True))
        return found

    def units(self, text: str) -> list[str]:
        """The strings that are encoded on their own: special tokens, and the pre-tokens between them."""
        if self._cut is None or not self._cut.search(text):
            return self.pre_tokens(text)
        parts = self._cut.split(text)   # special tokens stand at odd places
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.pre_tokens(part))]

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """For each text the ids of its units, as little-endian 32-bit integers."""
        return self._looked_up([self.units(text) for text in texts])

    def _looked_up(self, split: list[list[str]]) -> list[list[bytes]]:
        """Ids of pre-tokens, merging those that aren't remembered."""
        if len(self._known) > REMEMBERED:
            self._known = dict(self._special_ids)
        known = self._known
        fresh = self.learn(set().union(*split).difference(known))
        known.update(fresh)
        encoded = [list(map(known.__getitem__, words)) for words in split]
        for word in fresh:
            if len(word) > _LONG:
                del known[word]
        return encoded

    def counts(self, split: list[list[str]]) -> list[list[int]]:
        """Tokens of each pre-token of each text."""
        return [[len(ids) // 4 for ids in words] for words in self._looked_up(split)]

    def count(self, words: list[str]) -> list[int]:
        return self.counts([words])[0]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.pieces.__getitem__, numbers)).decode("utf-8", errors="replace")


_LOADED: dict[str, BytePairs] = {}


def loaded(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once by each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = BytePairs(path)
    return _LOADED[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids_sha256, decoded_sha256``, and ``token_ids`` if asked for.

    The ids are those of the vocabulary file at ``path``, without added special
    tokens; the strings of special tokens in a text count as these tokens. The
    first digest is of the ids as little-endian 32-bit integers, the second of
    the text that they decode to. A null or empty text has no tokens.
    """
    file = path or vocabulary_path()
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = loaded(file)
        for batch in batches:
            for part in in_slices(batch):
                ids = [b"".join(words) for words in coder.encode(part["_text"].to_pylist())]
                columns = {
                    "doc_id": part["doc_id"],
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids], pa.string())}
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids)]) // 4
                    columns["token_ids"] = pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
                .mapInArrow(encode, schema + ", token_ids array<int>" * with_ids))


def byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` as tokens, and what they decode to."""
    return encode_texts(read_table(spark, folder, "documents"))
