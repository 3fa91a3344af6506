"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from touchline.llm.batches import utf8

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.array([pow(0xD1342543DE82EF95, k, 1 << 64) for k in range(WORDS)], np.uint64)

_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)   # a random number for each byte
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = np.ones((2, 1), np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, from 0 to ``n`` at least."""
    global _powers
    if _powers.shape[1] <= n:
        size = 1 << n.bit_length()
        steps = np.array([[_BASE], [_INVERSE]], np.uint64).repeat(size, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z read as a-z, and the place of each text's first word among them.

    ``between`` tells for each byte whether it stands between words; a space must.
    """
    data, begins = utf8(texts, "", " ")
    space = between[data]
    edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=1))   # each text ends in a space, so they alternate
    starts, ends = edges[::2], edges[1::2]
    powers = _powers_up_to(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[0, :len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * powers[1, starts]), np.searchsorted(starts, begins)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of five words.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    words, first = word_hashes(texts)
    count = max(0, len(words) - WORDS + 1)
    sums = sum((words[k:k + count] * _STEP[k] for k in range(WORDS)), np.zeros(count, np.uint64))
    shingles = mix(sums)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            found = np.sort(shingles[a:b - WORDS + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * _STEP[:b - a], dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_hash(shingles: np.ndarray) -> int:
    """A hash of the whole set, as a signed 64-bit integer."""
    total = mix(np.sum(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0])
