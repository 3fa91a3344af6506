"""Finding license wording with templates that have optional and replaceable regions.

A template is written as its words, with ``a/b`` for either of two words,
``[[...]]`` around words that may be left out and ``{{a-b}}`` for ``a`` to
``b`` words of any kind, such as a product's name. All templates are compiled
to one automaton over words. A passage is accepted if all mandatory words stand
in it, in order and unchanged; the longest accepted passage from a word on
counts. Letter case and punctuation play no part.

Short licenses are templates of their whole text. The terms of long ones are
in ``license_texts``, a file for each label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from importlib.resources import files
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import in_slices
from touchline.llm.shingles import word_hashes
from touchline.llm.tables import read_table, whole_text

# Names of licenses, and the label that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_UNDER = ("licensed/licenced/released/distributed/redistributed/available/published/provided/covered under "
          "[[either of]] [[the terms of]] [[the terms and conditions of]] [[the/a/an]] ")
_FREE = "free software you can redistribute it and or modify it under the terms of "
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met [[1/a/i]] redistributions of source code must retain the above copyright notice this "
        "list of conditions and the following disclaimer [[2/b/ii]] redistributions in binary form must reproduce the above "
        "copyright notice this list of conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution ")
_BSD_NAMES = ("[[3/c/iii]] neither the name/names of {{1-30}} nor the names of {{1-8}} may be used to endorse or promote products "
              "derived from this software without specific prior written permission ")
_BSD_NAMES_ALONE = ("[[3/c/iii]] the name/names of {{1-30}} may not be used to endorse or promote products derived from this software "
                    "without specific prior written permission ")
_BSD_DISCLAIMER = (
    "this software is provided by {{1-20}} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{1-20}} be liable for "
    "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
    "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
    "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use "
    "of this software even if advised of the possibility of such damage")

# Labels and the wording of whole licenses. A template begins with two mandatory words.
TEXTS = [
    ("bsd-2-clause", _BSD + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD + _BSD_NAMES_ALONE + _BSD_DISCLAIMER),
    ("isc", "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
            "is and {{1-12}} disclaims/disclaim all warranties with regard to this software including all implied warranties of "
            "merchantability and fitness in no event shall {{1-12}} be liable for any special direct indirect or consequential "
            "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
            "negligence or other tortious action arising out of or in connection with the use or performance of this software"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of {{1-12}} and associated documentation "
            "files the software to deal in the software without restriction including without limitation the rights to use copy "
            "modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the "
            "software is furnished to do so subject to the following conditions the above copyright notice and this permission "
            "notice [[including the next paragraph]] shall be included in all copies or substantial portions of the software the "
            "software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {{1-12}} be "
            "liable for any claim damages or other liability whether in an action of contract tort or otherwise [[arising "
            "from]] out of or in connection with the software or the use or other dealings in the software"),
]


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in (("gpl", "gnu general", ("2.0", "3.0")), ("lgpl", "gnu lesser/library general", ("2.0", "2.1", "3.0")),
                                  ("agpl", "gnu affero general", ("3.0",))):
        for version in versions:
            label, (major, minor) = f"{short}-{version}", version.split(".")
            minor = f" {minor}" if minor != "0" else " [[0]]"
            for called in (f"{name} public license/licence [[{short}]]", f"[[gnu]] {short}"):
                yield label, f"{_UNDER}{called} [[version/v]] {major}/v{major}{minor}"
                yield label, (f"{_FREE}[[the]] {called} [[as published by the free software foundation]] [[either]] "
                              f"version {major}{minor} [[of the license]]")
                yield label, f"{_FREE}version {major}{minor} of the {called}"
            yield label, f"{_UNDER}[[gnu]] {short}v{major}{minor}"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    spelled = {"by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
               "nd": ["noderivatives/noderivs", "no derivatives/derivs"]}
    for parts in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        for version in ("", "2.0", "2.5", "3.0", "4.0"):
            label = "-".join(["cc", *parts.split(), *([version] if version else [])])
            number = version.replace(".", " ")
            for names in product(*(spelled[p] for p in parts.split())):
                full = " ".join(names)
                yield label, (f"{_UNDER}creative commons {full} [[cc {parts}]] [[license/licence]] [[version/v]] {number} "
                              "[[international/unported/generic]] [[public]] [[license/licence]]")
                if version:
                    yield label, f"{_UNDER}[[creative commons]] [[{full}]] [[license/licence]] cc {parts} {number}"
            if version:
                yield label, f"creativecommons org licenses {parts} {number}"


# Labels and the wording of notices that name a license.
NOTICES = [
    ("apache-2.0", _UNDER + "apache [[software]] license/licence [[version/v]] 2/v2 0 [[the license]]"),
    ("apache-2.0", _UNDER + "apache [[version/v]] 2/v2 0 [[license/licence]]"),
    ("bsd-2-clause", _UNDER + "[[simplified]] bsd 2 clause [[license/licence]]"),
    ("bsd-2-clause", _UNDER + "2/two clause bsd [[license/licence]]"),
    ("bsd-2-clause", _UNDER + "simplified/freebsd bsd license/licence"),
    ("bsd-3-clause", _UNDER + "bsd 3 clause [[license/licence]]"),
    ("bsd-3-clause", _UNDER + "3/three clause bsd [[license/licence]]"),
    ("bsd-3-clause", _UNDER + "new/modified/revised bsd license/licence"),
    # the terms of CC0 speak of works "made available under CC0", which is no notice
    ("cc0-1.0", "licensed/licenced/released/distributed/published under [[the/a]] [[creative commons]] cc0 [[license/licence]] [[1 0]] [[universal]]"),
    ("cc0-1.0", _UNDER + "[[creative commons]] cc0 [[license/licence]] 1 0 [[universal]]"),
    ("cc0-1.0", _UNDER + "creative commons zero [[license/licence]] [[v1/1 0]] [[universal]]"),
    ("cc0-1.0", "waived all copyright and related or neighboring/neighbouring rights to"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    ("isc", _UNDER + "isc license/licence"),
    ("mit", _UNDER + "mit license/licence"),
    ("mpl-2.0", _UNDER + "mozilla public license/licence [[mpl]] [[version/v]] 2/v2 0"),
    ("mpl-2.0", _UNDER + "mpl [[version/v]] 2/v2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license/licence [[version/v]] 2/v2 0"),
    *_gnu_notices(),
    *_creative_commons_notices(),
]
NOTICES += [(label, "spdx license identifier " + re.sub(r"\W", " ", label)) for label in sorted({t[0] for t in TEXTS + NOTICES})]
TEMPLATES = TEXTS + NOTICES

_BETWEEN = np.ones(256, bool)   # words are of digits, letters and all characters beyond ASCII
for _word in (range(ord("0"), ord("9") + 1), range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _BETWEEN[list(_word)] = False


def _hashes(words: list[str]) -> list[int]:
    return word_hashes(pa.array([" ".join(words)]), _BETWEEN)[0].tolist()


class Template:
    """An automaton over word hashes; state ``i`` waits for step ``i``."""

    def __init__(self, label: str, wording: str):
        self.label, steps, self.skips, opened = label, [], {}, 0
        for part in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\W_]+(?:/[^\W_]+)*", wording):
            if part == "[[":
                opened = len(steps)
            elif part == "]]":
                self.skips.setdefault(opened, []).append(len(steps))
            elif part[0] == "{":
                least, most = map(int, re.findall(r"\d+", part))
                steps += [None] * most
                for i in range(len(steps) - most + least, len(steps)):
                    self.skips.setdefault(i, []).append(len(steps))
            else:
                # curly quotes count as part of a word
                steps.append([before + word + after for word in part.split("/") for before in ("", "“") for after in ("", "”")])
        hashes = iter(_hashes([word for step in steps if step for word in step]))
        self.steps = [None if s is None else frozenset(next(hashes) for _ in s) for s in steps]

    def open(self, states: set[int]) -> set[int]:
        """The states, and those that they reach by leaving optional words out."""
        waiting, reached = list(states), set(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return reached

    def after(self, states: frozenset[int], word: int | None) -> frozenset[int]:
        """The states that a word leads to; None is a word of no template."""
        return frozenset(self.open({s + 1 for s in states if s < len(self.steps) and (self.steps[s] is None or word in self.steps[s])}))

    def accept(self, words: np.ndarray) -> int:
        """How many of the first words make up the longest accepted passage; 0 if there is none."""
        return Templates((self,)).accept(words)[0]


class Templates:
    """All templates side by side; every step is worked out once and kept."""

    def __init__(self, templates: tuple[Template, ...]):
        self.templates = templates
        self.words = frozenset().union(*(s for t in templates for s in t.steps if s))
        self.longest = max((len(t.steps) for t in templates), default=0)
        self.places = [tuple((i, frozenset(t.open({0}))) for i, t in enumerate(templates))]
        self.numbers, self.labels, self.next = {self.places[0]: 0}, [()], {}

    def _follow(self, place: int, word: int | None) -> int:
        reached = tuple((i, now) for i, states in self.places[place] if (now := self.templates[i].after(states, word)))
        number = self.numbers.setdefault(reached, len(self.places))
        if number == len(self.places):
            self.places.append(reached)
            self.labels.append(tuple(sorted({self.templates[i].label for i, now in reached if len(self.templates[i].steps) in now})))
        self.next[place, word] = number
        return number

    def accept(self, words: np.ndarray) -> tuple[int, tuple[str, ...]]:
        """Length of the longest accepted passage from the first word on, and its labels."""
        place, longest, labels = 0, 0, ()
        for read, word in enumerate(map(int, words), 1):
            word = word if word in self.words else None
            place = self.next[place, word] if (place, word) in self.next else self._follow(place, word)
            if not self.places[place]:
                break
            if self.labels[place]:
                longest, labels = read, self.labels[place]
        return longest, labels

    def starts(self, words: np.ndarray) -> np.ndarray:
        """Where the first two words of any template stand."""
        first, second = (np.array(sorted(set().union(*(t.steps[i] for t in self.templates))), np.uint64) for i in (0, 1))
        at = np.flatnonzero(np.isin(words[:-1], first))
        return at[np.isin(words[at + 1], second)]


_side_by_side = lru_cache(maxsize=4)(Templates)


@lru_cache(maxsize=1)
def all_templates() -> tuple[Template, ...]:
    """The templates of this module and those of the long licenses' terms."""
    long = sorted((f for f in files("touchline.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return (*(Template(*t) for t in TEMPLATES),
            *(Template(f.name.removesuffix(".txt"), f.read_text("utf-8").replace("/", " ")) for f in long))


def find_wording(texts: pa.Array, phrases: dict[str, list[int]], templates: Sequence[Template]) -> list[tuple]:
    """Per text: words, places of phrases, first and last such place, the phrases' labels, all labels, share of license words."""
    words, first = word_hashes(texts, _BETWEEN)
    sizes, found = np.diff(first), {}
    text_of = lambda at: int(np.searchsorted(first, at, side="right")) - 1
    for label, phrase in phrases.items():
        hits = np.flatnonzero(words[:len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else []
        for at in hits:
            text = text_of(at)
            if at + len(phrase) <= first[text + 1] and words[at:at + len(phrase)].tolist() == phrase:
                found.setdefault(text, []).append((int(at), int(at) + len(phrase), label, True))
    together = _side_by_side(tuple(templates))
    for at in together.starts(words):
        text = text_of(at)
        n, labels = together.accept(words[at:min(first[text + 1], at + together.longest)])
        found.setdefault(text, []).extend((int(at), int(at) + n, label, False) for label in labels)
    rows = []
    for text, size in enumerate(sizes.tolist()):
        hits = found.get(text, [])
        base = sorted(a - int(first[text]) for a, _, _, named in hits if named)
        covered = len({w for a, b, _, _ in hits for w in range(a, b)})
        rows.append((size, len(base), base[0] if base else None, base[-1] if base else None,
                     ",".join(sorted({label for _, _, label, named in hits if named})),
                     ",".join(sorted({label for _, _, label, _ in hits})), covered / size if size else 0.0))
    return rows


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places where a license is named, between the first
    and the last of them; ``labels`` also has those of accepted templates. The
    score is the share of words in such wording. A null text counts as empty.
    """

    templates = all_templates()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = {label: _hashes(phrase.split()) for phrase, label in PHRASES.items()}
        kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        for batch in batches:
            for part in in_slices(batch):
                columns = zip(*find_wording(part["_text"], phrases, templates), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("_text"))
                .mapInArrow(scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in every text of ``documents``."""
    return find_licenses(read_table(spark, folder, "documents"))
