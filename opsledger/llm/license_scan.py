"""Find licence statements in documents by templates with optional and replaceable wording.

A template is a row of words.  ``[...]`` encloses optional words and ``<name:n>``
stands for up to n words of any kind, such as a copyright holder.  All templates
are compiled into one automaton over words; a statement is accepted only where
every mandatory word stands exactly as written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.batches import text_bytes, text_slices

#: Names that alone mark a licence: label and wording.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: GNU licences: label, name, abbreviation, version and the date under the title of their text.
GNU_LICENSES = [
    ("agpl-3.0", "affero general public license", "agpl", "3", "19 november 2007"),
    ("gpl-1.0", "general public license", "gpl", "1", "february 1989"),
    ("gpl-2.0", "general public license", "gpl", "2", "june 1991"),
    ("gpl-3.0", "general public license", "gpl", "3", "29 june 2007"),
    ("lgpl-2.0", "library general public license", "lgpl", "2", "june 1991"),
    ("lgpl-2.1", "lesser general public license", "lgpl", "2 1", "february 1999"),
    ("lgpl-3.0", "lesser general public license", "lgpl", "3", "29 june 2007"),
]
#: SPDX identifiers; endings such as -only and -or-later may follow.
SPDX_LICENSES = [
    "AGPL-3.0", "Apache-1.1", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "CC-BY-3.0",
    "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-1.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "PostgreSQL", "Unlicense", "WTFPL",
    "Zlib",
]
#: Conditions of the Creative Commons licences and how their notices spell them.
CC_CONDITIONS = {
    "by": ["attribution"],
    "nc": ["noncommercial", "non commercial"],
    "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"],
    "sa": ["sharealike", "share alike"],
}
CC_LICENSES = ["by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa"]
CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def _gnu_statements() -> Iterator[tuple[str, str]]:
    """Grants of a GNU licence with its version, and the titles of their texts; a mere mention is neither."""
    published, terms = "[as published by the free software foundation] [either]", "under [the] [terms of] [the]"
    for label, name, short, version, date in GNU_LICENSES:
        for spelled in (f"version {version}", f"v {version}", f"v{version}"):
            yield label, f"{terms} gnu {name} [{short}] {published} {spelled}"
            yield label, f"{terms} [gnu] {short} {spelled}"
            yield label, f"{short} {spelled} or [any] later"
        yield label, f"{terms} version {version} of the gnu {name}"
        yield label, f"gnu {name} version {version} {date}"
    # Without "of the license", this would also fit version 2.1.
    yield "lgpl-2.0", f"{terms} gnu lesser general public license [lgpl] {published} version 2 of the license"


def _spdx_statements() -> Iterator[tuple[str, str]]:
    for name in SPDX_LICENSES:
        yield name.lower(), f"spdx license identifier {name.lower().replace('-', ' ').replace('.', ' ')}"


def _cc_statements() -> Iterator[tuple[str, str]]:
    """Creative Commons licences, abbreviated or spelled out."""
    for kind, version in product(CC_LICENSES, CC_VERSIONS):
        short, number = f"cc {kind.replace('-', ' ')}", version.replace(".", " ")
        for name in [short, *map(" ".join, product(*(CC_CONDITIONS[x] for x in kind.split("-"))))]:
            yield (f"cc-{kind}-{version}",
                   f"under [a] [the] [terms of the] [creative commons] {name} [{short}] [license] [version] {number}")


#: What the BSD licences share, up to the clauses that tell them apart.
BSD_CLAUSES = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
    " conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and"
    " the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of"
    " conditions and the following disclaimer in the documentation and or other materials provided with the distribution")
#: Statements that grant a licence: label and template. Texts of licences are given up to where their warranty ends.
STATEMENTS = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd-2-clause", f"{BSD_CLAUSES} this software is provided by <who:12> as is"),
    ("bsd-3-clause", f"{BSD_CLAUSES} [3] neither the name of <who:12> nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission this software is"
                     " provided by <who:12> as is"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
            " provided that the above copyright notice and this permission notice appear in all copies the software is provided"
            " as is and the author disclaims all warranties"),
    ("mit-notice", "[this software is] released under the mit license"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of <what:12> to deal in <subject:4>"
                 " without restriction including without limitation the rights to use copy modify merge publish distribute"
                 " sublicense and or sell copies of <subject:4> and to permit persons to whom <subject:4> is furnished to do so"
                 " subject to the following conditions the above copyright notice and this permission notice shall be included in"
                 " all copies or substantial portions of the <subject:2> the <subject:2> is provided as is without warranty of any"
                 " kind"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use"
                  " compile sell or distribute this software either in source code form or as a compiled binary for any purpose"
                  " commercial or non commercial and by any means"),
    *_gnu_statements(),
    *_cc_statements(),
    *_spdx_statements(),
]
NOT_IN_WORDS = bytes(i for i in range(128) if not chr(i).isalnum())
WORDS = bytes.maketrans(NOT_IN_WORDS, b" " * len(NOT_IN_WORDS))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of anything beyond ASCII, with A-Z lower-cased."""
    return text.lower().translate(WORDS).split()


class Automaton:
    """All templates in one automaton; its deterministic states are built as texts call for them."""

    def __init__(self, phrases: list[tuple[str, str]], statements: list[tuple[str, str]]):
        self.steps: list[tuple[bytes | None, int]] = []  # (word, or None for any; next state)
        self.skips: dict[int, list[int]] = {}
        self.accepts: dict[int, tuple[str, bool]] = {}
        starts = []
        for base, templates in ((True, phrases), (False, statements)):
            for label, template in templates:
                starts.append(len(self.steps))
                self._compile(template)
                self.accepts[len(self.steps)] = (label, base)
                self.steps.append((b"", -1))  # no word is empty, so nothing leads on from an accepting state
        self.start = self._closed(starts)
        self.next: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}
        self.first = {self.steps[s][0] for s in self.start}
        if None in self.first:
            raise ValueError("a template must begin with mandatory or optional words")

    def _compile(self, template: str) -> None:
        opened = []
        for token in re.findall(r"\[|\]|<\w+:\d+>|[^\s\[\]<>]+", template):
            here = len(self.steps)
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif token[0] == "<":
                for at in range(here, here + int(token[1:-1].split(":")[1])):
                    self.skips.setdefault(at, []).append(at + 1)
                    self.steps.append((None, at + 1))
            else:
                self.steps.append((token.encode(), here + 1))
        if opened:
            raise ValueError(f"unclosed optional part in {template!r}")

    def _closed(self, states: list[int]) -> frozenset[int]:
        found, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += self.skips.get(state, [])
        return frozenset(found)

    def follow(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        if (states, word) not in self.next:
            if len(self.next) > 100_000:
                self.next.clear()
            self.next[states, word] = self._closed([to for w, to in (self.steps[s] for s in states)
                                                    if w == word or w is None])
        return self.next[states, word]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, str, bool]]:
        """Place, label and kind (name or statement) of every match."""
        first = self.first
        for at in [i for i, word in enumerate(words) if word in first]:
            states, i = self.start, at
            while states and i < len(words):
                states = self.follow(states, words[i])
                i += 1
                for state in states & self.accepts.keys():
                    yield at, *self.accepts[state]


def scan(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
         statements: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence names and statements in each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null text
    counts as empty.  Returns one row per input row: doc_id, n_words, n_base (places
    of a name), first_word and last_word (the first and last such place, from 0; null
    without one), base_labels and labels (distinct, sorted, comma-joined; the second
    with the statements' labels too) and score: 1 with a statement, 0.5 with names only,
    else 0.
    """
    templates = (PHRASES if phrases is None else phrases, STATEMENTS if statements is None else statements)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(*templates)
        for batch in text_slices(batches):
            rows = []
            for text in text_bytes(batch):
                words = words_of(text)
                found = list(automaton.matches(words))
                places = [at for at, _, base in found if base]
                base = sorted({label for _, label, named in found if named})
                labels = sorted({label for _, label, _ in found})
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(base), ",".join(labels), 1.0 if len(places) < len(found) else 0.5 * bool(found)))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, t) for x, t in
                                                             zip(zip(*rows, strict=True), types, strict=True))],
                                  names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                                         "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
             " labels string, score double")
