"""Licence statements in whole texts, found by matching statistics over a suffix automaton.

The automaton holds every run of words of all templates.  A text's words stream
through it once; at each word it knows the longest run ending there that some
template contains.  Long runs are chained per template, in order and with small
gaps, and a chain that covers enough of its template is a licence span, so
altered or interrupted statements are still found.

Results on odd input: a null or empty text has no words, phrases or spans;
texts of any length are read whole; repeated rows each get their result; an
empty table gives an empty one.  The input's other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence statements as their stewards word them, with their labels.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                "Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Digits, letters and everything beyond ASCII make words; capitals A-Z become small.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class LicenseAutomaton:
    """A generalised suffix automaton over the words of the templates."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in templates]
        self.sizes = []
        self.following: list[dict[bytes, int]] = [{}]
        self.suffix, self.longest = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (template, words up to the run's end)
        for number, (_, text) in enumerate(templates):
            words, last = words_of(text), 0
            self.sizes.append(len(words))
            for place, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        # A state's run is a suffix of its longer ones, so it ends wherever they end.
        for state in sorted(range(1, len(self.suffix)), key=self.longest.__getitem__, reverse=True):
            self.ends[self.suffix[state]] |= self.ends[state]

    def _state(self, longest: int, following: dict[bytes, int], suffix: int) -> int:
        self.following.append(following)
        self.longest.append(longest)
        self.suffix.append(suffix)
        self.ends.append(set())
        return len(self.suffix) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the run made by ``state``'s longest run and ``word``; made if only longer runs have one."""
        target = self.following[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, dict(self.following[target]), self.suffix[target])
        self.suffix[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.suffix[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.following[last]:
            return self._split(last, word)
        made = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.following[last]:
            self.following[last][word] = made
            last = self.suffix[last]
        if last >= 0:
            self.suffix[made] = self._split(last, word)
        return made

    def runs(self, words: list[bytes], at_least: int) -> Iterator[tuple[int, int, int]]:
        """(words up to its end, length, state) of each run of ``at_least`` words that no further word extends."""
        following, suffix, longest = self.following, self.suffix, self.longest
        start = following[0]
        state = length = 0
        for place, word in enumerate(words):
            if not state:  # nothing matched before this word
                if word in start:
                    state, length = start[word], 1
                continue
            if word in following[state]:
                state, length = following[state][word], length + 1
                continue
            if length >= at_least:
                yield place, length, state
            while state > 0 and word not in following[state]:
                state = suffix[state]
                length = longest[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
        if length >= at_least:
            yield len(words), length, state

    def spans(self, words: list[bytes], at_least: int, max_gap: int, min_cover: float) -> list[dict]:
        """Chains of runs that cover ``min_cover`` of a template, as label, first word, end and share covered.

        A run continues the chain that covers most with it, or starts its own if that covers as much: a heading
        with a statement's last words doesn't take the statement's place.
        """
        found, chains = [], {}

        def close(template: int) -> None:
            size, taken = self.sizes[template], set()
            whole = [c for c in chains.pop(template) if c[3] >= min_cover * size]
            # Of chains that share words, the one that covers most counts.
            for first, end, _, covered in sorted(whole, key=lambda c: (-c[3], c[1] - c[0], c[0])):
                if taken.isdisjoint(range(first, end)):
                    taken.update(range(first, end))
                    found.append({"label": self.labels[template], "first": first, "end": end, "coverage": covered / size})

        for end, length, state in self.runs(words, at_least):
            begin = end - length
            for template, place in self.ends[state]:
                if template in chains and begin - chains[template][-1][1] > max_gap:
                    close(template)
                covers, start = length, begin
                for first, before, reached, covered in reversed(chains.setdefault(template, [])):
                    if begin - before > max_gap:
                        break
                    # Words that the chain already has, in the text or in the template, count once.
                    fresh = min(length, place - reached, end - before)
                    if fresh > 0:
                        covers, start = max((covers, start), (covered + fresh, first))
                chains[template].append((start, end, place, covers))
        for template in list(chains):
            close(template)
        return sorted(found, key=lambda s: (s["first"], s["end"], s["label"]))


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[dict]:
    """Every place where a phrase's words follow each other, with the phrase's label."""
    whole = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        wanted = b" %b " % phrase.encode()
        at, counted, words_before = whole.find(wanted), 0, 0
        while at >= 0:
            words_before += whole.count(b" ", counted, at)
            found.append({"label": label, "first": words_before})
            at, counted = whole.find(wanted, at + 1), at
    return found


def license_scan(docs: DataFrame, *, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 min_run: int = 3, max_gap: int = 12, min_cover: float = 0.75,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words``, ``places`` of the phrases and licence ``spans``, in words from 0."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LicenseAutomaton(templates)
        for batch in batches:
            rows = []
            for text in batch[text_col]:
                words = words_of(text)
                rows.append((len(words), phrase_places(words, phrases), automaton.spans(words, min_run, max_gap, min_cover)))
            found = pd.DataFrame(rows, columns=["n_words", "places", "spans"])
            yield pd.concat([batch[[id_col]].reset_index(drop=True), found], axis=1)

    read = docs.select(id_col, text_col)
    return read.mapInPandas(scan, f"`{id_col}` {read.schema[id_col].dataType.simpleString()}, n_words long, "
                                  "places array<struct<label: string, first: long>>, "
                                  "spans array<struct<label: string, first: long, end: long, coverage: double>>")
