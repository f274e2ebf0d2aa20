"""Find licence notices by matching texts against all licence templates at once.

The words of every template form one generalised suffix automaton. A text
streams through it; after each word the automaton knows the longest run of
words ending there that occurs in some template. Complete phrases are read off
directly, and long runs that follow a template in order are chained into a
span, so that reflowed or slightly edited notices are still found.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence: each place where their words stand in a row counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Passages of common licence notices, for partial and edited copies. Words in asterisks tell a licence from its relatives
#: and must stand in the text.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache-2", "Licensed under the Apache License, Version *2* 0 (the License)"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without *fee* is hereby granted"),
    ("bsl-1", "Permission is hereby granted, free of charge, to any person or *organization* obtaining a copy of the software and "
              "*accompanying* documentation covered by this license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission"),
    ("gpl-2", "GNU General Public License, version *2*"),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation, either version *2* of the License"),
    ("gpl-3", "GNU General Public License, version *3*"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version *3* of the License"),
    ("lgpl-2", "GNU *Lesser* General Public License, version *2* 1"),
    ("lgpl-2", "GNU *Lesser* General Public License as published by the Free Software Foundation, either version *2* 1 of the License"),
    ("lgpl-3", "GNU *Lesser* General Public License, version *3*"),
    ("lgpl-3", "GNU *Lesser* General Public License as published by the Free Software Foundation, either version *3* of the License"),
    ("agpl-3", "GNU *Affero* General Public License, version *3*"),
    ("agpl-3", "GNU *Affero* General Public License as published by the Free Software Foundation, either version *3* of the License"),
    ("cc-by", "Creative Commons *Attribution* 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-*ShareAlike* 4.0 International License"),
    ("cc-by-nd", "Creative Commons Attribution-*NoDerivatives* 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-*NonCommercial* 4.0 International License"),
    ("cc-by-nc-sa", "Creative Commons Attribution-*NonCommercial*-*ShareAlike* 4.0 International License"),
    ("cc-by-nc-nd", "Creative Commons Attribution-*NonCommercial*-*NoDerivatives* 4.0 International License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. *2* 0"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. *2* 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)

#: Words that turn a licence's name into that of a relative. A notice that lacks one must not have it in its text.
RELATIVES = frozenset(b"lesser library affero sharealike noderivatives noderivs noncommercial".split())

#: Bytes to words: A to Z lower-cased, other ASCII but letters and digits to spaces, the rest kept.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

SCAN_TYPE = "struct<n_words:long,spans:array<struct<label:string,phrase:boolean,start:int,end:int,coverage:double>>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Templates:
    """Suffix automaton of licence templates given as ``(label, is_phrase, words)``.

    ``required`` holds, by template, the words that must stand in a text, and ``barred`` those that mustn't.
    """

    templates: list[tuple[str, bool, list[int]]]
    required: list[frozenset[bytes]]
    barred: list[frozenset[bytes]]
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    shorter: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        for _, _, words in self.templates:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: where each template holds the state's words (their end), and the templates that end with them.
        self.places: list[dict[int, int]] = [{} for _ in self.steps]
        self.complete: list[list[int]] = [[] for _ in self.steps]
        for number, (_, _, words) in enumerate(self.templates):
            state = 0
            for end, word in enumerate(words, 1):
                state = above = self.steps[state][word]
                while above > 0 and number not in self.places[above]:
                    self.places[above][number] = end
                    above = self.shorter[above]
            self.complete[state].append(number)
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            self.complete[state] = self.complete[state] + self.complete[self.shorter[state]]

    def _add(self, steps: dict[int, int], shorter: int, longest: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.steps) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The target's state, or a copy of it that holds no words longer than the state's and one more."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._add(dict(self.steps[target]), self.shorter[target], self.longest[state] + 1)
        self.shorter[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.shorter[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new = self._add({}, 0, self.longest[last] + 1)
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word, self.steps[state][word])
        return new

    def stream(self, words: list[int]):
        """``(state, length)`` after each word: the longest run ending there that some template holds."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield state, length


def compile_templates(phrases: tuple = PHRASES, notices: tuple = NOTICES) -> tuple[Templates, dict[bytes, int]]:
    """The automaton of all templates, and the number of each of their words."""
    numbers: dict[bytes, int] = {}
    templates = [
        (label, is_phrase, [numbers.setdefault(word, len(numbers)) for word in split_words(text)])
        for is_phrase, group in ((True, phrases), (False, notices))
        for label, text in group
    ]
    texts = [text for group in (phrases, notices) for _, text in group]
    required = [frozenset(split_words(" ".join(re.findall(r"\*(\w+)\*", text)))) for text in texts]
    barred = [RELATIVES.difference(split_words(text)) for text in texts]
    return Templates(templates, required, barred), numbers


def find_licenses(
    words: list[bytes], matcher: Templates, numbers: dict[bytes, int], min_run: int = 4, max_gap: int = 8, min_coverage: float = 0.6
) -> list[tuple]:
    """``(label, phrase, start, end, coverage)`` by start, in words from 0, the end excluded."""
    ids = np.fromiter((numbers.get(word, -1) for word in words), np.int32, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
    found: list[tuple] = []
    runs: list[tuple[int, int, int]] = []
    shortest = min([min_run, *(len(t[2]) for t in matcher.templates)])
    for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= shortest].tolist() if len(edges) else []:
        before = (0, 0)
        for at, (state, length) in enumerate(matcher.stream(ids[start:end].tolist()), start + 1):
            for number in matcher.complete[state]:
                label, is_phrase, template = matcher.templates[number]
                if is_phrase and len(template) <= length:
                    found.append((label, True, at - len(template), at, 1.0))
            if length <= before[1] >= min_run:
                runs.append((*before, at - 1))
            before = (state, length)
        if before[1] >= min_run:
            runs.append((*before, end))
    return sorted(found + _chains(matcher, words, runs, max_gap, min_coverage), key=lambda s: (s[2], s[3], s[0], s[1]))


def _chains(matcher: Templates, words: list[bytes], runs: list[tuple[int, int, int]], max_gap: int, min_coverage: float) -> list[tuple]:
    """Join runs that follow one template in order, at most ``max_gap`` words apart; keep those that cover enough of it.

    Where spans overlap, the one that follows its template for more words stays.
    """
    open_chains: dict[int, list[int]] = {}
    spans = []

    def close(number: int) -> None:
        start, end, _, covered = open_chains.pop(number)
        label, is_phrase, template = matcher.templates[number]
        if covered >= min_coverage * len(template) and not is_phrase:
            inside = set(words[start:end])
            if matcher.required[number] <= inside and not matcher.barred[number] & inside:
                spans.append((start, -covered, end, label, min(1.0, covered / len(template))))

    for state, length, end in runs:
        for number, place in matcher.places[state].items():
            chain = open_chains.get(number)
            if chain and (end - length - chain[1] > max_gap or place <= chain[2]):
                close(number)
                chain = None
            if chain:
                open_chains[number] = [chain[0], end, place, chain[3] + min(length, place - chain[2])]
            else:
                open_chains[number] = [end - length, end, place, length]
    for number in list(open_chains):
        close(number)
    best: list[tuple] = []
    for span in sorted(spans):
        if not best or span[0] >= best[-1][2]:
            best.append(span)
        elif span[1] < best[-1][1]:
            best[-1] = span
    return [(label, False, start, end, coverage) for start, _, end, label, coverage in best]


def license_spans(
    text: Column, phrases: tuple = PHRASES, notices: tuple = NOTICES, min_run: int = 4, max_gap: int = 8, min_coverage: float = 0.6
) -> Column:
    """Struct of ``n_words`` and the licence ``spans`` of a text column.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A to Z lower-cased. Every place of a phrase is a span
    with ``phrase`` true; a notice is a span when runs of at least ``min_run``
    words, ``max_gap`` words apart or closer, cover ``min_coverage`` of its
    template and hold the words that tell it from its relatives. Null and empty texts have no words and no spans. Texts are read whole.
    """

    matcher, numbers = compile_templates(phrases, notices)

    @F.pandas_udf(SCAN_TYPE)
    def of(texts: pd.Series) -> pd.DataFrame:
        counts, spans = [], []
        for text in texts:
            words = split_words(text)
            counts.append(len(words))
            spans.append(
                [
                    dict(zip(("label", "phrase", "start", "end", "coverage"), span))
                    for span in find_licenses(words, matcher, numbers, min_run, max_gap, min_coverage)
                ]
            )
        return pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "spans": pd.Series(spans, dtype=object)})

    return of(text)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, licenses)``, one row per input row; see ``license_spans``. Other columns are ignored."""
    return docs.select(id_col, license_spans(F.col(text_col)).alias("licenses"))
