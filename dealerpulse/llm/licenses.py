"""Licence notices in documents, found with a suffix automaton of known notices.

The automaton holds every run of words of every notice.  Reading a document word by word, it knows the longest
run ending here that some notice has.  Long runs are chained in the order they have in their notice; a notice
covered well enough gives its label, whatever was changed or left out in between.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Creative Commons licences by their short names.
CREATIVE_COMMONS = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives",
                    "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}


def licence_paragraphs(least_words: int = 12) -> tuple[tuple[str, str], ...]:
    """The paragraphs and numbered conditions of the licence texts beside this module, each with its licence's label; headings are left out."""
    texts = sorted((f.name, f.read_text(encoding="utf-8")) for f in files("dealerpulse.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt"))
    return tuple((re.split(r"[-.]", name)[0], part) for name, text in texts for part in re.split(r"\n\s*\n|\n(?=\s*(?:\d+|\(?[a-z])[.)]\s)", text) if len(text_words(part)) >= least_words)


#: Opening passages of public licences and the notices by which files refer to them.
SHORT_NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("gpl", "licensed under the gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "licensed under the gnu affero general public license version 3"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("epl", "licensed under the eclipse public license"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("mit", "licensed under the mit license"),
    ("bsd", "use of this source code is governed by a bsd style license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    *((f"cc-{short.replace(' ', '-')}", notice) for short, name in CREATIVE_COMMONS.items() for version, port in (("4 0", "international"), ("3 0", "unported"))
      for notice in (f"licensed under cc {short} {version}", f"licensed under a creative commons {name} {version} {port} license")),
    ("proprietary", "all rights reserved"),
)
#: a-z, digits and all beyond ASCII make words; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


NOTICES = SHORT_NOTICES + licence_paragraphs()


@dataclass
class State:
    """Runs of words that end at the same places: the longest one's length, its longest suffix elsewhere, and what follows."""

    length: int
    link: int = -1
    after: dict[bytes, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)
    phrases: list[tuple[int, str]] = field(default_factory=list)


class NoticeAutomaton:
    """A generalised suffix automaton of notices and phrases."""

    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES, phrases: tuple[tuple[str, str], ...] = PHRASES):
        self.states = [State(0)]
        self.notices = [(label, text_words(text)) for label, text in notices]
        for number, (_, words) in enumerate(self.notices):
            self._add(words, number)
        for _, text in phrases:
            self._add(text_words(text), None)
        longest_first = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in longest_first:  # what ends here also ends every shorter run that these runs end with
            for number, end in self.states[s].ends.items():
                self.states[self.states[s].link].ends.setdefault(number, end)
        for label, text in phrases:
            words, at = text_words(text), 0
            for word in words:
                at = self.states[at].after[word]
            self.states[at].phrases.append((len(words), label))
        for s in reversed(longest_first):
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _add(self, words: list[bytes], number: int | None) -> None:
        last = 0
        for end, word in enumerate(words, 1):
            last = self._extend(last, word)
            if number is not None:
                self.states[last].ends.setdefault(number, end)

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the last run with ``word`` after it, made if no notice had it yet."""
        states, known = self.states, self.states[last].after.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new, at = len(states), last
        states.append(State(states[last].length + 1))
        while at >= 0 and word not in states[at].after:
            states[at].after[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            other = states[at].after[word]
            states[new].link = other if states[other].length == states[at].length + 1 else self._split(at, word, other)
        return new

    def _split(self, at: int, word: bytes, other: int) -> int:
        """Part the runs of ``other`` that are longer than those reached from ``at`` from the rest."""
        states, copy = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[other].link, dict(states[other].after), dict(states[other].ends)))
        states[other].link = copy
        while at >= 0 and states[at].after.get(word) == other:
            states[at].after[word] = copy
            at = states[at].link
        return copy

    def scan(self, words: list[bytes], least_run: int = 3) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases as (first word, label), and longest runs that notices have as (end, length, state)."""
        states, at, length, phrases, runs = self.states, 0, 0, [], []
        first = states[0].after
        for i, word in enumerate(words):
            if not at and word not in first:
                continue
            came_from, was = at, length
            while at and word not in states[at].after:
                at = states[at].link
                length = states[at].length
            if was >= least_run and length < was:
                runs.append((i, was, came_from))
            at = states[at].after.get(word, 0)
            length = length + 1 if at else 0
            for size, label in states[at].phrases:
                if length >= size:
                    phrases.append((i + 1 - size, label))
        if length >= least_run:
            runs.append((len(words), length, at))
        return phrases, runs

    def chains(self, runs: list[tuple[int, int, int]], least_share: float = 0.6, most_gap: int = 20) -> list[tuple[str, int, int, float]]:
        """Notices covered by runs in their order, no more than ``most_gap`` words apart: (label, first word, end, share covered)."""
        open_: dict[int, tuple[int, int, int, int]] = {}
        found = []

        def close(number: int) -> None:
            first, end, _, covered = open_.pop(number)
            share = covered / len(self.notices[number][1])
            if share >= least_share:
                found.append((self.notices[number][0], first, end, share))

        for end, length, state in runs:
            for number, at in self.states[state].ends.items():
                start = end - length
                if number in open_:
                    first, last_end, last_at, covered = open_[number]
                    if start - last_end <= most_gap and at > last_at:
                        open_[number] = (first, end, at, covered + min(length, at - last_at, end - last_end))
                        continue
                    close(number)
                open_[number] = (start, end, at, length)
        for number in list(open_):
            close(number)
        return sorted(_best(found), key=lambda x: (x[1], x[2], x[0]))


def _best(found: list[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Without notices that lie where another licence's notice covers more words: licences share many passages."""
    kept: list[tuple[str, int, int, float]] = []
    for span in sorted(found, key=lambda x: (x[1] - x[2], -x[3])):
        label, first, end, share = span
        if not any(label != other and first < last and start < end and (last - start, best) > (end - first, share) for other, start, last, best in kept):
            kept.append(span)
    return kept


SCAN_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
               "spans array<struct<label: string, first_word: long, end_word: long, share: double>>")


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, phrases: tuple[tuple[str, str], ...] = PHRASES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and covered notices in every whole text.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word`` are the smallest and largest word
    number at which one starts, or null.  ``labels`` adds those of the covered notices, whose places are in
    ``spans``.  ``score`` is 1 where a phrase stands, else the largest share of a notice covered, else 0.  Null
    texts count as empty; label lists are sorted, distinct and joined by commas.
    """
    automaton = NoticeAutomaton(notices, phrases)
    shared = documents.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = defaultdict(list)
            for text in batch["text"]:
                words = text_words(text)
                base, runs = shared.value.scan(words)
                spans = shared.value.chains(runs)
                starts, labels = [at for at, _ in base], {label for _, label in base}
                rows["n_words"].append(len(words))
                rows["n_base"].append(len(base))
                rows["first_word"].append(min(starts, default=None))
                rows["last_word"].append(max(starts, default=None))
                rows["base_labels"].append(",".join(sorted(labels)))
                rows["labels"].append(",".join(sorted(labels | {label for label, *_ in spans})))
                rows["score"].append(1.0 if base else max((share for *_, share in spans), default=0.0))
                rows["spans"].append([dict(zip(("label", "first_word", "end_word", "share"), span, strict=True)) for span in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), **rows}).astype({"first_word": "Int64", "last_word": "Int64"})

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, SCAN_SCHEMA)
