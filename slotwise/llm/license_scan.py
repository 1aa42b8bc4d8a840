"""Licence notices in texts, by a positional index of rare words.

Notices are kept as word sequences, each with a phrase that it can't do without.  How
rare the phrases' words are is counted over all documents.  A text is searched for the
rarest word of each phrase; where one stands, the phrase is compared word by word.  Around
a phrase in place, the notice's words are looked for in their order, so that a word more or less
doesn't lose the notice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column, map_texts, words

COVERAGE = 0.8           # share of a notice's words that must be in place


class Notice(NamedTuple):
    label: str
    text: str
    phrase: str          # must stand within the notice, word for word


# Phrases that name a licence; each place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short names of licences, other than the phrases.
NAMES = {
    "mit": ("mit licence",),
    "apache": ("apache licence", "apache 2 0"),
    "gpl": ("gnu general public licence", "gpl", "gplv2", "gplv3"),
    "lgpl": ("lesser general public license", "lesser general public licence", "lgpl", "lgplv2", "lgplv3"),
    "agpl": ("affero general public license", "affero general public licence", "agpl", "agplv3"),
    "bsd": ("bsd license", "bsd licence", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "mpl": ("mozilla public license", "mozilla public licence", "mpl 1 1", "mpl 2 0"),
    "isc": ("isc license", "isc licence"),
    "cc0": ("cc0", "creative commons zero"),
    "unlicense": ("unlicense",),
}

# Creative Commons terms, as they are written out.
TERMS = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
         "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs")}


def _creative_commons() -> Iterator[Notice]:
    """The licences' names, short and written out."""
    for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc-by", *terms))
        names = [" ".join(("creative commons attribution", *t)) for t in product(*(TERMS[t] for t in terms))]
        yield from (Notice(label, n, n) for n in (*names, *([" ".join(("cc by", *terms))] if terms else [])))
    # "cc by" alone may also stand in the head of a letter.
    for text in ("under cc by", "under a cc by", "under the cc by", "license cc by", "licence cc by", "cc by license",
                 "cc by licence", *(f"cc by {v}" for v in ("1 0", "2 0", "2 5", "3 0", "4 0"))):
        yield Notice("cc-by", text, "cc by")


# Short names, opening sentences of common licences and the notices that their texts recommend.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
           "to deal in the software without restriction"),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                     "except in compliance with the License", "apache license"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                   "GNU Lesser General Public License as published by the Free Software Foundation",
           "lesser general public license"),
    Notice("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software "
                   "Foundation", "affero general public license"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", "source and binary forms"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla public license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted", "with or without fee"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           "creative commons attribution"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           "unencumbered software"),
    *(Notice(label, name, name) for label, names in NAMES.items() for name in names),
    *_creative_commons(),
)


def _split(text: str) -> tuple[bytes, ...]:
    return tuple(words(text.encode()))


def word_rarity(docs: DataFrame, text: str, vocabulary: set[bytes]) -> Counter:
    """In how many documents each word of ``vocabulary`` stands, over all
    documents.  The result has one entry for each of these words at most."""
    read = docs.select(column(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(vocabulary.intersection(words(t)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "docs"])

    counted = read.mapInArrow(run, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return Counter({bytes(r["word"]): r["docs"] for r in counted.collect()})


def _places(words: tuple[bytes, ...], phrase: tuple[bytes, ...]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


class Entry(NamedTuple):
    label: str
    own: tuple[bytes, ...]
    phrase: tuple[bytes, ...]
    at: int              # where the phrase stands in the notice
    base: bool           # one of the phrases that are listed as such
    slack: int           # words that may be missing, or stand in between
    longer: tuple[tuple[int, tuple[bytes, ...]], ...]  # other licences' phrases that hold this one, and where


class Index:
    """For each phrase's rarest word: the notices it stands for, and its place in the phrase."""

    def __init__(self, phrases: Mapping[str, str], notices: tuple[Notice, ...], rarity: Counter):
        whole = [(label, _split(text), _split(text), True) for text, label in phrases.items()]
        whole += [(n.label, _split(n.text), _split(n.phrase), False) for n in notices]
        named = sorted({(label, phrase) for label, _, phrase, base in whole if not base})
        self.notices, self.postings = [], defaultdict(list)
        for k, (label, own, phrase, base) in enumerate(whole):
            longer = () if base else tuple(
                (i, p) for other, p in named if other != label and len(p) > len(phrase) for i in _places(p, phrase))
            slack = sum(i / len(own) >= COVERAGE for i in range(len(own)))
            self.notices.append(Entry(label, own, phrase, _places(own, phrase)[0], base, slack, longer))
            rarest = min(range(len(phrase)), key=lambda i: (rarity[phrase[i]], i))
            self.postings[phrase[rarest]].append((k, rarest))
        self.postings = dict(self.postings)
        self.rare = frozenset(self.postings)


def _stands(text: list[bytes], at: int, phrase: tuple[bytes, ...]) -> bool:
    return at >= 0 and tuple(text[at:at + len(phrase)]) == phrase


def in_order(text: list[bytes], own: tuple[bytes, ...], start: int, slack: int) -> tuple[int, int]:
    """How many words of a notice stand in their order, each within ``slack`` words of its
    place if the notice starts at ``start``; and the start that the first of them names."""
    if _stands(text, start, own):
        return len(own), start
    ends, starts = [], []  # of the longest runs of 1, 2 ... words: the nearest end, and the start
    for i, word in enumerate(own):
        for at in range(min(len(text) - 1, start + i + slack), max(0, start + i - slack) - 1, -1):
            if text[at] == word:
                n = bisect_left(ends, at)
                ends[n:n + 1], starts[n:n + 1] = [at], [starts[n - 1] if n else at - i]
    return len(ends), starts[-1] if starts else start


def find_notices(text: list[bytes], index: Index) -> list[dict]:
    """All notices in a text's words: label, start, share of words in place,
    and whether it is one of the phrases."""
    if index.rare.isdisjoint(text):
        return []
    found: dict[tuple[int, int], float] = {}
    for at, word in enumerate(text):
        for k, place in index.postings.get(word, ()):
            n, first = index.notices[k], at - place
            if not _stands(text, first, n.phrase) or any(_stands(text, first - i, p) for i, p in n.longer):
                continue
            same, start = in_order(text, n.own, first - n.at, n.slack)
            if same / len(n.own) >= COVERAGE:
                found[k, start] = max(same / len(n.own), found.get((k, start), 0.0))
    return [{"label": index.notices[k].label, "start": start, "coverage": coverage, "phrase": index.notices[k].base}
            for (k, start), coverage in sorted(found.items())]


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The columns ``keep`` of every document, ``n_words`` and ``notices``: an
    array of structs with ``label``, ``start`` (in words from 0; below 0 where a notice's
    beginning is cut off), ``coverage`` (share of the notice's words in their order) and ``phrase`` (one of ``phrases``, of
    which every place is listed).

    Null and empty texts have no words and no notices.  Kept columns named like a
    result give way to it.
    """
    vocabulary = {w for t in [*phrases, *(n.phrase for n in notices)] for w in _split(t)}
    index = docs.sparkSession.sparkContext.broadcast(Index(phrases, notices, word_rarity(docs, text, vocabulary)))
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("coverage", pa.float64()),
                               ("phrase", pa.bool_())]))

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        sizes, found = [], []
        for t in texts:
            split = words(t)
            sizes.append(len(split))
            found.append(find_notices(split, index.value))
        return [pa.array(sizes, pa.int64()), pa.array(found, kind)]

    return map_texts(docs, text, keep, "n_words long, notices array<struct<label: string, start: long, "
                                       "coverage: double, phrase: boolean>>", compute)
