"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams says which licence family a
paragraph states, if any. It learns from notices made of the names and phrases
below, with words changed or lost, and from paragraphs of the corpus as examples
of other text. Its probabilities are calibrated on held-out examples: below the
threshold that only one in a thousand other paragraphs exceeds, a paragraph stays
unknown. A prediction counts once a template of the same family confirms it. Where
a paragraph states a licence, other families named in it or known by their grant count too.

Lines are read one by one, and the whole text in overlapping windows of 80 words
across line breaks, so notices inside running text or wrapped over several lines are
found too. A notice belongs to the line where it starts. Corpus paragraphs for training are about
``sample`` whatever the corpus, 80 words from a random place of each; all text is
scanned. A text that the classifier takes for a notice, and that puts something under a licence
which no template knows, gives the family "unknown". A denial ("not licensed under ...") gives none.

Defined results: null and empty texts have no notices; a repeated notice gives a
row for every line where it starts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import columns, free_name, per_worker
from quarry.sources.tables import read_table

WORD = re.compile(r"[a-z0-9]+")
WINDOW = 80
NOTICES = "ARRAY<STRUCT<paragraph: INT, family: STRING, probability: DOUBLE, similarity: DOUBLE>>"

# Names by which notices call the licence families.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "MIT/X11 license"],
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache Software License",
               "Apache-2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License version 2 or later", "GNU GPL", "GPLv3",
            "GPL-2.0 license", "GPL-2.0", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU LGPL", "LGPLv3", "LGPL-2.1", "LGPL-3.0"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU AGPL", "AGPLv3", "AGPL-3.0"],
    "BSD": ["BSD License", "3-clause BSD license", "BSD 2-Clause License", "BSD-3-Clause license", "BSD-3-Clause",
            "BSD-2-Clause"],
    "MPL": ["Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0 license", "MPL-2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License",
                 "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"],
    "CC0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal Public Domain Dedication", "CC0 public domain dedication"],
}

# Phrases around a name.
PHRASES = [
    "{}", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.",
    "This work is licensed under the {}.", "This work is licensed under {}.", "This file is part of a project under the {}.",
    "Distributed under the terms of the {}.", "Available under the {}, see the LICENSE file.",
    "You may use, copy and modify this software under the terms of the {}.", "SPDX-License-Identifier: {}", "License: {}",
]

# Sentences by which a family is known without its name.
GRANTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", "SPDX-License-Identifier: MIT", "License: MIT"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "Apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
}

# Sentences with the same words that grant nothing.
OTHER = ["The driving license was issued by the public office.", "Work is released under pressure.",
         "The general public was informed of the terms.", "This work is under review.", "All files are available.",
         "See the file for the terms of use.", "version 2.0 of this software is available", "under the terms of the contract",
         "The university released a creative work under a new name."]


# Something is put under a licence of any name, and the same denied; both over words joined by blanks.
PLACED = re.compile(r"\b(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?"
                    r"(?:[a-z0-9]+ ){1,6}?licen[sc]e\b")
DENIED = re.compile(r"\b(?:not|never|no longer|isn t|aren t|wasn t) (?:[a-z]+ ){0,2}(?:under|by) (?:(?:the|a|terms|of) )*")


def templates() -> list[tuple[str, str]]:
    """(family, text) of every notice that names and phrases make, and the grants."""
    made = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    return made + [(family, text) for family, texts in GRANTS.items() for text in texts]


def ngrams(words: list[str]) -> set[str]:
    """Single words and pairs of neighbours."""
    return {*words, *map(" ".join, zip(words, words[1:]))}


def pieces(lines: list[list[str]]) -> Iterator[tuple[int, int]]:
    """First and last position of every line of up to 80 words, then of windows over all words that overlap by half."""
    at = 0
    for words in lines:
        if 0 < len(words) <= WINDOW:
            yield at, at + len(words)
        at += len(words)
    for i in range(0, max(at - WINDOW // 2, min(at, 1)), WINDOW // 2):
        yield i, min(i + WINDOW, at)


@dataclass
class Classifier:
    """A linear model over n-grams; class 0 is other text."""

    families: list[str]
    index: dict[str, int]
    weights: np.ndarray  # by n-gram and class, the bias last
    threshold: float

    def features(self, words: list[str]) -> tuple[list[int], float]:
        """Known n-grams and the weight of each, which unknown words lower."""
        found = [i for g in ngrams(words) if (i := self.index.get(g)) is not None]
        return found, 1 / np.sqrt(2 * len(words) - 1)

    def probabilities(self, words: list[str]) -> np.ndarray:
        found, share = self.features(words)
        score = self.weights[found].sum(0) * share + self.weights[-1]
        score = np.exp(score - score.max())
        return score / score.sum()


def train_classifier(other: list[list[str]], seed: int = 7, copies: int = 12, steps: int = 300) -> Classifier:
    """Fit on changed copies of the templates against paragraphs of other text."""
    rnd = random.Random(seed)
    families = sorted(NAMES)
    spare = [w for words in other[:200] for w in words] or ["text"]
    rows = []
    for family, text in templates():
        words = WORD.findall(text.lower())
        for k in range(copies if len(words) > 2 else 2):
            changed = [w for w in words if k == 0 or rnd.random() > 0.05]
            around = [rnd.choice(spare) for _ in range(rnd.choice([0, 0, 3, 10, 30]) if k else 0)]
            at = rnd.randint(0, len(around))
            rows.append((1 + families.index(family), around[:at] + changed + around[at:]))
    rows += [(0, words) for words in other]
    rows += [(0, WORD.findall(t.lower())) for t in OTHER for _ in range(copies)]
    rnd.shuffle(rows)
    index = {g: i for i, g in enumerate(sorted({g for _, t in templates() for g in ngrams(WORD.findall(t.lower()))}))}
    model = Classifier(families, index, np.zeros((len(index) + 1, len(families) + 1)), 0.5)
    held = len(rows) // 5
    fit, judge = [r for r in rows[held:] if r[1]], [r for r in rows[:held] if r[1]]
    pairs = [model.features(words) for _, words in fit]
    owner = np.repeat(np.arange(len(fit)), [len(f) for f, _ in pairs])
    feature = np.array([i for f, _ in pairs for i in f], np.int64)
    value = np.repeat([s for _, s in pairs], [len(f) for f, _ in pairs])
    truth = np.zeros((len(fit), len(families) + 1))
    truth[np.arange(len(fit)), [k for k, _ in fit]] = 1
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, steps + 1):
        score = np.stack([np.bincount(owner, column[feature] * value, len(fit)) for column in model.weights[:-1].T], 1)
        score = np.exp(score + model.weights[-1] - (score + model.weights[-1]).max(1, keepdims=True))
        error = (truth - score / score.sum(1, keepdims=True)) / len(fit)
        slope = np.stack([np.bincount(feature, e[owner] * value, len(index)) for e in error.T], 1)
        slope = np.vstack([slope, error.sum(0)]) - 1e-6 * model.weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        model.weights += 0.2 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    false = sorted(1 - model.probabilities(words)[0] for k, words in judge if k == 0)
    if false:
        model.threshold = float(max(0.5, false[int(0.999 * (len(false) - 1))]))
    return model


def denied(words: list[str], first: int, last: int) -> bool:
    """Whether the notice at these positions is one that the text denies: a denial begins before it and leads up to it."""
    before = "".join(w + " " for w in words[max(first - 9, 0):first])
    return any(m.start() <= len(before) <= m.end() for m in DENIED.finditer(before + " ".join(words[first:last])))


class Scanner:
    """Finds notices with a classifier and confirms them with the templates."""

    def __init__(self, model: Classifier):
        self.model = model
        self.templates: dict[str, list[tuple[set[str], int]]] = {}  # n-grams and number of words
        for family, text in templates():
            self.templates.setdefault(family, []).append((ngrams(words := WORD.findall(text.lower())), len(words)))
        self.names = {f: [f" {' '.join(WORD.findall(n.lower()))} " for n in names] for f, names in NAMES.items()}
        # Of a grant that names its licence, as the GPL's does, the name must stand there as well.
        own = {f: set().union(*(ngrams(n.split()) for n in names)) for f, names in self.names.items()}
        self.grants = {f: [(t := ngrams(WORD.findall(g.lower())), t & own[f]) for g in texts] for f, texts in GRANTS.items()}
        # N-grams without which no family can win: those that speak for one more than for other text. Single
        # words are too common for that, but for those that are a whole name, like GPLv3.
        gain = (model.weights[:-1, 1:] - model.weights[:-1, :1]).max(1)
        self.telling = {g for g, i in model.index.items() if gain[i] > 0 and " " in g}
        self.telling |= {n.strip() for names in self.names.values() for n in names if " " not in n.strip()}

    def confirmed(self, family: str, words: list[str]) -> tuple[float, int, int]:
        """The largest share of a template's n-grams that the words hold, and where these begin and end."""
        found = ngrams(words)
        similar, size, template = max(((len(t & found) / len(t), n, t) for t, n in self.templates[family]),
                                      key=lambda m: m[:2])
        held = [(w in template) + (" ".join(words[i:i + 2]) in template) for i, w in enumerate(words)]
        start = max(range(max(len(words) - size, 0) + 1), key=lambda i: sum(held[i:i + size]))
        inside = [i for i in range(start, min(start + size, len(words))) if held[i]] or [start]
        return similar, inside[0], inside[-1] + 1

    def named(self, family: str, words: list[str]) -> bool:
        """Whether a name of the family or its grant stands in the words."""
        text, found = f" {' '.join(words)} ", ngrams(words)
        return any(n in text for n in self.names[family]) or any(
            len(t & found) >= 0.75 * len(t) and own <= found for t, own in self.grants.get(family, []))

    def stated(self, words: list[str]) -> Iterator[tuple[str, float, bool]]:
        """The likeliest family and all that are named, each with its probability and whether it is named."""
        chance = self.model.probabilities(words)
        if 1 - chance[0] > self.model.threshold:
            winner = int(chance[1:].argmax())
            for k, family in enumerate(self.model.families):
                named = self.named(family, words)
                if named or k == winner:
                    yield family, float(chance[k + 1]), named

    def notices(self, text: str | None) -> list[tuple]:
        lines = [WORD.findall(line) for line in (text or "").lower().split("\n")]
        every = [w for words in lines for w in words]
        seen = []
        for at, end in pieces(lines):
            words = every[at:end]
            if self.telling.isdisjoint(words) and self.telling.isdisjoint(map(" ".join, zip(words, words[1:]))):
                continue
            stated = list(self.stated(words))
            for family, chance, named in stated:
                similar, first, last = self.confirmed(family, words)
                if similar >= 0.75 and not denied(every, at + first, at + last):
                    # Beside another family's notice, the words of its own tell how likely this one is.
                    own = self.model.probabilities(words[first:last])[1 + self.model.families.index(family)]
                    seen.append((similar * (last - first), family, max(chance, float(own)), similar, at + first, at + last, named))
            for place in PLACED.finditer(text := " ".join(words)) if stated else ():
                first = at + text.count(" ", 0, place.start())
                last = first + place.group().count(" ") + 1
                if not denied(every, first, last):
                    seen.append((0.0, "unknown", max(chance for _, chance, _ in stated), 0.0, first, last, False))
        if not seen:
            return []
        # The same words can be read in a line and in two windows: the reading that explains most of them counts.
        # Only families that are named can share words, as in "under the MIT License or the GNU GPL".
        line_of = [k for k, words in enumerate(lines) for _ in words]
        kept: list[tuple] = []
        best: dict[tuple[int, str], tuple] = {}
        for notice in sorted(seen, key=lambda n: (not n[6], -n[0], -n[2], n[4])):
            _, family, chance, similar, first, last, named = notice
            if all(last <= n[4] or first >= n[5] for n in kept if n[1] == family or not named):
                kept.append(notice)
                best.setdefault((line_of[first], family), (line_of[first], family, chance, similar))
        return sorted(best.values())


def corpus_paragraphs(docs: DataFrame, text: str = "text", sample: int = 5_000) -> list[list[str]]:
    """Words of about ``sample`` random paragraphs, one a document, that name no licence."""
    lines = F.split(F.col(text), "\n")
    filled = docs.filter(F.length(text) > 0)
    line = F.element_at(lines, (1 + F.pmod(F.xxhash64(text), F.size(lines))).cast("int"))
    some = filled.sample(min(1.0, sample / max(filled.count(), 1)), seed=7).select(F.split(line, r"\s+").alias("words"))
    start = 1 + F.pmod(F.xxhash64("words"), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    # No licence word is longer than 40 letters; longer ones count as unknown all the same.
    short = F.transform(F.slice("words", start.cast("int"), WINDOW), lambda w: F.left(w, F.lit(40)))
    some = some.select(F.array_join(short, " ").alias("line")).collect()
    names = {" ".join(WORD.findall(n.lower())) for group in NAMES.values() for n in group}
    words = [WORD.findall(r.line.lower())[:WINDOW] for r in some]
    return [w for w in words if w and not any(n in " ".join(w) for n in names)]


def find_licences(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """A row for each paragraph with a confirmed notice: the columns of ``docs`` but the text, and those of NOTICES.

    A column of ``docs`` that has the name of one of these gives way to it.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    scan = F.udf(lambda t: per_worker(held, Scanner).notices(t), NOTICES, useArrow=False)
    name = free_name(docs, "notice")
    found = docs.withColumn(name, F.explode(scan(text)))
    fields = ["paragraph", "family", "probability", "similarity"]
    kept = [c for c in docs.columns if c != text and c.lower() not in fields]
    return found.select(*columns(docs, kept), *[F.col(name)[f].alias(f) for f in fields])


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family and how sure that is."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_licences(docs, train_classifier(corpus_paragraphs(docs)))
