"""Licence statements in documents, found by a trained classifier of paragraphs.

A logistic regression over word n-grams reads every paragraph in overlapping windows, and gives each a
probability for every licence family and for none of them (the unknown class). It learns from usual
notices and short forms ("MIT licensed", "License: Apache-2.0") among words of the corpus, and from
paragraphs of the corpus itself as the unknown class. Its probabilities are calibrated on examples it
hasn't seen. Where a window is probably a statement, templates confirm it: most of one must really stand
there, which also tells the statement's lines. Of overlapping families only the most probable is reported.
Naming a licence ("the MIT License") counts as stating it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscope.llm.samples import distinct_texts

#: Texts whose paragraphs stand for the unknown class, at most.
TRAINING_TEXTS = 1000
#: Changed copies of each notice that the model learns from, and of each short form.
COPIES, SHORT_COPIES = 40, 16
#: Words that are classified together, and words from one such window to the next.
WINDOW, STEP = 24, 12
#: Windows classified at a time, so that long paragraphs need no more memory than short ones.
BATCH = 4096
#: Share of a notice's word pairs that a paragraph must have to confirm its family.
CONFIRMED = 0.7
UNKNOWN = "unknown"

#: Longer notices of each licence family, without version numbers.
NOTICES = {
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
             "the Free Software Foundation"],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "cc0": ["dedicated to the public domain under the Creative Commons Zero Universal dedication"],
    "gpl": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
             "the Free Software Foundation"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Names of each licence family that need a word such as "license" beside them.
NAMES = {
    "agpl": ["AGPL", "AGPLv3", "GNU AGPL"],
    "apache": ["Apache", "Apache Software"],
    "bsd": ["BSD", "BSD Clause", "Clause BSD"],
    "cc-by": ["CC BY", "Creative Commons Attribution", "Creative Commons Attribution International"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-NonCommercial International"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivatives International"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-ShareAlike International"],
    "cc0": ["CC0", "Creative Commons Zero"],
    "gpl": ["GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public"],
    "isc": ["ISC"],
    "lgpl": ["LGPL", "LGPLv2", "LGPLv3", "GNU LGPL", "GNU Lesser General Public", "GNU Library General Public"],
    "mit": ["MIT", "Expat"],
    "mpl": ["MPL", "Mozilla Public"],
    "unlicense": ["Unlicense"],
}
NAMES["agpl"].append("GNU Affero General Public")
#: The least words around a name that state a licence; one of them confirms a short form.
CORES = ["{} license", "{} licence", "{} licensed", "license {}", "licence {}", "licensed {}", "under {}", "under the {}",
         "licensed under {}", "licensed under the {} license",
         "SPDX-License-Identifier {}"]
#: Whole short forms that the model learns from.
SHORT_FORMS = ["released under the {} license", "available under the terms of the {} license",
               "distributed under {}", "this work is licensed under {}", "code is {} licensed", "see the {} license for details",
               *CORES]
#: Words that tell a version, or nothing.
_VERSIONS = frozenset("version v1 v2 v3 v4 only".split())

_SIGNS = {code: " " for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"}


class Model(NamedTuple):
    """Weights of word n-grams by row, with the row of none first; the last family is the unknown class."""

    families: list[str]
    rows: dict
    weights: np.ndarray
    start: np.ndarray  # what every window scores before its words are read
    notices: dict[str, list[set]]  # word pairs
    cores: dict[str, list[list[str]]]


def paragraphs(text: str) -> list[list[str]]:
    """The words of each line, in lower case without signs and version numbers."""
    return [[word for word in line.split() if not word.isdigit() and word not in _VERSIONS]
            for line in text.lower().translate(_SIGNS).split("\n")]


def _words(notice: str) -> list[str]:
    return paragraphs(notice)[0]


def _ngrams(words: list[str]) -> Iterator:
    return chain(words, zip(words, words[1:]), zip(words, words[1:], words[2:]))


def _likely(scores: np.ndarray) -> np.ndarray:
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def _rows(rows: dict, words: list[str]) -> np.ndarray:
    """For each word the rows of the n-grams that begin there, 0 for those without one."""
    out = np.zeros((len(words), 3), np.int32)
    for n, ngrams in enumerate((words, zip(words, words[1:]), zip(words, words[1:], words[2:]))):
        found = np.fromiter((rows.get(ngram, 0) for ngram in ngrams), np.int32)
        out[: len(found), n] = found
    return out


def probabilities(model: Model, words: list[str]) -> np.ndarray:
    """The probability of each family in each window of a paragraph."""
    rows = _rows(model.rows, words)
    out = []
    for begin in range(0, len(words), BATCH * STEP):
        part = rows[begin : begin + BATCH * STEP + WINDOW - STEP]
        sums = np.zeros((len(part) + 1, len(model.families)))
        np.cumsum(model.weights[part].sum(axis=1), axis=0, out=sums[1:])
        first = np.arange(0, min(len(part), BATCH * STEP), STEP)
        out.append(_likely(model.start + sums[np.minimum(first + WINDOW, len(part))] - sums[first]))
    return np.concatenate(out) if out else np.zeros((0, len(model.families)))


def _coverage(template: set, words: list[str]) -> float:
    return len(template.intersection(zip(words, words[1:]))) / len(template)


def fit(texts: list[str]) -> Model:
    """Learn from notices and short forms, and from the paragraphs of `texts` that have none of them."""
    random = np.random.default_rng(3)
    families = [*sorted(NAMES), UNKNOWN]
    unknown = len(families) - 1
    notices = {family: [_words(notice) for notice in NOTICES.get(family, [])] for family in NAMES}
    cores = {family: [_words(core.format(name)) for name in names for core in CORES] for family, names in NAMES.items()}
    pairs = {family: [set(zip(words, words[1:])) for words in some] for family, some in notices.items()}
    telling = {tuple(words[-2:]) for some in cores.values() for words in some}
    plain = [words for text in texts for words in paragraphs(text)
             if words and telling.isdisjoint(zip(words, words[1:]))
             and not any(_coverage(notice, words) >= 0.5 for some in pairs.values() for notice in some)]
    around = [word for words in plain for word in words] or ["text"]

    def among(words: list[str]) -> list[str]:
        """A window of corpus words that holds `words`, or a part of them if they are long."""
        at, size = random.integers(0, len(around)), random.integers(0, WINDOW + 1)
        before = random.integers(0, size + 1)
        more = around[at : at + size]
        begin = random.integers(0, max(len(words) - WINDOW // 2, 1))
        return [*more[:before], *words[begin:], *more[before:]][:WINDOW] if len(words) > WINDOW // 2 else \
            [*more[:before][: WINDOW - len(words)], *words, *more[before:]][:WINDOW]

    examples: list[tuple[list[str], int]] = [([], unknown)]
    for k in random.permutation(len(plain))[: 40 * COPIES]:
        begin = random.integers(0, len(plain[k]))
        examples.append((plain[k][begin : begin + WINDOW], unknown))
    for at, family in enumerate(families[:-1]):
        short = [_words(form.format(name)) for name in NAMES[family] for form in SHORT_FORMS]
        examples += [(among(words), at) for words in notices[family] * COPIES + short * SHORT_COPIES]
        # A name or a turn of phrase alone, or a notice with its words in another order, states no licence.
        for name in NAMES[family] * COPIES:
            if len(words := _words(name)) == 1:
                examples.append((among(words), unknown))
        examples += [(among(list(random.permutation(words))), unknown) for words in notices[family] * (COPIES // 3)]
    examples += [(among(_words(form.format(around[random.integers(0, len(around))]))), unknown) for form in SHORT_FORMS * COPIES]
    examples = [examples[k] for k in random.permutation(len(examples))]
    spelled = chain(chain.from_iterable(notices.values()),
                    (_words(form.format(name)) for names in NAMES.values() for name in names for form in SHORT_FORMS))
    rows = {ngram: row for row, ngram in enumerate(sorted({ngram for words in spelled for ngram in _ngrams(words)}, key=str), 1)}
    learned, unseen = examples[::2], examples[1::2]

    def matrix(some: list) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(some), len(rows) + 1), np.float32)
        for k, (words, _) in enumerate(some):
            np.add.at(x[k], _rows(rows, words).ravel(), 1)
        x[:, 0] = 1
        return x, np.eye(len(families), dtype=np.float32)[[label for _, label in some]]

    x, y = matrix(learned)
    weights, seen = np.zeros((x.shape[1], len(families)), np.float32), np.full((x.shape[1], len(families)), 1e-8, np.float32)
    for _ in range(300):
        step = x.T @ (y - _likely(x @ weights)) / len(x) - 1e-4 * weights
        seen += step**2
        weights += 0.3 * step / np.sqrt(seen)
    x, y = matrix(unseen)
    scores = x @ weights
    # One factor on all scores makes the probabilities fit what is seen on new examples.
    factor = min(np.geomspace(0.1, 5, 60), key=lambda f: -np.log((_likely(f * scores) * y).sum(axis=1) + 1e-9).sum())
    weights = (weights * factor).astype(np.float32)
    start = weights[0].copy()
    weights[0] = 0
    return Model(families, rows, weights, start, pairs, cores)


def _stretches(places: list[int], pairs: list[tuple], notice: set) -> Iterator[list[int]]:
    """Places in `pairs` of each stretch that has most of `notice`, not much longer than it."""
    at = 0
    while at < len(places):
        seen, end = set(), at
        while end < len(places) and places[end] - places[at] <= 2 * len(notice) and pairs[places[end]] not in seen:
            seen.add(pairs[places[end]])
            end += 1
        if len(seen) >= CONFIRMED * len(notice):
            yield places[at:end]
            at = end
        else:
            at += 1


def _suspected(model: Model, words: list[str]) -> Iterator[tuple[int, int]]:
    """First and last word of each part of a paragraph that the classifier takes for a licence statement."""
    begin = end = -1
    for at in np.flatnonzero(probabilities(model, words)[:, -1] < 0.5).tolist():
        first, last = max((at - 1) * STEP, 0), (at + 1) * STEP + WINDOW  # a statement may go on in the next window
        if first > end:
            if end > 0:
                yield begin, end
            begin = first
        end = last
    if end > 0:
        yield begin, end


def _stated(model: Model, words: list[str]) -> Iterator[tuple[str, float, int, int]]:
    """Family, probability, and first and last word of each licence statement in a paragraph."""
    for begin, end in _suspected(model, words):
        for family, score, first, last in _confirmed(model, words[begin:end]):
            yield family, score, begin + first, begin + last


def _confirmed(model: Model, words: list[str]) -> Iterator[tuple[str, float, int, int]]:
    """As `_stated`, for words among which the classifier suspects a statement."""
    pairs = list(zip(words, words[1:]))
    where: dict[tuple, list[int]] = {}
    for at, pair in enumerate(pairs):
        where.setdefault(pair, []).append(at)
    places = [(family, at, at + len(core)) for family, cores in model.cores.items() for core in cores
              for at in where.get(tuple(core[:2]), ()) if words[at : at + len(core)] == core]
    for family, notices in model.notices.items():
        for notice in notices:
            present = [pair for pair in notice if pair in where]
            if len(present) >= CONFIRMED * len(notice):
                own = sorted(chain.from_iterable(where[pair] for pair in present))
                places += [(family, stretch[0], stretch[-1] + 2) for stretch in _stretches(own, pairs, notice)]
    found = []
    for family, first, end in places:
        likely = probabilities(model, words[first:end][:WINDOW])[0]
        found.append((end - first, float(likely[model.families.index(family)]), family, first, end - 1))
    # The template with the most words is meant where several overlap ("CC BY" in "CC BY-SA"), then the most probable
    # family. One that overlaps a single statement of its own family belongs to it.
    stated: list[tuple[str, float, int, int]] = []
    taken: dict[int, int] = {}
    for _, score, family, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
        owners = {taken[at] for at in range(first, last + 1) if at in taken}
        if score <= 0.5 or len(owners) > 1 or any(stated[k][0] != family for k in owners):
            continue
        for k in owners:
            stated[k] = (family, max(score, stated[k][1]), min(first, stated[k][2]), max(last, stated[k][3]))
        taken.update(dict.fromkeys(range(first, last + 1), owners.pop() if owners else len(stated)))
        if taken[first] == len(stated):
            stated.append((family, score, first, last))
    yield from stated


def scan(model: Model, text: str) -> list[tuple[int, int, str, float]]:
    """First line, number of lines, family and probability of each licence statement in `text`.

    Lines up to the next one without words are one paragraph, so a statement may be wrapped anywhere.
    """
    out, words, line_of = [], [], []
    for at, line in enumerate([*paragraphs(text), []]):
        if line:
            words += line
            line_of += [at] * len(line)
        elif words:
            stated: dict[str, list] = {}
            for family, score, first, last in sorted(_stated(model, words), key=lambda x: x[2:]):
                first, last = line_of[first], line_of[last]
                own = stated.setdefault(family, [])
                if own and first <= own[-1][1]:  # several notices in the same lines are one statement
                    own[-1] = (own[-1][0], max(last, own[-1][1]), max(score, own[-1][2]))
                else:
                    own.append((first, last, score))
            out += sorted((first, last - first + 1, family, score) for family, own in stated.items() for first, last, score in own)
            words, line_of = [], []
    return out


def licence_statements(docs: DataFrame, id: str = "doc_id", text: str = "text",
                       training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """One row for each licence statement: `id`, paragraph (its first line, from 0), family, score, statement (its lines).

    The unknown class is learned from at most `training_texts` texts, picked by a hash. Texts that are
    null or state no licence have no row; repeated rows are reported each.
    """
    sample = distinct_texts(docs.select(F.col(text).alias("text")).dropna(), "text", training_texts)
    model = fit([row.text for row in sample.toLocalIterator()])

    @F.arrow_udf("array<struct<paragraph: int, lines: int, family: string, score: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([[{"paragraph": at, "lines": lines, "family": family, "score": score} for at, lines, family, score in scan(model, x.as_py() or "")]
                         for x in texts], pa.list_(pa.struct({"paragraph": pa.int32(), "lines": pa.int32(), "family": pa.string(), "score": pa.float64()})))

    rows = docs.select(F.col(id), F.col(text).alias("__text"), scanned(F.col(text)).alias("__found"))
    return (rows.filter(F.size("__found") > 0).select(id, "__text", F.inline("__found"))
            .withColumn("statement", F.array_join(F.slice(F.split("__text", "\n", -1), F.col("paragraph") + 1, F.col("lines")), "\n"))
            .drop("__text", "lines"))
