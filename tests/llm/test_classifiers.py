"""Language and licence models, on sentences made up for these tests."""

import itertools
import random

import numpy as np
import pytest

from equiscope.llm import languages, licences
from equiscope.llm.samples import distinct_texts

WORDS = {
    "en": "the house with water and people that would through every night because children were laughing".split(),
    "de": "das haus mit wasser und menschen die durch jede nacht weil kinder lachten über straßen".split(),
    "fr": "la maison avec eau et des gens qui chaque nuit parce que les enfants riaient à côté".split(),
}


def sentences(n, seed):
    draw = random.Random(seed)
    return [(" ".join(draw.choices(WORDS[lang], k=draw.randint(4, 30))), lang) for lang in draw.choices(list(WORDS), k=n)]


@pytest.fixture(scope="module")
def model():
    return languages.fit(*map(list, zip(*sentences(300, 1))))


def test_held_out_sentences(model):
    texts, expected = zip(*sentences(200, 2))
    found, scores = languages.predict(model, list(texts))
    assert np.mean([a == b for a, b in zip(found, expected)]) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()


def test_words_of_a_text_that_switches_language(model):
    words = languages.read_words(["the people were laughing because menschen und kinder lachten durch die nacht"])
    found, _ = languages.forward_backward(languages.word_scores(words, model.weights), words.per_text, model.transitions)
    named = [model.languages[k] for k in found.argmax(axis=1)]
    assert named[:5] == ["en"] * 5 and named[5:] == ["de"] * 7


def test_forward_backward_sums_over_all_paths():
    random_ = np.random.default_rng(0)
    scores, move, lengths = random_.normal(size=(7, 3)), random_.normal(size=(3, 3)), np.array([4, 1, 2])
    found, _ = languages.forward_backward(scores, lengths, move)
    at = 0
    for n in lengths:
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[at + k, s] for k, s in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
            for k, s in enumerate(path):
                expected[k, s] += weight
        np.testing.assert_allclose(found[at : at + n], expected / expected.sum(axis=1, keepdims=True))
        at += n


def test_language_of_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the people " * 40_000), (5, "the house"), (5, "the house")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string")
    found = languages.with_language(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "en", "en"]
    assert [r.score for r in found[:3]] == [0, 0, 0]


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "the house", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.with_language(docs, languages.fit_on(docs)).collect()] == ["und"]


def test_licence_statements(spark):
    plain = [" ".join(text for text, _ in sentences(3, k)) for k in range(60)]
    texts = [*plain, f"{plain[0]}\nReleased under the MIT License.\n{plain[1]}", "This code is licensed under the Apache License, Version 2.0",
             "You need a driving license from the apache museum under the bridge", None, "", "Licensed under CC BY-SA 4.0.\n" * 2]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, family int")
    found = licences.licence_statements(docs).orderBy("doc_id", "paragraph").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(60, 1, "mit"), (61, 0, "apache"), (65, 0, "cc-by-sa"), (65, 1, "cc-by-sa")]
    assert found[0].statement == "Released under the MIT License."
    assert licences.licence_statements(docs.limit(0)).collect() == []


WRAPPED = {
    "mit": """ * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights""",
    "bsd": """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
    "isc": """// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above""",
}


def test_wrapped_notices_and_several_in_one_line():
    model = licences.fit([text for text, _ in sentences(200, 4)])
    for family, header in WRAPPED.items():
        found = licences.scan(model, f"import os\n\n{header}\n\nprint(1)")
        assert [(at, lines, name) for at, lines, name, _ in found] == [(2, 2, family)]
    stated = lambda text: [family for _, _, family, _ in licences.scan(model, text)]
    assert stated("Licensed under the Apache License, Version 2.0, or licensed under the MIT License") == ["apache", "mit"]
    assert stated("licensed under the GNU Affero General Public License") == ["agpl"]
    assert stated("licensed under the GNU General Public License") == ["gpl"]
    assert stated("licensed under the GNU Lesser General Public License") == ["lgpl"]


#: Made-up sentences, and the licences that each one states.
UNSEEN = {
    "License: MIT": ["mit"],
    "The parser is MIT licensed and small": ["mit"],
    "You may use it under the terms of the Apache 2.0 license.": ["apache"],
    "Our tools use the BSD 3-Clause license everywhere": ["bsd"],
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["gpl"],
    "Apache License\nVersion 2.0, January 2004": ["apache"],
    "SPDX-License-Identifier: GPL-2.0-only": ["gpl"],
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
    "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or any later version.": ["lgpl"],
    "All photos: CC BY-NC 4.0 license": ["cc-by-nc"],
    "Choose the MIT license or the Apache license": ["apache", "mit"],
    "You need a driving license from the apache museum under the bridge": [],
    "She studied at MIT and was licensed by the state": [],
    "Permission to enter was granted free of charge to any person": [],
    "The public library lends general software": [],
}


def test_unseen_wordings_in_long_paragraphs():
    model = licences.fit([text for text, _ in sentences(200, 4)])
    more = [text for text, _ in sentences(400, 5)]
    for text, expected in UNSEEN.items():
        for around in ("", " ".join(more)):  # also far inside a paragraph without an end
            found = licences.scan(model, f"{around}\n{text}\n{around}")
            assert sorted({family for _, _, family, _ in found}) == expected, text
            assert all(1 <= at <= 1 + text.count("\n") for at, *_ in found)


def test_windows_equal_one_by_one(monkeypatch):
    model = licences.fit([text for text, _ in sentences(100, 4)])
    words = [word for text in UNSEEN for word in licences.paragraphs(text.replace("\n", " "))[0]]
    expected = licences.probabilities(model, words)
    monkeypatch.setattr(licences, "BATCH", 2)
    np.testing.assert_allclose(licences.probabilities(model, words), expected, atol=1e-6)


def test_repeated_texts_count_once_in_samples(spark, monkeypatch):
    rows = [(f"text {k % 300}" if k < 600 else f"copy {k % 5}", "en") for k in range(9000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(languages, "fit", lambda texts, _: texts)
    picked = languages.fit_on(docs, texts_per_language=100)
    assert len(picked) == len(set(picked)) == 100
    sample = [r.text for r in distinct_texts(docs, "text", 100).collect()]
    assert len(sample) == len(set(sample)) == 100
    assert distinct_texts(docs.limit(0), "text", 100).collect() == []
