"""Shingle hashes of many texts at a time; the texts are made up for these tests."""

import numpy as np
import pytest

from equiscope.llm.word_hashes import shingle_hashes


@pytest.mark.parametrize("words", [1, 3, 5])
def test_each_text_has_its_own_distinct_shingles_in_order(words):
    texts = ["", "one two three four five six seven", " \t\n", "a b", "a b", "x y " * 40, "é ü one two three", "one two three four five six seven eight"]
    hashes, counts = shingle_hashes(texts, words)
    parts = np.split(hashes, np.cumsum(counts))[:-1]
    for text, part in zip(texts, parts, strict=True):
        found = text.split()
        runs = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        assert len(part) == len(runs) and (part[1:] > part[:-1]).all()
        assert np.array_equal(part, shingle_hashes([text], words)[0])
    assert np.array_equal(parts[3], parts[4]) and len(np.intersect1d(parts[1], parts[7])) == len(parts[1])


def test_no_texts_and_texts_without_words():
    assert [len(x) for x in shingle_hashes([], 5)] == [0, 0]
    hashes, counts = shingle_hashes(["", " "], 5)
    assert len(hashes) == 0 and counts.tolist() == [0, 0]
