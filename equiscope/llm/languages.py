"""Language of texts by a linear-chain conditional random field over their words.

Every word has features: its character bigrams and trigrams with marks at its edges (so beginnings
and endings count as affixes), and itself as a lexicon entry. Their learned weights, with learned
transitions between the languages of neighbouring words, give each word a probability for each
language by the forward-backward algorithm. So a text that switches language is labelled word by
word; a text's own language is the one with the largest share of its words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscope.llm.word_hashes import mixed, text_batches

#: Texts of each language that the model is fitted on, at most, and words taken from each.
TEXTS_PER_LANGUAGE = 500
WORDS_PER_TEXT = 60
#: The prediction for texts without letters.
UNDETERMINED = "und"

#: Features are hashed to this many weights for each language.
BUCKETS = 1 << 17
#: Longer texts are read as several chains of this many words.
CHAIN_WORDS = 512
EPOCHS, BATCH_CHAINS, STEP, DECAY = 6, 100, 0.3, 1e-4

_SCRAMBLE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


class Words(NamedTuple):
    """The words of some texts: hashed features of each character place, of each word, and where words begin."""

    pairs: np.ndarray
    triples: np.ndarray
    lexicon: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages)
    transitions: np.ndarray  # (languages, languages), log scale


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) % np.uint64(BUCKETS)).astype(np.int32)


def read_words(texts: list[str]) -> Words:
    """Split texts into runs of letters, in lower case, with their hashed features."""
    texts = [text.lower() for text in texts]
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # each word with one mark behind it
    places = np.flatnonzero(kept)
    chars = np.where(letter, codes, 0)[places].astype(np.uint64)
    ends = np.flatnonzero(chars == 0)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else np.zeros(0, np.int64)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    per_text = np.diff(np.searchsorted(places[ends], text_ends), prepend=0)
    before = np.concatenate([[0], chars[:-1]]).astype(np.uint64)[: len(chars)]
    earlier = np.where(before > 0, np.concatenate([[0, 0], chars[:-2]]).astype(np.uint64)[: len(chars)], 0)
    pairs = chars * _SCRAMBLE[0] + before * _SCRAMBLE[1]
    place = (np.arange(len(chars)) - np.repeat(starts, ends - starts + 1)).astype(np.uint64)
    spelled = np.add.reduceat(mixed(chars + place * _SCRAMBLE[3]), starts) if len(starts) else np.zeros(0, np.uint64)
    return Words(_bucket(pairs), _bucket(pairs + earlier * _SCRAMBLE[2] + _SCRAMBLE[3]), _bucket(spelled), starts, per_text)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language, on a log scale."""
    if not len(words.starts):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    return np.add.reduceat(weights[words.pairs] + weights[words.triples], words.starts) + weights[words.lexicon]


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of each transition.

    `scores` holds chains of `lengths` words (none empty) one after another; all chains advance together.
    """
    emitted = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max() if len(lengths) else 0))  # chains longer than t words
    forward, result, moved = np.empty_like(emitted), np.empty_like(emitted), np.zeros_like(move)
    state = np.ones((len(starts), len(move)), emitted.dtype) / len(move)
    for t, k in enumerate(running):
        state = (state[:k] @ move if t else state) * emitted[starts[:k] + t]
        state /= state.sum(axis=1, keepdims=True)
        forward[starts[:k] + t] = state
    behind = np.ones((len(starts), len(move)), emitted.dtype)
    for t in range(len(running) - 1, -1, -1):
        k = running[t]
        here = starts[:k] + t
        joint = forward[here] * behind[:k]
        result[here] = joint / joint.sum(axis=1, keepdims=True)
        if t:
            ahead = emitted[here] * behind[:k]
            earlier = forward[here - 1]
            moved += move * (earlier.T @ (ahead / ((earlier @ move) * ahead).sum(axis=1, keepdims=True)))
            behind[:k] = ahead @ move.T
            behind[:k] /= behind[:k].sum(axis=1, keepdims=True)
    return result, moved


def fit(texts: list[str], languages: list[str]) -> Model:
    """Fit the field to texts with known languages, by gradient steps on the log-likelihood.

    Chains join pieces of different texts, so that transitions between languages are learned too.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(7)
    order = random.permutation(len(texts))
    pieces, labels = [], []
    for k in order:
        words = texts[k].split()
        begin = int(random.integers(0, max(1, len(words) - WORDS_PER_TEXT + 1)))
        pieces.append(" ".join(words[begin : begin + WORDS_PER_TEXT]))
        labels.append(names.index(languages[k]))
    weights = np.zeros((BUCKETS, len(names)), np.float32)
    transitions = np.zeros((len(names), len(names)), np.float32)
    seen_w, seen_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(EPOCHS):
        for at in range(0, len(pieces), 2 * BATCH_CHAINS):
            words = read_words(pieces[at : at + 2 * BATCH_CHAINS])
            label = np.repeat(labels[at : at + 2 * BATCH_CHAINS], words.per_text)
            pair = np.add.reduceat(words.per_text, np.arange(0, len(words.per_text), 2))  # two pieces make a chain
            pair = pair[pair > 0]
            if not len(label):
                continue
            found, moved = forward_backward(word_scores(words, weights), pair, transitions)
            missed = -found
            missed[np.arange(len(label)), label] += 1
            last = np.zeros(len(label), bool)
            last[np.cumsum(pair) - 1] = True
            np.add.at(moved := -moved, (label[:-1][~last[:-1]], label[1:][~last[:-1]]), 1)
            each = np.repeat(missed, np.diff(words.starts, append=len(words.pairs)), axis=0)
            used = np.concatenate([words.pairs, words.triples, words.lexicon])
            missed = np.concatenate([each, each, missed])
            step = np.stack([np.bincount(used, missed[:, k], BUCKETS) for k in range(len(names))], 1) / len(pair)
            step = (step - DECAY * weights).astype(np.float32)
            seen_w += step**2
            weights += STEP * step / np.sqrt(seen_w)
            moved = moved / len(pair)
            seen_t += moved**2
            transitions += STEP * moved / np.sqrt(seen_t)
    return Model(names, weights, transitions)


def predict(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Each text's language and that language's share of its words."""
    words = read_words(texts)
    if not model.languages or not len(words.starts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    whole, rest = np.divmod(words.per_text, CHAIN_WORDS)
    chains = np.concatenate([[CHAIN_WORDS] * n + [r] * bool(r) for n, r in zip(whole, rest, strict=True)]).astype(np.int64)
    found, _ = forward_backward(word_scores(words, model.weights), chains, model.transitions)
    filled = words.per_text > 0
    shares = np.zeros((len(texts), len(model.languages)))
    first = (np.cumsum(words.per_text) - words.per_text)[filled]
    shares[filled] = np.add.reduceat(found, first, dtype=np.float64) / words.per_text[filled, None]
    best = shares.argmax(axis=1)
    return ([model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, filled, strict=True)],
            np.where(filled, np.minimum(shares.max(axis=1), 1.0), 0.0))


def fit_on(labelled: DataFrame, text: str = "text", language: str = "lang",
           texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit a model on at most `texts_per_language` distinct texts of each language in `labelled`, picked by a hash.

    Rows without a text or a language are left out. With none left, the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = {row.language: row.texts for row in rows.groupBy("language").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")).toLocalIterator()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    # A little more than the share that is needed, then exactly as many as allowed.
    share = F.create_map(*(F.lit(x) for item in sizes.items() for x in (item[0], 2.0 * (texts_per_language + 20) / item[1])))
    near = (rows.withColumn("draw", F.xxhash64("text"))
            .filter(F.pmod("draw", F.lit(1 << 30)) < share[F.col("language")] * (1 << 30)).distinct())
    by_draw = Window.partitionBy("language").orderBy("draw", "text")
    sample = (near.withColumn("place", F.row_number().over(by_draw)).filter(F.col("place") <= texts_per_language)
              .orderBy("language", "place").select("text", "language").collect())
    return fit([row.text for row in sample], [row.language for row in sample])


def with_language(docs: DataFrame, model: Model, text: str = "text", language: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """`docs` with the predicted language of each whole `text` and its share of the words, 0 to 1.

    A null text, or one without letters, is `und` with score 0. Existing columns of these names are
    replaced, all other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS weights for each language

    @F.arrow_udf("struct<language: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for texts in text_batches(x.as_py() for x in batch):
                found, share = predict(shared.value, texts)
                names += found
                scores.append(share)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))],
                                             ["language", "score"])

    found = docs.withColumn("__language", predicted(F.col(text)))
    return found.withColumns({language: F.col("__language.language"), score: F.col("__language.score")}).drop("__language")
