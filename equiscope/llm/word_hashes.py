"""64-bit hashes of words and of word shingles, for many texts at a time.

Words are runs of anything but ASCII white space (space, tab to carriage return). All
functions work on one batch of texts with numpy and hold a few dozen bytes for each byte
of text, so callers hand over texts in batches of bounded size (`text_batches`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BATCH_CHARS = 250_000

_random = np.random.default_rng(20_011)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_batches(texts: Iterable[str | None], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts with about `chars` characters; a longer text stands alone."""
    batch: list[str] = []
    held = 0
    for text in texts:
        text = text or ""
        if batch and held + len(text) > chars:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> np.ndarray:
    """_STEP to the powers 0 .. n-1, modulo 2^64."""
    out = np.full(n, _STEP)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, the start and end of each word in them, and words per text."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return data, starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word, from its bytes and their places."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = _BYTE_CODES[data[np.repeat(starts, lengths) + place]] * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(codes, np.cumsum(lengths) - lengths))


def shingle_hashes(texts: list[str], words: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of `words` words, sorted within the text, and their number per text.

    A text with fewer words has one shingle, the whole sequence; a text without words has none.
    """
    hashes, counts = word_hashes(*(spans := word_spans(texts, lower))[:3]), spans[3]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))  # words from here to the text's end
    run = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(powers(words + 1)[1:]):
        run += np.where(left > k, padded[k : k + len(hashes)], np.uint64(k + 1)) * factor
    whole = np.zeros(len(hashes), bool)
    whole[(np.cumsum(counts) - counts)[counts > 0]] = True
    kept = (left >= words) | whole
    run, owner = mixed(run[kept]), owner[kept]
    sizes = np.bincount(owner, minlength=len(texts))
    for start, end in zip((np.cumsum(sizes) - sizes).tolist(), np.cumsum(sizes).tolist(), strict=True):
        run[start:end].sort()  # cheaper than one sort of all that has to order them by text as well
    first = np.ones(len(run), bool)
    first[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return run[first], np.bincount(owner[first], minlength=len(texts))
