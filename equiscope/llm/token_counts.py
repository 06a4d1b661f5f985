"""Number of byte-level BPE tokens of each text, mostly by looking up whole pre-tokens.

Most pre-tokens of ordinary text are vocabulary entries that encode as one token. Which entries
do is proved once, before the job, by encoding every entry alone; those count as one without any
merging. Only the other pre-tokens go through the tokenizer's merges, once for each distinct one
in a worker.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equiscope.llm import pretokens

#: Counts of merged pre-tokens that a worker remembers before it starts afresh, and the longest it remembers.
REMEMBERED = 200_000
REMEMBERED_CHARS = 64


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The texts that are one pre-token and encode as exactly one token."""
    byte_of = {char: byte for byte, char in enumerate(pretokens.byte_alphabet())}
    texts = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(byte_of[char] for char in entry).decode()
        except (KeyError, UnicodeDecodeError):  # an added token, or part of a character
            continue
        if len(pretokens.split(text)) == 1:
            texts.append(text)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sorted(text for text, found in zip(texts, encoded, strict=True) if len(found.ids) == 1)


class TokenCounter:
    """Counts tokens as `tokenizer` does by default: special strings in a text are one token each."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self._tokenizer = tokenizer
        self._whole = dict.fromkeys(whole, 1)
        self._known = dict(self._whole)
        special = sorted({t.content for t in tokenizer.get_added_tokens_decoder().values()}, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._chars = dict(enumerate(pretokens.byte_alphabet()))

    def _pieces(self, text: str) -> list[str]:
        # Characters newer than the tokenizer's own tables may fall in another class there.
        if not pretokens.is_latin(text) and any(unicodedata.category(char) == "Cn" for char in set(text)):
            spans = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return [text[start:end] for start, end in dict.fromkeys(span for _, span in spans)]
        return pretokens.split(text)

    def _merged(self, piece: str) -> int:
        return len(self._tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self._chars)))

    def count(self, text: str) -> int:
        parts = self._special.split(text) if self._special else [text]
        total = len(parts) - 1
        for part in parts:
            pieces = self._pieces(part)
            rest = list(set(pieces).difference(self._known))
            merged = {piece: self._merged(piece) for piece in rest}
            if merged:
                if len(self._known) + len(merged) > len(self._whole) + REMEMBERED:
                    self._known = {**self._whole, **{piece: self._known[piece] for piece in set(pieces) - merged.keys()}}
                self._known |= merged
            total += sum(map(self._known.__getitem__, pieces))
            for piece in merged:
                if len(piece) > REMEMBERED_CHARS:
                    del self._known[piece]
        return total


@functools.lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(Tokenizer.from_str(definition), list(whole))


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """`docs` with a column `tokens`: how many tokens the whole `text` has.

    `tokenizer_file` is a byte-level BPE definition of the tokenizers library. No begin, end or
    other special tokens are added; nothing is cut or padded. A null or empty text has 0 tokens. An
    existing column named `tokens` is replaced, all other columns and repeated rows stay as they are.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, tuple(whole_tokens(Tokenizer.from_str(definition)))))  # as large as the vocabulary file

    @F.arrow_udf("long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(*shared.value)
        for batch in texts:
            yield pa.array([counter.count(x.as_py() or "") for x in batch], pa.int64())

    return docs.withColumn(tokens, counts(F.col(text)))
