"""The pre-tokens and the byte alphabet that byte-level BPE vocabularies share."""

from __future__ import annotations

import re

import regex

#: Contractions, words, numbers and other runs, each with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points below this are Latin letters and common signs; texts of only these take a faster pattern.
LATIN_END = 0x250

_split_any = regex.compile(SPLIT_PATTERN).findall
_beyond_latin = re.compile(f"[^\x00-{chr(LATIN_END - 1)}]").search


def _latin(kind: str) -> str:
    """The Latin characters of a class, spelled out for a character set."""
    return "".join(re.escape(char) for char in map(chr, range(LATIN_END)) if regex.match(kind, char))


_split_latin = re.compile(
    SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{_latin(r'[\s\p{L}\p{N}]')}]").replace(r"\S", f"[^{_latin(r'\s')}]")
    .replace(r"\s", f"[{_latin(r'\s')}]").replace(r"\p{L}", f"[{_latin(r'\p{L}')}]").replace(r"\p{N}", f"[{_latin(r'\p{N}')}]")).findall


def is_latin(text: str) -> bool:
    return text.isascii() or not _beyond_latin(text)


def split(text: str) -> list[str]:
    """The pre-tokens of `text`; joined, they are the text."""
    return _split_latin(text) if is_latin(text) else _split_any(text)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]
