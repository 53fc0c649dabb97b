"""Lexicon matching for text that may be obfuscated.

A term consists of one or more words. A trailing ``*`` makes the last word a prefix match.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

import ahocorasick
import regex

# Lowercase Cyrillic and Greek letters that resemble a Latin letter in either case, plus leetspeak digits.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "іι1",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
}
# Leetspeak symbols: treated as letters when followed by a word character, and as punctuation otherwise.
_LEET_SYMBOLS = str.maketrans("@$!", "asi")
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?<![@$!]{2})[@$!]?(?=\w)")


class _CharFoldingTable(dict):
    """Translation table that computes and caches each code point's mapping on first lookup."""

    def __missing__(self, code_point: int) -> int | None:
        char = chr(code_point)
        is_invisible = (
            unicodedata.category(char) == "Cf" or "\u0300" <= char <= "\u036f"
        )
        self[code_point] = (
            None
            if is_invisible
            else code_point if regex.match(r"[\p{L}\p{M}\p{N}]", char) else ord(" ")
        )
        return self[code_point]


_CHAR_FOLDING_TABLE = _CharFoldingTable(
    {ord(char): ord(letter) for letter, chars in _HOMOGLYPHS.items() for char in chars}
)


def folded_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing full-width letters, styled letters and homoglyphs.

    Invisible characters are removed. Accented letters are preserved because they distinguish words in many languages.
    """
    normalized = unicodedata.normalize("NFKC", text).lower()
    return (
        _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEET_SYMBOLS), normalized
        )
        .translate(_CHAR_FOLDING_TABLE)
        .split()
    )


def normalize_term(term: str) -> str:
    return " ".join(folded_words(term)) + "*" * term.endswith("*")


class Matcher:
    """A single Aho-Corasick automaton over the terms and the exception phrases that suppress their matches."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = f" {normalize_term(phrase)} ".removesuffix("* ")
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def find(self, words: Sequence[str]) -> list[int]:
        """Return the term index of each match in the normalized words, excluding matches inside an exception phrase."""
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        matches = [
            (end - length, text.index(" ", end), term_id)
            for end, (term_id, length) in self._automaton.iter(text)
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in matches if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return [
            term_id
            for start, end, term_id in matches
            if term_id is not None and max_ends[bisect_right(starts, start)] < end
        ]
