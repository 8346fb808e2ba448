"""A weighted lexicon, matched with Aho-Corasick against text normalized to remove obfuscation."""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np

# Lowercase Cyrillic, Greek and phonetic homoglyphs of Latin letters.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сς",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

# Leetspeak digits and symbols used in place of letters.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

STEM_WILDCARD = "*"

# The log odds that a text with no matching terms is toxic.
PRIOR = -4.0

_DROPPED, _SPACE = 0, ord(" ")
_HOMOGLYPH_TO_ASCII = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _DROPPED
    lower = CAPITAL_HOMOGLYPHS.get(character, character.lower()[0])
    return (
        ord(_HOMOGLYPH_TO_ASCII.get(lower, lower))
        if category[0] in "LMN" or character in LEET_SYMBOLS
        else _SPACE
    )


class TextNormalizer:
    """Normalizes text to lowercase words with a single space before and after each.

    Compatibility forms and homoglyphs are mapped to plain letters, and invisible characters are removed. Leetspeak
    is decoded only in words that contain letters, and a symbol must also be followed by a letter or digit.
    """

    def __init__(self):
        self._folded = np.full(sys.maxunicode + 1, -1, np.int32)
        self._meant = np.arange(128, dtype=np.int32)
        self._meant[[*map(ord, LEET_DIGITS | LEET_SYMBOLS)]] = [
            *map(ord, (LEET_DIGITS | LEET_SYMBOLS).values())
        ]

    def _fold_characters(self, code_points: np.ndarray) -> np.ndarray:
        normalized = self._folded.take(code_points)
        if normalized.min() > _DROPPED:
            return normalized
        for code_point in np.unique(code_points[normalized < 0]):
            self._folded[code_point] = _normalize_character(chr(code_point))
        normalized = self._folded.take(code_points)
        return normalized[normalized != _DROPPED]

    def _undo_substitutions(self, code_points: np.ndarray) -> None:
        is_space = code_points == _SPACE
        is_letter = code_points > ord("@")
        positions = np.flatnonzero(~(is_space | is_letter))
        if not len(positions):
            return
        word_starts = np.flatnonzero(is_space)
        chars = code_points[positions]
        next_chars = code_points[positions + 1]
        in_word = np.logical_or.reduceat(is_letter, word_starts)[
            np.searchsorted(word_starts, positions) - 1
        ]
        is_digit = (chars >= ord("0")) & (chars != ord("@"))
        next_is_alnum = (next_chars >= ord("0")) & (next_chars != ord("@"))
        fallback = np.where(is_digit, chars, _SPACE)
        code_points[positions] = np.where(
            in_word & (is_digit | next_is_alnum), self._meant[chars], fallback
        )

    def __call__(self, text: str | None) -> str:
        padded = unicodedata.normalize("NFKC", f" {text or ''} ")
        code_points = self._fold_characters(
            np.frombuffer(padded.encode("utf-32-le"), np.int32)
        )
        self._undo_substitutions(code_points)
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return code_points[keep_mask].tobytes().decode("utf-32-le")


@dataclass
class Lexicon:
    """`weights` for words, phrases and stems (`insult*`), and `exceptions`: phrases within which matches are ignored.

    A term's exposure is its length-normalized frequency: it grows with the logarithm of its count and falls with
    the square root of the text's length beyond about `pivot_words`. Each term adds its weight times its exposure
    to the log odds.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    pivot_words: int = 200

    def __reduce__(self):
        return type(self), (self.weights, self.exceptions, self.pivot_words)

    @cached_property
    def _fold(self) -> TextNormalizer:
        return TextNormalizer()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        patterns = {
            self._fold(term).removesuffix(" " * term.endswith(STEM_WILDCARD)): term
            for term in self.weights
        }
        # The digit 1 is normalized to "i" but may stand for "l", so match that variant too.
        patterns = {
            pattern.replace("l", "i"): term for pattern, term in patterns.items()
        } | patterns
        automaton = ahocorasick.Automaton()
        for pattern, term in (
            patterns | dict.fromkeys(map(self._fold, self.exceptions))
        ).items():
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton

    def exposures(self, text: str | None) -> dict[str, float]:
        """Return the exposure of each term that occurs in the text outside an exception phrase."""
        normalized = self._fold(text)
        matches = self._automaton.iter(normalized) if len(self._automaton) else ()
        spans = [
            (end - length, term is not None, end, term)
            for end, (length, term) in matches
        ]
        counts, exception_end = Counter(), -1
        for _, is_term, end, term in sorted(spans):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term] += 1
        length_norm = math.sqrt(1 + (normalized.count(" ") - 1) / self.pivot_words)
        return {
            term: (1 + math.log(count)) / length_norm for term, count in counts.items()
        }

    def score(self, exposures: Mapping[str, float]) -> float:
        weighted_sum = sum(
            self.weights[term] * exposure for term, exposure in exposures.items()
        )
        return (1 + math.tanh((PRIOR + weighted_sum) / 2)) / 2
