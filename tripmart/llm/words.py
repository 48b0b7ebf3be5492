"""Vectorized tokenization of text batches into hashed words and word n-grams."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np

from tripmart.llm.arrays import Ragged, concat_ranges, iter_slices, span_hashes

SPACE, LETTER, SYMBOL = 0, 1, 2


class SymbolMode(IntEnum):
    """How to tokenize characters that are neither whitespace nor alphanumeric."""

    DROPPED = SPACE
    ATTACHED = LETTER
    SEPARATE = SYMBOL


@dataclass(frozen=True)
class Words:
    """Tokenized texts: hashes of the lowercased words and their spans in ``codes``."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    codes: Ragged

    def span(self, row: int, start: int, count: int) -> tuple[int, int]:
        """Return the character span in text ``row`` of ``count`` words from word ``start``."""
        word_idx = self.hashes.offsets[row] + start
        offset = self.codes.offsets[row]
        return int(self.starts[word_idx] - offset), int(
            self.ends[word_idx + count - 1] - offset
        )


def code_points(texts: Sequence[str]) -> Ragged:
    """Convert texts to a ragged array with one row of code points per text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return Ragged.of_lengths(codes, [len(text) for text in texts])


def split_words(texts: Sequence[str], symbols: SymbolMode) -> Words:
    """Tokenize each text into alphanumeric runs, handling symbols according to ``symbols``."""
    codes = code_points([text + " " for text in texts])
    starts, ends = _word_spans(codes.values, symbols)
    hashes = span_hashes(codes.values, starts, ends, lower_cases())
    return Words(
        Ragged(hashes, np.searchsorted(starts, codes.offsets)), starts, ends, codes
    )


def ngrams(words: Ragged, n: int) -> Ragged:
    """Hash each row's word n-grams. A row shorter than ``n``, even if empty, yields one hash."""
    counts = np.maximum(words.lengths - n + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.lengths, n), counts)
    return Ragged.of_lengths(span_hashes(words.values, starts, ends), counts)


@cache
def character_kinds(symbols: SymbolMode) -> np.ndarray:
    """Map each code point to its character class. Digits and combining marks count as letters."""
    characters = _all_characters()
    classes = np.where(np.char.isalnum(characters), LETTER, int(symbols)).astype(
        np.uint8
    )
    classes[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = LETTER
    classes[np.char.isspace(characters)] = SPACE
    return classes


@cache
def lower_cases() -> np.ndarray:
    """Map each code point to a single lowercase code point, so character offsets are preserved."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(np.char.istitle(_all_characters()))
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes


def _word_spans(
    codes: np.ndarray, symbols: SymbolMode
) -> tuple[np.ndarray, np.ndarray]:
    classes = np.concatenate(
        [character_kinds(symbols).take(chunk) for _, chunk in iter_slices(codes)]
    )
    boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(SPACE)) != 0)
    word_runs = np.flatnonzero(classes[boundaries] != SPACE)
    return boundaries[word_runs], boundaries[word_runs + 1]


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
