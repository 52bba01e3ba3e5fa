"""Tokenize texts into overlapping word windows with hashed word, prefix and suffix features."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa

from scholarspark.llm.tasks import sizes_to_offsets, indices_within_segments

WINDOW_WORDS = 32
STRIDE_WORDS = 24
# Prefix and suffix lengths for the character n-gram features, which capture word stems and endings.
AFFIX_LENGTHS = np.arange(3, 9)
WHOLE = slice(0, 1)
PREFIXES = slice(1, 1 + len(AFFIX_LENGTHS))
SUFFIXES = slice(1 + len(AFFIX_LENGTHS), None)

_SECTION_CHARS = 1 << 19
_SECTION_END = re.compile(r"\s|\Z")
_HASH_BASE = 0x9E3779B97F4A7C15
_FEATURE_KINDS = np.repeat(
    np.array([1, 2, 3], np.uint64), [1, len(AFFIX_LENGTHS), len(AFFIX_LENGTHS)]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into lowercase words (runs of letters, marks and digits).

    ``sequence[bounds[t]:bounds[t + 1]]`` lists the words of text ``t`` as row indices into ``features``. Each row holds
    the hashes of the whole word, its prefixes and its suffixes, with 0 where the word is too short. Row 0 is padding.
    """

    features: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        lowercased = [text.lower() + " " for text in texts]
        text_starts = sizes_to_offsets([len(text) for text in lowercased])
        features = [np.zeros((1, len(_FEATURE_KINDS)), np.uint64)]
        sequence = [np.zeros(0, np.int32)]
        bounds = np.zeros(len(text_starts), np.int64)
        for section_start, section in _iter_sections("".join(lowercased)):
            word_starts, word_ids, section_features = _extract_word_features(section)
            bounds += np.searchsorted(word_starts, text_starts - section_start)
            sequence.append(word_ids + sum(map(len, features)))
            features.append(section_features)
        return cls(np.concatenate(features), np.concatenate(sequence), bounds)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-padded sliding windows of ``features`` row indices and the offset of each text's first window.

        The windows cover every word. A text with no words gets one padding-only window.
        """
        overflow_words = np.maximum(np.diff(self.bounds) - WINDOW_WORDS, 0)
        counts = 1 + -(-overflow_words // STRIDE_WORDS)
        starts = (
            np.repeat(self.bounds[:-1], counts)
            + indices_within_segments(counts) * STRIDE_WORDS
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        in_bounds = positions < np.repeat(self.bounds[1:], counts)[:, None]
        return (
            np.append(self.sequence, np.int32(0))[np.where(in_bounds, positions, -1)],
            sizes_to_offsets(counts)[:-1],
        )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a 64-bit avalanche mix so that each output bit depends on all input bits."""
    values = (values ^ values >> 32) * np.uint64(_HASH_BASE)
    return values ^ values >> 29


def _iter_sections(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, section)`` chunks split at whitespace, keeping per-character arrays small for long texts."""
    start = 0
    while start < len(text):
        end = _SECTION_END.search(text, min(start + _SECTION_CHARS, len(text))).end()
        yield start, text[start:end]
        start = end


def _extract_word_features(section: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset and vocabulary index, and the feature hashes of the vocabulary."""
    code_points = np.frombuffer(section.encode("utf-32-le"), "<u4")
    starts, ends = (
        np.flatnonzero(
            np.diff(_word_character_mask()[code_points], prepend=False, append=False)
        )
        .reshape(-1, 2)
        .T
    )

    # Prefix sums of a polynomial hash give any substring's hash in one subtraction and one multiplication.
    powers, inverses = (
        np.cumprod(np.full(len(code_points), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(code_points * powers))

    def hash_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (prefix_sums[end] - prefix_sums[start]) * inverses[start]

    encoded = pa.array(hash_spans(starts, ends)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    start, end = np.zeros((2, len(encoded.dictionary), 1), np.int64)
    start[word_ids, 0], end[word_ids, 0] = starts, ends
    lengths = np.where(AFFIX_LENGTHS <= end - start, AFFIX_LENGTHS, 0)
    suffix_start = np.where(lengths, end - lengths, start)
    hashes = np.hstack(
        [
            hash_spans(start, end),
            hash_spans(start, start + lengths),
            hash_spans(suffix_start, suffix_start + lengths),
        ]
    )
    return starts, word_ids, np.where(hashes, mix_bits(hashes + _FEATURE_KINDS), 0)


@cache
def _word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LMN" for category in categories), bool)
