"""Vectorized word splitting and 64-bit hashing of words and shingles for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.batches import (
    sizes_to_offsets,
    positions_within_segments,
    to_python_strings,
    slice_by_budget,
)

# Ordered character classes. A word is a run of characters at or above a minimum class.
SPACE, SYMBOL, PUNCTUATION, DIGIT, LETTER, CAPITAL = range(6)

_HASH_BATCH_SIZE = 1 << 15
_CODE_POINT_BITS = 21
# Constants of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_character_classes() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    classes = np.full(len(characters), SYMBOL, np.uint8)
    classes[np.strings.isspace(characters)] = SPACE
    classes[[ord(char) for char in ".,:;?'\"()-"]] = PUNCTUATION
    classes[np.strings.isdigit(characters)] = DIGIT
    classes[np.strings.isalpha(characters)] = LETTER
    classes[np.strings.isupper(characters)] = CAPITAL
    return classes


CHARACTER_CLASSES = _build_character_classes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _STEP
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each terminated by a newline, and the text offsets."""
    strings = to_python_strings(texts)
    code_points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(string) + 1 for string in strings])


@dataclass(frozen=True)
class WordBatch:
    """Lowercased words of a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i+1]``."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_char_class: int = SYMBOL) -> WordBatch:
        """Split texts on whitespace, or on all non-alphanumeric characters if given ``DIGIT``."""
        code_points, text_offsets = to_code_points(pc.utf8_lower(texts))
        boundaries = np.flatnonzero(
            np.diff(CHARACTER_CLASSES[code_points] >= min_char_class, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            code_points, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        hashes = np.empty(len(lengths), np.uint64)
        for chunk in slice_by_budget(lengths, _HASH_BATCH_SIZE):
            positions = positions_within_segments(lengths[chunk])
            code_points = self.points[
                np.repeat(self.starts[chunk], lengths[chunk]) + positions
            ]
            char_hashes = mix64((positions << _CODE_POINT_BITS) | code_points)
            hashes[chunk] = np.add.reduceat(
                char_hashes, sizes_to_offsets(lengths[chunk])[:-1]
            )
        return hashes


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` words and return the hashes with per-text offsets.

    A text with fewer words, including an empty one, yields a single shingle of all its words.
    """
    word_counts = np.diff(offsets)
    padding = np.maximum(width - word_counts, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for i in range(width):
        window_hashes = window_hashes * _STEP + padded[i : i + len(window_hashes)]
    shingle_counts = word_counts + padding - width + 1
    starts = np.repeat(
        sizes_to_offsets(word_counts + padding)[:-1], shingle_counts
    ) + positions_within_segments(shingle_counts)
    return mix64(window_hashes[starts]), sizes_to_offsets(shingle_counts)
