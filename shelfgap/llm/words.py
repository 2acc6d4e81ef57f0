"""Vectorised word and character tokenisation of text batches into flat arrays."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfgap.llm.arrays import HASH_MULTIPLIER, sizes_to_bounds, mix64, expand_ranges

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Character classes, ordered with letters first.
LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)
_KIND_OF_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT}
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿、。，"


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised on ASCII whitespace.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``offsets[t]`` and contains
    the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of each ``length``-word n-gram within a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = mix64(uint64_view[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.astype(np.uint64) * HASH_MULTIPLIER

        long_words = np.flatnonzero(sizes > 8)
        range_idx, block = expand_ranges(
            np.ones_like(long_words), (sizes[long_words] - 1) // 8
        )
        word = long_words[range_idx]
        mask = _BYTE_MASKS[np.minimum(sizes[word] - 8 * block, 8)]
        np.add.at(
            hashes,
            word,
            mix64((uint64_view[self.starts[word] + 8 * block] & mask) ^ mix64(block)),
        )
        return hashes


def split_words(texts: Sequence[bytes]) -> Words:
    """Split UTF-8 texts into words on ASCII whitespace."""
    # The padding lets eight bytes be read from the start of any word.
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    in_word = (codes != ord(" ")) & (codes - ord("\t") > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    offsets = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
    return Words(data, starts, ends, offsets, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` consecutive items."""
    if length == 1:
        return hashes
    shift = length // 2
    half_hashes = hash_ngrams(hashes, length - shift)
    return mix64(half_hashes[:-shift] * HASH_MULTIPLIER + half_hashes[shift:])


@dataclass(frozen=True)
class Characters:
    """Code points and character classes for a batch of texts, each followed by a newline."""

    codes: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


def split_characters(texts: Sequence[bytes], fold_case: bool = False) -> Characters:
    """Decode texts and classify their characters; invalid UTF-8 bytes count as symbols."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts]
    if fold_case:
        decoded = [unicodedata.normalize("NFC", text.casefold()) for text in decoded]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    counts = np.bincount(codes)
    kinds = np.zeros(len(counts), np.uint8)
    kinds[counts > 0] = [
        _classify_character(chr(code)) for code in np.flatnonzero(counts)
    ]
    return Characters(
        codes, kinds.take(codes), sizes_to_bounds([len(text) for text in decoded])
    )


def normalise_texts(texts: Sequence[bytes], keep_digits: bool = True) -> list[bytes]:
    """Case-fold texts, replacing all but letters, marks and (optionally) digits with spaces."""
    characters = split_characters(texts, fold_case=True)
    keep_mask = characters.kinds <= (DIGIT if keep_digits else MARK)
    normalised = (
        np.where(keep_mask, characters.codes, ord(" ")).tobytes().decode("utf-32-le")
    )
    return [
        normalised[start:end].encode()
        for start, end in pairwise(characters.bounds.tolist())
    ]


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    category = unicodedata.category(character)
    return CAPITAL if category == "Lu" else _KIND_OF_CATEGORY.get(category[0], SYMBOL)
