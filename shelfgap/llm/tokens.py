"""Tokenise with a ``tokenizers`` definition, caching per word when that gives identical output."""

import string
from collections.abc import Sequence
from dataclasses import replace
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from shelfgap.llm.arrays import (
    SLICE_BYTES,
    sizes_to_bounds,
    chunk_by_size,
    sum_segments,
    expand_ranges,
)
from shelfgap.llm.words import Words, split_words

# Code points below this cover Latin, Greek and Cyrillic, whose letters never combine with each other.
_END_OF_ALPHABETS = 0x530

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_DELIMITER = np.isin(np.arange(256), list(b'.,;:!?")#$%&*'))
# Used to check that whitespace, and punctuation after a letter, are always token boundaries.
_PROBE_TEXT = b"It's  a,b.\tThree ,\n\n4.5 e.g.\r\nx\x0by\x0cz caf\xc3\xa9. a;b:c!d?e\"f)g#h$i%j&k*. "


class WordTokenizer:
    """A faster way to compute the token IDs of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Many tokenizers discard whitespace and encode each word independently. For these, texts are split
    into words and token IDs are cached by 64-bit word hash, for up to ``max_words`` words at a time.
    Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str, max_words: int = 1_500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._spellings = _get_normalised_letters(self._tokenizer)
        self._max_words = max_words
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [_PROBE_TEXT + " ".join(added_tokens).encode()]
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text token counts for one or more texts."""
        encode_fn = self._encode_words if self.by_word else self._encode_whole
        chunks = chunk_by_size(np.array([len(text) + 1 for text in texts]), SLICE_BYTES)
        ids, counts = zip(*(encode_fn(texts[chunk]) for chunk in chunks))
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])

    def _encode_words(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = _pretokenise(texts)
        hashes = words.hashes() | 1
        ids = [np.empty(0, np.uint32)]
        sizes = [np.empty(0, np.int32)]
        for chunk in chunk_by_size(np.ones(len(hashes), int), self._max_words // 8):
            if self._n_words >= self._max_words or self._n_ids >= 8 * self._max_words:
                self._forget()
            slots = self._claim_slots(hashes[chunk])
            cache_misses = np.flatnonzero(self._spans[slots, 0] < 0)
            new_slots, first_idx = np.unique(slots[cache_misses], return_index=True)
            new_word_idx = chunk.start + cache_misses[first_idx]
            word_spans = map(
                slice,
                words.starts[new_word_idx].tolist(),
                words.ends[new_word_idx].tolist(),
            )
            self._learn(
                new_slots,
                [words.data[span].decode(errors="replace") for span in word_spans],
            )
            start, size = self._spans.take(slots, axis=0).T
            ids.append(self._ids[expand_ranges(start, size)[1]])
            sizes.append(size)
        return np.concatenate(ids), sum_segments(np.concatenate(sizes), words.bounds)

    def _forget(self) -> None:
        """Reset the cache. Each slot stores a word hash and the offset and length of its token IDs."""
        self._hashes = np.zeros(2 * self._max_words + 1, np.uint64)
        self._spans = np.full((len(self._hashes), 2), -1, np.int32)
        self._ids = np.empty(0, np.uint32)
        self._n_words = self._n_ids = 0

    def _claim_slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes % len(self._hashes)).view(np.int64)
        pending = np.arange(len(hashes))
        while len(pending := pending[self._hashes[slots[pending]] != hashes[pending]]):
            is_free = self._hashes[slots[pending]] == 0
            self._hashes[slots[pending[is_free]]] = hashes[pending[is_free]]
            slots[pending] = (slots[pending] + ~is_free) % len(self._hashes)
        return slots

    def _learn(self, slots: np.ndarray, words: list[str]) -> None:
        # A word of plain letters is a single pre-token, so skip the expensive preprocessing steps.
        letters = frozenset(map(chr, self._spellings))
        model = self._tokenizer.model
        ids = [
            (
                [token.id for token in model.tokenize(word.translate(self._spellings))]
                if letters.issuperset(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]
        sizes = list(map(len, ids))
        bounds = self._n_ids + sizes_to_bounds(sizes)
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1] * 3 // 2)
        self._ids[bounds[0] : bounds[-1]] = list(chain.from_iterable(ids))
        self._spans[slots] = np.column_stack([bounds[:-1], sizes])
        self._n_words, self._n_ids = self._n_words + len(words), bounds[-1]


def _get_normalised_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map code points to normalised forms for letters that the pre-tokenizer never splits on."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    translation_table = {}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_ALPHABETS))):
        probe = tokenizer.normalizer.normalize_str(f"{letter} a{letter}{letter}a")
        normalised, *context_pieces = (
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        )
        if context_pieces == [f"a{normalised}{normalised}a"]:
            translation_table[ord(letter)] = normalised
    return translation_table


def _pretokenise(texts: Sequence[bytes]) -> Words:
    words = split_words(texts)
    byte_values = np.frombuffer(words.data, np.uint8)
    delimiter_pos = np.flatnonzero(_IS_DELIMITER.take(byte_values))
    split_pos = delimiter_pos[_IS_LETTER[byte_values[delimiter_pos - 1]]]
    starts, ends = (
        np.sort(np.append(pos, split_pos), stable=True)
        for pos in (words.starts, words.ends)
    )
    return replace(
        words, starts=starts, ends=ends, bounds=np.searchsorted(starts, words.offsets)
    )
