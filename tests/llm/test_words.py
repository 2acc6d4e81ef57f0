"""Test the vectorised text helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm.arrays import sum_segments, rebatch_by_key
from shelfgap.llm.words import normalise_texts, hash_ngrams, split_words

TEXTS = st.lists(
    st.text("aab \t\n\x0b\x00\x1c\xa0é", max_size=60).map(str.encode), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    word_lists = [text.split() for text in texts]
    ngrams = [
        tuple(w[i : i + length]) for w in word_lists for i in range(len(w) - length + 1)
    ]

    words = split_words(texts)
    hashes = hash_ngrams(words.hashes(), length)[words.runs(length)[1]].tolist()

    assert words.counts.tolist() == [len(w) for w in word_lists]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * i + b"b" + b"a" * (40 - i) for i in range(41)] + [
        b"a" * 41,
        b"a" * 40,
    ]

    assert len(set(split_words(variants).hashes())) == len(variants)


def test_normalise_texts_casefolds_and_strips_unicode_punctuation():
    (normalised,) = normalise_texts(
        ["“Straße”,\xa0ÉTÉ—Cafe\u0301 42; Ёж!".encode() + b"\xff"]
    )

    assert normalised.decode().split() == ["strasse", "été", "café", "42", "ёж"]


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 60))
def test_rebatch_splits_only_at_key_boundaries(keys, batch_rows, target_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)

    key_batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]

    assert sum(key_batches, []) == keys
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
