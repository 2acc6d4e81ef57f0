"""Test that sequence packing preserves the token IDs of every document."""

import os
import re
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfgap.llm.packing import pack_documents, plan_sequences, assign_training_steps
from shelfgap.llm.queries import TOKENIZER_FILE
from shelfgap.llm.tokens import WordTokenizer
from tests.llm.corpus import documents, random_text
from tests.support.tables import physical_plan

FRAGMENTS = [
    *"aBΣİé1.,!' \n\t\x0b\x1c\x85\xa0\u0301\u2003😀",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_tokenizer_matches_full_text_encoding(name):
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(definition)
    tokenizer = WordTokenizer(definition, max_words=64)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = tokenizer.encode([text.encode() for text in texts])
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()
    unicode_text = " ".join(
        f"{c} J{c}s {c}Σ{c}. {c * 2}" for c in map(chr, range(0x600))
    )
    assert (
        tokenizer.encode([unicode_text.encode()])[0].tolist()
        == reference.encode(unicode_text).ids
    )
    assert tokenizer.by_word == (name == TOKENIZER_FILE)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_plan_assigns_each_token_once_and_fills_all_but_last_sequence(lengths):
    plan = list(plan_sequences(lengths, [4, 8, 16]))

    assigned = [
        (p.document, p.start + i)
        for _, pieces in plan
        for p in pieces
        for i in range(p.length)
    ]
    assert sorted(assigned) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    padding = [tier - sum(piece.length for piece in pieces) for tier, pieces in plan]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_long_sequences_are_filled_from_shorter_tiers_without_splitting():
    plan = plan_sequences([3, 13, 4, 6, 2], [4, 8, 16])

    lengths = [(tier, [piece.length for piece in pieces]) for tier, pieces in plan]
    assert lengths == [(16, [13, 3]), (8, [6, 2]), (4, [4])]


def test_packing_round_trips_regardless_of_row_order_and_steps_are_balanced(spark):
    rng = Random(11)
    texts = [
        None,
        "",
        random_text(rng, 20_000),
        *[random_text(rng, n % 90) for n in range(300)],
    ]
    rows = [*enumerate(texts), (None, "nameless"), (5, "other"), (6, texts[6])]
    tokenizer = Tokenizer.from_file(tokenizer_file())

    packed_df, repacked_df = (
        pack_documents(
            documents(spark, input_rows),
            tokenizer_file(),
            2,
            (32, 64, 128),
            pool_size=100,
        )
        for input_rows in (rows, rows[::-1])
    )

    actual, expected = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    sequences = sorted(packed_df.collect())
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == position
            actual.update(
                (doc_id, doc_tokens, start + i, ids[position + i])
                for i in range(length)
            )
            position += length
        assert position == len(ids) <= sequence.tier
    assert actual == expected
    assert sum(len(sequence.ids) < 4 * sequence.tier for sequence in sequences) <= 4
    assert sequences == sorted(repacked_df.collect())

    steps = sorted(
        assign_training_steps(packed_df, 512)
        .select("tier", "attention_cost", "step")
        .collect()
    )
    sizes_by_tier = defaultdict(list)
    for expected_step, ((tier, step), step_rows) in enumerate(
        groupby(steps, lambda s: (s[0], s[2]))
    ):
        assert step == expected_step
        sizes_by_tier[tier].append(tier * len(list(step_rows)))
    assert len(steps) == len(sequences) and set(sizes_by_tier) == {32, 64, 128}
    assert all(set(step_sizes[:-1]) <= {512} for step_sizes in sizes_by_tier.values())


def test_duplicate_rows_are_distributed_across_pools(spark, as_if_huge):
    duplicates_df = spark.range(0, 400, 1, 8).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )

    sequences = pack_documents(
        duplicates_df, tokenizer_file(), 2, pool_size=20
    ).collect()

    assert sum(len(sequence.pieces) for sequence in sequences) == 400
    assert len(sequences) > 3


def create_numeric_tokenizer(path: Path, vocab_size: int) -> str:
    """Save a tokenizer mapping str(n) to ID n and return its path. The last ID is an added token."""
    tokenizer = Tokenizer(
        models.WordLevel({str(n): n for n in range(vocab_size - 1)}, unk_token="0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.add_tokens([str(vocab_size - 1)])
    tokenizer.save(str(path))
    return str(path)


def unpack_sequences(packed_df) -> list[tuple[list[int], list[int | None]]]:
    """Return the token IDs and per-piece document IDs of each sequence, in sequence order."""
    return [
        (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            [piece.doc_id for piece in sequence.pieces],
        )
        for sequence in sorted(packed_df.collect())
    ]


@pytest.fixture(params=[True, False], ids=["as ids", "as text"])
def either_route(request, monkeypatch) -> None:
    monkeypatch.setattr(
        "shelfgap.llm.packing._ids_are_smaller", lambda *_: request.param
    )


@pytest.mark.parametrize(
    "text, smaller", [("some plain words", "ids"), ("过滤器", "text")]
)
def test_only_the_smaller_of_ids_and_text_is_shuffled(
    spark, monkeypatch, text, smaller
):
    monkeypatch.setattr("shelfgap.llm.packing.materialise", lambda df, *_, **__: df)
    docs_df = documents(spark, [(1, None), (2, text)])

    plan = physical_plan(pack_documents(docs_df, tokenizer_file(), 2))

    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert re.findall(r"\b(ids|text)#", exchange_input) == [smaller]


@pytest.mark.parametrize("n_ids", [2**16, 2**16 + 1])
def test_preserves_token_ids_at_16_bit_boundaries(spark, tmp_path, n_ids):
    ids = [0, 32_767, 32_768, 65_535, n_ids - 1]
    eos_id = 2**32 - 1
    docs_df = documents(spark, [(1, " ".join(map(str, ids)))])

    packed_df = pack_documents(
        docs_df, create_numeric_tokenizer(tmp_path / "numbers.json", n_ids), eos_id
    )

    assert unpack_sequences(packed_df) == [([*ids, eos_id], [1])]


def test_packs_null_empty_and_duplicate_rows_deterministically(
    spark, tmp_path, either_route
):
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (None, "5 6"),
        (3, "7"),
        (3, "7"),
        (3, "3 4 5 6 7"),
    ]
    tokenizer_path = create_numeric_tokenizer(tmp_path / "numbers.json", 10)

    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 2, (4,), pool_size=4
    )

    assert unpack_sequences(packed_df) == [
        ([3, 4, 5, 6], [3]),
        ([5, 6, 2, 2], [None, None]),
        ([7, 2, 2, 2], [3, 1, 2]),
        ([7, 2, 7, 2], [3, 3]),
    ]


def test_pool_is_split_by_text_size(spark, tmp_path, either_route):
    docs_df = documents(spark, [(1, "7" + " " * 2**23)] * 3)

    packed_df = pack_documents(
        docs_df, create_numeric_tokenizer(tmp_path / "numbers.json", 10), 2
    )

    assert unpack_sequences(packed_df) == [([7, 2, 7, 2], [1, 1]), ([7, 2], [1])]
