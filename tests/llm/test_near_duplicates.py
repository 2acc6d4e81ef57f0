"""Test near-duplicate detection against exact pairwise Jaccard similarity of shingle sets."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shelfgap.llm import near_duplicates
from shelfgap.llm.minhash import MinHash
from shelfgap.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from shelfgap.sources.tables import create_small_table
from tests.llm.corpus import documents, random_text, component_min_ids, words


def shingle_set(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force(rows: list[tuple], size: int) -> Counter:
    ids = [doc_id for doc_id, _ in rows]
    shingles = [shingle_set(text, size) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    groups = component_min_ids(ids, edges)
    return Counter(
        (i, len(s), group, i == group) for i, s, group in zip(ids, shingles, groups)
    )


def replace_random_words(rng: Random, original: list[str], n_edits: int) -> str:
    positions = rng.sample(range(len(original)), n_edits)
    return " ".join(
        f"e{rng.random()}" if i in positions else w for i, w in enumerate(original)
    )


@pytest.mark.parametrize(("size", "block_size"), [(4, 512), (5, 3)])
def test_groups_match_brute_force(spark, size, block_size):
    rng = Random(size)
    base = words(rng, 120)
    chain = words(rng, 400)
    template = random_text(rng, 70)
    boundary = [f"w{n}" for n in range(size + 9)]
    long_doc = words(rng, 30_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "Two Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:-2]),
        " ".join(boundary[3:]),
        "x " * 50,
        "X " * 9,
    ]
    texts += [replace_random_words(rng, base, n % 6) for n in range(40)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{template} {random_text(rng, n)}" for n in range(1, 40)]
    texts += [
        replace_random_words(rng, long_doc, 100),
        replace_random_words(rng, long_doc, 100),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, " ".join(base)),
        (None, "alone"),
        (3, "other"),
        (3, "other"),
    ]

    groups_df = near_duplicate_groups(documents(spark, rows), MinHash(size), block_size)

    assert Counter(map(tuple, groups_df.collect())) == brute_force(rows, size)


def test_comparisons_are_bounded_for_large_clusters_and_templated_documents(
    spark, monkeypatch
):
    rng = Random(3)
    base = words(rng, 100)
    template = random_text(rng, 80)
    texts = [" ".join(base), *[replace_random_words(rng, base, 2) for _ in range(1500)]]
    texts += [f"{template} {random_text(rng, 14)}" for _ in range(1500)]
    texts += [f"{text} again" for text in texts[-500:]]
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))

    assert {row.component_id for row in groups_df.collect()} == {0, *range(1501, 3001)}
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "a  b"),
        (3, None),
        (4, ""),
        (None, "c"),
    ]
    docs_df = documents(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter((r.doc_id, r.kept) for r in deduplicated_df.collect()) == Counter(
        (doc_id, "own") for doc_id in (1, 3, 4, None)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_is_unbiased_and_matches_between_numpy_and_spark(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)

    def build_signatures(start: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + 90))
            for pair in range(300)
        ]
        return minhash.signatures(
            minhash.minima(minhash.hashed_sets([*map(str.encode, texts)]))
        )

    left = build_signatures(0)
    right = build_signatures(10)
    df = create_small_table(spark, zip(left, right), "x array<long>, y array<long>")
    estimates = minhash.estimate(left, right)

    assert left.shape == (300, 3 * bits)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > minhash.least_estimate
    assert minhash.estimate(left, build_signatures(90)).mean() == pytest.approx(
        0, abs=0.02
    )
    spark_estimates = [
        value for (value,) in df.select(minhash.estimate_column("x", "y")).collect()
    ]
    assert spark_estimates == pytest.approx(estimates)
