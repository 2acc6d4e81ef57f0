"""Test retrieval against brute-force BM25 and leak detection on synthetic benchmark items."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfgap.llm.arrays import mix64
from shelfgap.llm.decontamination import drop_contaminated, find_leaks, split_answers
from shelfgap.llm.retrieval import build_bm25_index
from shelfgap.sources.tables import create_small_table
from tests.llm.corpus import documents, random_text
from tests.support.tables import physical_plan

ITEMS = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.35, 0.9])
def test_wand_search_matches_brute_force_bm25(block_size, threshold):
    rng = np.random.default_rng(4)
    entries = [(rng.zipf(1.3, rng.integers(1, 30)) % 500).tolist() for _ in range(120)]
    queries = [set((rng.zipf(1.3, 40) % 600).tolist()) for _ in range(40)] + [
        set(entries[-1])
    ]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)

    def bm25(query, entry):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (120.5 - doc_freq[t]) / (doc_freq[t] + 0.5))
            * tf
            * 2.2
            / (tf + norm)
            for t, tf in Counter(entry).items()
            if t in query
        )

    def flatten_and_hash(docs):
        doc_ids, term_ids = np.array(
            [(n, term) for n, terms in enumerate(docs) for term in terms]
        ).T
        return doc_ids, mix64(term_ids)

    index = build_bm25_index(*flatten_and_hash(entries), block_size=block_size)
    query_ids, term_hashes = flatten_and_hash(queries)
    term_ids = index.term_numbers(term_hashes)
    actual = index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)

    expected = [
        (q, e, pytest.approx(score))
        for q, terms in enumerate(queries)
        for e, entry in enumerate(entries)
        if (score := bm25(terms, entry) / bm25(entry, entry)) >= threshold
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize("index_bytes", [2**20, 4000])
def test_finds_leaks_at_any_offset_without_false_positives(spark, index_bytes):
    rng = Random(5)
    items = [(n, random_text(rng, 25), random_text(rng, 12)) for n in range(20)]
    items += [
        (20, random_text(rng, 400), "b"),
        (21, None, None),
        (22, "ka", "lo"),
        items[0],
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    reworded = " ".join(
        "new" if n % 9 == 4 else w for n, w in enumerate(item_texts[2].split())
    )
    expected = {
        f"{random_text(rng, 30_000)} {item_texts[0]}": [0],
        "“" + item_texts[1].upper().replace(" ", ",\n") + "”": [1],
        f"{random_text(rng, 99)} {reworded}": [2],
        f"{items[3][1]} {random_text(rng, 300)} {items[4][2]}": [3, 4],
        f"{random_text(rng, 7)} {item_texts[20]}": [20],
        " ".join(rng.sample(item_texts[5].split(), 37)): [],
        " ".join(item_texts[6].split()[:8]): [],
        "ka lo": [],
        "": [],
        None: [],
    }
    expected |= {
        f"{random_text(rng, n)} {item_texts[7]} {random_text(rng, 70)}": [7]
        for n in range(0, 140, 7)
    }
    expected |= {random_text(rng, 500): [] for _ in range(30)}
    rows = [*enumerate(expected), *[(None, text) for text in expected]]

    docs_df = documents(spark, rows)
    benchmark_df = create_small_table(spark, items, ITEMS)
    actual = find_leaks(docs_df, benchmark_df, index_bytes=index_bytes).collect()

    assert len(actual) == len(rows)
    assert all(
        [leak.item_id for leak in leaks] == expected[row.text] for row, leaks in actual
    )
    overlaps = {leak.item_id: leak[2:] for _, leaks in actual for leak in leaks}
    assert [overlaps[item_id] for item_id in (0, 3, 4)] == [(1, 1), (1, 0), (0, 1)]


def test_drop_contaminated_avoids_shuffle_and_handles_empty_benchmark(spark):
    docs_df = documents(
        spark, [(1, "so what is two and two, four"), (2, "two and two"), (3, None)]
    )
    benchmark_df = create_small_table(
        spark, [(1, "What is two and two?", "Four.")], ITEMS
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)

    assert "Exchange" not in physical_plan(clean_df)
    assert sorted(clean_df.collect()) == sorted(docs_df.collect())[1:]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_split_answers_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree 3.5."), (2, "Only this."), (3, None)]

    actual = split_answers(
        create_small_table(spark, rows, "item_id long, text string")
    ).collect()

    assert actual == [
        (1, "One. Two?", "Three 3.5."),
        (2, "Only this.", ""),
        (3, None, None),
    ]
