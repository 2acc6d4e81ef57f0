"""Test repeated passage removal against brute-force n-gram counting."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from shelfgap.llm.repeated_passages import (
    remove_repeated_passages,
    drop_repeated_passages,
)
from tests.llm.corpus import documents, random_text


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    word_lists = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in word_lists
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for words, doc_ngrams in zip(word_lists, ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained = tuple(word for i, word in enumerate(words) if i not in removed)
        results.append(
            (
                len(words),
                len(removed),
                retained,
                tuple((s[0], s[-1] + 1) for s in spans),
            )
        )
    return results


def edge_case_rows() -> list[tuple]:
    rng = Random(1)
    passage, intra_doc, cross_doc, long_text = (
        random_text(rng, n) for n in (60, 35, 40, 30_000)
    )
    texts = [
        None,
        "",
        " \n",
        "one",
        "again " * 100,
        "a b " * 17 + "a",
        f"{intra_doc} x {intra_doc}",
    ]
    texts += [
        f"{random_text(rng, n)} {passage} {random_text(rng, 30 - n)}" for n in range(31)
    ]
    texts += [" ".join(passage.split()[:n]) for n in (34, 35, 36)]
    texts += [
        passage.replace(" ", " \t\r\n"),
        passage.upper(),
        passage.replace(" ", "\xa0"),
    ]
    texts += [long_text, " ".join(long_text.split()[-50:])]
    texts += [" ".join(rng.choices("xy", k=80)) for _ in range(20)]
    null_id_rows = [
        (None, f"{cross_doc} {random_text(rng, 9)}"),
        (None, random_text(rng, 50)),
    ]
    return [
        *enumerate(texts),
        *null_id_rows,
        (7, f"é {cross_doc}"),
        *[(900, random_text(rng, 45))] * 2,
    ]


@pytest.mark.parametrize(("window", "crowded"), [(35, 1000), (35, 3), (9, 20), (1, 2)])
def test_passage_removal_matches_brute_force(spark, window, crowded):
    rows = edge_case_rows()
    expected = brute_force([text for _, text in rows], window)

    actual = remove_repeated_passages(documents(spark, rows), window, crowded).collect()

    assert Counter(
        (
            r.row[:2],
            (r.n_words, r.n_removed, (*(r.text or "").encode().split(),), (*r.spans,)),
        )
        for r in actual
    ) == Counter(zip(rows, expected))


def test_drop_preserves_columns_and_whitespace_and_updates_n_chars(spark):
    rows = [(1, " a\n\nb x y z c\t"), (2, "x  y z"), (3, None), (4, " "), (5, "x\ty")]
    docs_df = documents(spark, rows).selectExpr("*", "-1L AS n_chars")

    result_df = drop_repeated_passages(docs_df, window=3)

    assert result_df.dtypes == docs_df.dtypes
    assert sorted(
        (r.doc_id, r.text, r.n_chars, r.n_removed) for r in result_df.collect()
    ) == [
        (1, " a\n\nb c\t", 8, "own"),
        (3, None, -1, "own"),
        (4, " ", -1, "own"),
        (5, "x\ty", -1, "own"),
    ]
