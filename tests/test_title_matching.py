"""Check that title matching finds the best match for both short and long titles."""

from random import Random

import pytest

from shelfgap.operators import title_matching
from shelfgap.operators.title_matching import find_best_title_matches
from tests.support.brute_force import similarity, tokens
from tests.support.tables import table


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_best_matches_agree_with_brute_force(spark, threshold):
    rng = Random(2)
    words = [f"w{n}" for n in range(120)]
    originals = [rng.sample(words, size) for size in [*range(1, 26), 40, 90]]

    def make_variant(original: list[str]) -> str:
        sampled_words = [word for word in original if rng.random() < 0.9]
        return ", ".join(
            sampled_words + rng.sample([*words, "Ж1", "²"], rng.randint(0, 2))
        )

    catalog_titles, listing_titles = (
        [make_variant(title) for title in originals * 6] for _ in range(2)
    )
    best_scores = {
        entry_id: max(
            similarity(tokens(catalog_title), tokens(title)) for title in listing_titles
        )
        for entry_id, catalog_title in enumerate(catalog_titles, 1)
    }

    matches_df = find_best_title_matches(
        table(spark, "enriched_ads", [{"title": title} for title in listing_titles]),
        table(spark, "target_catalog", [{"title": title} for title in catalog_titles]),
        threshold,
    )

    assert sorted((row.entry_id, row.similarity) for row in matches_df.collect()) == [
        (entry_id, score)
        for entry_id, score in best_scores.items()
        if score >= threshold
    ]


@pytest.mark.parametrize("n_words", [10, 30])
def test_matches_near_duplicates_without_comparing_all_pairs(spark, n_words):
    template = " ".join(f"w{n}" for n in range(n_words))
    ids_df = spark.range(30_000)
    catalog_df = ids_df.selectExpr(
        "id AS entry_id", f"concat('{template} a', id, ' b', id) AS title"
    )
    listings_df = ids_df.selectExpr(
        f"concat('{template} a', id, ' b', id + 1) AS title"
    )

    score_counts_df = (
        find_best_title_matches(listings_df, catalog_df).groupBy("similarity").count()
    )

    assert score_counts_df.collect() == [((n_words + 1) / (n_words + 3), 30_000)]


def test_long_titles_from_small_vocabulary_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(6)
    words = [f"w{n}" for n in range(300)]
    candidate_counts = []
    original_join = title_matching.salted_join

    def join_and_count(df, lookup_df, on, **options):
        joined_df = original_join(df, lookup_df, on, **options)
        candidate_counts.append(joined_df.count() if "signature" in on else 0)
        return joined_df

    def make_titles_df(table_name: str):
        rows = [{"title": " ".join(rng.sample(words, 20))} for _ in range(1000)]
        return table(spark, table_name, rows)

    monkeypatch.setattr(title_matching, "salted_join", join_and_count)

    assert (
        find_best_title_matches(
            make_titles_df("enriched_ads"), make_titles_df("target_catalog")
        ).count()
        == 0
    )
    assert 0 < sum(candidate_counts) < 0.005 * 1000**2
