"""Cluster the titles that the service could not classify into themes for new categories.

A theme is a unigram or bigram that names the product on offer. A phrase qualifies if its titles
mostly share one subcategory or are mostly unclassified, whereas brands and phrases like "in stock"
occur across categories. Each title is assigned to its highest-scoring phrase, so the number of
themes is data-driven and every theme has a name that a category manager can read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.words import words_of
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise


def assign_unclassified_themes(sightings: DataFrame, min_titles: int = 2) -> DataFrame:
    """Return one row per title with unclassified sightings, with its ``theme`` or null.

    ``n_sightings`` counts the title's unclassified sightings and ``theme_titles`` the titles in its
    theme. ``is_new`` marks a candidate category: a theme whose phrase is mostly unclassified.
    Otherwise the service missed an existing category, and usually classifies the phrase as
    ``usual_group0`` and ``usual_group1``.
    """
    titles = materialise(_aggregate_titles(sightings), "titles")
    unclassified = titles.filter("n_sightings > 0")
    candidates = salted_join(
        _with_phrases(unclassified),
        _find_themes(titles, min_titles),
        ["theme"],
        "left",
        salt_by=["title"],
        sampled_from=unclassified,
        expanded_by=_with_phrases,
    )
    # Break ties on strength by preferring the longer phrase, which is the more descriptive name.
    rank = "if(strength IS NULL, NULL, struct(strength, length(theme), theme))"
    best_themes = candidates.groupBy("title", "n_sightings").agg(
        F.expr(f"max_by(struct(theme, usual), {rank}) AS best")
    )
    assignments = materialise(
        best_themes.select("title", "n_sightings", "best.*"), "themed-titles"
    )
    theme_sizes = assignments.groupBy("theme").agg(F.expr("count(*) AS theme_titles"))
    return salted_join(
        assignments, theme_sizes, ["theme"], "left", salt_by=["title"]
    ).selectExpr(
        "title",
        "n_sightings",
        "theme",
        "theme_titles",
        "theme IS NOT NULL AND usual IS NULL AS is_new",
        "usual.group0 AS usual_group0",
        "usual.group1 AS usual_group1",
    )


def _aggregate_titles(sightings: DataFrame) -> DataFrame:
    """Return each title with its words, unclassified sighting count and subcategory, if any."""
    is_unclassified = f"concat({', '.join(CATEGORY_KEY)}) = ''"
    return (
        sightings.filter("trim(title) <> ''")
        .select("sighting_id", "title", *cast_keys_to_string())
        .groupBy("title")
        .agg(
            F.expr(
                f"count(DISTINCT if({is_unclassified}, sighting_id, NULL)) AS n_sightings"
            ),
            F.expr(
                f"max(if({is_unclassified}, NULL, struct(group0, group1))) AS subcategory"
            ),
        )
        .withColumn("words", words_of("title"))
    )


def _find_themes(titles: DataFrame, min_titles: int) -> DataFrame:
    """Return the phrases that have a majority subcategory (``usual``), with their ``strength``."""
    return (
        _with_phrases(titles)
        .groupBy("theme", "subcategory")
        .agg(F.expr("count(*) AS n"))
        .groupBy("theme")
        .agg(F.expr("sum(n) AS n_titles"), F.expr("max(struct(n, subcategory)) AS top"))
        .filter(f"top.n >= {min_titles:d} AND 2 * top.n > n_titles")
        .selectExpr(
            "theme",
            "top.subcategory AS usual",
            "top.n / n_titles * ln(top.n) AS strength",
        )
    )


def _with_phrases(titles: DataFrame) -> DataFrame:
    """Explode each title into unigrams and bigrams, excluding numbers and very short words."""
    long_words = r"filter(words, word -> word RLIKE r'^(\p{Nd}|...)')"
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    phrases = rf"filter(array_union(words, {bigrams}), phrase -> phrase NOT RLIKE r'\p{{Nd}}')"
    filtered = titles.withColumn("words", F.expr(long_words))
    return filtered.withColumn("theme", F.explode_outer(F.expr(phrases))).drop("words")
