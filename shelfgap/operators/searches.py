"""Match coverage gaps to crawl searches. A gap is unconfirmed until it has been searched for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY
from shelfgap.functions.words import words_of
from shelfgap.operators.coverage import compute_key_coverage
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise

_SEARCH_TERM_COLUMNS = ["phrase", "qualifier"]


def match_gaps_to_searches(
    sightings: DataFrame, catalog: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return each missing key with statistics on the saved pages whose ``search_text`` matches it.

    A search matches a key if it contains the key's ``phrase``: the consecutive words of its most
    specific level that has any. If catalog keys share a phrase, the search must also contain the
    key's ``qualifier``: the ancestor-level word shared by the fewest of those keys, with ties going
    to the nearest. ``is_ambiguous`` is true if the key is still not uniquely identified or has no
    words. Keys with ``n_pages`` 0 are the ones the crawl should search for next.
    """
    missing_keys = materialise(
        _build_gap_search_terms(compute_key_coverage(sightings, catalog)), "missing"
    )

    # Split each search into n-grams so that phrase containment becomes an equi-join.
    phrase_lengths = missing_keys.selectExpr(
        "collect_set(size(split(phrase, ' ')))"
    ).scalar()
    ngrams_sql = """array_distinct(flatten(transform(words, (word, i) ->
                     transform(lengths, n -> array_join(slice(words, i + 1, n), ' ')))))"""
    search_stats = (
        pages.groupBy("site", words_of("search_text").alias("words"))
        .agg(F.expr("count(*) AS n_pages"), F.expr("max(fetched_at) AS fetched_at"))
        .withColumn("lengths", phrase_lengths)
        .withColumn("phrase", F.explode(F.expr(ngrams_sql)))
        .join(missing_keys, "phrase", "left_semi")
        .withColumn("qualifier", F.expr("explode(array_union(array(''), words))"))
        .groupBy(_SEARCH_TERM_COLUMNS)
        .agg(
            F.expr("sum(n_pages) AS n_pages"),
            F.expr("count(DISTINCT site) AS n_sites"),
            F.expr("max(fetched_at) AS last_searched_at"),
        )
    )
    gap_stats = salted_join(
        missing_keys, search_stats, _SEARCH_TERM_COLUMNS, "left", salt_by=CATEGORY_KEY
    )
    return gap_stats.fillna(0, ["n_pages", "n_sites"]).select(
        *missing_keys.columns, "n_pages", "n_sites", "last_searched_at"
    )


def _build_gap_search_terms(coverage: DataFrame) -> DataFrame:
    """Return each missing key with its phrase and qualifier (``''`` if none reduces ambiguity)."""
    levels = F.filter(
        F.array(*map(words_of, reversed(CATEGORY_KEY))), lambda words: F.size(words) > 0
    )
    ancestor_words = (
        f"array_except(flatten(slice(levels, 2, {len(CATEGORY_KEY)})), get(levels, 0))"
    )
    candidates = coverage.withColumn("levels", levels).selectExpr(
        *coverage.columns,
        "coalesce(array_join(get(levels, 0), ' '), '') AS phrase",
        f"posexplode(concat(array(''), coalesce({ancestor_words}, array()))) AS (distance, qualifier)",
    )
    candidates = materialise(candidates, "key-wordings")
    keys_per_term = candidates.groupBy(_SEARCH_TERM_COLUMNS).agg(
        F.expr("count(*) AS n_keys")
    )
    return (
        salted_join(
            candidates.filter("NOT covered"),
            keys_per_term,
            _SEARCH_TERM_COLUMNS,
            salt_by=CATEGORY_KEY,
        )
        .groupBy(*CATEGORY_KEY, "frequency", "phrase")
        .agg(F.expr("min(struct(n_keys, distance, qualifier)) AS best"))
        .selectExpr(
            "* EXCEPT (best)",
            "best.qualifier",
            "best.n_keys > 1 OR phrase = '' AS is_ambiguous",
        )
    )
