"""Match each catalog entry to the listing with the most similar title.

The metric is Jaccard similarity over title tokens. Titles use a small vocabulary of frequent words,
so joining on a single shared token produces a quadratic number of candidate pairs.

Prefix filtering avoids this. With tokens sorted by ascending frequency, two similar titles have
their first few shared tokens near the start. Each title is indexed by every *signature* those
tokens could form, and only titles that share a signature are compared. No match is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.words import extract_tokens
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise

# Use the widest signature, up to _MAX_WIDTH tokens, that keeps a title within the budget of
# _SIGNATURES_PER_TOKEN signatures per token. A typical title has a few dozen in total.
_MAX_WIDTH = 6
_SIGNATURES_PER_TOKEN = 16

# Blocking key: groups listings by signature, token count and maximum possible overlap.
_SHELF = ["signature", "partner_size", "partner_most"]


def find_best_title_matches(
    listings: DataFrame, catalog: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return the most similar ``listing_title`` per ``entry_id``, if it meets ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_sim = Fraction(threshold).limit_denominator(10_000)
    profiles = materialise(
        _build_token_profiles(listings, catalog, min_sim), "title-profiles"
    )

    best_matches = (
        _generate_candidates(profiles, min_sim, threshold)
        .filter(F.col("similarity") >= threshold)
        .groupBy("id")
        .agg(F.expr("max_by(partner, struct(similarity, partner)) AS partner"))
    )

    listing_titles = listings.groupBy(F.expr("xxhash64(title) AS partner")).agg(
        F.expr("min(title) AS listing_title")
    )
    matches = salted_join(
        materialise(best_matches, "title-matches"),
        listing_titles,
        ["partner"],
        salt_by=["id"],
    )
    entries = catalog.selectExpr("entry_id", "title", "xxhash64(title) AS id")
    # Matching used hashed titles and tokens; recompute the reported similarity from the text.
    catalog_tokens = extract_tokens("title")
    listing_tokens = extract_tokens("listing_title")
    similarity = F.size(F.array_intersect(catalog_tokens, listing_tokens)) / F.size(
        F.array_union(catalog_tokens, listing_tokens)
    )
    return (
        salted_join(entries, matches, ["id"], salt_by=["entry_id"])
        .select("entry_id", "listing_title", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _build_token_profiles(
    listings: DataFrame, catalog: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Return the ``size`` and ``shared`` tokens (rarest first) of each distinct title on each side.

    ``shared`` holds only tokens that occur in both inputs. ``slack`` is how many of those can go
    unmatched while still meeting the minimum overlap; titles with negative slack are dropped.
    """
    catalog_titles = catalog.selectExpr("title", "true AS wanted")
    titles = catalog_titles.union(listings.selectExpr("title", "false AS wanted"))

    def explode_tokens(df: DataFrame) -> DataFrame:
        tokenised = df.select("*", extract_tokens("title").alias("tokens"))
        return tokenised.selectExpr(
            "xxhash64(title) AS id",
            "wanted",
            "size(tokens) AS size",
            "explode_outer(tokens) AS token",
        )

    title_tokens = explode_tokens(titles.distinct())
    token_pair_counts = (
        title_tokens.groupBy("token")
        .agg(F.expr("double(count_if(wanted)) * count_if(NOT wanted) AS n_pairs"))
        .filter("n_pairs > 0")
    )
    sorted_tokens_sql = (
        "sort_array(collect_list(struct(n_pairs, xxhash64(token) AS token))).token"
    )
    shared_tokens = salted_join(
        title_tokens,
        token_pair_counts,
        ["token"],
        salt_by=["id"],
        sampled_from=titles,
        expanded_by=explode_tokens,
    )
    return (
        shared_tokens.groupBy("id", "wanted", "size")
        .agg(F.expr(f"{sorted_tokens_sql} AS shared"))
        .withColumn(
            "slack", F.expr(f"int(size(shared) - {_min_overlap_sql('size', min_sim)})")
        )
        .filter("slack >= 0")
    )


def _min_overlap_sql(size: str, min_sim: Fraction) -> str:
    """Build SQL for the minimum token overlap a title of this size needs to match."""
    return f"(({size} * {min_sim.numerator}L + {min_sim.denominator - 1}) DIV {min_sim.denominator})"


def _signature_width_sql(size: str, min_sim: Fraction) -> str:
    """Build SQL for the number of tokens per signature for a catalog title of this size."""
    slack_sql = f"double({size} - {_min_overlap_sql(size, min_sim)})"
    when_clauses = " ".join(
        f"WHEN {' * '.join(f'({slack_sql} + {n}) / {n}' for n in range(1, width + 1))}"
        f" <= {_SIGNATURES_PER_TOKEN} * {size} THEN {width}"
        for width in range(_MAX_WIDTH, 1, -1)
    )
    return (
        f"int(least({_min_overlap_sql(size, min_sim)}, CASE {when_clauses} ELSE 1 END))"
    )


def _generate_candidates(
    profiles: DataFrame, min_sim: Fraction, threshold: float
) -> DataFrame:
    """Return ``(id, partner, similarity)`` candidates that include each catalog title's best match.

    All listings in a block share an upper bound on their similarity to a title. The title is scored
    against one listing per block, and against the full block only if its bound exceeds the best
    score so far. A group of near-duplicates thus costs one comparison per title, not one per pair.
    """
    catalog_profiles = profiles.filter("wanted").withColumn(
        "width", F.expr(_signature_width_sql("size", min_sim))
    )
    # Index each listing at the signature width of every catalog title size it could match.
    compatible_sizes_sql = f"filter(sizes, n -> {_min_overlap_sql('greatest(n, size)', min_sim)} <= least(n, size))"
    widths_sql = f"array_distinct(transform({compatible_sizes_sql}, n -> {_signature_width_sql('n', min_sim)}))"
    (catalog_sizes,) = catalog_profiles.selectExpr("collect_set(size)").first()
    listing_profiles = (
        profiles.filter("NOT wanted")
        .withColumn(
            "sizes",
            F.expr(f"CAST(array({', '.join(map(str, catalog_sizes))}) AS array<int>)"),
        )
        .withColumn("width", F.explode(F.expr(widths_sql)))
    )

    listing_signatures = _generate_signatures(listing_profiles).toDF("partner", *_SHELF)
    blocks = listing_signatures.groupBy(_SHELF).agg(
        F.min("partner").alias("partner"), F.count("*").alias("n")
    )
    probes = salted_join(
        _generate_signatures(catalog_profiles),
        blocks.hint("merge"),
        ["signature"],
        salt_by=["id"],
        sampled_from=catalog_profiles,
        expanded_by=_generate_signatures,
    ).withColumn("bound", _jaccard_similarity("least(most, partner_most)"))
    probes = materialise(probes.filter(F.col("bound") >= threshold), "title-probes")
    probe_scores = materialise(_score_pairs(probes, profiles), "title-trials")

    best_scores = probe_scores.groupBy("id").agg(F.max("similarity").alias("best"))
    candidate_blocks = (
        probes.filter("n > 1").join(best_scores, "id").filter("bound > best")
    )
    remaining_pairs = salted_join(
        listing_signatures,
        candidate_blocks.select("id", *_SHELF),
        _SHELF,
        salt_by=["partner"],
        sampled_from=listing_profiles,
        expanded_by=lambda sample: _generate_signatures(sample).toDF(
            "partner", *_SHELF
        ),
        fan_out=10,
    )
    return probe_scores.union(_score_pairs(remaining_pairs, profiles))


def _generate_signatures(profiles: DataFrame) -> DataFrame:
    """Generate a signature for every possible choice of a title's first ``width`` matching tokens.

    A signature is the XOR of the token hashes. Skipped tokens count as unmatched, which gives the
    upper bound on overlap in ``most``.
    """
    signatures = profiles.filter("width <= size(shared)").selectExpr(
        "id",
        "size",
        "shared",
        "width",
        "least(slack, size(shared) - width) AS slack",
        "0L AS signature",
        "-1 AS place",
    )
    for step in range(_MAX_WIDTH):
        positions_sql = (
            f"if(width > {step}, sequence(place + 1, slack + {step}), array(place))"
        )
        signatures = signatures.withColumn(
            "place", F.explode_outer(F.expr(positions_sql))
        ).withColumn(
            "signature", F.expr(f"signature ^ if(width > {step}, shared[place], 0)")
        )
    return signatures.selectExpr(
        "id", "signature", "size", "width + size(shared) - 1 - place AS most"
    )


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the similarity of each distinct pair of catalog ``id`` and listing ``partner``."""
    pairs = materialise(pairs.select("id", "partner").distinct(), "title-pairs")
    listing_profiles = profiles.filter("NOT wanted").selectExpr(
        "id AS partner", "size AS partner_size", "shared AS theirs"
    )
    return (
        salted_join(pairs, listing_profiles, ["partner"], salt_by=["id"])
        .join(profiles.filter("wanted"), "id")
        .select(
            "id",
            "partner",
            _jaccard_similarity("size(array_intersect(shared, theirs))"),
        )
    )


def _jaccard_similarity(overlap_sql: str) -> Column:
    return F.expr(f"{overlap_sql} / (size + partner_size - {overlap_sql})").alias(
        "similarity"
    )
