"""Train title classifiers on the service's labels and detect label noise."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.learning.title_votes import TitleVotes, with_features
from shelfgap.operators.labels import latest_labels
from shelfgap.operators.skew import salted_join
from shelfgap.sources.exports import write_json, write_table
from shelfgap.sources.workspace import materialise


def learn_categories(
    title_labels: DataFrame, held_out_from: datetime, out_dir: str
) -> DataFrame:
    """Train on titles labelled before ``held_out_from`` and predict category keys for the rest.

    Writes ``model``, ``predictions`` and their ``accuracy`` to ``out_dir``.
    """
    return _learn(
        title_labels, CATEGORY_KEY, held_out_from, out_dir, fine_is_spelled=False
    )


def learn_machines(
    title_labels: DataFrame, held_out_from: datetime, out_dir: str
) -> DataFrame:
    """Train and evaluate a brand and model classifier, as in :func:`learn_categories`.

    Each spelling of a brand, Latin or Cyrillic, is a separate feature. A machine model is
    predicted only if it appears in the title.
    """
    return _learn(
        title_labels, MACHINE_KEY, held_out_from, out_dir, fine_is_spelled=True
    )


def _learn(
    title_labels: DataFrame,
    label_cols: Sequence[str],
    held_out_from: datetime,
    out_dir: str,
    fine_is_spelled: bool,
) -> DataFrame:
    examples = materialise(_get_training_examples(title_labels, label_cols), "examples")
    is_held_out = F.expr(f"answered_at >= TIMESTAMP_NTZ '{held_out_from}'")
    held_out = examples.filter(is_held_out)
    model = TitleVotes.fit(examples.filter(~is_held_out), label_cols).save(
        f"{out_dir}/model"
    )
    predicted = model.predict(held_out.select("title"), fine_is_spelled)
    predictions = write_table(predicted, f"{out_dir}/predictions")

    match_exprs = [f"{name} = predicted_{name}" for name in label_cols]
    accuracy = predictions.join(held_out, "title").selectExpr(
        "count(*) AS n_held_out",
        f"avg(int({' AND '.join(match_exprs[:-1])})) AS accuracy_up_to_{label_cols[-2]}",
        f"avg(int({' AND '.join(match_exprs)})) AS accuracy",
    )
    write_json(accuracy, f"{out_dir}/accuracy")
    return predictions


def _get_training_examples(
    title_labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return the latest labels per title, dropping titles whose first label is empty."""
    latest = latest_labels(title_labels, ["answered_at", *label_cols])
    return latest.select(
        "title", "answered_at", *cast_keys_to_string(label_cols)
    ).filter(f"{label_cols[0]} <> ''")


def score_label_noise(sightings: DataFrame, title_labels: DataFrame) -> DataFrame:
    """Return a label noise score, ``doubt``, from 0 to 1 for each classified sighting.

    The score is the share of the title's vote weight that goes to other labels, averaged between
    the broad label (the first two category levels) and the full category key.
    """
    # Each title-label pair is exploded to one row per feature, so shuffle hashes, not strings.
    broad_hash, fine_hash = (
        f"xxhash64({', '.join(levels)})" for levels in (CATEGORY_KEY[:-1], CATEGORY_KEY)
    )
    model = TitleVotes.fit(
        _get_training_examples(title_labels, CATEGORY_KEY), CATEGORY_KEY
    )
    votes = model.votes.selectExpr(
        "*", f"{broad_hash} AS voted_broad", f"{fine_hash} AS voted_fine"
    )
    keyed = sightings.select("sighting_id", "title", *cast_keys_to_string()).selectExpr(
        "*",
        f"{broad_hash} AS broad",
        f"{fine_hash} AS fine",
        f"xxhash64(title, {fine_hash}) AS claim",
    )
    classified = keyed.filter("title <> '' AND group0 <> ''")

    feature_votes = salted_join(
        with_features(classified.select("claim", "title", "broad", "fine").distinct()),
        materialise(votes.drop(*CATEGORY_KEY), "votes"),
        ["feature"],
        "left",
        salt_by=["claim"],
        sampled_from=keyed,
        expanded_by=with_features,
    )
    support_sql = " + ".join(
        f"sum(if({level} = voted_{level}, {level}_weight, 0)) / sum({level}_weight)"
        for level in ("broad", "fine")
    )
    noise_scores = feature_votes.groupBy("claim").agg(
        F.expr(f"coalesce(1 - ({support_sql}) / 2, 0.5D) AS doubt")
    )
    deduplicated = classified.select("sighting_id", "claim").distinct()
    scored = salted_join(
        deduplicated,
        noise_scores,
        ["claim"],
        salt_by=["sighting_id"],
        sampled_from=keyed,
    )
    return scored.select("sighting_id", "doubt")
