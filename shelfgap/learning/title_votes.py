"""Classify titles by weighted voting over their features.

Each feature votes for its most frequent training label, weighted by how reliably it predicts that
label. Labels are hierarchical, with a broad and a fine level such as brand and model: the broad
label is predicted first, then the fine label from the votes within it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.words import extract_stems, words_of
from shelfgap.operators.skew import salted_join
from shelfgap.sources.exports import write_table

_WEIGHT_COLUMNS = ["broad_weight", "fine_weight"]


def with_features(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``feature`` of its full ``title``.

    Features are hashed words, stems and stem bigrams. Every title also gets the bias feature 0,
    whose minimal weight decides the prediction only when no other feature is known.
    """
    features_sql = """array_distinct(concat(
        array(0L),
        transform(concat(words, stems), word -> xxhash64(word)),
        transform(stems, (stem, i) -> xxhash64(stem, get(stems, i + 1)))))"""
    tokenised = rows.withColumns(
        {"words": words_of("title"), "stems": extract_stems("title")}
    )
    return tokenised.selectExpr(*rows.columns, f"explode({features_sql}) AS feature")


@dataclass(frozen=True)
class TitleVotes:
    """Voting classifier stored as one row per ``feature``, with its labels and two weights."""

    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, label_cols: Sequence[str]) -> "TitleVotes":
        """Fit on rows with a ``title`` and non-null ``label_cols``, the fine label last."""
        *broad_cols, fine_col = label_cols
        labels_sql = ", ".join(label_cols)
        top_labels = (
            with_features(examples.select("title", *label_cols))
            .groupBy("feature", *label_cols)
            .agg(F.expr("count(*) AS n"))
            .groupBy("feature", *broad_cols)
            .agg(
                F.expr("sum(n) AS n_broad"),
                F.expr(f"max(struct(n AS n_fine, {fine_col})) AS top"),
            )
            .select("feature", *broad_cols, "n_broad", "top.*")
            .groupBy("feature")
            .agg(
                F.expr("sum(n_broad) AS n_titles"),
                F.expr(f"max(struct(n_broad, n_fine, {labels_sql})) AS top"),
            )
        )
        # The +1 smoothing discounts features seen once, and cubing suppresses common words. Integer
        # weights make sums order-independent, which keeps predictions deterministic.
        weights = [
            f"if(feature = 0, 1, ceil(1e6 * pow(top.{count_col} / (n_titles + 1), 3))) AS {weight_col}"
            for count_col, weight_col in zip(("n_broad", "n_fine"), _WEIGHT_COLUMNS)
        ]
        return cls(
            top_labels.selectExpr(
                "feature", *[f"top.{name}" for name in label_cols], *weights
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleVotes":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "TitleVotes":
        """Write the model and return a copy backed by the saved table."""
        return TitleVotes(write_table(self.votes, path))

    @property
    def labels(self) -> list[str]:
        """The label column names, with the fine label last."""
        return [
            name
            for name in self.votes.columns
            if name not in ("feature", *_WEIGHT_COLUMNS)
        ]

    def tally(self, titles: DataFrame) -> DataFrame:
        """Sum votes per title and label. ``titles`` must be materialised and unique by ``title``."""
        titles = titles.select("title")
        feature_votes = salted_join(
            with_features(titles),
            self.votes,
            ["feature"],
            salt_by=["title"],
            sampled_from=titles,
            expanded_by=with_features,
        )
        weight_sums = [
            F.expr(f"sum({weight_col}) AS {weight_col}")
            for weight_col in _WEIGHT_COLUMNS
        ]
        return feature_votes.groupBy("title", *self.labels).agg(*weight_sums)

    def predict(self, titles: DataFrame, fine_is_spelled: bool = False) -> DataFrame:
        """Return each title with its ``predicted_`` labels. An empty model returns no rows.

        With ``fine_is_spelled``, the fine label must appear in the title, and is ``''`` otherwise.
        """
        *broad_cols, fine_col = self.labels
        scores = self.tally(titles)
        if fine_is_spelled:
            normalised = [
                F.array_join(words_of(name), "") for name in ("title", fine_col)
            ]
            scores = scores.withColumn(
                "spelled", F.expr(f"{fine_col} <> ''") & F.contains(*normalised)
            )
            scores = scores.withColumns(
                {
                    fine_col: F.expr(f"if(spelled, {fine_col}, '')"),
                    "fine_weight": F.expr("if(spelled, fine_weight, 0)"),
                }
            )
        top_labels = (
            scores.groupBy("title", *broad_cols)
            .agg(
                F.expr("sum(broad_weight) AS support"),
                F.expr(
                    f"max(struct(fine_weight, {fine_col})).{fine_col} AS {fine_col}"
                ),
            )
            .groupBy("title")
            .agg(F.expr(f"max(struct(support, {', '.join(self.labels)})) AS winner"))
        )
        return top_labels.selectExpr(
            "title", *[f"winner.{name} AS predicted_{name}" for name in self.labels]
        )
