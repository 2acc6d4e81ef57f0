"""Queries that train and apply machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap.learning.labels import score_label_noise, learn_categories, learn_machines
from shelfgap.learning.prices import train_price_model
from shelfgap.learning.themes import assign_unclassified_themes
from shelfgap.sources.tables import read_table, read_tables
from shelfgap.sources.workspace import new_scratch_path

# Train/test cutoff: models are trained on earlier data and evaluated on the rest.
HELD_OUT_FROM = datetime(2025, 4, 1)


def learn_title_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category key of each held-out title from its text."""
    title_labels = read_table(spark, data_dir, "title_labels")
    return learn_categories(
        title_labels, HELD_OUT_FROM, new_scratch_path(spark, "category-model")
    )


def learn_brand_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the brand and model of each held-out title from its text."""
    title_labels = read_table(spark, data_dir, "title_labels")
    return learn_machines(
        title_labels, HELD_OUT_FROM, new_scratch_path(spark, "machine-model")
    )


def learn_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted price of each held-out ad."""
    sightings = read_table(spark, data_dir, "enriched_ads")
    return train_price_model(
        sightings, HELD_OUT_FROM, new_scratch_path(spark, "price-model")
    )


def flag_wrong_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unlikely each sighting's category is given its title."""
    return score_label_noise(
        *read_tables(spark, data_dir, "enriched_ads", "title_labels")
    )


def cluster_unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the titles that the service could not classify into named themes."""
    return assign_unclassified_themes(read_table(spark, data_dir, "enriched_ads"))
