"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the standard tables, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.llm import queries
from shelfgap.llm.decontamination import drop_contaminated
from shelfgap.llm.near_duplicates import drop_near_duplicates
from shelfgap.llm.quality import quality_score
from shelfgap.llm.repeated_passages import drop_repeated_passages
from shelfgap.sources.workspace import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on ``sf_dir``; drop null and empty texts."""
    score = quality_score(queries.train_quality_model(spark, sf_dir))
    return docs.filter(score >= queries.DECISION_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their 5-word shingles, keeping each group's smallest id.

    Duplicate rows are reduced to one. Texts without words are not grouped and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 35-word passage and drop documents left with no words as a result.

    All other texts, including null and empty ones, are unchanged.
    """
    return drop_repeated_passages(docs)


def drop_test_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece, with its ``doc_id``, token ``ids``, sequence and step.

    Every input row is packed. A null or empty text yields only the end-of-document token.
    """
    return queries.explode_sequence_pieces(queries.build_training_sequences(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_test_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materialising each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
