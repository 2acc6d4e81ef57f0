"""Queries that apply each corpus operator to the standard tables, given ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.decontamination import find_leaks, split_answers
from shelfgap.llm.documents import held_out
from shelfgap.llm.embedding_duplicates import embedding_duplicate_groups
from shelfgap.llm.language import fit_language_filters, identify_language
from shelfgap.llm.minhash import MinHash
from shelfgap.llm.near_duplicates import near_duplicate_groups
from shelfgap.llm.packing import pack_documents, assign_training_steps
from shelfgap.llm.quality import fit_quality_rules, quality_score
from shelfgap.llm.repeated_passages import remove_repeated_passages
from shelfgap.llm.rules import RuleEnsemble
from shelfgap.llm.sharding import assign_shards
from shelfgap.llm.toxicity import fit_toxicity, toxicity_score
from shelfgap.sources.tables import repartition_if_needed

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3

# (number of folds, index of the fold held out from training)
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = LANGUAGE_FOLD = (4, 2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, data_dir), window=35).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(*QUALITY_FOLD)
    )
    return fit_quality_rules(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    score = quality_score(train_quality_model(spark, data_dir))
    return _build_predictions(_read_documents(spark, data_dir), score, QUALITY_FOLD)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table and split its items into questions and answers."""
    return split_answers(read_corpus_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and top match scores."""
    return find_leaks(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    ).selectExpr(
        "row.doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        *[
            f"coalesce(array_max(leaks.{name}), 0) AS {name}"
            for name in ("bm25", "question_overlap", "answer_overlap")
        ],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Negative labels are used only to estimate the class prior."""
    is_train = ~held_out(*TOXICITY_FOLD)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(is_train)
        .filter("toxic IN (0, 1)")
    )
    (prior,) = labels.selectExpr("coalesce(avg(toxic), 0)").first()
    unlabelled = read_corpus_table(spark, data_dir, "documents").filter(is_train)
    model = fit_toxicity(unlabelled, labels.filter("toxic = 1"), prior)
    return _build_predictions(
        _read_documents(spark, data_dir), toxicity_score(model), TOXICITY_FOLD
    )


def _build_predictions(
    documents: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's duplicate group and its count of same-label links at cosine >= 0.98."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted outside the held-out fold."""
    documents = _read_documents(spark, data_dir)
    is_held_out = held_out(*LANGUAGE_FOLD)
    prediction = identify_language(
        spark, fit_language_filters(documents.filter(~is_held_out))
    )
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for a shuffle into 24 shards whose row counts differ by at most one."""
    manifest = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 8 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(manifest, 24, identity=manifest.columns).selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.8 on 4-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` with the standard tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        documents, os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def explode_sequence_pieces(sequences: DataFrame, content: str = "ids") -> DataFrame:
    """Return one row per piece with its training step.

    ``content`` is a SQL expression over the piece's ``ids``.
    """
    piece_ids_expr = "substring(ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    pieces = sequences.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> (piece, {piece_ids_expr}))) AS (piece, ids)",
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        content,
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )
    pieces_with_steps = pieces.join(assign_training_steps(sequences), "sequence_id")
    return pieces_with_steps.select(*pieces.columns, "tier", "step")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position and checksum in sequences of at most 4,096 tokens."""
    sequences = build_training_sequences(
        read_corpus_table(spark, data_dir, "documents")
    )
    return explode_sequence_pieces(sequences, "crc32(ids) AS ids_crc32")
