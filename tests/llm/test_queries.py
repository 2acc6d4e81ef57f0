"""Test the corpus queries and pipeline on sample tables, empty tables and synthetic cases."""

import zlib
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfgap.llm import queries, queries_sql
from shelfgap.sources.workspace import materialise
from tests.llm.corpus import documents, random_text
from tests.support.tables import to_multiset, load_rows

TABLES = ["documents", "labels", "benchmark", "embeddings"]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_dir) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicate_documents", "embedding_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.execute(getattr(queries_sql, name.upper())).fetchall()

    assert to_multiset(getattr(queries, name)(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.98),
        (queries.toxicity_scores, "toxic", (4, 2), 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, accuracy
):
    labels = load_rows(sample_dir, "labels")
    held_out = [
        row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % fold[0] == fold[1]
    ]
    flipped = [
        row | {label: 1 - row[label]} if row in held_out else row for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    predictions = {row.doc_id: row for row in query(spark, sample_dir).collect()}

    assert all(
        predictions[row["doc_id"]].held_out == (row in held_out) for row in labels
    )
    n_correct = sum(
        predictions[row["doc_id"]].predicted == row[label] for row in held_out
    )
    assert n_correct >= accuracy * len(held_out)
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(predictions.values())


def test_predicts_held_out_languages(spark, sample_dir):
    expected = {
        row["doc_id"]: row["lang"] for row in load_rows(sample_dir, "documents")
    }

    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )

    assert (
        sum(row.lang_pred == expected[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 100
    )


def test_benchmark_leaks_match_substring_search(spark, sample_dir):
    items = load_rows(sample_dir, "benchmark")
    expected = [
        (
            row["doc_id"],
            sorted(item["item_id"] for item in items if item["text"] in row["text"]),
        )
        for row in load_rows(sample_dir, "documents")
    ]

    leaks_df = queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids")

    assert to_multiset(leaks_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.embedding_duplicates,
        queries.document_languages,
        queries.document_shards,
        queries.near_duplicate_documents,
        queries.packed_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_removes_expected_content(spark, sample_dir):
    rng = Random(13)

    def make_sentences(n: int) -> str:
        return " ".join(f"{random_text(rng, 12).capitalize()}." for _ in range(n))

    clean = make_sentences(20)
    passage = make_sentences(5)
    suffixes = [make_sentences(10), make_sentences(10)]
    item = load_rows(sample_dir, "benchmark")[0]["text"]
    texts = [
        clean,
        clean,
        f"{clean} More.",
        "BUY!! NOW!! " * 90,
        None,
        f"{make_sentences(9)} {item}",
    ]
    docs_df = documents(
        spark, enumerate([*texts, *[f"{passage} {suffix}" for suffix in suffixes]])
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = []

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(dict(sorted(row[:2] for row in docs_df.collect())))
    pieces = corpus_pipeline.pack(spark, docs_df, sample_dir).collect()

    assert list(map(list, stage_outputs[:3])) == [
        [0, 1, 2, 5, 6, 7],
        [0, 5, 6, 7],
        [0, 5, 6, 7],
    ]
    assert stage_outputs[3] == {0: clean, 6: suffixes[0], 7: suffixes[1]}
    assert {piece.doc_id for piece in pieces} == {0, 6, 7}
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
