"""Test that results are unchanged when Spark retries tasks that fail mid-partition."""

from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfgap.llm.embedding_duplicates import embedding_duplicate_groups
from shelfgap.llm.near_duplicates import near_duplicate_groups
from shelfgap.llm.queries import explode_sequence_pieces, build_training_sequences
from shelfgap.llm.repeated_passages import drop_repeated_passages
from shelfgap.llm.sharding import assign_shards
from shelfgap.sources.tables import create_small_table
from tests.llm.corpus import documents, random_text


def with_task_failures(df: DataFrame, attempts: int) -> DataFrame:
    """Pass rows through, failing each task after its first batch on all but the last attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() + 1 < attempts:
                raise ConnectionError("This failure is made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def assert_same_after_failures(job, df: DataFrame) -> None:
    baseline, retried = (
        sorted(job(with_task_failures(df, n)).collect()) for n in (1, 2)
    )
    assert baseline and retried == baseline


@pytest.mark.parametrize(
    "job",
    [
        near_duplicate_groups,
        drop_repeated_passages,
        pytest.param(
            lambda df: explode_sequence_pieces(build_training_sequences(df)),
            id="packing",
        ),
        pytest.param(
            lambda df: assign_shards(df, 5, identity=["doc_id"]), id="sharding"
        ),
    ],
)
def test_task_retries_do_not_double_count_documents(spark, job):
    rng = Random(21)
    texts = [random_text(rng, 120) for _ in range(30)]
    texts += [texts[0], f"{texts[1]} more", f"{random_text(rng, 200)} {texts[2]}"]

    assert_same_after_failures(
        job, documents(spark, enumerate(texts)).select("doc_id", "text")
    )


def test_task_retries_do_not_double_count_embeddings(spark):
    vectors = np.random.default_rng(22).normal(size=(40, 16))
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate([*vectors, *vectors[:9] + 0.01])
    ]
    input_df = create_small_table(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )

    assert_same_after_failures(
        lambda df: embedding_duplicate_groups(df, 0.98), input_df
    )
