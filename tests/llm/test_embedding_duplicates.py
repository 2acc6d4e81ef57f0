"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from shelfgap.llm.embedding_duplicates import embedding_duplicate_groups
from shelfgap.llm.quantisation import fit_quantiser, fit_rotation, normalise_rows
from shelfgap.sources.tables import create_small_table
from tests.llm.corpus import component_min_ids


def embeddings(spark, rows):
    df = create_small_table(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.coalesce(3).selectExpr(
        "*", "'own' AS node", "'own' AS digest", "'own' AS kept"
    )


def vectors_at_cosine(rng, unit_vectors: np.ndarray, cosine) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows: list[tuple]) -> Counter:
    blocks, edges = {}, []
    for index, (_, vector, label) in enumerate(rows):
        vector = np.array([] if vector is None else vector, float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            blocks.setdefault((label, len(vector)), {})[index] = (
                vector / np.linalg.norm(vector)
            )
    for block in blocks.values():
        index, vectors = list(block), np.array(list(block.values()))
        edges += [
            (index[a], index[b])
            for a, b in np.argwhere(vectors @ vectors.T >= 0.98)
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = Counter(a for a, _ in edges)
    groups = component_min_ids(ids, edges)
    return Counter(
        (i, degrees[row], groups[row], i == groups[row]) for row, i in enumerate(ids)
    )


@pytest.mark.parametrize("block_size", [512, 7])
def test_link_counts_and_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    centres = normalise_rows(rng.standard_normal((200, 32)))
    cluster = vectors_at_cosine(
        rng, centres[[0] * 150], rng.uniform(0.975, 1, (150, 1))
    )
    arc = [
        np.cos(t) * centres[1] + np.sin(t) * centres[2] for t in np.arange(0, 3, 0.12)
    ]
    invalid = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [np.nan],
        [np.inf],
        [np.inf],
    ]
    vectors = [
        *centres,
        *cluster,
        *arc,
        *invalid,
        *centres[[5] * 9],
        centres[6] * 1e30,
        [3, 4],
        [6, 8.1],
    ]
    rows = [(index, vector, 1) for index, vector in enumerate(vectors)]
    rows += [(900, centres[0], 2), (901, centres[0], None), (902, centres[0], None)]
    rows += [(None, centres[7], 1), rows[8]]

    embeddings_df = embeddings(spark, rows)
    groups_df = embedding_duplicate_groups(
        embeddings_df, recall=1 - 1e-9, block_size=block_size
    )

    assert Counter(map(tuple, groups_df.collect())) == brute_force(rows)


def test_recall_at_threshold_with_uncentred_embeddings(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalise_rows(rng.standard_normal((2000, 96)) + 0.8)
    neighbours = vectors_at_cosine(
        rng, unit_vectors, np.repeat([[0.9801], [0.9799]], 1000, axis=0)
    )
    rows = [
        (index, vector, 0) for index, vector in enumerate([*unit_vectors, *neighbours])
    ]

    groups_df = embedding_duplicate_groups(embeddings(spark, rows), max_examples=500)

    matched_ids = [
        row.vec_id for row in groups_df.filter("n_links > 0 AND kept").collect()
    ]
    assert len(matched_ids) >= 990
    assert max(matched_ids) < 1000


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.geomspace(4, 0.2, 16)

    def quantisation_error(rotation):
        return np.square(np.sign(points @ rotation) - points @ rotation).sum()

    rotation = fit_rotation(points, np.random.default_rng(0))
    unit_vectors = normalise_rows(points + 1)
    quantiser = fit_quantiser(unit_vectors, len(unit_vectors), 0.98, 0.99)

    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert quantisation_error(rotation) < quantisation_error(
        fit_rotation(points[:0], np.random.default_rng(0))
    )
    bit_means = ((unit_vectors - quantiser.centre) @ quantiser.planes > 0).mean(axis=0)
    assert bit_means == pytest.approx(0.5, abs=0.1)
